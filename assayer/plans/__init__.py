"""Rule definitions and the runs built from them: validation, suites, complex rules, reports."""
