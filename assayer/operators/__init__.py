"""DataFrame-to-DataFrame operators: checks, continuity, comparisons, reconciliation, profiles, suggestions."""
