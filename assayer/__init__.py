"""assayer: data-accuracy checks as Spark DataFrame operators.

Rules (value ranges, regular-expression formats, nulls, duplicates, types,
sequence and timestamp continuity, cross-table statistics) become Column
expressions and aggregates; every result is a DataFrame. The same code runs
on a laptop in local mode and on a cluster.

Subpackages:

* ``sources``   - table resolution, CSV upload parsing, JDBC reads, rule files
* ``functions`` - Column builders: predicates, statistics, value formatting
* ``operators`` - checks, continuity, comparisons, reconciliation, profiles,
  rule suggestion
* ``plans``     - rule definitions, validation, suites, complex rules, reports
* ``streaming`` - the same checks over Structured Streaming sources
* ``jobs``      - ready-made jobs over the banking tables, each taking
  ``(spark, data_dir)``
* ``cli``       - ``python -m assayer run | validate | profile``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs", "cli"]
