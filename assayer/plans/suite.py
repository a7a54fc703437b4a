"""Run a set of rules and return one result row per rule.

How the work is laid out:

* Row-level rules (range, pattern, null, type) on the same table share one
  scan: a single aggregate with two ``count_if`` columns per rule. A column
  carrying many pattern or type rules is grouped by value first, so each
  pattern runs once per distinct value instead of once per row.
* Duplicate and uniqueness rules on the same column share one
  ``groupBy(value)``.
* Continuity rules use the bucketed neighbour method (no global sort).
* Comparison rules are two one-row aggregates and a one-row cross join.
* A rule that cannot run (unknown type, missing table or column, invalid
  pattern, unknown function or operator) becomes an ERROR row with zero
  counts and a message, before any job starts, so it cannot take the shared
  scans down; the other rules are unaffected.

All parts are unioned into one lazy DataFrame, so Spark schedules the scans
of different tables concurrently.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.text import plain_number_text
from assayer.operators import checks as C
from assayer.operators import compare as M
from assayer.operators import continuity as K
from assayer.plans.rules import COMPARE_KINDS, REPEAT_KINDS, ROW_KINDS, RuleSpec
from assayer.plans.validate import rule_problems
from assayer.sources.tables import TableCatalog

SUITE_COLUMNS = [
    "rule_id", "rule_set", "rule_name", "rule_type", "severity", "status",
    "total_rows", "failed_rows", "passed_rows", "table1_stat", "table2_stat", "error_message",
]

_COUNTS_SCHEMA = (
    "rule_id string, status string, total_rows bigint, failed_rows bigint, passed_rows bigint, "
    "table1_stat string, table2_stat string, error_message string"
)
_META_SCHEMA = "rule_id string, rule_set string, rule_name string, rule_type string, severity string"


def row_check(df: DataFrame, rule: RuleSpec) -> C.RowCheck:
    """The row-level check a range, pattern, null or type rule stands for."""
    col, kind = rule.target_column, rule.kind
    if kind == "range":
        p = rule.parameters
        return C.range_check(df, col, p.get("min_value"), p.get("max_value"), name=rule.rule_id)
    if kind == "pattern":
        return C.pattern_check(df, col, rule.pattern, name=rule.rule_id)
    if kind == "not_null":
        return C.not_null_check(df, col, bool(rule.parameters.get("blank_is_null", False)), name=rule.rule_id)
    if kind == "type":
        return C.type_check(df, col, rule.expected_type, name=rule.rule_id)
    raise ValueError(f"not a row-level rule: {rule.rule_type}")


def _counts(df: DataFrame) -> DataFrame:
    """Project a part onto the common counts layout."""
    for name in ("table1_stat", "table2_stat", "error_message"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select("rule_id", "status", "total_rows", "failed_rows", "passed_rows",
                     "table1_stat", "table2_stat", "error_message")


def _continuity(df: DataFrame, rule: RuleSpec) -> DataFrame:
    col = rule.target_column
    if rule.is_sequence:
        if rule.has_step:
            return K.check_sequence(df, col, rule.increment, rule.start_value)
        return K.check_sequence(df, col)
    return K.check_time_gaps(df, col, rule.max_gap_seconds)


def _comparison(spark: SparkSession, tables: TableCatalog, rule: RuleSpec) -> DataFrame:
    sides = []
    for i in (1, 2):
        s = rule.side(i)
        sides.append(M.StatSide(tables.table(s.table, s.schema), s.columns, s.function, s.filter, s.table))
    res = M.compare_stats(spark, sides[0], sides[1], rule.operator)
    types = {f.name: f.dataType for f in res.schema.fields}
    return res.select(
        F.lit(rule.rule_id).alias("rule_id"), "status", "total_rows", "failed_rows", "passed_rows",
        plain_number_text(F.col("table1_stat"), types["table1_stat"]).alias("table1_stat"),
        plain_number_text(F.col("table2_stat"), types["table2_stat"]).alias("table2_stat"),
    )


def run_rules(spark: SparkSession, tables: TableCatalog, rules: list[RuleSpec],
              primary_table: str | None = None, batch_size: int = 48) -> DataFrame:
    """Results of ``rules`` in the suite layout (``SUITE_COLUMNS``).

    ``primary_table`` sends every single-table rule to that table whatever
    its own ``table_name``; comparison rules always read their sides' tables.
    """
    problems = rule_problems(spark, tables, rules, primary_table)
    errors: list[tuple] = []
    parts: list[DataFrame] = []
    row_checks: dict[str, list[C.RowCheck]] = defaultdict(list)
    repeats: dict[tuple[str, str], list[RuleSpec]] = defaultdict(list)

    for rule in rules:
        problem = problems.get(rule.rule_id)
        if problem is not None:
            errors.append((rule.rule_id, C.ERROR, 0, 0, 0, None, None, problem))
            continue
        table = primary_table or rule.table_name
        try:
            if rule.kind in ROW_KINDS:
                row_checks[table].append(row_check(tables.table(table), rule))
            elif rule.kind in REPEAT_KINDS:
                repeats[(table, rule.target_column)].append(rule)
            elif rule.kind == "continuity":
                res = _continuity(tables.table(table), rule)
                parts.append(_counts(res.withColumn("rule_id", F.lit(rule.rule_id))))
            elif rule.kind in COMPARE_KINDS:
                parts.append(_counts(_comparison(spark, tables, rule)))
        except Exception as exc:  # a rule that fails while being built stays isolated
            errors.append((rule.rule_id, C.ERROR, 0, 0, 0, None, None, f"{type(exc).__name__}: {exc}"))

    for table, checks in row_checks.items():
        res = C.with_status(C.evaluate_table(tables.table(table), checks, batch_size))
        parts.append(_counts(res.withColumnRenamed("check", "rule_id")))

    for (table, column), members in repeats.items():
        counts = C.repeat_counts(tables.table(table), column)
        rows = []
        for r in members:
            failed = "surplus_rows" if r.kind == "duplicates" else "repeated_rows"
            rows.append(F.struct(F.lit(r.rule_id).alias("rule_id"), F.col("total_rows"),
                                 F.col(failed).alias("failed_rows"), F.lit(True).alias("empty_passes")))
        res = C.with_status(counts.select(F.inline(F.array(*rows))))
        parts.append(_counts(res))

    if errors or not parts:
        parts.append(spark.createDataFrame(errors, _COUNTS_SCHEMA))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)

    meta = spark.createDataFrame(
        [(r.rule_id, r.rule_set, r.rule_name, r.rule_type, r.severity) for r in rules], _META_SCHEMA)
    # The metadata frame holds one short row per rule: a proven small side.
    return results.join(F.broadcast(meta), "rule_id").select(*SUITE_COLUMNS)


def run_catalog(spark: SparkSession, tables: TableCatalog, catalog: DataFrame, rule_set: str | None = None,
                primary_table: str | None = None) -> DataFrame:
    """Every enabled rule of ``rule_set`` (all sets when None), one result each."""
    from assayer.plans.rules import rules_from_catalog

    rules = rules_from_catalog(catalog, rule_set=rule_set)
    return run_rules(spark, tables, rules, primary_table=primary_table)


# What a rule's own definition or the data it reads can raise while running.
RULE_ERRORS = (
    errors.AnalysisException, errors.ArithmeticException, errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException, errors.IllegalArgumentException, errors.NumberFormatException, errors.SparkRuntimeException,
)

SUITE_SCHEMA = (
    "rule_id string, rule_set string, rule_name string, rule_type string, severity string, status string, "
    "total_rows bigint, failed_rows bigint, passed_rows bigint, table1_stat string, table2_stat string, "
    "error_message string"
)


def run_rules_isolated(spark: SparkSession, tables: TableCatalog, rules: list[RuleSpec],
                       primary_table: str | None = None) -> DataFrame:
    """Like ``run_rules``, but a rule that fails while running also becomes ERROR alone.

    Validation catches what can be known before running. Some failures only
    happen on the data (an ANSI arithmetic error in a side filter, say) and
    would stop the shared job. The rules of a job that fails so are halved and
    run again until the failing ones are alone; those are reported as ERROR.
    Errors that are not about a rule or its data, such as a lost cluster, are
    raised. Only the result rows (one per rule) come to the driver.
    """
    def run(some: list[RuleSpec]) -> list[tuple]:
        try:
            return [tuple(r) for r in run_rules(spark, tables, some, primary_table).collect()]
        except RULE_ERRORS as error:
            if len(some) > 1:
                half = len(some) // 2
                return run(some[:half]) + run(some[half:])
            rule, text = some[0], str(error).strip().split("\n")[0]
            return [(rule.rule_id, rule.rule_set, rule.rule_name, rule.rule_type, rule.severity, C.ERROR,
                     0, 0, 0, None, None, f"{type(error).__name__}: {text}")]

    return spark.createDataFrame(run(rules), SUITE_SCHEMA)
