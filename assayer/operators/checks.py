"""Row-level checks: ranges, patterns, nulls, types, duplicates and uniqueness.

Each check returns the standard result row ``total_rows, failed_rows,
passed_rows, status`` (passed = total - failed).

Row-level checks that read the same table share one scan: ``evaluate``
builds a single global aggregate with two ``count_if`` columns per check and
reshapes it into one row per check with ``inline``. Partial aggregation runs
map-side, so only one small row per task is shuffled however many rules run.
Checks on the same column share their scope count, and batches are packed so
that an aggregate has at most ``MAX_FIELDS`` outputs: past Spark's
``spark.sql.codegen.maxFields`` whole-stage code generation switches off and
evaluation gets several times slower. Range checks beyond a few are counted by
intervals instead (:mod:`assayer.operators.intervals`), whatever their number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions import predicates as P
from assayer.operators.dimensions import per_dimension
from assayer.operators.intervals import Bounds, count_in_intervals, interval_bounds

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"

RESULT_COLUMNS = ["total_rows", "failed_rows", "passed_rows", "status"]
MAX_FIELDS = 96
#: From so many range checks on a table they are counted by intervals.
MANY_RANGES = 8


@dataclass(frozen=True)
class RowCheck:
    """One row-level rule: which rows count, which of those fail.

    ``empty_passes`` says whether a check with no rows in scope passes
    (null, duplicate and type checks) or fails (range and pattern checks).
    """

    name: str
    scope: Column
    violation: Column
    empty_passes: bool
    value: Column | None = None
    column: str | None = None
    costly: bool = False
    scope_key: str | None = None
    bounds: Bounds | None = None


def column_type(df: DataFrame, column: str) -> T.DataType:
    """Data type of a (possibly nested) column; raises if it does not exist.

    Top-level columns are read from the frame's cached schema, so building
    hundreds of rules on one table costs no extra analysis.
    """
    schema = df.schema
    if column in schema.fieldNames():
        return schema[column].dataType
    return df.select(F.col(column)).schema.fields[0].dataType


def range_check(df: DataFrame, column: str, min_value=None, max_value=None, name: str = "range") -> RowCheck:
    """Non-null values must lie in [min_value, max_value]; NULLs are out of scope."""
    c, dtype = F.col(column), column_type(df, column)
    return RowCheck(name, c.isNotNull(), P.range_violation(c, dtype, min_value, max_value), False, c, column,
                    scope_key=f"present:{column}", bounds=interval_bounds(dtype, min_value, max_value))


def pattern_check(df: DataFrame, column: str, pattern: str, name: str = "pattern") -> RowCheck:
    """Non-null values must contain a match of the Java regular expression."""
    c, dtype = F.col(column), column_type(df, column)
    return RowCheck(name, c.isNotNull(), P.pattern_violation(c, dtype, pattern), False, P.as_text(c, dtype),
                    column, costly=True, scope_key=f"present:{column}")


def not_null_check(df: DataFrame, column: str, blank_is_null: bool = False, name: str = "not_null") -> RowCheck:
    """Every row counts; NULL (and, if asked, blank text) fails."""
    c, dtype = F.col(column), column_type(df, column)
    return RowCheck(name, F.lit(True), P.null_violation(c, dtype, blank_is_null), True, P.as_text(c, dtype), column,
                    scope_key="all")


def type_check(df: DataFrame, column: str, expected_type: str, name: str = "type") -> RowCheck:
    """Non-null values must be readable as ``expected_type``; NULL rows are skipped."""
    c, dtype = F.col(column), column_type(df, column)
    return RowCheck(name, c.isNotNull(), P.type_violation(c, dtype, expected_type), True, P.as_text(c, dtype),
                    column, costly=True, scope_key=f"present:{column}")


def with_status(df: DataFrame) -> DataFrame:
    """Add passed_rows and status to rows holding total_rows, failed_rows, empty_passes."""
    status = (
        F.when((F.col("failed_rows") == 0) & ((F.col("total_rows") > 0) | F.col("empty_passes")), F.lit(PASS))
        .otherwise(F.lit(FAIL))
    )
    return df.withColumn("passed_rows", F.col("total_rows") - F.col("failed_rows")).withColumn("status", status)


def _batches(checks: list[RowCheck], batch_size: int, max_fields: int) -> list[list[RowCheck]]:
    """Consecutive batches of at most ``batch_size`` checks and ``max_fields`` aggregate outputs."""
    out, cur, scopes = [], [], set()
    for chk in checks:
        key = chk.scope_key or f"own:{chk.name}"
        fields = len(cur) + len(scopes) + 1 + (0 if key in scopes else 1)
        if cur and (len(cur) >= batch_size or fields > max_fields):
            out.append(cur)
            cur, scopes = [], set()
        cur.append(chk)
        scopes.add(key)
    if cur:
        out.append(cur)
    return out


def _batch_aggregate(source: DataFrame, batch: list[RowCheck], count, by: tuple[str, ...] = ()) -> DataFrame:
    """One aggregate for a batch: one count per distinct scope, one per check's failures."""
    aggs, rows, scopes = [], [], {}
    for chk in batch:
        key = chk.scope_key or f"own:{chk.name}"
        if key not in scopes:
            scopes[key] = f"s{len(scopes)}"
            aggs.append(count(chk.scope).alias(scopes[key]))
    for i, chk in enumerate(batch):
        aggs.append(count(chk.scope & chk.violation).alias(f"f{i}"))
        rows.append(F.struct(
            F.lit(chk.name).alias("check"),
            F.col(scopes[chk.scope_key or f"own:{chk.name}"]).alias("total_rows"),
            F.col(f"f{i}").alias("failed_rows"),
            F.lit(chk.empty_passes).alias("empty_passes"),
        ))
    counts = source.groupBy(*by).agg(*aggs)
    if not by:
        return counts.select(F.inline(F.array(*rows)))
    sums = [*scopes.values(), *[f"f{i}" for i in range(len(batch))]]
    return per_dimension(counts, by, [], sums).select("_dimension", "_value", F.inline(F.array(*rows)))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate(df: DataFrame, checks: list[RowCheck], batch_size: int = 48, max_fields: int = MAX_FIELDS,
             by: tuple[str, ...] = ()) -> DataFrame:
    """Counts for many row-level checks on one table, one output row per check.

    Output: check, total_rows, failed_rows, empty_passes (no status yet), for
    each value of each column in ``by`` if any are named (``_dimension``, ``_value``).
    ``batch_size`` trades scans for generated-code size: compiling one
    aggregate grows faster than linearly with its width (a fixed cost per
    query), while each extra batch is one more scan of the checked columns.
    """
    if not checks:
        raise ValueError("no checks to evaluate")
    return _union([_batch_aggregate(df, b, F.count_if, by) for b in _batches(checks, batch_size, max_fields)])


def evaluate_on_values(df: DataFrame, column: str, checks: list[RowCheck], by: tuple[str, ...] = ()) -> DataFrame:
    """Like ``evaluate`` for checks that read only ``column``, evaluated once per distinct value.

    The column is first grouped (partial aggregation collapses repeats
    map-side), then each check runs once per value and is weighted by that
    value's row count. For code-like columns carrying many regular-expression
    rules this replaces rows x rules pattern matches by distinct values x
    rules; in the worst case (all values distinct) it costs one extra shuffle
    of the column.
    """
    values = df.groupBy(*by, F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("_n"))
    keys = ("_dimension", "_value") if by else ()
    if by:
        values = per_dimension(values, by, [column], ["_n"])
    else:  # an empty table still has a result, with zero counts
        nothing = df.sparkSession.range(1).select(F.lit(None).cast(column_type(df, column)).alias(column), F.lit(0).alias("_n"))
        values = values.unionByName(nothing)
    outcomes = F.array(*[F.struct(
        F.lit(chk.name).alias("check"), F.lit(chk.empty_passes).alias("empty_passes"),
        F.when(chk.scope, F.col("_n")).otherwise(0).alias("total"),
        F.when(chk.scope & chk.violation, F.col("_n")).otherwise(0).alias("failed")) for chk in checks])
    return values.select(*keys, F.inline(outcomes)).groupBy(*keys, "check", "empty_passes").agg(
        F.sum("total").alias("total_rows"), F.sum("failed").alias("failed_rows")
    ).select(*keys, "check", "total_rows", "failed_rows", "empty_passes")


def mostly_repeated(df: DataFrame, column: str) -> bool:
    """Whether a column's values occur four times or more on average, by an estimate."""
    values, rows = df.agg(F.approx_count_distinct(column), F.count(column)).first()
    return 4 * values <= rows


def evaluate_table(df: DataFrame, checks: list[RowCheck], batch_size: int = 48, value_first_min: int = 8,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """All row-level checks of one table: one shared scan, one more for many range
    checks, and a value-first pass for each column that carries at least
    ``value_first_min`` costly checks and whose values mostly repeat."""
    parts = []
    ranges = [chk for chk in checks if chk.bounds and chk.column in df.columns]
    if len(ranges) >= MANY_RANGES:
        of_column: dict[str, list[tuple[str, Bounds]]] = {}
        for chk in ranges:
            of_column.setdefault(chk.column, []).append((chk.name, chk.bounds))
        parts.append(count_in_intervals(df, of_column, by).withColumn("empty_passes", F.lit(False)))
        checks = [chk for chk in checks if not (chk.bounds and chk.column in df.columns)]
    by_column: dict[str, list[RowCheck]] = {}
    for chk in checks:
        by_column.setdefault(chk.column or "", []).append(chk)
    heavy = {c for c, lst in by_column.items()
             if c and c in df.columns and sum(ch.costly for ch in lst) >= value_first_min and mostly_repeated(df, c)}
    rowwise = [chk for chk in checks if (chk.column or "") not in heavy]
    if rowwise:
        parts.append(evaluate(df, rowwise, batch_size, by=by))
    for c in sorted(heavy):
        parts.append(evaluate_on_values(df, c, by_column[c], by=by))
    return _union(parts)


def breakdown(df: DataFrame, checks: list[RowCheck], dimensions: dict[str, Column]) -> DataFrame:
    """Where failures sit: each check's counts per value of each dimension.

    Returns rule_id, dimension, value, total_rows and failed_rows. NULL is a
    value of its own; values without rows in a check's scope are left out.
    """
    dealt = df.select("*", *[value.cast("string").alias(f"_by_{name}") for name, value in dimensions.items()])
    counts = evaluate_table(dealt, checks, by=tuple(f"_by_{name}" for name in dimensions))
    return counts.where(F.col("total_rows") > 0).select(
        F.col("check").alias("rule_id"), F.substring("_dimension", 5, 1000).alias("dimension"), F.col("_value").alias("value"),
        "total_rows", "failed_rows")


def run_check(df: DataFrame, check: RowCheck) -> DataFrame:
    """The standard one-row result of a single row-level check."""
    return with_status(evaluate(df, [check])).select(*RESULT_COLUMNS)


def check_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    return run_check(df, range_check(df, column, min_value, max_value))


def check_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    return run_check(df, pattern_check(df, column, pattern))


def check_not_null(df: DataFrame, column: str, blank_is_null: bool = False) -> DataFrame:
    return run_check(df, not_null_check(df, column, blank_is_null))


def check_type(df: DataFrame, column: str, expected_type: str) -> DataFrame:
    return run_check(df, type_check(df, column, expected_type))


def repeat_counts(df: DataFrame, *columns: str) -> DataFrame:
    """One row: total non-null rows, surplus copies, and rows whose value repeats.

    With several columns a value is their combination, and rows with a NULL in
    any of them are ignored. A single ``groupBy`` does it all: partial
    aggregation collapses hot values map-side, so a key holding a third of the
    rows costs no more than any other key.
    """
    values = df.select(*[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    for name in values.columns:
        values = values.where(F.col(name).isNotNull())
    per_value = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("repeated_rows"),
    )


def repeat_results(df: DataFrame, *columns: str) -> DataFrame:
    """Results of the duplicate and the uniqueness check on one column group, from one grouping."""
    rows = [F.struct(F.lit(kind).alias("rule_type"), F.col("total_rows"), F.col(failed).alias("failed_rows"),
                     F.lit(True).alias("empty_passes"))
            for kind, failed in (("duplicate_check", "surplus_rows"), ("uniqueness_check", "repeated_rows"))]
    return with_status(repeat_counts(df, *columns).select(F.inline(F.array(*rows)))).select("rule_type", *RESULT_COLUMNS)


def check_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Failed rows are the copies beyond the first of each value (a, a, a, b fails 2)."""
    return repeat_results(df, *columns).where("rule_type = 'duplicate_check'").select(*RESULT_COLUMNS)


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Failed rows are all rows whose value repeats (a, a, a, b fails 3)."""
    return repeat_results(df, *columns).where("rule_type = 'uniqueness_check'").select(*RESULT_COLUMNS)


def check_allowed_values(df: DataFrame, column: str, allowed: list | DataFrame) -> DataFrame:
    """Non-null values must equal an allowed value exactly.

    ``allowed`` is a list, or a one-column DataFrame of any size. In the latter
    case both sides are counted by value in one grouping, so no side is copied
    to all tasks and frequent values are combined before the shuffle. NULLs and
    repeats among the allowed values change nothing; with none, every value fails.
    """
    if isinstance(allowed, DataFrame):
        checked = df.select(F.col(column).alias("v"), F.lit(1).alias("row"))
        known = allowed.toDF("v").select("v", F.lit(0).alias("row"))
        per_value = checked.unionByName(known).where("v IS NOT NULL").groupBy("v").agg(
            F.sum("row").alias("n"), F.min("row").alias("unknown"))
        counts = per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                               F.coalesce(F.sum(F.col("n") * F.col("unknown")), F.lit(0)).alias("failed_rows"))
        return with_status(counts.withColumn("empty_passes", F.lit(False))).select(*RESULT_COLUMNS)
    c = F.col(column)
    return run_check(df, RowCheck("allowed", c.isNotNull(), ~c.isin([a for a in allowed if a is not None]), False, c, column))


def row_outcomes(df: DataFrame, keep: list[str], checks: dict[str, RowCheck]) -> DataFrame:
    """Each input row with one Boolean per check: true valid, false invalid, NULL out of scope."""
    outcome = [F.when(chk.scope, ~chk.violation).alias(name) for name, chk in checks.items()]
    return df.select(*[F.col(c) for c in keep], *outcome)


def failing_rows(df: DataFrame, key: str, checks: list[RowCheck], key_alias: str | None = None) -> DataFrame:
    """One row per input row and failed check: key, rule_id, value (as text).

    All checks are evaluated in one pass: each row carries the array of its
    failures, which ``inline`` turns into rows.
    """
    failures = F.array(*[
        F.when(chk.scope & chk.violation, F.struct(F.lit(chk.name).alias("rule_id"), chk.value.alias("value")))
        for chk in checks
    ])
    return (
        df.select(F.col(key).alias(key_alias or key), F.filter(failures, lambda x: x.isNotNull()).alias("_f"))
        .where(F.size("_f") > 0)
        .select(key_alias or key, F.inline("_f"))
    )
