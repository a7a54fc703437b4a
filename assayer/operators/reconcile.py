"""Key-level reconciliation between two tables.

Every reconciliation here is a ``union`` of both sides tagged by origin,
followed by one ``groupBy(key)``: a single shuffle in which partial
aggregation already merges each task's rows per key, so a key holding a third
of all rows is reduced map-side instead of landing whole on one reducer, and
no join has to replicate either side. Keys compare exactly (case and white
space count) and NULL keys are left out.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.operators.checks import FAIL, PASS


def value_set_differences(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                          out_col: str = "value") -> DataFrame:
    """Distinct non-null values found on one side only: (value, side)."""
    tagged = (
        left.select(F.col(left_col).alias(out_col), F.lit(1).alias("l"), F.lit(0).alias("r"))
        .unionByName(right.select(F.col(right_col).alias(out_col), F.lit(0).alias("l"), F.lit(1).alias("r")))
        .where(F.col(out_col).isNotNull())
    )
    per_value = tagged.groupBy(out_col).agg(F.max("l").alias("l"), F.max("r").alias("r"))
    side = F.when(F.col("r") == 0, F.lit("table1_only")).otherwise(F.lit("table2_only"))
    return per_value.where((F.col("l") == 0) | (F.col("r") == 0)).select(out_col, side.alias("side"))


def null_if_any_null(cols: list[Column]) -> Column:
    """Row sum of several columns, NULL when any of them is NULL."""
    return reduce(add, cols)


def reconcile_values(left: DataFrame, left_key, left_value: Column,
                     right: DataFrame, right_key, right_value: Column,
                     key_out, value_type: str = "decimal(38,2)", null_poisons: bool = True) -> DataFrame:
    """Per key present on either side: table1_value, table2_value, status.

    Keys are a column name or expression, or a list of them for a composite
    key (``key_out`` then names each part). Each side's value is the sum of
    ``*_value`` over that side's rows with the key. With ``null_poisons`` a
    NULL row value makes the side's value NULL (a row sum with a missing part
    is unknown); otherwise NULLs are skipped as in SQL ``SUM``. A key missing
    on one side has a NULL value there. PASS needs both values non-null and
    exactly equal. Rows with a NULL in any key part are left out.
    """
    def as_list(k):
        return list(k) if isinstance(k, (list, tuple)) else [k]

    outs = as_list(key_out)

    def key_cols(keys) -> list[Column]:
        return [(F.col(k) if isinstance(k, str) else k).alias(o) for k, o in zip(as_list(keys), outs)]

    def side(df: DataFrame, keys, value: Column, is_left: bool) -> DataFrame:
        v = value.cast(value_type)
        return df.select(
            *key_cols(keys),
            (v if is_left else F.lit(None).cast(value_type)).alias("v1"),
            (F.lit(None).cast(value_type) if is_left else v).alias("v2"),
            F.lit(1 if is_left else 0).alias("in1"),
            F.lit(0 if is_left else 1).alias("in2"),
            F.lit(1 if is_left else 0).alias("n1"),
            F.lit(0 if is_left else 1).alias("n2"),
        )

    tagged = side(left, left_key, left_value, True).unionByName(side(right, right_key, right_value, False))
    present = reduce(lambda a, b: a & b, [F.col(o).isNotNull() for o in outs])
    per_key = tagged.where(present).groupBy(*outs).agg(
        F.sum("v1").alias("s1"), F.sum("v2").alias("s2"),
        F.max("in1").alias("in1"), F.max("in2").alias("in2"),
        F.count("v1").alias("c1"), F.count("v2").alias("c2"),
        F.sum("n1").alias("n1"), F.sum("n2").alias("n2"),
    )
    if null_poisons:
        t1 = F.when((F.col("in1") == 1) & (F.col("c1") == F.col("n1")), F.col("s1"))
        t2 = F.when((F.col("in2") == 1) & (F.col("c2") == F.col("n2")), F.col("s2"))
    else:
        t1, t2 = F.col("s1"), F.col("s2")
    out = per_key.select(*outs, t1.cast(value_type).alias("table1_value"), t2.cast(value_type).alias("table2_value"))
    ok = F.coalesce(F.col("table1_value") == F.col("table2_value"), F.lit(False))
    return out.withColumn("status", F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)))


def reconcile_records(left: DataFrame, right: DataFrame, key: str,
                      left_fields: dict[str, str], right_fields: dict[str, str],
                      compare_pairs: list[tuple[str, str]]) -> DataFrame:
    """Per key present on either side: each side's fields and a status.

    ``left_fields`` / ``right_fields`` map output names to source columns.
    PASS needs the key on both sides once (identical repeated copies count as
    one) and every pair in ``compare_pairs`` non-null and exactly equal.
    """
    cols_l = {out: F.col(src) for out, src in left_fields.items()}
    cols_r = {out: F.col(src) for out, src in right_fields.items()}
    types_l = {out: left.schema[src].dataType.simpleString() for out, src in left_fields.items()}
    types_r = {out: right.schema[src].dataType.simpleString() for out, src in right_fields.items()}

    def side(df: DataFrame, is_left: bool) -> DataFrame:
        sel = [F.col(key).alias(key)]
        for out, t in types_l.items():
            sel.append((cols_l[out] if is_left else F.lit(None).cast(t)).alias(out))
        for out, t in types_r.items():
            sel.append((F.lit(None).cast(t) if is_left else cols_r[out]).alias(out))
        sel.append(F.lit(is_left).alias("_left"))
        return df.select(*sel)

    tagged = side(left, True).unionByName(side(right, False)).where(F.col(key).isNotNull())
    outs = list(types_l) + list(types_r)
    aggs = []
    for out in outs:
        aggs += [F.min(out).alias(out), F.max(out).alias(f"_{out}_max")]
    aggs += [F.count_if(F.col("_left")).alias("_n1"), F.count_if(~F.col("_left")).alias("_n2")]
    per_key = tagged.groupBy(key).agg(*aggs)
    consistent = reduce(lambda a, b: a & b, [
        F.coalesce(F.col(out) == F.col(f"_{out}_max"), F.col(out).isNull() & F.col(f"_{out}_max").isNull())
        for out in outs
    ])
    equal = reduce(lambda a, b: a & b, [F.coalesce(F.col(a) == F.col(b), F.lit(False)) for a, b in compare_pairs])
    ok = (F.col("_n1") > 0) & (F.col("_n2") > 0) & consistent & equal
    return per_key.select(key, *outs, F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"))


def unknown_codes(facts: DataFrame, fact_col: str, known: DataFrame, known_col: str, out_col: str) -> DataFrame:
    """Distinct non-null codes in ``facts`` that ``known`` lacks, with their row counts.

    The facts are counted per code first (map-side combine), so the anti-join
    only sees one row per distinct code.
    """
    counts = facts.where(F.col(fact_col).isNotNull()).groupBy(F.col(fact_col).alias(out_col)).agg(
        F.count(F.lit(1)).alias("row_count"))
    keys = known.select(F.col(known_col).alias(out_col)).where(F.col(out_col).isNotNull()).distinct()
    return counts.join(keys, out_col, "left_anti")


def latest_versions(df: DataFrame, key: str, order_col: str, value_col: str) -> DataFrame:
    """The newest row per key by ``order_col``, with how many copies arrived and whether the value changed.

    One ``groupBy(key)`` with ``max_by``: partial aggregation keeps one row per
    key and task, so a key delivered many times costs no more than others.
    Output: the newest row's columns, ``deliveries`` and ``value_changed``
    (true when an earlier delivery carried a different ``value_col``).
    """
    cols = [c for c in df.columns if c != key]
    v = F.col(value_col)
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.coalesce(F.min(v) != F.max(v), F.lit(False)) | (F.count(v).between(1, F.count(F.lit(1)) - 1))).alias("value_changed"),
    )
    return per_key.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols], "deliveries",
                          "value_changed")
