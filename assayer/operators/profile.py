"""Column profiles: counts, distinct counts, extremes and example values.

A table's profile takes two passes over one scan's columns:

* one aggregate with a row count and, per column, a non-null count and min
  and max in the column's own order (reshaped to a row per column with
  ``inline``);
* distinct (column, value) pairs, which give both the exact distinct count of
  every column and its example values.

Whole numbers, dates, timestamps and decimals of up to 18 digits take part as
64-bit words that hold 64 neighbouring values each (see
:mod:`assayer.operators.words`), so a column of ids is not shuffled value by
value. Other columns take part as text. Columns are named by a number until
the end. This replaces Spark's rewrite of many ``count(DISTINCT c)`` in one
aggregate, which expands every row once per column inside a three-level
aggregate and was several times slower here.
``approx=True`` uses mergeable HLL sketches instead, for very wide or large
tables.

Example values (up to ten distinct non-null values per column): the first
ten per column. To keep any one task from sorting a whole column, the first
cut is taken per (column, hash sub-bucket), which leaves at most ten times
the sub-bucket count of candidates per column for the final cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.text import is_orderable, numeric_order, session_time_zone, type_class, value_text
from assayer.operators.words import words_of

PROFILE_COLUMNS = [
    "table_name", "column_name", "ordinal", "data_type", "type_class", "nullable", "total_count",
    "unique_count", "null_count", "min_value", "max_value", "sample_values",
]

SAMPLE_SIZE = 10


def _counts(spark: SparkSession, df: DataFrame, table_name: str | None, approx: bool, first_id: int = 0) -> DataFrame:
    """One row per column with counts and extremes (unique_count only when ``approx``).

    ``column_id`` numbers the columns from ``first_id`` on.
    """
    tz = session_time_zone(spark)
    aggs = [F.count(F.lit(1)).alias("_total")]
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if approx:
            aggs.append(approx_distinct(c, f.dataType).alias(f"u{i}"))
        if is_orderable(f.dataType):
            aggs.append(value_text(F.min(c), f.dataType, tz).alias(f"lo{i}"))
            aggs.append(value_text(F.max(c), f.dataType, tz).alias(f"hi{i}"))
        lo = F.col(f"lo{i}") if is_orderable(f.dataType) else F.lit(None).cast("string")
        hi = F.col(f"hi{i}") if is_orderable(f.dataType) else F.lit(None).cast("string")
        unique = F.col(f"u{i}").cast("long") if approx else F.lit(None).cast("long")
        rows.append(F.struct(
            F.lit(first_id + i).alias("column_id"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(type_class(f.dataType)).alias("type_class"),
            (F.col("_total") - F.col(f"n{i}") > 0).alias("nullable"),
            F.col("_total").cast("long").alias("total_count"),
            unique.alias("unique_count"),
            (F.col("_total") - F.col(f"n{i}")).cast("long").alias("null_count"),
            lo.alias("min_value"),
            hi.alias("max_value"),
        ))
    return df.agg(*aggs).select(F.lit(table_name).cast("string").alias("table_name"), F.inline(F.array(*rows)))


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], approx: bool = False,
                   samples: bool = True) -> DataFrame:
    """Profiles of several tables, one row per table and column (``PROFILE_COLUMNS``).

    Each table's counts are one aggregate over its own scan; the distinct
    values of all tables go through two shared shuffles, one for numbers and
    one for texts, which yield exact distinct counts and example values for
    every table at once.
    """
    parts, first_id = [], 0
    for name, df in tables.items():
        parts.append(_counts(spark, df, name, approx, first_id))
        first_id += len(df.columns)
    out = reduce(DataFrame.unionByName, parts)
    if approx:
        if samples:
            picked = [cheap_sample_values(spark, df).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
            out = out.join(reduce(DataFrame.unionByName, picked), ["table_name", "column_name"], "left")
    else:
        found = distinct_values(spark, list(tables.values()), samples)
        out = out.drop("unique_count").join(found, "column_id", "left").withColumn("unique_count", F.coalesce("unique_count", F.lit(0).cast("long")))
    if "sample_values" not in out.columns:
        out = out.withColumn("sample_values", F.lit(None).cast("array<string>"))
    return out.select(*PROFILE_COLUMNS)


def number_key(col: Column, dtype: T.DataType) -> Column | None:
    """``col`` as a bigint that is different for different values, or None for types without one."""
    if isinstance(dtype, T.IntegralType):
        return col.cast("long")
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
        return (col * F.lit(Decimal(10**dtype.scale))).cast("long")
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return F.unix_date(col).cast("long") if isinstance(dtype, T.DateType) else F.unix_micros(col)
    return None


def number_text(key: Column, dtype: T.DataType, time_zone: str) -> Column:
    """The text of the value that :func:`number_key` turned into ``key``."""
    if isinstance(dtype, T.DecimalType):
        value = key.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-dtype.scale))
    elif isinstance(dtype, T.DateType):
        value = F.date_from_unix_date(key.cast("int"))
    elif isinstance(dtype, T.TimestampType):
        value = F.timestamp_micros(key)
    else:
        value = key
    return value_text(value.cast(dtype), dtype, time_zone)


def distinct_values(spark: SparkSession, tables: list[DataFrame], samples: bool) -> DataFrame:
    """``column_id``, ``unique_count`` and, if asked for, ``sample_values`` of every column with values.

    Columns are numbered through all tables.
    """
    tz = session_time_zone(spark)
    numbers, texts, of_type, first_id = [], [], {}, 0
    for df in tables:
        keyed, written = [], []
        for i, f in enumerate(df.schema.fields, first_id):
            c = F.col(f"`{f.name}`")
            key = number_key(c, f.dataType)
            if key is None:
                written.append(F.struct(F.lit(i).alias("column_id"), value_text(c, f.dataType, tz).alias("value")))
            else:
                keyed.append(F.struct(F.lit(i).alias("column_id"), key.alias("value")))
                of_type.setdefault(f.dataType, []).append(i)
        first_id += len(df.columns)
        for found, into in ((keyed, numbers), (written, texts)):
            if found:
                into.append(df.select(F.inline(F.array(*found))).where("value IS NOT NULL"))
    parts = []
    if numbers:
        words = words_of(reduce(DataFrame.unionAll, numbers), "value", ("column_id",))
        part = words.groupBy("column_id").agg(F.sum(F.expr("bit_count(bits)")).cast("long").alias("unique_count"))
        if samples:
            # The first ten words of a column hold its ten smallest values, or all it has.
            bits = F.expr(f"slice(filter(sequence(0, 63), b -> shiftrightunsigned(bits, b) & 1 = 1), 1, {SAMPLE_SIZE})")
            few = first_rows(words, ["column_id"], "word").select("column_id", F.col("word"), F.explode(bits).alias("bit"))
            value = F.col("word") * 64 + F.col("bit")
            text = F.coalesce(*[F.when(F.col("column_id").isin(ids), number_text(value, dtype, tz)) for dtype, ids in of_type.items()])
            part = part.join(first_values(few.select("column_id", text.alias("value")), ["column_id"]), "column_id")
        parts.append(part)
    if texts:
        cells = reduce(DataFrame.unionAll, texts).distinct()
        part = cells.groupBy("column_id").agg(F.count(F.lit(1)).alias("unique_count"))
        parts.append(part.join(first_values(cells, ["column_id"]), "column_id") if samples else part)
    return reduce(DataFrame.unionByName, parts)


def profile(spark: SparkSession, df: DataFrame, table_name: str | None = None, approx: bool = False,
            samples: bool = True) -> DataFrame:
    """One row per column, in the layout of ``PROFILE_COLUMNS``."""
    out = profile_tables(spark, {"": df}, approx=approx, samples=samples)
    return out.withColumn("table_name", F.lit(table_name).cast("string")).select(*PROFILE_COLUMNS)


def first_rows(rows: DataFrame, keys: list[str], order: str, k: int = SAMPLE_SIZE, spread: int = 64) -> DataFrame:
    """The first ``k`` rows per key group by ``order``, in bounded steps.

    The first cut is taken per key group and hash sub-bucket, so no task sorts
    a whole column; at most ``k * spread`` rows per group reach the final cut.
    """
    sub = Window.partitionBy(*keys, F.pmod(F.xxhash64(order), F.lit(spread))).orderBy(order)
    few = rows.withColumn("_rn", F.row_number().over(sub)).where(F.col("_rn") <= k)
    return few.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(order))).where(F.col("_rn") <= k).drop("_rn")


def first_values(cells: DataFrame, keys: list[str], k: int = SAMPLE_SIZE, spread: int = 64) -> DataFrame:
    """(keys..., sample_values): the first ``k`` values per key group of distinct (keys..., value) rows."""
    return first_rows(cells, keys, "value", k, spread).groupBy(*keys).agg(F.array_sort(F.collect_list("value")).alias("sample_values"))


def cheap_sample_values(spark: SparkSession, df: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """(column_name, sample_values): min(k, distinct count) different values per column, from one read.

    Each task keeps the ``k`` smallest different values of every column, so
    only those are shuffled. Columns without values have no row.
    """
    tz = session_time_zone(spark)
    names = df.columns
    texts = df.select(*[value_text(F.col(f"`{f.name}`"), f.dataType, tz).alias(f"_{i}") for i, f in enumerate(df.schema.fields)])

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [pa.array([], pa.string()) for _ in names]
        for batch in batches:
            for i, cells in enumerate(batch.columns):
                cells = cells.cast(pa.string()).drop_null()
                if len(kept[i]) == k:
                    cells = cells.filter(pc.less(cells, kept[i][-1]))
                if len(cells):
                    values = pc.unique(pa.concat_arrays([kept[i], cells]))
                    kept[i] = values.take(pc.array_sort_indices(values)[:k])
        for name, values in zip(names, kept, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), values], ["column_name", "value"])

    found = texts.mapInArrow(smallest, "column_name string, value string").distinct()
    return first_values(found, ["column_name"], k)


def profile_stats(spark: SparkSession, df: DataFrame) -> DataFrame:
    """column_name, total_count, unique_count, null_count, min_value, max_value."""
    return profile(spark, df, samples=False).select(
        "column_name", "total_count", "unique_count", "null_count", "min_value", "max_value")


def profile_values(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Up to ten distinct non-null example values per column, as text: (column_name, value)."""
    return cheap_sample_values(spark, df).select("column_name", F.explode("sample_values").alias("value"))


def sketch_key(col, dtype: T.DataType):
    """A value form the HLL sketch accepts that keeps distinct values distinct."""
    if isinstance(dtype, T.IntegralType):
        return col.cast("long")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def approx_distinct(col, dtype: T.DataType, lg_k: int = 14):
    """Distinct non-null count estimated by a mergeable HLL sketch (about 0.8% relative error at lg_k 14)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(col, dtype), lg_k))


def approx_distinct_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact row and null counts with an HLL sketch distinct estimate per column.

    Sketches have fixed-size state (2^lg_k registers) and merge map-side, so
    the cost is one scan and one tiny shuffle whatever the cardinality.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"), approx_distinct(c, f.dataType, lg_k).alias(f"u{i}")]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_total").cast("long").alias("total_count"),
            (F.col("_total") - F.col(f"n{i}")).cast("long").alias("null_count"),
            F.col(f"u{i}").cast("long").alias("approx_unique_count"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# Text classes for untyped (CSV) fields.
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def inferred_profile(fields: DataFrame, group_cols: list[str], value_col: str = "value") -> DataFrame:
    """Profile untyped text fields, one row per group (e.g. file and column).

    ``fields`` holds one row per record and column with the field text (NULL
    for missing, empty or NA). type_class is numeric when every non-null text
    is a decimal number, datetime when every one is a real yyyy-MM-dd date,
    else text (also when all are NULL). min/max are the texts of the
    numerically smallest and largest values, for numeric columns only.
    """
    v = F.col(value_col)
    is_num = v.rlike(_NUMBER_TEXT)
    is_date = v.rlike(_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    num = F.when(is_num, numeric_order(v))
    agg = fields.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count(v).alias("_nonnull"),
        F.count_distinct(v).alias("unique_count"),
        F.count_if(v.isNotNull() & ~is_num).alias("_not_num"),
        F.count_if(v.isNotNull() & ~is_date).alias("_not_date"),
        F.min_by(v, num).alias("_lo"),
        F.max_by(v, num).alias("_hi"),
    )
    cls = (F.when(F.col("_nonnull") == 0, F.lit("text"))
           .when(F.col("_not_num") == 0, F.lit("numeric"))
           .when(F.col("_not_date") == 0, F.lit("datetime"))
           .otherwise(F.lit("text")))
    numeric = cls == "numeric"
    return agg.select(
        *group_cols,
        cls.alias("type_class"),
        (F.col("total_count") - F.col("_nonnull") > 0).alias("nullable"),
        F.col("total_count").cast("long").alias("total_count"),
        F.col("unique_count").cast("long").alias("unique_count"),
        (F.col("total_count") - F.col("_nonnull")).cast("long").alias("null_count"),
        F.when(numeric, F.col("_lo")).alias("min_value"),
        F.when(numeric, F.col("_hi")).alias("max_value"),
    )


def column_listing(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """(table_name, column_name, ordinal, data_type) for every column of every table (schemas only)."""
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), type_class(f.dataType))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, "
                                       "type_class string")
