"""Find which columns refer to which keys by comparing the values of all tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longer texts are compared by their SHA-256, so that they aren't shuffled whole.
LONG_TEXT = 64


def _cells(name: str, df: DataFrame) -> DataFrame | None:
    """table_name, column_name, is_list, kind and value of every whole number and text, NULLs included."""
    def cell(field: str, is_list: bool, kind: str, value: Column) -> Column:
        text = value.cast("string")
        long = (F.length(text) > LONG_TEXT) if kind == "text" else F.lit(False)
        return F.struct(F.lit(name).alias("table_name"), F.lit(field).alias("column_name"), F.lit(is_list).alias("is_list"),
                        F.when(long, "long text").otherwise(kind).alias("kind"),
                        F.when(long, F.sha2(text, 256)).otherwise(text).alias("value"))

    def element(field: str):
        return lambda value: cell(field, True, "text", value)

    single, lists = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            single.append(cell(f.name, False, "number", c))
        elif isinstance(f.dataType, T.StringType):
            single.append(cell(f.name, False, "text", c))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            lists.append(F.transform(F.coalesce(c, F.array().cast("array<string>")), element(f.name)))
    parts = ([F.array(*single)] if single else []) + lists
    return df.select(F.inline(F.concat(*parts))) if parts else None


def discover_references(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """One row per key column and other column that share a value.

    A key is a whole-number or text column without NULLs or repeats. Elements of
    text lists count as values. ``value_count`` is the column's non-null values,
    ``matched_count`` those that occur in the key.

    Each column's values are counted once and stored under ``path``. They then
    meet by value; a value is held by at most as many entries as there are
    columns, however often it occurs.
    """
    cells = None
    for name, df in tables.items():
        found = _cells(name, df)
        if found is not None:
            cells = found if cells is None else cells.unionByName(found)
    if cells is None:
        raise ValueError("no table has a whole-number or text column")
    column = ["table_name", "column_name"]
    counts = cells.groupBy(*column, "is_list", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(path)
    counts = cells.sparkSession.read.schema(counts.schema).parquet(path)

    present = F.col("value").isNotNull()
    columns = counts.groupBy(*column).agg(
        F.sum(F.when(present, F.col("n"))).alias("value_count"),
        (F.every(present) & (F.max("n") == 1) & ~F.first("is_list")).alias("is_key"))
    # One short row per column of the schema.
    known = F.broadcast(columns)
    holder = F.struct(*column, "n", "value_count", "is_key")
    by_value = counts.where(present).join(known, column).groupBy("kind", "value").agg(F.collect_list(holder).alias("holders"))
    keys = by_value.where(F.size("holders") > 1).select("holders", F.explode(F.filter("holders", lambda h: h["is_key"])).alias("key"))
    pairs = keys.select("key", F.explode("holders").alias("other")).where(
        (F.col("key.table_name") != F.col("other.table_name")) | (F.col("key.column_name") != F.col("other.column_name")))
    return pairs.groupBy(
        F.col("other.table_name").alias("table_name"), F.col("other.column_name").alias("column_name"),
        F.col("key.table_name").alias("ref_table"), F.col("key.column_name").alias("ref_column"),
    ).agg(F.first("other.value_count").alias("value_count"), F.sum("other.n").alias("matched_count"))
