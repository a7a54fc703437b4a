"""Resolve table names, as rules give them, to DataFrames.

Rules name tables as ``table`` or ``schema.table``. Names match regardless of
case, and the schema ``public`` (or none) means the default namespace, so
``transactions``, ``public.transactions`` and ``PUBLIC.Transactions`` are the
same table. An unknown table or schema raises ``UnknownTable``; it never
yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SCHEMAS = ("", "public", "default")


class UnknownTable(LookupError):
    """A rule or query named a table that the catalog does not hold."""


def split_name(name: str, schema: str | None = None) -> tuple[str, str]:
    """Split ``[schema.]table`` into lower-cased (schema, table)."""
    name = name.strip()
    if schema is None and "." in name:
        schema, name = name.rsplit(".", 1)
    return (schema or "").strip().lower(), name.strip().lower()


class TableCatalog:
    """A name-to-DataFrame mapping with rule-style name resolution.

    Tables are given either as DataFrames or as paths of Parquet tables, which
    are read lazily on first use (Parquet keeps predicate pushdown and column
    pruning for every rule that reads them).
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame | str]):
        self.spark = spark
        self._sources: dict[tuple[str, str], DataFrame | str] = {}
        self._frames: dict[tuple[str, str], DataFrame] = {}
        self._display: dict[tuple[str, str], str] = {}
        for name, source in tables.items():
            key = split_name(name)
            if key[0] in DEFAULT_SCHEMAS:
                key = ("", key[1])
            self._sources[key] = source
            self._display[key] = name

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, names: Iterable[str]) -> TableCatalog:
        """Catalog of ``<root>/<name>.parquet`` for each name."""
        root = root.rstrip("/")
        return cls(spark, {n: f"{root}/{n}.parquet" for n in names})

    @classmethod
    def from_spark_catalog(cls, spark: SparkSession, database: str | None = None) -> TableCatalog:
        """Catalog of the tables and temporary views the session's catalog lists."""
        tables = {}
        for t in spark.catalog.listTables(database):
            qualified = t.name if t.isTemporary or not t.namespace else ".".join([*t.namespace, t.name])
            tables[t.name] = spark.table(qualified)
        return cls(spark, tables)

    def _key(self, name: str, schema: str | None = None) -> tuple[str, str]:
        sch, tbl = split_name(name, schema)
        if sch in DEFAULT_SCHEMAS:
            sch = ""
        return sch, tbl

    def has(self, name: str | None, schema: str | None = None) -> bool:
        if not name:
            return False
        return self._key(name, schema) in self._sources

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        key = self._key(name, schema)
        if key not in self._sources:
            shown = f"{schema}.{name}" if schema else name
            raise UnknownTable(f"table {shown!r} is not in the catalog")
        if key not in self._frames:
            source = self._sources[key]
            self._frames[key] = (
                self.spark.read.parquet(source) if isinstance(source, str) else source
            )
        return self._frames[key]

    def same(self, name: str | None, other: str) -> bool:
        """Whether both names mean the same table."""
        return bool(name) and self._key(name) == self._key(other)

    def names(self) -> list[str]:
        """Registered names, in registration order."""
        return [self._display[k] for k in self._sources]

    def columns(self, name: str, schema: str | None = None) -> list[str]:
        return self.table(name, schema).columns

    def register_views(self) -> None:
        """Expose every default-namespace table as a temporary view for SQL."""
        for key, shown in self._display.items():
            if key[0] == "":
                self.table(shown).createOrReplaceTempView(key[1])


def scan_table(catalog: TableCatalog, name: str, schema: str | None = None) -> DataFrame:
    """The table a rule names, unchanged: all rows with their multiplicity."""
    return catalog.table(name, schema)
