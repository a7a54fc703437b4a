"""User SQL over registered tables, and quick looks at a table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.tables import DEFAULT_SCHEMAS, TableCatalog


def source_query(spark: SparkSession, tables: TableCatalog, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text against the catalog's tables, each exposed as a temporary view.

    A table may be named with a default schema in front, as in rules
    (``public.transactions``). Parameters go through Spark's named-parameter binding (``:name``), never
    by pasting values into the text.
    """
    tables.register_views()
    schemas, names = ("|".join(map(re.escape, sorted(filter(None, some)))) for some in (DEFAULT_SCHEMAS, tables.names()))
    # Quoted text is matched first, and left as it is.
    named = re.compile(rf"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?<![\w.])(?:{schemas})\.(?=(?:{names})\b)""", re.IGNORECASE)
    sql = named.sub(lambda m: m[1] or "", sql)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def sample_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of a table, unchanged; not a random sample.

    Spark stops reading once ``n`` rows are found (a local limit per task,
    then a global one), so this is cheap on any table size.
    """
    return df.limit(int(n))
