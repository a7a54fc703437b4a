"""CSV files on storage, read with Spark's CSV source under a declared schema.

Every field is read as text first (no schema inference, which would need an
extra pass over the data at scale), then typed with the same strict rules as
``csv_lines``: empty fields and NA are NULL, and values that do not parse
become NULL instead of failing the job. Each file's header line is skipped;
the file name comes from the source's own metadata column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.csv_lines import CSV_OPTIONS, NULL_TOKENS, UPLOAD_SCHEMA, typed_records


def read_csv_files(spark: SparkSession, path: str, schema=UPLOAD_SCHEMA, tokens=NULL_TOKENS) -> DataFrame:
    """Typed records of the CSV files under ``path``: file_name plus the schema's columns.

    Empty fields and any text in ``tokens`` (by default ``NA``) are NULL.
    """
    text_schema = ", ".join(f"`{name}` string" for name, _ in schema)
    reader = spark.read.schema(text_schema).option("header", True)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.csv(path).select(F.col("_metadata.file_name").alias("file_name"), "*")
    return typed_records(raw, schema, tokens)
