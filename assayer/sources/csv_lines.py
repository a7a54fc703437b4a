"""Uploaded CSV files held as a table of lines: (file_name, line_no, line).

Each file's first line is its header (a leading byte-order mark is ignored);
later non-empty lines are records. Fields split at commas, a double-quoted
field may hold commas, and a doubled quote inside stands for one quote; this
is Spark's own CSV parser (``from_csv``), so batch parsing here and streaming
reads of the same files agree. Missing trailing fields are NULL and extra
fields are ignored. Empty fields and the exact text ``NA`` are NULL.

Values are typed strictly: a field that does not parse (``1,234.50``,
``15/01/2024``, ``2025-02-30``) becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
NULL_TOKENS = ("NA",)
BOM = "﻿"

# The columns of a transaction upload, in file order, with their types.
UPLOAD_SCHEMA = [
    ("transaction_id", "bigint"),
    ("amount_usd", "decimal(12,2)"),
    ("customer_id", "bigint"),
    ("transaction_date", "date"),
    ("branch_code", "string"),
    ("description", "string"),
]

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def field_schema(n: int) -> str:
    return ", ".join(f"_c{i} string" for i in range(n))


def split_fields(line: Column, n: int) -> Column:
    """The first ``n`` CSV fields of a line as a struct of strings ``_c0 .. _c{n-1}``."""
    return F.from_csv(line, field_schema(n), CSV_OPTIONS)


def null_tokens(text: Column, tokens=NULL_TOKENS) -> Column:
    """Empty text and the NULL tokens become NULL."""
    return F.when((text == "") | text.isin(list(tokens)), F.lit(None).cast("string")).otherwise(text)


def typed_field(text: Column, type_name: str) -> Column:
    """Strict conversion of a field's text; anything that does not parse is NULL."""
    t = type_name.lower()
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(t))
    if t.startswith("decimal") or t in ("double", "float"):
        return F.when(text.rlike(_DECIMAL), text.try_cast(t))
    if t == "date":
        return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    if t == "string":
        return text
    return text.try_cast(t)


def data_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
               line_col: str = "line") -> DataFrame:
    """Record lines: every line after the header that is not empty."""
    return lines.where((F.col(line_no_col) > 1) & (F.col(line_col) != ""))


def parse_upload_lines(lines: DataFrame, schema=UPLOAD_SCHEMA, file_col: str = "file_name",
                       line_no_col: str = "line_no", line_col: str = "line", tokens=NULL_TOKENS) -> DataFrame:
    """Typed records of every uploaded file: file_name, line_no and the schema's columns.

    Empty fields and any text in ``tokens`` (by default ``NA``) are NULL.
    """
    fields = split_fields(F.col(line_col), len(schema))
    rows = data_lines(lines, file_col, line_no_col, line_col).select(
        F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"), fields.alias("_f"))
    typed = [typed_field(null_tokens(F.col(f"_f._c{i}"), tokens), t).alias(name)
             for i, (name, t) in enumerate(schema)]
    return rows.select("file_name", "line_no", *typed)


def typed_records(records: DataFrame, schema=UPLOAD_SCHEMA, tokens=NULL_TOKENS) -> DataFrame:
    """Type string columns named as in ``schema`` (e.g. from Spark's CSV file reader)."""
    keep = [c for c in records.columns if c not in dict(schema)]
    typed = [typed_field(null_tokens(F.col(name), tokens), t).alias(name) for name, t in schema]
    return records.select(*keep, *typed)


def header_names(lines: DataFrame, width: int, file_col: str = "file_name", line_no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """(file_name, ordinal, column_name) from each file's header line (BOM removed)."""
    header = lines.where(F.col(line_no_col) == 1).select(
        F.col(file_col).alias("file_name"),
        split_fields(F.regexp_replace(F.col(line_col), "^" + BOM, ""), width).alias("_f"))
    cols = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"_f._c{i}").alias("column_name"))
                     for i in range(width)])
    return header.select("file_name", F.inline(cols)).where(F.col("column_name").isNotNull())


def header_width(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> int:
    """Largest number of comma-separated names in any header line (one small aggregate)."""
    row = lines.where(F.col(line_no_col) == 1).agg(F.max(F.size(F.split(F.col(line_col), ","))).alias("w")).first()
    return int(row.w or 0)
