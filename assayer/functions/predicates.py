"""Row-level predicates as Column expressions.

Every row-level rule is a pair of Boolean Columns: ``scope`` (does the row
count toward the total?) and ``violation`` (does an in-scope row fail?). They
stay JVM-side, so a whole suite of rules runs inside one codegen'd aggregate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regular expression for "optional sign, ASCII digits" after trimming
# white space at both ends; \z anchors at the true end of the text.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
_TRIM_EDGES = r"^\s+|\s+\z"

INTEGER_TYPE_NAMES = {
    "tinyint": "tinyint", "byte": "tinyint",
    "smallint": "smallint", "short": "smallint",
    "int": "int", "integer": "int",
    "bigint": "bigint", "long": "bigint",
}


def literal_for(value, dtype: T.DataType) -> Column:
    """A bound as a literal that compares exactly with a column of ``dtype``.

    Numbers arrive from JSON as int or Decimal, so decimal columns compare
    exactly; dates and timestamps accept ISO text.
    """
    if isinstance(dtype, T.DateType):
        if isinstance(value, (dt.date, dt.datetime)):
            return F.lit(value).cast("date")
        return F.to_date(F.lit(str(value)))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, (dt.date, dt.datetime)):
            return F.lit(value).cast(dtype.simpleString())
        return F.lit(str(value)).cast(dtype.simpleString())
    if isinstance(dtype, T.NumericType):
        if isinstance(value, bool):
            value = int(value)
        if isinstance(value, float):
            value = Decimal(repr(value))
        if isinstance(value, str):
            value = Decimal(value.strip())
        if isinstance(value, int) and not -(2 ** 63) <= value < 2 ** 63:
            value = Decimal(value)
        if isinstance(dtype, T.DecimalType) and _fits_decimal(value, dtype):
            # Same type as the column: the comparison needs no cast of the column.
            return F.lit(Decimal(value)).cast(dtype.simpleString())
        return F.lit(value)
    return F.lit(value)


def _fits_decimal(value, dtype: T.DecimalType) -> bool:
    """True when ``value`` is represented exactly by ``dtype``."""
    try:
        d = Decimal(value)
    except Exception:
        return False
    if not d.is_finite():
        return False
    exponent = d.as_tuple().exponent
    if -exponent > dtype.scale and d != d.quantize(Decimal(1).scaleb(-dtype.scale)):
        return False
    whole_digits = len(str(abs(int(d)))) if abs(d) >= 1 else 0
    return whole_digits <= dtype.precision - dtype.scale


def range_violation(col: Column, dtype: T.DataType, min_value=None, max_value=None) -> Column:
    """Outside the inclusive range [min_value, max_value]; a missing bound never fails.

    NaN sorts above every number in Spark, so it would pass a min-only range;
    it is counted as a failure instead.
    """
    parts = []
    if min_value is not None:
        parts.append(col < literal_for(min_value, dtype))
    if max_value is not None:
        parts.append(col > literal_for(max_value, dtype))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        parts.append(F.isnan(col))
    if not parts:
        return F.lit(False)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def as_text(col: Column, dtype: T.DataType) -> Column:
    return col if isinstance(dtype, T.StringType) else col.cast("string")


def pattern_violation(col: Column, dtype: T.DataType, pattern: str) -> Column:
    """No match of the Java regular expression anywhere in the value (a search)."""
    return ~as_text(col, dtype).rlike(pattern)


def null_violation(col: Column, dtype: T.DataType, blank_is_null: bool = False) -> Column:
    """NULL, and with ``blank_is_null`` also empty or white-space-only text."""
    if blank_is_null and isinstance(dtype, T.StringType):
        return col.isNull() | (F.regexp_replace(col, r"\s+", "") == "")
    return col.isNull()


def type_violation(col: Column, dtype: T.DataType, expected_type: str) -> Column:
    """The value cannot be read as ``expected_type``.

    Integer types accept trimmed text of an optional sign and ASCII digits
    within the type's range (so full-width digits and inner spaces fail);
    other types use Spark's own ``try_cast``.
    """
    text = as_text(col, dtype)
    name = expected_type.strip().lower()
    if name in INTEGER_TYPE_NAMES:
        target = INTEGER_TYPE_NAMES[name]
        trimmed = F.regexp_replace(text, _TRIM_EDGES, "")
        ok = text.rlike(_INTEGER_TEXT) & trimmed.try_cast(target).isNotNull()
        return ~ok
    return text.try_cast(name).isNull()
