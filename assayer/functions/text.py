"""Values written as text, the way profiles and reports show them.

Integers plainly, decimals with their own scale, dates as yyyy-MM-dd,
timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS in UTC whatever the session time
zone, Booleans as false/true, lists and structs as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def value_text(col: Column, dtype: T.DataType, time_zone: str = "UTC") -> Column:
    """``col`` formatted as text; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampType):
        # Shift the instant so that its wall clock in the session zone reads UTC.
        return F.date_format(F.to_utc_timestamp(col, time_zone), TIMESTAMP_FORMAT)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    return col.cast("string")


def plain_number_text(col: Column, dtype: T.DataType) -> Column:
    """A statistic as plain decimal text (no exponent), for result rows."""
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        return col.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _without_exponent(col.cast("string"))
    return value_text(col, dtype)


def _without_exponent(text: Column) -> Column:
    """The same number in plain digits: 1.5E-4 becomes 0.00015, and 2.0 becomes 2."""
    whole, fraction = F.regexp_extract(text, r"^-?(\d+)", 1), F.regexp_replace(F.regexp_extract(text, r"\.(\d+)", 1), "0+$", "")
    power = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    digits = F.concat(F.when(power < 0, F.repeat(F.lit("0"), -power)).otherwise(""), whole, fraction)
    # The point stands after the first digit, or as many further right as the power says.
    places = F.length(whole) + F.greatest(power, F.lit(0))
    padded = F.rpad(digits, F.greatest(F.length(digits), places), "0")
    rest = F.substring(padded, places + 1, F.length(padded))
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.substring(padded, F.lit(1), places), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    return F.when(text.rlike(r"^-?\d"), plain).otherwise(text)


def numeric_order(text: Column) -> Column:
    """A key that sorts texts of plain decimal numbers by their value, whatever their length.

    Numbers are compared by sign, then by the digits before the point (more of
    them are larger), then by those after it. For negative numbers each digit
    is replaced by what it lacks to nine, which turns the order round; a mark
    after the last digit puts -0.55 before -0.5.
    """
    size = F.ltrim(text, F.lit("-"))
    whole = F.ltrim(F.substring_index(size, ".", 1), F.lit("0"))
    fraction = F.when(size.contains("."), F.rtrim(F.substring_index(size, ".", -1), F.lit("0"))).otherwise("")
    negative = text.startswith("-") & ((whole != "") | (fraction != ""))

    def turned(digits: Column) -> Column:
        return F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))

    return F.struct(
        F.when(negative, -1).otherwise(1).alias("sign"), F.when(negative, -F.length(whole)).otherwise(F.length(whole)).alias("digits"),
        F.when(negative, turned(whole)).otherwise(whole).alias("whole"), F.when(negative, turned(fraction)).otherwise(fraction).alias("fraction"),
    )


def type_class(dtype: T.DataType) -> str:
    """numeric, datetime or text."""
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    return "text"


def is_orderable(dtype: T.DataType) -> bool:
    """Types whose min and max a profile reports."""
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
