"""The statistics rules compare, and the comparison operators.

All eight named statistics ignore NULLs; STDDEV and VARIANCE are the sample
forms (divisor n - 1). Any other name is passed through as the name of a
built-in or registered aggregate, which is how users plug in their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The eight statistics a rule may name, with their Spark aggregates.
STAT_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "SUM": F.sum,
    "AVG": F.avg,
    "MIN": F.min,
    "MAX": F.max,
    "COUNT": F.count,
    "COUNT_DISTINCT": F.count_distinct,
    "STDDEV": F.stddev_samp,
    "VARIANCE": F.var_samp,
}

# The six comparison operators a rule may name.
OPERATORS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    "<": lambda a, b: a < b,
    ">=": lambda a, b: a >= b,
    "<=": lambda a, b: a <= b,
}

class UnknownFunction(ValueError):
    """A rule named an aggregate that neither the list above nor Spark knows."""


class UnknownOperator(ValueError):
    """A rule named a comparison operator outside the six."""


def normalize_operator(op: str | None) -> str:
    op = (op or "=").strip()
    if op not in OPERATORS:
        raise UnknownOperator(f"unknown comparison operator {op!r}")
    return op


def function_exists(spark: SparkSession, name: str) -> bool:
    """Whether ``name`` is one of the eight statistics or an aggregate Spark knows."""
    name = (name or "").strip()
    if name.upper() in STAT_FUNCTIONS:
        return True
    try:
        # Scalar functions exist too, but can't stand alone in an aggregate.
        spark.range(0).agg(F.call_function(name, F.col("id")))
        return True
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("DATATYPE_MISMATCH"):
            return False
    # It takes other types than the one tried; its class tells what kind it is.
    return ".aggregate." in (spark.catalog.getFunction(name).className or "")


def stat_column(spark: SparkSession, function: str | None, col: Column) -> Column:
    """``function(col)`` for one of the eight names or any known aggregate."""
    name = (function or "SUM").strip()
    known = STAT_FUNCTIONS.get(name.upper())
    if known is not None:
        return known(col)
    if not function_exists(spark, name):
        raise UnknownFunction(f"unknown aggregate function {name!r}")
    return F.call_function(name, col)


def group_stat(spark: SparkSession, function: str | None, cols: list[Column]) -> Column:
    """Sum of per-column statistics: f(a) + f(b) + ..., not f(a + b).

    One all-NULL column makes the whole stat NULL, as NULL + x is NULL.
    """
    return reduce(add, [stat_column(spark, function, c) for c in cols])


def compare(op: str, left: Column, right: Column) -> Column:
    """``left op right`` with NULL read as false, so a NULL stat always fails."""
    return F.coalesce(OPERATORS[normalize_operator(op)](left, right), F.lit(False))
