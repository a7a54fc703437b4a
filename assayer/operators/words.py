"""Whole numbers as 64-bit words: number v is bit v mod 64 of word v div 64.

Neighbouring numbers share a row, and repeats add nothing, so that a dense id
column shrinks to a sixty-fourth before it is shuffled. A column of scattered
numbers takes no more rows than it has distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL over a word's columns.
#: The smallest number of a word; the lowest negative bigint has no opposite.
FIRST = "word * 64 + if(shiftleft(bits, 1) = 0, 63, bit_count((bits & -bits) - 1))"
#: How many numbers of a word are followed by the next larger one in it.
STEPS = "bit_count(bits & shiftrightunsigned(bits, 1))"


def words_of(numbers: DataFrame, column: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys``, ``word``, ``bits`` and ``n``, the number of rows, of a bigint column. NULLs form a NULL word."""
    return numbers.groupBy(*keys, F.expr(f"shiftright({column}, 6)").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 AS int)))").alias("bits"), F.count(F.lit(1)).alias("n"))
