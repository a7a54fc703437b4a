"""Many range rules counted by intervals, against one check at a time."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.text import plain_number_text
from assayer.operators import checks as C
from assayer.operators.intervals import interval_bounds


@pytest.fixture(scope="module")
def values(spark):
    draw = random.Random(6)
    rows = [(Decimal(draw.randint(-500, 500)) / 100, draw.randint(-5, 5), draw.choice([draw.uniform(-5, 5), float(draw.randint(-5, 5))]), "ab"[i % 2]) for i in range(300)]
    rows += [(None, None, None, None), (None, None, math.nan, "a"), (Decimal("0.00"), 0, -0.0, "a"), (Decimal("1"), 1, math.inf, "b"), (Decimal("-1"), -1, -math.inf, None)]
    return spark.createDataFrame(rows, "money decimal(8,2), whole int, real double, code string")


def drawn_bounds(draw: random.Random):
    return draw.choice([None, draw.randint(-6, 6), Decimal(draw.randint(-6000, 6000)) / 1000, Decimal("0.00999999999999999999999"), -0.0, 0, 10**30])


def test_interval_counts_equal_single_checks(values):
    draw = random.Random(1)
    checks = [C.range_check(values, column, drawn_bounds(draw), drawn_bounds(draw), f"{column}{i}") for column in ("money", "whole", "real") for i in range(40)]
    assert all(c.bounds for c in checks)
    alone = {r.check: tuple(r) for r in C.evaluate(values, checks).collect()}
    assert {r.check: tuple(r) for r in C.evaluate_table(values, checks).collect()} == alone
    empty = C.evaluate_table(values.limit(0), checks).collect()
    assert len(empty) == len(checks) and all((r.total_rows, r.failed_rows) == (0, 0) for r in empty)


def test_many_range_rules_are_one_scan_and_one_small_aggregate(values, tmp_path):
    values.write.parquet(str(tmp_path / "values"))
    table = values.sparkSession.read.parquet(str(tmp_path / "values"))

    def plan(rules: int) -> str:
        found = C.evaluate_table(table, [C.range_check(table, "money", i, i + 5, f"r{i}") for i in range(rules)])
        return found._jdf.queryExecution().optimizedPlan().toString()

    few, many = plan(10), plan(500)
    assert few.count("Relation [") == many.count("Relation [") == 1
    assert few.count("Aggregate") == many.count("Aggregate")


def test_columns_that_doubles_cannot_hold_are_compared_as_they_are(spark):
    assert interval_bounds(T.LongType(), 1, 2) is None and interval_bounds(T.DecimalType(30, 2), 1, 2) is None
    big = spark.createDataFrame([(2**53,), (2**53 + 1,)], "n long")
    found = C.evaluate_table(big, [C.range_check(big, "n", None, 2**53, f"r{i}") for i in range(9)]).collect()
    assert {(r.total_rows, r.failed_rows) for r in found} == {(2, 1)}


def test_breakdown_equals_checks_of_each_part(values):
    draw = random.Random(3)
    checks = [C.range_check(values, "money", drawn_bounds(draw), drawn_bounds(draw), f"m{i}") for i in range(9)]
    checks += [C.pattern_check(values, "code", p, f"p{i}") for i, p in enumerate("abcabcabc")] + [C.not_null_check(values, "real", name="n")]
    found = {tuple(r) for r in C.breakdown(values, checks, {"code": F.col("code"), "sign": F.signum("whole").cast("int")}).collect()}
    expected = set()
    for dimension, column in (("code", F.col("code")), ("sign", F.signum("whole").cast("int").cast("string"))):
        for value in {r[0] for r in values.select(column).distinct().collect()}:
            part = C.evaluate(values.where(column.eqNullSafe(F.lit(value))), checks).collect()
            expected |= {(r.check, dimension, value, r.total_rows, r.failed_rows) for r in part if r.total_rows}
    assert found == expected


def test_numbers_are_written_in_full(spark):
    numbers = [0.0, -0.0, 1.0, -2.5, 1.5e-14, -3e-7, 123456789.125, 1.2345e10, 1e300, 5e-324, 0.001, 1e7, math.nan, math.inf, None, 1234567890123456.7]
    frame = spark.createDataFrame([(x,) for x in numbers], "x double")
    for number, row in zip(numbers, frame.select(plain_number_text(F.col("x"), T.DoubleType()).alias("t")).collect()):
        if number is None or not math.isfinite(number):
            assert row.t == {None: None}.get(number, str(number).replace("nan", "NaN").replace("inf", "Infinity"))
        else:
            assert float(row.t) == number and "E" not in row.t and not row.t.endswith(".") and not ("." in row.t and row.t.endswith("0"))
