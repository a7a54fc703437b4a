"""Delivered batches, load profiles, references and verdict changes, on small tables built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from assayer.operators import checks as C
from assayer.operators import deliveries as D
from assayer.operators import drift
from assayer.operators.references import discover_references
from assayer.plans.report import verdict_changes


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_value_that_changes_back_is_corrected_twice(spark):
    df = spark.createDataFrame([(1, 1, 7, "a"), (1, 2, 7, "b"), (2, 1, 7, "b"), (3, 1, 7, "a"), (3, 2, 8, None), (4, 1, 8, None)],
                               "batch int, line int, id int, v string")
    assert rows(D.classify_redeliveries(df, "id", "batch", "line", ["v"])) == [(1, 1, 0, 1), (2, 0, 1, 0), (3, 1, 0, 1), (4, 0, 1, 0)]


def test_every_delivered_row_is_stored_once(spark, tmp_path):
    announced = spark.createDataFrame([(1, 2, Decimal(3)), (2, 1, None), (3, 0, Decimal(0))],
                                      "delivery_id int, row_count int, amount_total decimal(18,2)")
    good, odd = ("AC1", Decimal("1.50"), "B1"), ("AC1", Decimal("1.50"), "b1 ")
    delivered = spark.createDataFrame([(1, *good), (1, *good), (2, *good), (4, *odd), (4, None, None, None)],
                                      "delivery_id int, account_no string, amount_usd decimal(12,2), branch_code string")
    branches = spark.createDataFrame([("B1",), ("B2",)], "branch_code string")
    path = str(tmp_path / "out")
    assert rows(D.judge_deliveries(announced, delivered, branches, path)) == [
        (1, 2, 0, True, "ACCEPTED"), (2, 1, 0, False, "REJECTED"), (3, 0, 0, True, "ACCEPTED"), (4, 2, 2, False, "REJECTED")]
    accepted, held = spark.read.parquet(f"{path}/accepted"), spark.read.parquet(f"{path}/quarantine")
    assert rows(accepted) == [(1, *good)] * 2
    assert rows(accepted.unionByName(held.drop("reason"))) == rows(delivered)
    assert held.where("reason IS NULL").count() == 0


def test_drift_flags_moves_beyond_a_tenth(spark):
    data = [(load, None if load == 2 and i < 3 else i * (2 if load == 3 else 1), "x") for load in (1, 2, 3) for i in range(10)]
    profiles = drift.load_profiles(spark.createDataFrame(data, "load int, n int, t string"), "load", ["n", "t"])
    found = drift.profile_drift(profiles.withColumn("source", F.lit("s")), "load", "source")
    assert rows(found.where("column_name = 'n'")) == [
        (1, "n", None, 0.0, 10, "0", "9", False, False, False),
        (2, "n", 1, 0.3, 7, "3", "9", True, True, True),
        (3, "n", 2, 0.0, 10, "0", "18", True, True, True)]
    assert found.where("column_name = 't' AND (null_moved OR distinct_moved OR range_moved)").count() == 0


def test_references_are_found_by_value(spark, tmp_path):
    long = "x" * 100
    tables = {
        "people": spark.createDataFrame([(1, "a"), (2, long)], "id int, code string"),
        "orders": spark.createDataFrame([(2, ["a", None, "zz"]), (2, ["a", long]), (None, None), (9, [])], "person bigint, codes array<string>"),
        "empty": spark.createDataFrame([], "id int"),
    }
    assert rows(discover_references(tables, str(tmp_path / "values"))) == [
        ("orders", "codes", "people", "code", 4, 3), ("orders", "person", "people", "id", 3, 2)]


def test_only_rules_whose_status_moved_are_changes(spark):
    history = spark.createDataFrame(
        [("r2", 1, "a", "PASS", 0), ("r10", 2, "a", "FAIL", 2), ("r11", 3, "a", "FAIL", 5), ("r2", 1, "b", "PASS", 0), ("r11", 3, "b", "FAIL", 1)],
        "run_id string, run_ts int, rule_id string, status string, failed_rows bigint").withColumn("run_ts", F.timestamp_seconds("run_ts"))
    assert rows(verdict_changes(history)) == [("r10", "a", "PASS", "FAIL", 0, 2)]


def test_breakdown_adds_up_to_each_rule(spark):
    df = spark.createDataFrame([("A1", 5), ("a1", 50), (None, 7), ("A1", None)], "code string, n int")
    patterns = [C.pattern_check(df, "code", f"^A{i}$", name=f"p{i}") for i in range(8)]  # enough to go by value
    found = C.breakdown(df, [C.range_check(df, "n", 0, 10, name="r"), *patterns], {"code": F.col("code")})
    assert rows(found.where("rule_id IN ('r', 'p1')")) == [
        ("p1", "code", "A1", 2, 0), ("p1", "code", "a1", 1, 1),
        ("r", "code", "A1", 1, 0), ("r", "code", "a1", 1, 1), ("r", "code", None, 1, 0)]


def test_many_patterns_on_an_empty_table_have_zero_counts(spark):
    df = spark.createDataFrame([], "code string")
    found = C.evaluate_table(df, [C.pattern_check(df, "code", "x", name=f"p{i}") for i in range(8)])
    assert rows(found) == [(f"p{i}", 0, 0, False) for i in range(8)]


def test_allowed_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("b ",), (None,)], "v string")
    allowed = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string")
    for given in (allowed, ["a", None, "a"]):
        assert rows(C.check_allowed_values(df, "v", given)) == [(4, 2, 2, "FAIL")]
    for none in (allowed.limit(0), []):
        assert rows(C.check_allowed_values(df, "v", none)) == [(4, 4, 0, "FAIL")]
