"""Operators on small tables built here, including odd rows (NULLs, ties, edges)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayer.operators import checks as C
from assayer.operators import compare as M
from assayer.operators import continuity as K
from assayer.operators import reconcile as R


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def ints(spark, values, name="v", type_="bigint"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def test_range_bounds_are_inclusive_and_nulls_out_of_scope(spark):
    df = ints(spark, [1, 5, 6, None])
    assert one(C.check_range(df, "v", 1, 5)) == (3, 1, 2, "FAIL")


def test_range_on_empty_or_all_null_input_fails_with_zero_counts(spark):
    assert one(C.check_range(ints(spark, [None, None]), "v", 1, 5)) == (0, 0, 0, "FAIL")
    assert one(C.check_range(ints(spark, []), "v", 1, 5)) == (0, 0, 0, "FAIL")


def test_range_one_sided_and_unbounded(spark):
    df = ints(spark, [-3, 0, 7])
    assert one(C.check_range(df, "v", min_value=0)) == (3, 1, 2, "FAIL")
    assert one(C.check_range(df, "v", max_value=0)) == (3, 1, 2, "FAIL")
    assert one(C.check_range(df, "v")) == (3, 0, 3, "PASS")


def test_range_decimal_bounds_are_exact(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("99.99"),), (Decimal("10000.00"),),
                                (Decimal("10000.01"),)], "a decimal(12,2)")
    assert one(C.check_range(df, "a", 100, 10000)) == (4, 2, 2, "FAIL")
    assert one(C.check_range(df, "a", Decimal("99.99"), Decimal("10000.01"))) == (4, 0, 4, "PASS")


def test_range_counts_nan_as_failure(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert one(C.check_range(df, "x", min_value=0)) == (2, 1, 1, "FAIL")


def test_date_range(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (None,)], "d date")
    assert one(C.check_range(df, "d", dt.date(2024, 1, 1), dt.date(2025, 12, 31))) == (2, 1, 1, "FAIL")


def test_pattern_is_an_unanchored_case_sensitive_search(spark):
    df = spark.createDataFrame([("xabcx",), ("ABC",), (None,)], "s string")
    assert one(C.check_pattern(df, "s", "abc")) == (2, 1, 1, "FAIL")
    assert one(C.check_pattern(df, "s", "(?i)abc")) == (2, 0, 2, "PASS")


def test_pattern_dollar_matches_before_a_final_line_break(spark):
    df = spark.createDataFrame([("0912345678\n",), (" 0912345678",)], "s string")
    assert one(C.check_pattern(df, "s", r"^0[0-9]{9}$")) == (2, 1, 1, "FAIL")


def test_not_null_counts_all_rows_and_blank_only_on_request(spark):
    df = spark.createDataFrame([("a",), ("",), ("  ",), (None,)], "s string")
    assert one(C.check_not_null(df, "s")) == (4, 1, 3, "FAIL")
    assert one(C.check_not_null(df, "s", blank_is_null=True)) == (4, 3, 1, "FAIL")
    assert one(C.check_not_null(ints(spark, []), "v")) == (0, 0, 0, "PASS")


def test_duplicates_against_uniqueness(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "s string")
    assert one(C.check_duplicates(df, "s")) == (4, 2, 2, "FAIL")
    assert one(C.check_unique(df, "s")) == (4, 3, 1, "FAIL")
    assert one(C.check_duplicates(ints(spark, []), "v")) == (0, 0, 0, "PASS")


def test_type_check_for_integers(spark):
    # made-up phone-like values for the test, including full-width digits
    df = spark.createDataFrame([("+84912345678",), ("0912345678",), (" 12 ",), ("09 12",), ("１２",),
                                ("abc",), ("99999999999999999999",), ("12\n",), (None,)], "s string")
    assert one(C.check_type(df, "s", "bigint")) == (8, 4, 4, "FAIL")


def test_row_outcomes_agree_with_the_range_check(spark):
    df = ints(spark, [1, 5, 6, None])
    out = C.row_outcomes(df, ["v"], {"ok": C.range_check(df, "v", 1, 5)}).orderBy("v").collect()
    assert [r.ok for r in out] == [None, True, True, False]


def test_failing_rows_lists_each_failure_once(spark):
    df = spark.createDataFrame([(1, "a@b.co", "x"), (2, "bad", "0912345678"), (3, None, None)],
                               "id bigint, email string, phone string")
    checks = [C.pattern_check(df, "email", "@", name="email"), C.pattern_check(df, "phone", "^0[0-9]{9}$", name="phone")]
    got = sorted(tuple(r) for r in C.failing_rows(df, "id", checks).collect())
    assert got == [(1, "phone", "x"), (2, "email", "bad")]


def test_evaluate_many_checks_in_batches_matches_single_runs(spark):
    df = ints(spark, list(range(-5, 50)) + [None])
    checks = [C.range_check(df, "v", lo, lo + 10, name=f"r{lo}") for lo in range(-5, 40)]
    batched = {r.check: (r.total_rows, r.failed_rows) for r in C.evaluate(df, checks, batch_size=7).collect()}
    for chk, lo in zip(checks, range(-5, 40)):
        t, f, _, _ = one(C.check_range(df, "v", lo, lo + 10))
        assert batched[chk.name] == (t, f)


def test_sequence_with_duplicate_wide_gap_and_null(spark):
    assert one(K.check_sequence(ints(spark, [1, 2, 2, 9, None]), "v")) == (5, 2, 3, "FAIL")


def test_sequence_empty_passes_and_first_value_is_not_checked(spark):
    assert one(K.check_sequence(ints(spark, []), "v")) == (0, 0, 0, "PASS")
    assert one(K.check_sequence(ints(spark, [7, 8, 9]), "v")) == (3, 0, 3, "PASS")


def test_sequence_step_and_start_value(spark):
    df = ints(spark, [2, 4, 6, 7])
    assert one(K.check_sequence(df, "v", increment=2, start_value=2)) == (4, 1, 3, "FAIL")
    assert one(K.check_sequence(df, "v", increment=2, start_value=0)) == (4, 2, 2, "FAIL")
    assert one(K.check_sequence(ints(spark, [None]), "v", 1, start_value=1)) == (1, 0, 1, "PASS")


def test_sequence_near_the_top_of_the_long_range(spark):
    top = 9223372036854775807
    assert one(K.check_sequence(ints(spark, [top - 1, top]), "v")) == (2, 0, 2, "PASS")


def test_time_gap_at_the_limit(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(t0,), (t0 + dt.timedelta(seconds=3600),), (t0 + dt.timedelta(seconds=7200, microseconds=1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert one(K.check_time_gaps(df, "ts", 3600)) == (4, 1, 3, "FAIL")


def test_time_gaps_ties_pass(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(t0,), (t0,), (t0,)], "ts timestamp")
    assert one(K.check_time_gaps(df, "ts", 0)) == (3, 0, 3, "PASS")


def test_time_gap_on_a_text_column_is_refused(spark):
    with pytest.raises(K.NotContinuous):
        K.check_time_gaps(spark.createDataFrame([("x",)], "s string"), "s", 10)


def test_sum_of_aggregates_is_not_aggregate_of_sums(spark):
    left = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    right = spark.createDataFrame([(6,)], "c int")
    res = one(M.compare_stats(spark, M.StatSide(left, ["a", "b"], "SUM"), M.StatSide(right, ["c"], "SUM"), "="))
    assert res[3] == "PASS" and res[4] == 6


def test_null_stat_fails_even_for_not_equal(spark):
    empty = spark.createDataFrame([], "a int")
    right = spark.createDataFrame([(1,)], "a int")
    res = one(M.compare_stats(spark, M.StatSide(empty, ["a"], "SUM"), M.StatSide(right, ["a"], "SUM"), "!="))
    assert res[:4] == (1, 1, 0, "FAIL")


def test_named_function_and_unknown_function(spark):
    df = spark.createDataFrame([(1,), (3,)], "a int")
    res = one(M.compare_stats(spark, M.StatSide(df, ["a"], "stddev_pop"), M.StatSide(df, ["a"], "STDDEV"), "<"))
    assert res[3] == "PASS"
    from assayer.functions.stats import UnknownFunction
    with pytest.raises(UnknownFunction):
        M.compare_stats(spark, M.StatSide(df, ["a"], "no_such_aggregate"), M.StatSide(df, ["a"], "SUM"), "=")


def test_filtered_sides(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "a int, k string")
    res = one(M.compare_stats(spark, M.StatSide(df, ["a"], "SUM", "k = 'x'"), M.StatSide(df, ["a"], "MAX"), ">"))
    assert res[3] == "PASS" and res[4] == 4


def test_value_sets_and_key_reconciliation(spark):
    a = spark.createDataFrame([("HCM001", Decimal("1.00")), ("HN001", Decimal("2.00")), ("HN001", None),
                               (None, Decimal("5.00"))], "k string, v decimal(10,2)")
    b = spark.createDataFrame([("HCM001", Decimal("1.00")), ("hn001", Decimal("2.00"))], "k string, v decimal(10,2)")
    sides = sorted(tuple(r) for r in R.value_set_differences(a, "k", b, "k", "k").collect())
    assert sides == [("HN001", "table1_only"), ("hn001", "table2_only")]
    rec = {r.k: (r.table1_value, r.table2_value, r.status)
           for r in R.reconcile_values(a, "k", F.col("v"), b, "k", F.col("v"), "k", null_poisons=True).collect()}
    assert rec["HCM001"] == (Decimal("1.00"), Decimal("1.00"), "PASS")
    assert rec["HN001"] == (None, None, "FAIL")
    assert rec["hn001"] == (None, Decimal("2.00"), "FAIL")
    skip = {r.k: r.table1_value for r in R.reconcile_values(a, "k", F.col("v"), b, "k", F.col("v"), "k",
                                                            null_poisons=False).collect()}
    assert skip["HN001"] == Decimal("2.00")


def test_unknown_codes_count_rows(spark):
    facts = spark.createDataFrame([("A",), ("A",), ("b",), (None,), ("B",)], "c string")
    known = spark.createDataFrame([("B",)], "c string")
    got = sorted(tuple(r) for r in R.unknown_codes(facts, "c", known, "c", "c").collect())
    assert got == [("A", 2), ("b", 1)]


def test_value_first_evaluation_matches_row_wise(spark):
    codes = ["HCM001", "hcm001", "HN002 ", None, "XX999", "HCM001", "DN1", "", "HCM001"]
    df = spark.createDataFrame([(c,) for c in codes], "s string")
    patterns = [r"^[A-Z]{2,3}\d{3}$", "^HCM", r"\s$", "^$", "(?i)^hcm", "9", "^[A-Z]+$", "X"]
    checks = [C.pattern_check(df, "s", p, name=f"p{i}") for i, p in enumerate(patterns)]
    checks.append(C.type_check(df, "s", "int", name="t"))
    checks.append(C.not_null_check(df, "s", name="n"))
    row_wise = {r.check: tuple(r) for r in C.evaluate(df, checks).collect()}
    value_first = {r.check: tuple(r) for r in C.evaluate_on_values(df, "s", checks).collect()}
    mixed = {r.check: tuple(r) for r in C.evaluate_table(df, checks, value_first_min=2).collect()}
    assert row_wise == value_first == mixed


def test_unusual_values_are_flagged_per_peer_group(spark):
    from assayer.operators.anomaly import flag_unusual

    rows = [(i, "ATM", 100.0 + (i % 7)) for i in range(60)] + [(100, "ATM", 5000.0)]
    rows += [(200 + i, "POS", 5000.0 + (i % 5)) for i in range(40)] + [(300, "POS", 101.0)]
    rows += [(400 + i, "ONLINE", 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "id int, channel string, amount double")
    flagged = {r.id for r in flag_unusual(df, ["channel"], F.col("amount"), keep=["id"]).collect()}
    assert flagged == {100, 300, 400, 401, 402, 403, 404}  # the last five are few, and far from everyone else


def value_spread(v: pd.Series) -> float:
    """A user aggregate for the test: largest minus smallest value."""
    return float(v.max() - v.min())


def test_registered_pandas_aggregate_is_called_by_name(spark):
    spark.udf.register("value_spread", F.pandas_udf(value_spread, "double"))
    a = spark.createDataFrame([(1.0, 10.0), (4.0, 30.0)], "x double, y double")
    b = spark.createDataFrame([(2.0,), (3.0,)], "z double")
    res = one(M.compare_stats(spark, M.StatSide(a, ["x", "y"], "value_spread"), M.StatSide(b, ["z"], "value_spread"),
                              ">"))
    assert res[3:] == ("PASS", 23.0, 1.0)


def test_latest_versions_keep_the_newest_delivery(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, Decimal("10.00"), t), (1, Decimal("10.00"), t + dt.timedelta(days=1)),
            (2, Decimal("5.00"), t), (2, Decimal("7.00"), t + dt.timedelta(days=2)),
            (3, None, t), (3, Decimal("1.00"), t + dt.timedelta(hours=1)), (None, Decimal("9.00"), t)]
    df = spark.createDataFrame(rows, "id bigint, amount decimal(12,2), loaded_at timestamp")
    got = {r.id: (r.amount, r.deliveries, r.value_changed) for r in
           R.latest_versions(df, "id", "loaded_at", "amount").collect()}
    assert got == {1: (Decimal("10.00"), 2, False), 2: (Decimal("7.00"), 2, True), 3: (Decimal("1.00"), 2, True)}


def test_bounds_beyond_the_long_range_compare_exactly(spark):
    df = spark.createDataFrame([(Decimal("5.00"),), (None,)], "a decimal(12,2)")
    assert one(C.check_range(df, "a", -(10 ** 20), 10 ** 20)) == (1, 0, 1, "PASS")
    assert one(C.check_range(ints(spark, [1, 2]), "v", 10 ** 19)) == (2, 2, 0, "FAIL")


def test_branch_days_use_utc_days_in_any_session_zone(spark, sf_mid):
    from assayer.jobs.compare import branch_day_reconciliation

    utc = sorted(tuple(r) for r in branch_day_reconciliation(spark, sf_mid).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        local = sorted(tuple(r) for r in branch_day_reconciliation(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc


def test_record_reconciliation_with_repeated_and_conflicting_copies(spark):
    d = Decimal
    a = spark.createDataFrame([(1, "HCM001", d("5.00")), (1, "HCM001", d("5.00")), (2, "HN001", d("7.00")),
                               (2, "HN001", d("8.00")), (3, "DN001", None), (4, "CT001", d("1.00"))],
                              "id bigint, branch_code string, amount decimal(10,2)")
    b = spark.createDataFrame([(1, "HCM001", d("5.00")), (2, "HN001", d("7.00")), (3, "DN001", None),
                               (4, "ct001", d("1.00")), (5, "HP001", d("2.00"))],
                              "id bigint, branch_code string, total decimal(10,2)")
    got = {r.id: r.status for r in R.reconcile_records(
        a, b, "id", {"b1": "branch_code", "a1": "amount"}, {"b2": "branch_code", "a2": "total"},
        [("b1", "b2"), ("a1", "a2")]).collect()}
    assert got == {1: "PASS", 2: "FAIL", 3: "FAIL", 4: "FAIL", 5: "FAIL"}


def test_continuity_on_dates_and_zone_free_timestamps(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (dt.date(2024, 1, 4),), (None,)],
                                 "d date")
    assert one(K.check_sequence(days, "d")) == (4, 1, 3, "FAIL")
    assert one(K.check_time_gaps(days, "d", 86_400)) == (4, 1, 3, "FAIL")
    assert one(K.check_time_gaps(days, "d", 2 * 86_400)) == (4, 0, 4, "PASS")
    t0 = dt.datetime(2024, 3, 1, 23, 59, 59)
    ntz = spark.createDataFrame([(t0,), (t0 + dt.timedelta(seconds=10),), (t0 + dt.timedelta(seconds=21),)],
                                "ts timestamp_ntz")
    assert one(K.check_time_gaps(ntz, "ts", 10)) == (3, 1, 2, "FAIL")


def test_unusual_values_in_null_and_small_groups_are_flagged(spark):
    from assayer.operators.anomaly import flag_unusual

    rows = [(i, "pos", 100.0 + i % 9) for i in range(200)] + [(900 + i, None, 100.0 + i % 9) for i in range(40)]
    rows += [(1, "pos", None), (2000, None, 1e9), (2001, "rare", 1e9), (2002, "rare", 103.0)]
    df = spark.createDataFrame(rows, "id long, channel string, amount double")
    assert {r.id for r in flag_unusual(df, ["channel"], F.col("amount"), keep=["id"]).collect()} == {2000, 2001}
