"""Plan shapes that matter at scale: shared scans, pushdown, pruning, no global sorts."""

from __future__ import annotations

import re

import pytest

from assayer.jobs import checks, compare


@pytest.fixture(autouse=True)
def static_plans(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_continuity_never_sorts_globally(spark, sf_mid):
    for job in (checks.employee_id_sequence, checks.employee_id_step, checks.transaction_creation_gaps):
        plan = physical(job(spark, sf_mid))
        assert "Window" not in plan and "Sort " not in plan


def test_row_rules_of_a_table_share_one_scan(spark, sf_mid):
    from assayer.jobs.common import banking_catalog
    from assayer.plans.rules import rules_from_catalog
    from assayer.plans.suite import run_rules

    tables = banking_catalog(spark, sf_mid)
    plan = physical(run_rules(spark, tables, rules_from_catalog(tables.table("rule_catalog"), rule_set="core")))
    customers = scans_of(plan, "customers")
    assert len(customers) == 1
    assert all(c in customers[0] for c in ("email", "phone", "age"))


def test_scans_read_only_checked_columns(spark, sf_mid):
    plan = physical(checks.transaction_amount_range(spark, sf_mid))
    (scan,) = scans_of(plan, "transactions")
    assert re.search(r"ReadSchema: struct<amount_usd:decimal\(12,2\)>", scan)


def test_side_filters_reach_the_scan(spark, sf_mid):
    plan = physical(compare.filtered_total_comparison(spark, sf_mid))
    (a,) = scans_of(plan, "table_a")
    assert "PushedFilters: [IsNotNull(amount)]" in a


def test_key_reconciliation_is_one_shuffle(spark, sf_mid):
    plan = physical(compare.loan_reconciliation(spark, sf_mid))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_unusual_amounts_are_scored_beside_a_written_model(spark, sf_mid):
    plan = physical(checks.unusual_amounts(spark, sf_mid))
    assert len(scans_of(plan, "transactions")) == 1  # and one more to learn the model
    assert "SortMergeJoin" not in plan


def test_example_values_come_from_one_read(spark, sf_mid):
    from assayer.jobs import profiles

    assert len(scans_of(physical(profiles.customer_values(spark, sf_mid)), "customers")) == 1


def test_rows_are_not_sorted_beside_a_small_peer_model(spark):
    from pyspark.sql import functions as F

    from assayer.operators.anomaly import flag_unusual

    df = spark.range(100_000).select("id", (F.col("id") % 20).cast("string").alias("kind"), (F.col("id") % 997).cast("double").alias("x"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")  # far less than the rows, far more than 20 medians
    try:
        plan = physical(flag_unusual(df, ["kind"], F.col("x"), keep=["id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
