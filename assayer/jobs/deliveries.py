"""Jobs over delivered batches, and over all tables of a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs.common import BANKING_TABLES, read
from assayer.operators import deliveries as D
from assayer.operators import drift
from assayer.operators.references import discover_references
from assayer.session import new_work_dir

ROW_VALUES = ["account_no", "amount_usd", "fee_usd", "currency", "branch_code", "posted_at"]
PROFILED = ["account_no", "amount_usd", "fee_usd", "currency", "branch_code"]


def redelivered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, repeated and corrected transactions of every delivered batch."""
    return D.classify_redeliveries(read(spark, data_dir, "delivery_rows"), "transaction_id", "delivery_id", "line_no", ROW_VALUES)


def judged_deliveries(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Accept or reject each delivery; its rows go to an accepted and a quarantine table under ``path``."""
    announced, rows, branches = (read(spark, data_dir, t) for t in ("deliveries", "delivery_rows", "branches"))
    return D.judge_deliveries(announced, rows, branches, path or new_work_dir(spark, "deliveries"))


def delivery_drift(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store every delivery's column profile and compare it with its source's delivery before."""
    path = path or new_work_dir(spark, "load-profiles")
    profiles = drift.load_profiles(read(spark, data_dir, "delivery_rows"), "delivery_id", PROFILED)
    profiles.join(read(spark, data_dir, "deliveries").select("delivery_id", "source"), "delivery_id").write.parquet(path)
    return drift.profile_drift(spark.read.parquet(path), "delivery_id", "source")


def source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns refer to which key columns, over all tables."""
    tables = {name: read(spark, data_dir, name) for name in (*BANKING_TABLES, "deliveries", "delivery_rows")}
    return discover_references(tables, new_work_dir(spark, "column-values"))


REDELIVERED_TRANSACTIONS_SQL = """
WITH s AS (SELECT *, row_number() OVER w AS k,
                  lag({'a': account_no, 'b': amount_usd, 'c': fee_usd, 'd': currency, 'e': branch_code, 'f': posted_at}) OVER w AS p
           FROM delivery_rows WINDOW w AS (PARTITION BY transaction_id ORDER BY delivery_id, line_no)),
     c AS (SELECT delivery_id, k = 1 AS fresh,
                  account_no IS NOT DISTINCT FROM p.a AND amount_usd IS NOT DISTINCT FROM p.b
                  AND fee_usd IS NOT DISTINCT FROM p.c AND currency IS NOT DISTINCT FROM p.d
                  AND branch_code IS NOT DISTINCT FROM p.e AND posted_at IS NOT DISTINCT FROM p.f AS same FROM s)
SELECT delivery_id, count(*) FILTER (WHERE fresh) AS new_rows, count(*) FILTER (WHERE NOT fresh AND same) AS repeated_rows,
       count(*) FILTER (WHERE NOT fresh AND NOT same) AS corrected_rows
FROM c GROUP BY delivery_id
"""

JUDGED_DELIVERIES_SQL = """
WITH r AS (SELECT delivery_id, count(*) AS n, coalesce(sum(amount_usd), 0) AS amount,
                  count(*) FILTER (WHERE account_no IS NULL OR amount_usd IS NULL OR branch_code IS NULL
                                   OR branch_code NOT IN (SELECT branch_code FROM branches)) AS bad
           FROM delivery_rows GROUP BY delivery_id),
     j AS (SELECT delivery_id, coalesce(n, 0) AS n, coalesce(bad, 0) AS bad,
                  coalesce(row_count = coalesce(n, 0) AND amount_total = coalesce(amount, 0), false) AS ok
           FROM deliveries FULL JOIN r USING (delivery_id))
SELECT delivery_id, n AS received_rows, bad AS bad_rows, ok AS totals_match,
       CASE WHEN ok AND 10 * bad <= n THEN 'ACCEPTED' ELSE 'REJECTED' END AS status
FROM j
"""
