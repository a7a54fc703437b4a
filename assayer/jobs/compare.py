"""Cross-table comparison and reconciliation jobs on the banking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.stats import OPERATORS
from assayer.functions.text import session_time_zone
from assayer.jobs.common import banking_catalog, read
from assayer.operators import compare as M
from assayer.operators import reconcile as R
from assayer.plans.rules import rules_from_catalog

OVERDUE_COLUMNS = [
    "overdue_principal_payment",
    "overdue_principal_penalty",
    "overdue_interest_payment",
    "overdue_interest_penalty",
]


def _typed(res: DataFrame, stat_type: str) -> DataFrame:
    return res.select(
        "total_rows", "failed_rows", "passed_rows", "status",
        F.col("table1_stat").cast(stat_type).alias("table1_stat"),
        F.col("table2_stat").cast(stat_type).alias("table2_stat"),
    )


def branch_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct branch codes of ledger A equal those of ledger B."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    res = M.compare_stats(spark, M.StatSide(a, ["branch_code"], "COUNT_DISTINCT"),
                          M.StatSide(b, ["branch_code"], "COUNT_DISTINCT"), "=")
    return _typed(res, "bigint")


def _catalog_comparison(spark: SparkSession, data_dir: str, rule_id: str) -> DataFrame:
    tables = banking_catalog(spark, data_dir)
    (rule,) = rules_from_catalog(tables.table("rule_catalog"), rule_ids=[rule_id], enabled_only=False)
    sides = []
    for i in (1, 2):
        s = rule.side(i)
        sides.append(M.StatSide(tables.table(s.table, s.schema), s.columns, s.function, s.filter))
    return M.compare_stats(spark, sides[0], sides[1], rule.operator)


def ledger_total_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUM of ledger A amounts is not below SUM of ledger B totals (catalog rule r_ta_005)."""
    return _typed(_catalog_comparison(spark, data_dir, "r_ta_005"), "decimal(38,2)")


def overdue_total_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four overdue column sums add up to the repayment sum (catalog rule r_core_006)."""
    return _typed(_catalog_comparison(spark, data_dir, "r_core_006"), "decimal(38,2)")


def filtered_total_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered ledger sums agree, with the filters given under alternative names (r_core_010)."""
    return _typed(_catalog_comparison(spark, data_dir, "r_core_010"), "decimal(38,2)")


def ledger_spread_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation (a user-named aggregate) of ledger A above ledger B."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    res = M.compare_stats(spark, M.StatSide(a, ["amount"], "stddev_pop"), M.StatSide(b, ["total"], "stddev_pop"), ">")
    return _typed(res, "double")


def ledger_operator_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the six operators applied to SUM(ledger A) and SUM(ledger B)."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    stats = M.side_stat(spark, M.StatSide(a, ["amount"], "SUM"), "table1_stat").crossJoin(
        M.side_stat(spark, M.StatSide(b, ["total"], "SUM"), "table2_stat"))
    return M.operator_verdicts(stats, list(OPERATORS))


def branch_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes found in only one of the two ledgers."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    return R.value_set_differences(a, "branch_code", b, "branch_code", "branch_code")


def loan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan contract: the four overdue amounts against the booked repayment."""
    loans, summary = read(spark, data_dir, "overdue_loan_payments"), read(spark, data_dir, "transaction_summary")
    overdue = R.null_if_any_null([F.col(c) for c in OVERDUE_COLUMNS])
    return R.reconcile_values(loans, "contract_nbr", overdue, summary, "contract_nbr", F.col("repayment_amount"),
                              "contract_nbr", null_poisons=True)


def branch_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: ledger A amounts add up to ledger B totals."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    return R.reconcile_values(a, "branch_code", F.col("amount"), b, "branch_code", F.col("total"),
                              "branch_code", null_poisons=False)


def branch_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and UTC posting day: ledger A amounts against ledger B totals, to find where drift starts."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    # The UTC calendar day, whatever the session time zone.
    tz = session_time_zone(spark)
    day_a = day_b = F.to_date(F.to_utc_timestamp(F.col("created_at"), tz))
    return R.reconcile_values(a, ["branch_code", day_a], F.col("amount"), b, ["branch_code", day_b], F.col("total"),
                              ["branch_code", "posting_date"], null_poisons=False)


def posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting id: both ledgers hold it with the same branch and amount."""
    a, b = read(spark, data_dir, "table_a"), read(spark, data_dir, "table_b")
    out = R.reconcile_records(
        a, b, "id",
        {"table1_branch": "branch_code", "table1_amount": "amount"},
        {"table2_branch": "branch_code", "table2_total": "total"},
        [("table1_branch", "table2_branch"), ("table1_amount", "table2_total")],
    )
    return out.select("id", "table1_branch", "table1_amount", "table2_branch", "table2_total", "status")


def orphan_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes used by transactions that the branch master does not know."""
    tx, branches = read(spark, data_dir, "transactions"), read(spark, data_dir, "branches")
    return R.unknown_codes(tx, "branch_code", branches, "branch_code", "branch_code")


def dangling_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids used by transactions that no customers row holds, with their row counts."""
    tx, customers = read(spark, data_dir, "transactions"), read(spark, data_dir, "customers")
    return R.unknown_codes(tx, "customer_id", customers, "customer_id", "customer_id")


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivery of every transaction id, with its delivery count and whether the amount changed."""
    tx = read(spark, data_dir, "transactions")
    return R.latest_versions(tx, "transaction_id", "loaded_at", "amount_usd")


# Reference SQL (DuckDB, tables as views) stating what each job returns.

_VERDICT = """
SELECT 1::BIGINT AS total_rows,
       CASE WHEN coalesce(s1 {op} s2, false) THEN 0 ELSE 1 END::BIGINT AS failed_rows,
       CASE WHEN coalesce(s1 {op} s2, false) THEN 1 ELSE 0 END::BIGINT AS passed_rows,
       CASE WHEN coalesce(s1 {op} s2, false) THEN 'PASS' ELSE 'FAIL' END AS status,
       s1::{t} AS table1_stat, s2::{t} AS table2_stat
FROM ({s1}) a(s1), ({s2}) b(s2)
"""

BRANCH_COUNT_COMPARISON_SQL = _VERDICT.format(
    op="=", t="BIGINT", s1="SELECT count(DISTINCT branch_code) FROM table_a",
    s2="SELECT count(DISTINCT branch_code) FROM table_b")

LEDGER_TOTAL_COMPARISON_SQL = _VERDICT.format(
    op=">=", t="DECIMAL(38,2)", s1="SELECT sum(amount) FROM table_a", s2="SELECT sum(total) FROM table_b")

OVERDUE_TOTAL_COMPARISON_SQL = _VERDICT.format(
    op="=", t="DECIMAL(38,2)",
    s1="SELECT sum(overdue_principal_payment) + sum(overdue_principal_penalty) + sum(overdue_interest_payment)"
       " + sum(overdue_interest_penalty) FROM overdue_loan_payments",
    s2="SELECT sum(repayment_amount) FROM transaction_summary")

FILTERED_TOTAL_COMPARISON_SQL = _VERDICT.format(
    op="=", t="DECIMAL(38,2)", s1="SELECT sum(amount) FROM table_a WHERE amount IS NOT NULL",
    s2="SELECT sum(total) FROM table_b WHERE total IS NOT NULL")

LEDGER_SPREAD_COMPARISON_SQL = _VERDICT.format(
    op=">", t="DOUBLE", s1="SELECT stddev_pop(amount) FROM table_a", s2="SELECT stddev_pop(total) FROM table_b")

LEDGER_OPERATOR_VERDICTS_SQL = " UNION ALL ".join(
    f"SELECT '{op}' AS operator, CASE WHEN coalesce(s1 {sql_op} s2, false) THEN 'PASS' ELSE 'FAIL' END AS status "
    f"FROM (SELECT sum(amount) FROM table_a) a(s1), (SELECT sum(total) FROM table_b) b(s2)"
    for op, sql_op in [("=", "="), ("!=", "<>"), (">", ">"), ("<", "<"), (">=", ">="), ("<=", "<=")])

BRANCH_VALUE_SETS_SQL = """
SELECT coalesce(a.branch_code, b.branch_code) AS branch_code,
       CASE WHEN b.branch_code IS NULL THEN 'table1_only' ELSE 'table2_only' END AS side
FROM (SELECT DISTINCT branch_code FROM table_a WHERE branch_code IS NOT NULL) a
FULL OUTER JOIN (SELECT DISTINCT branch_code FROM table_b WHERE branch_code IS NOT NULL) b
  ON a.branch_code = b.branch_code
WHERE a.branch_code IS NULL OR b.branch_code IS NULL
"""

LOAN_RECONCILIATION_SQL = """
WITH l AS (
  SELECT contract_nbr,
         CASE WHEN count(*) = count(overdue_principal_payment + overdue_principal_penalty
                                    + overdue_interest_payment + overdue_interest_penalty)
              THEN sum(overdue_principal_payment + overdue_principal_penalty
                       + overdue_interest_payment + overdue_interest_penalty) END AS v
  FROM overdue_loan_payments WHERE contract_nbr IS NOT NULL GROUP BY contract_nbr),
r AS (
  SELECT contract_nbr, CASE WHEN count(*) = count(repayment_amount) THEN sum(repayment_amount) END AS v
  FROM transaction_summary WHERE contract_nbr IS NOT NULL GROUP BY contract_nbr)
SELECT coalesce(l.contract_nbr, r.contract_nbr) AS contract_nbr,
       l.v::DECIMAL(38,2) AS table1_value, r.v::DECIMAL(38,2) AS table2_value,
       CASE WHEN coalesce(l.v = r.v, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM l FULL OUTER JOIN r ON l.contract_nbr = r.contract_nbr
"""

BRANCH_AMOUNT_RECONCILIATION_SQL = """
WITH a AS (SELECT branch_code, sum(amount) AS v FROM table_a WHERE branch_code IS NOT NULL GROUP BY branch_code),
     b AS (SELECT branch_code, sum(total) AS v FROM table_b WHERE branch_code IS NOT NULL GROUP BY branch_code)
SELECT coalesce(a.branch_code, b.branch_code) AS branch_code,
       a.v::DECIMAL(38,2) AS table1_value, b.v::DECIMAL(38,2) AS table2_value,
       CASE WHEN coalesce(a.v = b.v, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM a FULL OUTER JOIN b ON a.branch_code = b.branch_code
"""

POSTING_RECONCILIATION_SQL = """
WITH a AS (SELECT id, min(branch_code) AS br, max(branch_code) AS br2, min(amount) AS am, max(amount) AS am2,
                  count(DISTINCT (branch_code, amount)) AS k
           FROM table_a WHERE id IS NOT NULL GROUP BY id),
     b AS (SELECT id, min(branch_code) AS br, max(branch_code) AS br2, min(total) AS am, max(total) AS am2,
                  count(DISTINCT (branch_code, total)) AS k
           FROM table_b WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(a.id, b.id) AS id, a.br AS table1_branch, a.am AS table1_amount,
       b.br AS table2_branch, b.am AS table2_total,
       CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL AND a.br = a.br2 AND a.am = a.am2
                 AND b.br = b.br2 AND b.am = b.am2 AND a.br = b.br AND a.am = b.am
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM a FULL OUTER JOIN b ON a.id = b.id
"""

ORPHAN_BRANCHES_SQL = """
SELECT t.branch_code, count(*) AS row_count
FROM transactions t
WHERE t.branch_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_code = t.branch_code)
GROUP BY t.branch_code
"""

DANGLING_CUSTOMER_IDS_SQL = """
SELECT t.customer_id, count(*) AS row_count
FROM transactions t
WHERE t.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
GROUP BY t.customer_id
"""

BRANCH_DAY_RECONCILIATION_SQL = """
WITH a AS (SELECT branch_code, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, sum(amount) AS v FROM table_a
           WHERE branch_code IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
     b AS (SELECT branch_code, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, sum(total) AS v FROM table_b
           WHERE branch_code IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.branch_code, b.branch_code) AS branch_code, coalesce(a.d, b.d) AS posting_date,
       a.v::DECIMAL(38,2) AS table1_value, b.v::DECIMAL(38,2) AS table2_value,
       CASE WHEN coalesce(a.v = b.v, false) THEN 'PASS' ELSE 'FAIL' END AS status
FROM a FULL OUTER JOIN b ON a.branch_code = b.branch_code AND a.d = b.d
"""
