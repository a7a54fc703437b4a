"""Single-rule checks on the banking tables.

Each job reads whole tables and returns the standard result row
``total_rows, failed_rows, passed_rows, status``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.jobs.common import read
from assayer.operators import checks as C
from assayer.operators import continuity as K
from assayer.operators.uploads import BRANCH_PATTERN

# The email format customers' addresses must match.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def transaction_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts from 100 to 10,000 USD inclusive, compared exactly as decimals."""
    return C.check_range(read(spark, data_dir, "transactions"), "amount_usd", 100, 10000)


def transaction_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates within the 2024-2025 calendar span."""
    return C.check_range(read(spark, data_dir, "transactions"), "transaction_date",
                         dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def customer_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails must match the email format (case-sensitive Java regex)."""
    return C.check_pattern(read(spark, data_dir, "customers"), "email", EMAIL_PATTERN)


def transaction_customer_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction names a customer."""
    return C.check_not_null(read(spark, data_dir, "transactions"), "customer_id")


def transaction_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """No transaction id twice; each surplus copy fails."""
    return C.check_duplicates(read(spark, data_dir, "transactions"), "transaction_id")


def payments_booked_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment booked under two ids: the same customer, amount, day and branch."""
    return C.repeat_results(read(spark, data_dir, "transactions"), "customer_id", "amount_usd", "transaction_date", "branch_code")


def allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions are in a known currency, and repayments belong to a known contract."""
    currency = C.check_allowed_values(read(spark, data_dir, "transactions"), "currency", ["USD", "VND", "EUR"])
    contracts = read(spark, data_dir, "overdue_loan_payments").select("contract_nbr")
    contract = C.check_allowed_values(read(spark, data_dir, "transaction_summary"), "contract_nbr", contracts)
    return currency.select(F.lit("currency_list").alias("rule_id"), "*").unionByName(
        contract.select(F.lit("contract_known").alias("rule_id"), "*"))


def transaction_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction id unique; every row of a repeated id fails."""
    return C.check_unique(read(spark, data_dir, "transactions"), "transaction_id")


def customer_phone_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers must read as a 64-bit integer (sign and ASCII digits)."""
    return C.check_type(read(spark, data_dir, "customers"), "phone", "bigint")


def employee_id_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids run 1, 2, 3 without gaps or repeats."""
    return K.check_sequence(read(spark, data_dir, "employees"), "id")


def employee_id_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids start at 1 and step by 1."""
    return K.check_sequence(read(spark, data_dir, "employees"), "id", increment=1, start_value=1)


def transaction_creation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """No hour without a transaction being created (gaps over 3,600 s fail)."""
    return K.check_time_gaps(read(spark, data_dir, "transactions"), "created_at", 3600)


def transaction_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with its own amount-range and branch-format outcome."""
    tx = read(spark, data_dir, "transactions")
    return C.row_outcomes(
        tx,
        ["transaction_id", "loaded_at", "amount_usd", "branch_code"],
        {
            "amount_ok": C.range_check(tx, "amount_usd", 100, 10000),
            "branch_ok": C.pattern_check(tx, "branch_code", BRANCH_PATTERN),
        },
    )


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount is unusual for their channel and currency (robust peer model)."""
    from assayer.operators.anomaly import flag_unusual, signed_log

    tx = read(spark, data_dir, "transactions")
    return flag_unusual(tx, ["channel", "currency"], signed_log(F.col("amount_usd")),
                        keep=["transaction_id", "loaded_at", "amount_usd"])


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight comparable statistics of transaction amounts."""
    from assayer.operators.compare import stat_values

    out = stat_values(spark, read(spark, data_dir, "transactions"), "amount_usd")
    return out.select(
        F.col("sum_value").cast("decimal(38,2)").alias("sum_value"),
        F.col("avg_value").cast("double").alias("avg_value"),
        "min_value", "max_value", "count_value", "count_distinct_value", "stddev_value", "variance_value",
    )


# Reference SQL (DuckDB, tables as views) stating what each job returns.

TRANSACTION_AMOUNT_RANGE_SQL = """
WITH c AS (
  SELECT count(amount_usd) AS t,
         count(*) FILTER (WHERE amount_usd < 100 OR amount_usd > 10000) AS f
  FROM transactions)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 AND t > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_DATE_RANGE_SQL = """
WITH c AS (
  SELECT count(transaction_date) AS t,
         count(*) FILTER (WHERE transaction_date < DATE '2024-01-01'
                             OR transaction_date > DATE '2025-12-31') AS f
  FROM transactions)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 AND t > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

# Java's $ also matches before one final line break; RE2's does not, hence the trim of one.
CUSTOMER_EMAIL_FORMAT_SQL = r"""
WITH c AS (
  SELECT count(email) AS t,
         count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(
             regexp_replace(email, '(\r\n|\n|\r)$', ''),
             '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$')) AS f
  FROM customers)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 AND t > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_CUSTOMER_NOT_NULL_SQL = """
WITH c AS (SELECT count(*) AS t, count(*) FILTER (WHERE customer_id IS NULL) AS f FROM transactions)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_ID_DUPLICATES_SQL = """
WITH c AS (SELECT count(transaction_id) AS t,
                  count(transaction_id) - count(DISTINCT transaction_id) AS f FROM transactions)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_ID_UNIQUE_SQL = """
WITH v AS (SELECT transaction_id, count(*) AS n FROM transactions
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
     c AS (SELECT coalesce(sum(n), 0)::BIGINT AS t,
                  coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS f FROM v)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

CUSTOMER_PHONE_NUMERIC_SQL = r"""
WITH c AS (
  SELECT count(phone) AS t,
         count(*) FILTER (WHERE phone IS NOT NULL AND NOT (
             regexp_matches(phone, '^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$')
             AND TRY_CAST(trim(phone, E' \t\n\x0B\f\r') AS BIGINT) IS NOT NULL)) AS f
  FROM customers)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

# Continuity stated with a plain global LAG over the sorted values.
EMPLOYEE_ID_SEQUENCE_SQL = """
WITH s AS (SELECT id, lag(id) OVER (ORDER BY id) AS p FROM employees WHERE id IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM employees) AS t,
                  count(*) FILTER (WHERE p IS NOT NULL AND id <> p + 1) AS f FROM s)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

EMPLOYEE_ID_STEP_SQL = """
WITH s AS (SELECT id, lag(id) OVER (ORDER BY id) AS p FROM employees WHERE id IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM employees) AS t,
                  count(*) FILTER (WHERE p IS NOT NULL AND id <> p + 1)
                  + CASE WHEN min(id) IS NOT NULL AND min(id) <> 1 THEN 1 ELSE 0 END AS f FROM s)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_CREATION_GAPS_SQL = """
WITH s AS (SELECT created_at AS v, lag(created_at) OVER (ORDER BY created_at) AS p
           FROM transactions WHERE created_at IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM transactions) AS t,
                  count(*) FILTER (WHERE p IS NOT NULL AND epoch_us(v) - epoch_us(p) > 3600000000) AS f FROM s)
SELECT t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

TRANSACTION_ROW_OUTCOMES_SQL = r"""
SELECT transaction_id, loaded_at, amount_usd, branch_code,
       CASE WHEN amount_usd IS NULL THEN NULL ELSE amount_usd BETWEEN 100 AND 10000 END AS amount_ok,
       CASE WHEN branch_code IS NULL THEN NULL
            ELSE regexp_matches(regexp_replace(branch_code, '(\r\n|\n|\r)$', ''), '^[A-Z]{2,3}[0-9]{3}$') END
            AS branch_ok
FROM transactions
"""

AMOUNT_STATISTICS_SQL = """
SELECT sum(amount_usd)::DECIMAL(38,2) AS sum_value, avg(amount_usd)::DOUBLE AS avg_value,
       min(amount_usd) AS min_value, max(amount_usd) AS max_value,
       count(amount_usd) AS count_value, count(DISTINCT amount_usd) AS count_distinct_value,
       stddev_samp(amount_usd) AS stddev_value, var_samp(amount_usd) AS variance_value
FROM transactions
"""

PAYMENTS_BOOKED_TWICE_SQL = """
WITH g AS (SELECT count(*) AS n FROM transactions
           WHERE customer_id IS NOT NULL AND amount_usd IS NOT NULL AND transaction_date IS NOT NULL AND branch_code IS NOT NULL
           GROUP BY customer_id, amount_usd, transaction_date, branch_code),
     c AS (SELECT 'duplicate_check' AS k, coalesce(sum(n), 0)::BIGINT AS t, coalesce(sum(n - 1), 0)::BIGINT AS f FROM g
           UNION ALL
           SELECT 'uniqueness_check', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM g)
SELECT k AS rule_type, t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""

ALLOWED_VALUES_SQL = """
WITH c AS (SELECT 'currency_list' AS k, count(currency) AS t,
                  count(*) FILTER (WHERE currency NOT IN ('USD', 'VND', 'EUR')) AS f FROM transactions
           UNION ALL
           SELECT 'contract_known', count(contract_nbr), count(*) FILTER (WHERE contract_nbr IS NOT NULL AND NOT EXISTS (
                      SELECT 1 FROM overdue_loan_payments o WHERE o.contract_nbr = s.contract_nbr))
           FROM transaction_summary s)
SELECT k AS rule_id, t AS total_rows, f AS failed_rows, t - f AS passed_rows,
       CASE WHEN f = 0 AND t > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
"""
