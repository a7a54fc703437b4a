"""Rule suites, validation, complex rules and summaries on small banking tables built here."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from assayer.functions.stats import function_exists
from assayer.plans.rules import rule_from_row
from assayer.plans.suite import run_rules
from assayer.plans.summary import suite_summary
from assayer.sources.tables import TableCatalog, UnknownTable

EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE = r"^(\+84\s?\d{9,10}|0\d{9,10})$"
CODE = r"^EMP-\d{5}$"


@pytest.fixture(scope="module")
def seed(spark):
    """Small tables made up for the test, half good and half bad in most columns."""
    def frame(schema: str, *rows: tuple):
        return spark.createDataFrame(list(rows), schema)

    def money(*amounts: str) -> list[Decimal]:
        return [Decimal(a) for a in amounts]

    amounts = money("100", "99.99", "10000", "10000.01", "-5", "640", "2500", "0")
    people = [
        ("an.tran@mail.vn", "0987000111", 18), ("two@@signs.vn", "84987000111", 100), ("b_le+x@shop.example.net", "+84 977123450", 44),
        ("space in@mail.vn", "0 987000111", 51), ("c%1@y-z.io", "+849011223344", 67), ("dot@end.", "098700", 23),
        ("D.Pham@x.y.z.org", "+84-977123450", 39), ("@start.vn", "none", 72),
    ]
    ledger = list(zip(["HUE001", "DLT002", "VTU003", "NTR004", "QNH005"], money("320.50", "75", "990", "12.25", "4100")))
    tables = {
        "transactions": frame("transaction_id int, amount_usd decimal(10,2)", *enumerate(amounts, 1)),
        "customers": frame("customer_id int, email string, phone string, age int", *[(i, *p) for i, p in enumerate(people, 1)]),
        "employees": frame("id int, employee_code string", *[(i, f"EMP-{i:05d}") for i in (1, 2, 4, 5, 6, 8, 9, 10)]),
        "table_a": frame("id int, branch_code string, amount decimal(10,2)", *[(i, *x) for i, x in enumerate(ledger, 1)]),
        "table_b": frame("id int, branch_code string, total decimal(10,2)",
                         *[(i, *x) for i, x in enumerate([*ledger[:4], ("VLG009", Decimal("8"))], 1)]),
        "overdue_loan_payments": frame(
            "contract_nbr string, overdue_principal_payment decimal(10,2), overdue_principal_penalty decimal(10,2), "
            "overdue_interest_payment decimal(10,2), overdue_interest_penalty decimal(10,2)",
            ("L1", *money("700", "70", "30", "0")), ("L2", *money("410", "0", "90", "10")), ("L3", *money("0", "0", "0", "25"))),
        "transaction_summary": frame("contract_nbr string, repayment_amount decimal(10,2)",
                                     *zip(["L1", "L2", "L3"], money("800", "510", "20"))),
    }
    return TableCatalog(spark, tables)


def rule(rule_id, rule_type, table, column, params, severity="error", enabled=True):
    return rule_from_row({"rule_id": rule_id, "rule_type": rule_type, "table_name": table, "target_column": column,
                          "parameters": json.dumps(params), "severity": severity, "enabled": enabled,
                          "rule_set": "golden", "rule_name": rule_id})


RULE_SET_A = [
    rule("rule_001", "value_range", "transactions", "amount_usd", {"min_value": 100, "max_value": 10000}),
    rule("rule_002", "value_template", "customers", "email", {"pattern": EMAIL}),
    rule("rule_003", "value_template", "customers", "phone", {"pattern": PHONE}),
    rule("rule_004", "data_continuity", "employees", "id", {"sequence_type": "incremental"}),
    rule("rule_005", "same_statistical_comparison", "table_a", "branch_code",
         {"function": "COUNT_DISTINCT", "comparison_operator": "=", "table1": {"table": "table_a"},
          "table2": {"table": "table_b"}}),
    rule("rule_006", "different_statistical_comparison", "overdue_loan_payments", None,
         {"comparison_operator": "=",
          "table1": {"table": "overdue_loan_payments", "function": "SUM",
                     "columns": ["overdue_principal_payment", "overdue_principal_penalty",
                                 "overdue_interest_payment", "overdue_interest_penalty"]},
          "table2": {"table": "transaction_summary", "function": "SUM", "columns": ["repayment_amount"]}}),
    rule("rule_007", "value_range", "customers", "age", {"min_value": 18, "max_value": 100}),
    rule("rule_008", "value_template", "employees", "employee_code", {"pattern": CODE}),
]

EXPECTED_A = {
    "rule_001": (8, 4, 4, "FAIL"),
    "rule_002": (8, 4, 4, "FAIL"),
    "rule_003": (8, 5, 3, "FAIL"),
    "rule_004": (8, 2, 6, "FAIL"),
    "rule_005": (1, 0, 1, "PASS"),
    "rule_006": (1, 1, 0, "FAIL"),
    "rule_007": (8, 0, 8, "PASS"),
    "rule_008": (8, 0, 8, "PASS"),
}


def by_id(df):
    return {r.rule_id: r for r in df.collect()}


def test_rule_set_a_golden(spark, seed):
    res = by_id(run_rules(spark, seed, RULE_SET_A))
    assert {k: (r.total_rows, r.failed_rows, r.passed_rows, r.status) for k, r in res.items()} == EXPECTED_A
    assert (res["rule_006"].table1_stat, res["rule_006"].table2_stat) == ("1335.00", "1330.00")


def test_suite_equals_rules_run_one_at_a_time(spark, seed):
    together = by_id(run_rules(spark, seed, RULE_SET_A))
    for r in RULE_SET_A:
        alone = by_id(run_rules(spark, seed, [r]))[r.rule_id]
        assert tuple(alone) == tuple(together[r.rule_id])


def test_primary_table_run_isolates_missing_columns(spark, seed):
    res = by_id(run_rules(spark, seed, RULE_SET_A, primary_table="table_b"))
    for rid in ("rule_001", "rule_002", "rule_003", "rule_007", "rule_008"):
        assert (res[rid].status, res[rid].total_rows, res[rid].failed_rows) == ("ERROR", 0, 0)
        assert res[rid].error_message
    assert (res["rule_004"].total_rows, res["rule_004"].failed_rows, res["rule_004"].status) == (5, 0, "PASS")
    assert res["rule_005"].status == "PASS" and res["rule_006"].status == "FAIL"


def test_invalid_regex_and_unknown_type_stay_isolated(spark, seed):
    rules = [rule("bad", "regex_check", "customers", "email", {"pattern": "("}),
             rule("odd", "value_spread", "customers", "email", {}),
             rule("good", "range_check", "customers", "age", {"min_value": 18})]
    res = by_id(run_rules(spark, seed, rules))
    assert res["bad"].status == "ERROR" and "regular expression" in res["bad"].error_message
    assert res["odd"].status == "ERROR"
    assert (res["good"].total_rows, res["good"].failed_rows, res["good"].status) == (8, 0, "PASS")


ODD_PARAMETERS = [
    ("data_continuity", "employees", "id", {"increment": "two"}),
    ("data_continuity", "employees", "id", {"increment": 1.5}),
    ("data_continuity", "employees", "id", {"increment": [1]}),
    ("data_continuity", "employees", "id", {"start_value": "first"}),
    ("value_range", "customers", "age", {"min_value": "young"}),
    ("value_range", "customers", "age", {"max_value": {"years": 9}}),
    ("value_range", "transactions", "amount_usd", {"min_value": [1, 2]}),
    ("value_template", "customers", "email", {"pattern": "[a"}),
    ("data_type_check", "customers", "age", {"expected_type": "number of years"}),
    ("same_statistical_comparison", "table_a", "branch_code", {"table1": 5, "table2": {"table": "table_b"}}),
    ("same_statistical_comparison", "table_a", "branch_code", {"comparison_operator": "<>", "table2": {"table": "table_b"}}),
    ("same_statistical_comparison", "table_a", "branch_code", {"function": "size", "table2": {"table": "table_b"}}),
    ("same_statistical_comparison", "table_a", "branch_code", {"function": "map_keys", "table2": {"table": "table_b"}}),
    ("different_statistical_comparison", "table_a", None, {"table1": {"columns": 3}, "table2": {"table": "table_b", "columns": ["total"]}}),
    ("VALUE_RANGE", "customers", "age", {"min_value": 18}),
]


def test_aggregates_of_other_types_are_known(spark):
    assert all(function_exists(spark, name) for name in ("sum", "bool_and", "median", "STDDEV"))
    assert not any(function_exists(spark, name) for name in ("size", "flatten", "abs", "nothing_like_it", ""))


def test_alternative_parameter_names_are_honoured(spark, seed):
    r = rule("alt", "different_statistical_comparison", "table_a", "amount",
             {"comparison_operator": "=",
              "table1": {"table": "table_a", "schema_name": "public", "filter_condition": "branch_code = 'HUE001'",
                         "statistical_function1": "SUM"},
              "table2": {"table": "table_b", "column": "total", "filter": "branch_code = 'HUE001'",
                         "function": "SUM"}})
    row = by_id(run_rules(spark, seed, [r]))["alt"]
    assert (row.status, row.table1_stat, row.table2_stat) == ("PASS", "320.50", "320.50")


def test_summary_rates(spark, seed):
    rules = RULE_SET_A[:2] + [rule("warn", "value_template", "customers", "phone", {"pattern": PHONE}, "warning"),
                              rule("err", "value_range", "customers", "nope", {})]
    s = suite_summary(run_rules(spark, seed, rules), "golden").collect()[0]
    assert (s.total_rules, s.passed_rules, s.failed_rules, s.warning_rules, s.error_rules) == (4, 0, 3, 1, 1)
    assert (s.execution_rate, s.success_rate) == (75.0, 0.0)
    assert s.data_quality_score == pytest.approx(45.83, abs=0.005)


def test_table_names_resolve_like_rules_name_them(spark, seed):
    assert seed.table("PUBLIC.Transactions").count() == 8
    assert seed.table("transactions", "public").count() == 8
    with pytest.raises(UnknownTable):
        seed.table("audit.transactions")
    with pytest.raises(UnknownTable):
        seed.table("ledger")


def test_suggested_rule_set_runs_without_errors(spark, sf_small):
    from assayer.jobs.common import BANKING_TABLES, banking_catalog, read
    from assayer.jobs.profiles import run_suggested_catalog, suggested_rule_catalog

    tables = {name: read(spark, sf_small, name) for name in BANKING_TABLES}
    catalog = suggested_rule_catalog(spark, tables, "transactions")
    assert banking_catalog(spark, sf_small).has("transactions")
    results = run_suggested_catalog(spark, sf_small, catalog).collect()
    assert len(results) == catalog.count()
    assert [r.rule_id for r in results if r.status == "ERROR"] == []


def test_catalog_from_session_views(spark):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("ledger_view")
    tables = TableCatalog.from_spark_catalog(spark)
    assert tables.has("LEDGER_VIEW") and tables.table("public.ledger_view").count() == 1


def test_default_schema_prefix_in_rule_tables(spark, seed):
    r = rule("prefixed", "value_range", "public.customers", "age", {"min_value": 18})
    row = by_id(run_rules(spark, seed, [r]))["prefixed"]
    assert (row.status, row.total_rows) == ("PASS", 8)
    wrong = rule("elsewhere", "value_range", "audit.customers", "age", {"min_value": 18})
    assert by_id(run_rules(spark, seed, [wrong]))["elsewhere"].status == "ERROR"


def test_runtime_failures_are_isolated_when_running_eagerly(spark, seed):
    from assayer.plans.suite import run_rules_isolated

    # made-up rule whose side filter divides by zero on the data (an ANSI runtime error)
    failing = rule("div0", "different_statistical_comparison", "table_a", "amount",
                   {"comparison_operator": "=", "table1": {"table": "table_a", "filter": "amount / 0 > 1"},
                    "table2": {"table": "table_b", "column": "total"}})
    res = by_id(run_rules_isolated(spark, seed, RULE_SET_A + [failing]))
    assert res["div0"].status == "ERROR" and res["div0"].error_message
    assert {k: (r.total_rows, r.failed_rows, r.passed_rows, r.status) for k, r in res.items() if k != "div0"} == EXPECTED_A


def test_summary_of_an_empty_run_has_null_rates(spark):
    from assayer.plans.suite import SUITE_SCHEMA

    s = suite_summary(spark.createDataFrame([], SUITE_SCHEMA), "none").collect()[0]
    assert (s.total_rules, s.passed_rules, s.error_rules) == (0, 0, 0)
    assert (s.execution_rate, s.success_rate, s.data_quality_score) == (None, None, None)


def test_summary_rounds_half_away_from_zero(spark):
    from assayer.plans.summary import percent
    from pyspark.sql import functions as F

    row = spark.range(1).select(percent(F.lit(1), F.lit(8)).alias("a"), percent(F.lit(1), F.lit(3)).alias("b"),
                                percent(F.lit(2), F.lit(3)).alias("c")).first()
    assert (row.a, row.b, row.c) == (12.5, 33.33, 66.67)


def test_user_sql_may_name_the_default_schema(spark, seed):
    from assayer.sources.query import source_query

    row = source_query(spark, seed, "SELECT count(*) AS n, 'public.customers' AS t FROM public.customers WHERE age > 50").first()
    assert (row.n, row.t) == (4, "public.customers")
