"""CSV upload parsing, rule files, profiles and suggestions on small inputs built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from assayer.functions.text import numeric_order
from assayer.operators import profile as PR
from assayer.operators import suggest as SG
from assayer.operators.uploads import validate_uploads
from assayer.sources import csv_lines as CL
from assayer.sources.rule_files import RULE_COLUMNS, read_rule_files

HEADER = "transaction_id,amount_usd,customer_id,transaction_date,branch_code,description"


def upload(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_upload_lines_parse_strictly(spark):
    lines = upload(spark, [
        "﻿" + HEADER,
        '1,100.50,7,2024-01-05,HCM001,"rent, ""May"""',
        "2,NA,,2025-02-30,HN001",
        '3,"1,234.50",8,15/01/2024,DN001,x,extra,fields',
        "",
        "x,-5,9,2024-02-29,,y",
        "2,NA,,2025-02-30,HN001",
    ])
    got = {r.line_no: r for r in CL.parse_upload_lines(lines).collect()}
    assert sorted(got) == [2, 3, 4, 6, 7]
    assert (got[2].amount_usd, got[2].transaction_date, got[2].description) == (
        Decimal("100.50"), dt.date(2024, 1, 5), 'rent, "May"')
    assert (got[3].amount_usd, got[3].customer_id, got[3].transaction_date, got[3].description) == (
        None, None, None, None)
    assert (got[4].amount_usd, got[4].transaction_date, got[4].description) == (None, None, "x")
    assert (got[6].transaction_id, got[6].amount_usd, got[6].branch_code) == (None, Decimal("-5.00"), None)


def test_upload_validation_per_file_including_empty_files(spark):
    lines = upload(spark, [HEADER, "1,50,1,2024-01-01,HCM001,a", "2,500,1,2024-01-01,hcm001,b",
                           "2,500,1,2024-01-01,HCM001,b", "5,,1,2024-01-01,HN001,c", ",100,1,2024-01-01,,d"])
    lines = lines.unionByName(upload(spark, [HEADER], name="empty.csv"))
    res = {(r.file_name, r.rule_id): (r.total_rows, r.failed_rows, r.status)
           for r in validate_uploads(CL.parse_upload_lines(lines), lines).collect()}
    assert res[("f.csv", "amount_range")] == (4, 1, "FAIL")
    assert res[("f.csv", "branch_format")] == (4, 1, "FAIL")
    assert res[("f.csv", "id_sequence")] == (5, 2, "FAIL")
    assert res[("empty.csv", "amount_range")] == (0, 0, "FAIL")
    assert res[("empty.csv", "id_sequence")] == (0, 0, "PASS")


def test_inferred_profile_classes(spark):
    lines = upload(spark, ["a,b,c,d", "1,2024-01-01,x,", "-2.5,2024-02-30,y,NA", "10,2024-03-01,,"])
    width = CL.header_width(lines)
    names = CL.header_names(lines, width)
    fields = CL.split_fields(F.col("line"), width)
    recs = CL.data_lines(lines).select("file_name", fields.alias("_f"))
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), CL.null_tokens(F.col(f"_f._c{i}")).alias("value"))
                      for i in range(width)])
    per_field = recs.select("file_name", F.inline(cells)).join(names, ["file_name", "ordinal"])
    prof = {r.column_name: r for r in PR.inferred_profile(per_field, ["file_name", "column_name"]).collect()}
    assert (prof["a"].type_class, prof["a"].min_value, prof["a"].max_value) == ("numeric", "-2.5", "10")
    assert prof["b"].type_class == "text"
    assert (prof["c"].type_class, prof["c"].null_count, prof["c"].nullable) == ("text", 1, True)
    assert (prof["d"].type_class, prof["d"].null_count, prof["d"].unique_count) == ("text", 3, 0)


def test_rule_files_drop_connection_settings(spark):
    folder = tempfile.mkdtemp(prefix="assayer-rules-")
    body = {"name": "s1", "description": "d",
            # made up for the test: credentials that must never be read
            "data_source": {"type": "mysql", "connection_params": {"password": "made-up-secret"}},
            "rules": [{"id": "a", "name": "A", "type": "range_check", "table": "t", "target_column": "x",
                       "parameters": {"min_value": 1}},
                      {"id": "b", "name": "B", "rule_type": "regex_check", "table": "t", "target_column": "y",
                       "parameters": {"pattern": "^x"}, "severity": "warning", "enabled": False}]}
    with open(os.path.join(folder, "s1.json"), "w", encoding="utf-8") as fh:
        json.dump(body, fh)
    got = {r.rule_id: r for r in read_rule_files(spark, folder).collect()}
    assert list(read_rule_files(spark, folder).columns) == RULE_COLUMNS
    assert (got["a"].rule_type, got["a"].severity, got["a"].enabled) == ("range_check", "error", True)
    assert json.loads(got["a"].parameters) == {"min_value": 1}
    assert (got["b"].severity, got["b"].enabled, got["b"].rule_set) == ("warning", False, "s1")
    assert "made-up-secret" not in str([tuple(r) for r in got.values()])


def test_profile_counts_and_samples(spark):
    rows = [(i, f"v{i % 13}", None if i % 4 == 0 else Decimal(i) / 4, dt.datetime(2024, 1, 1, 0, 0, i % 60))
            for i in range(40)]
    df = spark.createDataFrame(rows, "id int, code string, amount decimal(10,2), ts timestamp")
    prof = {r.column_name: r for r in PR.profile(spark, df, "t").collect()}
    assert (prof["id"].unique_count, prof["id"].min_value, prof["id"].max_value) == (40, "0", "39")
    assert (prof["code"].unique_count, len(prof["code"].sample_values)) == (13, 10)
    assert (prof["amount"].null_count, prof["amount"].min_value, prof["amount"].nullable) == (10, "0.25", True)
    assert prof["ts"].max_value == "2024-01-01 00:00:39.000000"
    assert all(len(set(r.sample_values)) == min(10, r.unique_count) for r in prof.values())
    approx = {r.column_name: r.approx_unique_count for r in PR.approx_distinct_profile(df).collect()}
    assert all(abs(approx[c] - prof[c].unique_count) <= 0.05 * prof[c].unique_count for c in approx)


def test_column_suggestions(spark):
    prof = spark.createDataFrame(
        [("t", "customer_id", "numeric", 0, "1", "9"), ("t", "Email", "text", 3, "a", "b"),
         ("t", "paid", "text", 0, None, None), ("t", "when", "datetime", 1, "2024-01-01", "2024-02-01")],
        "table_name string, column_name string, type_class string, null_count long, min_value string, "
        "max_value string")
    got = {(r.target_column, r.rule_type): r.parameters for r in SG.column_rules(prof).collect()}
    assert set(got) == {("customer_id", "null_check"), ("customer_id", "range_check"),
                        ("customer_id", "duplicate_check"), ("Email", "regex_check"),
                        ("paid", "null_check"), ("paid", "duplicate_check")}
    assert json.loads(got[("customer_id", "range_check")]) == {"min_value": 1, "max_value": 9}
    assert json.loads(got[("Email", "regex_check")])["pattern"] == SG.EMAIL_PATTERN


def test_cross_table_suggestions(spark):
    listing = spark.createDataFrame(
        [("p", "id", 1), ("p", "branch", 2), ("p", "total_value", 3), ("p", "amount", 4), ("p", "created_at", 5),
         ("q", "branch", 1), ("q", "Branch", 2), ("q", "cost", 3), ("q", "created_at", 4), ("r", "x", 1)],
        "table_name string, column_name string, ordinal int")
    shared = {(r.target_column, r.table2) for r in SG.shared_column_rules(listing, "p").collect()}
    assert shared == {("branch", "q")}
    amounts = [tuple(r)[:3] for r in SG.amount_rules(listing, "p").collect()]
    assert amounts == [("q", "total_value", "cost")]


def test_csv_files_read_like_upload_lines(spark):
    from assayer.sources.csv_files import read_csv_files

    lines = [HEADER, '1,100.50,7,2024-01-05,HCM001,"rent, ""May"""', "2,NA,,2025-02-30,HN001",
             '3,"1,234.50",8,15/01/2024,DN001,x,extra', "", "x,-5,9,2024-02-29,,y"]
    folder = tempfile.mkdtemp(prefix="assayer-csv-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    from tests.conftest import canonical_rows

    from_files = canonical_rows(read_csv_files(spark, folder).collect())
    from_lines = canonical_rows(tuple(r)[:1] + tuple(r)[2:] for r in CL.parse_upload_lines(upload(spark, lines)).collect())
    assert from_files == from_lines


def test_null_tokens_are_configurable(spark):
    lines = upload(spark, [HEADER, "1,N/A,2,2024-01-01,-,NA"])
    row = CL.parse_upload_lines(lines, tokens=("NA", "N/A", "-")).first()
    assert (row.amount_usd, row.branch_code, row.description) == (None, None, None)
    assert CL.parse_upload_lines(lines).first().branch_code == "-"


def test_command_line_runs_a_rule_set(spark, sf_small, capsys):
    from assayer.cli import main

    tables = "transactions,customers,employees,table_a,table_b,overdue_loan_payments,transaction_summary"
    assert main(["run", "--data", sf_small, "--tables", tables, "--rule-set", "core", "--limit", "20"]) == 0
    out = capsys.readouterr().out
    assert "r_core_001" in out and "data_quality_score" in out


def test_cheap_samples_give_min_ten_distinct_values(spark):
    rows = [(i, i % 3, f"t{i % 500}", None) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b int, c string, d string")
    got = {r.column_name: r.sample_values for r in PR.cheap_sample_values(spark, df).collect()}
    assert {k: len(set(v or [])) for k, v in got.items() if k != "d"} == {"a": 10, "b": 3, "c": 10}
    assert not got.get("d")
    assert set(got["b"]) == {"0", "1", "2"}
    # Tasks that see only a few of a column's values, and some that see none.
    spread = {r.column_name: r.sample_values for r in PR.cheap_sample_values(spark, df.limit(12).repartition(30)).collect()}
    assert {k: len(set(v)) for k, v in spread.items()} == {"a": 10, "b": 3, "c": 10}
    assert PR.cheap_sample_values(spark, df.limit(0)).count() == 0


def test_rules_from_files_run_like_catalog_rules(spark, sf_small):
    from assayer.jobs.common import banking_catalog
    from assayer.plans.rules import rule_from_row, rules_from_catalog
    from assayer.plans.suite import run_rules

    tables = banking_catalog(spark, sf_small)
    catalog = tables.table("rule_catalog").where("rule_set = 'core'")
    folder = tempfile.mkdtemp(prefix="assayer-core-")
    rules = []
    for r in catalog.orderBy("rule_id").collect():
        rules.append({"id": r.rule_id, "name": r.rule_name, "type": r.rule_type, "table": r.table_name,
                      "target_column": r.target_column, "parameters": json.loads(r.parameters),
                      "severity": r.severity})
    with open(os.path.join(folder, "core.json"), "w", encoding="utf-8") as fh:
        json.dump({"name": "core", "rules": rules}, fh)
    from_files = [rule_from_row(r.asDict()) for r in read_rule_files(spark, folder).collect()]
    a = sorted(tuple(r) for r in run_rules(spark, tables, from_files).drop("rule_set").collect())
    b = sorted(tuple(r) for r in run_rules(spark, tables, rules_from_catalog(catalog)).drop("rule_set").collect())
    assert a == b


def test_catalog_profiles_keep_tables_apart(spark):
    a = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "id int, code string")
    b = spark.createDataFrame([(1,), (1,)], "id int")
    exact = {(r.table_name, r.column_name): r for r in PR.profile_tables(spark, {"a": a, "b": b}).collect()}
    assert (exact[("a", "id")].unique_count, exact[("b", "id")].unique_count) == (3, 1)
    assert sorted(exact[("a", "id")].sample_values) == ["1", "2", "3"] and exact[("b", "id")].sample_values == ["1"]
    assert (exact[("a", "code")].unique_count, exact[("a", "code")].null_count) == (1, 1)
    approx = {(r.table_name, r.column_name): r for r in
              PR.profile_tables(spark, {"a": a, "b": b}, approx=True).collect()}
    assert (approx[("a", "id")].unique_count, approx[("b", "id")].unique_count) == (3, 1)
    assert approx[("b", "id")].sample_values == ["1"]


def test_command_line_validates_and_profiles(spark, sf_small, capsys):
    from assayer.cli import main

    assert main(["validate", "--data", sf_small, "--tables", "transactions,customers,employees,table_a,table_b,"
                 "overdue_loan_payments,transaction_summary", "--limit", "400"]) == 0
    out = capsys.readouterr().out
    assert "r_edge_002" in out and "invalid regular expression" in out
    assert main(["profile", "--data", sf_small, "--table", "customers", "--approx"]) == 0
    assert "customer_id" in capsys.readouterr().out


def test_long_numbers_in_text_are_ordered_by_value(spark):
    numbers = ["0.00000000001", "0.00000000003", "-0.55", "-0.5", "-0", "0.0", "007", "7.10", "7.1000001", "9" * 31, "1" + "0" * 31, "-" + "9" * 40, "-12", "-3", "12", "3", "-0.05"]
    frame = spark.createDataFrame([(x,) for x in numbers], "t string").repartition(3)
    found = [r.t for r in frame.orderBy(numeric_order(F.col("t"))).collect()]
    assert [Decimal(x) for x in found] == sorted(map(Decimal, numbers))
    cells = frame.select(F.lit(1).alias("g"), F.col("t").alias("value"))
    row = PR.inferred_profile(cells.where("length(t) > 30 OR t LIKE '0.000%'"), ["g"]).first()
    assert (row.min_value, row.max_value, row.type_class) == ("-" + "9" * 40, "1" + "0" * 31, "numeric")


def test_distinct_counts_and_examples_of_every_type(spark):
    draw = random.Random(8)
    rows = []
    for i in range(400):
        n = draw.choice([None, draw.randint(-300, 300), -2**63, 2**63 - 1])
        rows.append((n, draw.choice([None, 1, 2, -3]), None if n is None else Decimal(n % 997 - 500) / 100, Decimal(i % 7), dt.date(2024, 1, 1) + dt.timedelta(days=i % 90),
                     dt.datetime(1969, 12, 31, 23, 59, 59, i % 50), float(i % 13), f"v{i % 21}", i % 2 == 0, [i % 5]))
    df = spark.createDataFrame(rows, "a bigint, b tinyint, c decimal(18,2), d decimal(38,0), e date, f timestamp, g double, h string, i boolean, j array<int>").repartition(3)
    found = {r.column_name: r for r in PR.profile(spark, df).collect()}
    tz = PR.session_time_zone(spark)
    for field in df.schema.fields:
        texts = {r[0] for r in df.select(PR.value_text(F.col(field.name), field.dataType, tz)).distinct().collect()} - {None}
        row = found[field.name]
        assert row.unique_count == len(texts), field
        assert len(set(row.sample_values)) == len(row.sample_values) == min(10, len(texts)) and set(row.sample_values) <= texts, field
    nothing = PR.profile(spark, df.limit(0)).collect()
    assert len(nothing) == 10 and all(r.unique_count == 0 and r.sample_values is None for r in nothing)
