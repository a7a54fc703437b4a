"""Streams over small landing folders, and report writes that replace their own runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from assayer.plans import report as RP


def landing_with_batches(spark, batches, schema):
    folder = tempfile.mkdtemp(prefix="assayer-landing-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def as_files(folder):
    """Move each written part file to the top of the landing folder (one file per batch)."""
    flat = tempfile.mkdtemp(prefix="assayer-flat-")
    i = 0
    for sub in sorted(os.listdir(folder)):
        for name in sorted(os.listdir(os.path.join(folder, sub))):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, sub, name), os.path.join(flat, f"b{i:03d}.parquet"))
                i += 1
    return flat


def test_rewriting_a_run_replaces_its_rows(spark):
    path = tempfile.mkdtemp(prefix="assayer-results-") + "/results"
    res = spark.createDataFrame(
        [("r1", "s", "n", "value_range", "error", "PASS", 5, 0, 5, None, None, None),
         ("r2", "s", "n", "value_range", "error", "FAIL", 5, 1, 4, None, None, None)],
        "rule_id string, rule_set string, rule_name string, rule_type string, severity string, status string, "
        "total_rows bigint, failed_rows bigint, passed_rows bigint, table1_stat string, table2_stat string, "
        "error_message string")
    tables = spark.createDataFrame([("r1", "t1"), ("r2", "t2")], "rule_id string, table_name string")
    RP.write_results(res, tables, path, "run-a")
    RP.write_results(res, tables, path, "run-b")
    RP.write_results(res.where("rule_id = 'r1'"), tables, path, "run-a")
    back = RP.read_results(spark, path)
    assert back.where("run_id = 'run-b'").count() == 2
    run_a = back.where("run_id = 'run-a'").collect()
    assert [(r.rule_id, r.table_name, r.rules_count) for r in run_a] == [("r1", "t1", 1)]
    # Any reader of the folder finds each run once, however odd a table's name is.
    odd = spark.createDataFrame([("r1", "a b/c%20:é")], "rule_id string, table_name string")
    RP.write_results(res.where("rule_id = 'r1'"), odd, path, "run-a")
    RP.write_results(res, tables, path, "run-a")
    plain = spark.read.parquet(path)
    assert sorted((r.run_id, r.rule_id, r.table_name) for r in plain.collect()) == [(run, f"r{i}", f"t{i}") for run in ("run-a", "run-b") for i in (1, 2)]
    # A write stopped after storing its whole copy shows nothing yet, and is finished later.
    whole = spark.read.parquet(f"{path}/{RP.WRITES}").where("run_id = 'run-b' AND rule_id = 'r2'")
    whole = spark.createDataFrame(whole.collect(), whole.schema)
    RP._overwrite_partitions(whole, f"{path}/{RP.WRITES}", ["run_id"])
    assert spark.read.parquet(path).where("run_id = 'run-b'").count() == 2
    for _ in range(2):
        RP.publish_results(spark, path, "run-b")
        assert [r.rule_id for r in spark.read.parquet(path).where("run_id = 'run-b'").collect()] == ["r2"]
    history = tempfile.mkdtemp(prefix="assayer-history-") + "/h"
    RP.append_history(res, history, "x")
    RP.append_history(res, history, "x")
    RP.append_history(res, history, "007")
    assert {r.run_id for r in RP.read_history(spark, history).collect()} == {"x", "007"}
    assert RP.read_history(spark, history).groupBy("run_id").count().orderBy("run_id").collect()[0][1] == 2
    assert RP.read_history(spark, history).count() == 4


def test_results_round_trip_as_json(spark):
    path = tempfile.mkdtemp(prefix="assayer-json-") + "/results"
    res = spark.createDataFrame(
        [("r1", "s", "n", "value_range", "error", "FAIL", 5, 1, 4, "1.50", None, None)],
        "rule_id string, rule_set string, rule_name string, rule_type string, severity string, status string, "
        "total_rows bigint, failed_rows bigint, passed_rows bigint, table1_stat string, table2_stat string, "
        "error_message string")
    tables = spark.createDataFrame([("r1", "t1")], "rule_id string, table_name string")
    RP.write_results(res, tables, path, "007", fmt="json")
    RP.write_results(res, tables, path, "007", fmt="json")
    back = RP.read_results(spark, path, fmt="json").collect()
    assert [(r.run_id, r.rule_id, r.table1_stat, r.failed_rows, r.table_name) for r in back] == [
        ("007", "r1", "1.50", 1, "t1")]


def test_uploads_read_in_parts_equal_whole_files(spark, tmp_path):
    from assayer.operators.uploads import validate_uploads
    from assayer.sources.csv_lines import parse_upload_lines
    from assayer.streaming import uploads as U

    header = "transaction_id,amount_usd,customer_id,transaction_date,branch_code,description"
    # made-up uploads: a long one, one with Windows line ends, and one without records
    files = {"long one.csv": [header] + [f"{i},{i},1,2024-01-01,HCM001,text" for i in range(1, 400) if i != 77],
             "b.csv": [header + "\r", "5,200,1,2024-01-01,hcm1,x\r", "\r"], "c.csv": [header]}
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
    rows = [(name, i, line.rstrip("\r")) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    whole = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    expected = sorted(tuple(r) for r in validate_uploads(parse_upload_lines(whole), whole).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        U.upload_stream(spark, str(tmp_path / "in"), str(tmp_path / "marks"), str(tmp_path / "out")).awaitTermination()
        found = sorted(tuple(r) for r in U.upload_results(spark, str(tmp_path / "out")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == expected and len(found) == 9
