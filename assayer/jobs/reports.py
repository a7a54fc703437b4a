"""Jobs that store rule results: result folders, history and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.jobs.common import banking_catalog
from assayer.plans import report as RP
from assayer.plans.rules import rules_from_catalog
from assayer.plans.suite import run_rules_isolated
from assayer.session import new_work_dir
from assayer.sources.tables import TableCatalog

#: Runs and the day (midnight UTC) before which their rows were created.
PERIODS = {"r1": "2024-07-01", "r2": "2025-01-01", "r3": "2025-07-01", "r4": "2026-01-01"}


def core_run(spark: SparkSession, data_dir: str):
    tables = banking_catalog(spark, data_dir)
    rules = rules_from_catalog(tables.table("rule_catalog"), rule_set="core")
    return tables, rules, run_rules_isolated(spark, tables, rules)


def store_core_results(spark: SparkSession, data_dir: str, path: str | None = None, run_id: str = "run-core",
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the core set, store its results partitioned by table and run, and read them back."""
    path = path or new_work_dir(spark, "results")
    _, rules, results = core_run(spark, data_dir)
    RP.write_results(results, RP.rule_tables(spark, rules), path, run_id, run_ts)
    stored = RP.read_results(spark, path).where(F.col("run_id") == run_id)
    return stored.select("run_id", "run_ts", "table_name", "rules_count", "rule_id", "status", "total_rows",
                         "failed_rows", "passed_rows")


def core_history(spark: SparkSession, data_dir: str, path: str, run_id: str) -> None:
    """Append one core-set run to the history table at ``path``."""
    _, _, results = core_run(spark, data_dir)
    RP.append_history(results, path, run_id)


def verdict_changes_by_period(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Run the core and table_a rules on the data as of four dates, and return what changed between runs.

    Each run's results go to the history table at ``path``, from which the
    changes are found. Branches are read whole in every run.
    """
    path = path or new_work_dir(spark, "history")
    tables = banking_catalog(spark, data_dir)
    catalog = tables.table("rule_catalog")
    rules = [r for rule_set in ("core", "table_a") for r in rules_from_catalog(catalog, rule_set=rule_set)]
    for run_id, until in PERIODS.items():
        end = F.lit(dt.datetime.fromisoformat(until).replace(tzinfo=dt.timezone.utc))
        seen = {}
        for name in tables.names():
            table = tables.table(name)
            dated = "created_at" in table.columns and name not in ("branches", "rule_catalog")
            seen[name] = table.where(F.col("created_at") < end) if dated else table
        RP.append_history(run_rules_isolated(spark, TableCatalog(spark, seen), rules), path, run_id, dt.datetime.fromisoformat(until).replace(tzinfo=dt.timezone.utc))
    return RP.verdict_changes(RP.read_history(spark, path))


def core_report(spark: SparkSession, data_dir: str, path: str | None = None, run_id: str = "report-core",
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the core set and its complex rules, write the report files, return the summary."""
    path = path or new_work_dir(spark, "report")
    tables, rules, results = core_run(spark, data_dir)
    return RP.write_report(spark, results, RP.rule_tables(spark, rules), tables.table("complex_rules"), "core",
                           [r.rule_id for r in rules], path, run_id, run_ts)
