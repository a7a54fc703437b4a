"""Command line: run a rule set, validate a rule catalog, or profile a table.

    python -m assayer run --data DIR --tables t1,t2 [--rule-set core] [--rules JSON_DIR] [--out PATH --run-id ID]
    python -m assayer validate --data DIR --tables t1,t2
    python -m assayer profile --data DIR --table transactions [--approx]

Tables are Parquet folders or files ``DIR/<name>.parquet``; the rule catalog
is the table named by ``--catalog`` (default ``rule_catalog``). Results are
printed, and with ``--out`` stored partitioned by table and run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _session() -> SparkSession:
    return (SparkSession.builder.appName("assayer")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def _catalog(spark: SparkSession, args):
    from assayer.sources.tables import TableCatalog

    names = [t.strip() for t in args.tables.split(",") if t.strip()]
    if args.catalog not in names:
        names.append(args.catalog)
    return TableCatalog.from_folder(spark, args.data, names)


def run(args) -> int:
    from assayer.plans import report
    from assayer.plans.rules import rules_from_catalog
    from assayer.plans.suite import run_rules_isolated
    from assayer.plans.summary import suite_summary

    spark = _session()
    tables = _catalog(spark, args)
    if args.rules:
        from assayer.plans.rules import rule_from_row
        from assayer.sources.rule_files import read_rule_files

        files = read_rule_files(spark, args.rules)
        if args.rule_set:
            files = files.where(F.col("rule_set") == args.rule_set)
        rules = [rule_from_row(r.asDict()) for r in files.where(F.col("enabled")).collect()]
    else:
        rules = rules_from_catalog(tables.table(args.catalog), rule_set=args.rule_set)
    results = run_rules_isolated(spark, tables, rules, primary_table=args.primary_table)
    if args.out:
        report.write_results(results, report.rule_tables(spark, rules, args.primary_table), args.out, args.run_id)
        results = report.read_results(spark, args.out).where(F.col("run_id") == args.run_id)
    results.orderBy("rule_id").show(args.limit, truncate=False)
    suite_summary(results, args.rule_set).show(truncate=False)
    return 0


def validate(args) -> int:
    from assayer.plans.rules import rules_from_catalog
    from assayer.plans.validate import validate_rules

    spark = _session()
    tables = _catalog(spark, args)
    rules = rules_from_catalog(tables.table(args.catalog), enabled_only=False)
    validate_rules(spark, tables, rules).orderBy("rule_id").show(args.limit, truncate=False)
    return 0


def profile(args) -> int:
    from assayer.operators.profile import profile as profile_table

    spark = _session()
    df = spark.read.parquet(f"{args.data.rstrip('/')}/{args.table}.parquet")
    profile_table(spark, df, args.table, approx=args.approx).orderBy("ordinal").show(args.limit, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assayer", description="Data-accuracy checks on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "validate"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder holding <table>.parquet")
        p.add_argument("--tables", required=True, help="comma-separated table names")
        p.add_argument("--catalog", default="rule_catalog", help="rule catalog table name")
        p.add_argument("--limit", type=int, default=1000, help="rows to print")
        if name == "run":
            p.add_argument("--rule-set", default=None, help="rule set to run (all when omitted)")
            p.add_argument("--rules", default=None, help="folder of JSON rule set files to run instead of the catalog")
            p.add_argument("--primary-table", default=None, help="run single-table rules on this table")
            p.add_argument("--out", default=None, help="folder for stored results")
            p.add_argument("--run-id", default="run", help="run id for stored results")
    p = sub.add_parser("profile")
    p.add_argument("--data", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--approx", action="store_true", help="estimate distinct counts with HLL sketches")
    p.add_argument("--limit", type=int, default=1000)
    args = parser.parse_args(argv)
    return {"run": run, "validate": validate, "profile": profile}[args.command](args)


if __name__ == "__main__":
    sys.exit(main())
