"""Shared pieces of the banking jobs: the table catalog of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.sources.tables import TableCatalog

# The eleven tables a banking data-quality deployment holds, in this order.
BANKING_TABLES = (
    "transactions",
    "customers",
    "employees",
    "table_a",
    "table_b",
    "overdue_loan_payments",
    "transaction_summary",
    "branches",
    "upload_lines",
    "rule_catalog",
    "complex_rules",
)


def banking_catalog(spark: SparkSession, data_dir: str) -> TableCatalog:
    """Catalog of the banking tables stored as ``<data_dir>/<name>.parquet``."""
    return TableCatalog.from_folder(spark, data_dir, BANKING_TABLES)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
