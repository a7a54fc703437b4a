"""Streaming rule jobs over the transactions table read as a stream.

Each job starts a stream over the table (in storage order), runs it until
all available input is processed, and returns the results read back from
its sink. Checkpoints and sinks live in a new folder under the session's
shared folder, so every call is an independent run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators import checks as C
from assayer.operators import continuity as K
from assayer.plans.rules import rules_from_catalog
from assayer.plans.suite import row_check
from assayer.session import new_work_dir
from assayer.streaming import checks as S


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/output"


def _transactions(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/transactions.parquet"


def streamed_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rules r_core_001 (amount range) and r_edge_009 (customer not null) as running counts."""
    stream = S.table_stream(spark, _transactions(data_dir))
    rules = rules_from_catalog(spark.read.parquet(f"{data_dir.rstrip('/')}/rule_catalog.parquet"),
                               rule_ids=["r_core_001", "r_edge_009"])
    checks = [row_check(stream, r) for r in rules]
    checkpoint, output = _paths(spark, "row-checks")
    S.row_check_stream(stream, checks, checkpoint, output).awaitTermination()
    return S.row_check_results(spark, output).select(F.col("check").alias("rule_id"), "status", "total_rows",
                                                     "failed_rows", "passed_rows")


def streamed_daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked and failed by the amount range, per UTC day of created_at."""
    stream = S.table_stream(spark, _transactions(data_dir))
    check = C.range_check(stream, "amount_usd", 100, 10000)
    checkpoint, output = _paths(spark, "daily-amounts")
    S.daily_range_stream(stream, "created_at", check, checkpoint, output).awaitTermination()
    return S.daily_range_results(spark, output)


def streamed_creation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps over 3,600 s between consecutive created_at values, rows arriving in any order."""
    stream = S.table_stream(spark, _transactions(data_dir))
    dtype = C.column_type(stream, "created_at")
    checkpoint, output = _paths(spark, "creation-gaps")
    width = K.gap_micros(3600)
    S.continuity_stream(stream, K.time_key(F.col("created_at"), dtype), width, checkpoint, output).awaitTermination()
    return S.gap_results(spark, output, 3600)


def streamed_id_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction id continuity over the stream; repeated deliveries count as duplicates.

    The state is one id bitmap per 32,768 ids (at most 4 KB each), whatever
    the number of rows and repeated deliveries.
    """
    stream = S.table_stream(spark, _transactions(data_dir))
    dtype = C.column_type(stream, "transaction_id")
    checkpoint, output = _paths(spark, "id-sequence")
    S.sequence_bitmap_stream(stream, K.sequence_key(F.col("transaction_id"), dtype), checkpoint,
                             output).awaitTermination()
    return S.bitmap_sequence_results(spark, output)
