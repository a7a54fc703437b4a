"""Validate CSV files as they land in an upload folder.

The folder is watched by Spark's file source, which records every file it
has taken in the query's checkpoint, so each file is processed once, also
across restarts. Files are read line by line, and large ones in several
parts, so no file has to fit into one task's memory; each micro-batch then
runs the per-file checks of ``operators.uploads`` and writes its results
idempotently. Files of zero bytes hold no header and have no results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.operators.uploads import validate_uploads
from assayer.sources.csv_lines import parse_upload_lines
from assayer.streaming.checks import _start
from assayer.streaming.sinks import read_log, write_batch


def decoded_name(name: Column) -> Column:
    """A file's name as users see it; Spark reports it percent-encoded."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def landing_files(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """(file_path, file_name, part_start, line) for each line of each new file in ``landing``."""
    return (spark.readStream.format("text").option("lineSep", "\n")
            .option("maxFilesPerTrigger", int(max_files_per_trigger)).load(landing)
            .select("_metadata.file_path", decoded_name(F.col("_metadata.file_name")).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("part_start"), F.regexp_replace("value", "\r$", "").alias("line")))


def file_lines(batch: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of a micro-batch, where headers have number 1 and all other lines 2.

    The parts of a file are read at the same time, so further numbers are not
    known. The header is the first line of the part that starts the file. There
    is one per file, and a micro-batch holds a limited number of files.
    """
    lines = batch.withColumn("_at", F.monotonically_increasing_id())
    headers = lines.where("part_start = 0").groupBy("file_path").agg(F.min("_at").alias("_header"))
    number = F.when(F.col("_at") == F.col("_header"), 1).otherwise(2).cast("long")
    return lines.join(F.broadcast(headers), "file_path").select("file_name", number.alias("line_no"), "line")


def upload_stream(spark: SparkSession, landing: str, checkpoint: str, output: str, max_files_per_trigger: int = 1000,
                  **trigger) -> StreamingQuery:
    """Start validating files landing in ``landing``; results go to ``output``."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch)
        write_batch(validate_uploads(parse_upload_lines(lines), lines), output, batch_id)

    return _start(landing_files(spark, landing, max_files_per_trigger), "append", handler, checkpoint, **trigger)


def upload_results(spark: SparkSession, output: str) -> DataFrame:
    log = read_log(spark, output, "file_name string, rule_id string, status string, total_rows bigint, "
                                  "failed_rows bigint, passed_rows bigint")
    return log.drop("batch_id")
