"""Per-file checks of uploaded CSV files.

Each uploaded file is validated as its own table: amounts within 100 to
10,000, branch codes in the branch format, and transaction ids forming a
1, 2, 3 sequence. All files are checked in one distributed pass grouped by
file name, so a folder of thousands of files is one job, and one file holding
a third of all rows is reduced map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators import checks as C

# The branch code format: two or three capitals and three digits.
BRANCH_PATTERN = r"^[A-Z]{2,3}\d{3}$"
UPLOAD_RESULT_COLUMNS = ["file_name", "rule_id", "status", "total_rows", "failed_rows", "passed_rows"]


def validate_uploads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: amount range, branch format and id sequence results.

    ``records`` are typed upload rows with a file_name; ``files`` lists every
    file_name (so a file without records still gets its three results). All
    three rules are per-file aggregates over one ``groupBy(file_name)`` pass,
    except the sequence, which runs the bucketed neighbour method per file.
    """
    amount = C.range_check(records, "amount_usd", 100, 10000)
    branch = C.pattern_check(records, "branch_code", BRANCH_PATTERN)
    row_rules = records.groupBy("file_name").agg(
        F.count_if(amount.scope).alias("a_t"), F.count_if(amount.scope & amount.violation).alias("a_f"),
        F.count_if(branch.scope).alias("b_t"), F.count_if(branch.scope & branch.violation).alias("b_f"),
    )
    seq = per_file_sequence(records)
    every = files.select("file_name").distinct()
    per_file = every.join(row_rules, "file_name", "left").join(seq, "file_name", "left")
    z = F.lit(0).cast("long")
    rows = F.array(
        F.struct(F.lit("amount_range").alias("rule_id"), F.coalesce("a_t", z).alias("total_rows"),
                 F.coalesce("a_f", z).alias("failed_rows"), F.lit(False).alias("empty_passes")),
        F.struct(F.lit("branch_format").alias("rule_id"), F.coalesce("b_t", z).alias("total_rows"),
                 F.coalesce("b_f", z).alias("failed_rows"), F.lit(False).alias("empty_passes")),
        F.struct(F.lit("id_sequence").alias("rule_id"), F.coalesce("s_t", z).alias("total_rows"),
                 F.coalesce("s_f", z).alias("failed_rows"), F.lit(True).alias("empty_passes")),
    )
    return C.with_status(per_file.select("file_name", F.inline(rows))).select(*UPLOAD_RESULT_COLUMNS)


def per_file_sequence(records: DataFrame) -> DataFrame:
    """(file_name, s_t, s_f): id-sequence totals and breaks of each file, grouped by file."""
    keys = records.select("file_name", F.col("transaction_id").cast("long").alias("_v"))
    summary = keys.groupBy("file_name", F.col("_v").alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    own = F.struct(F.col("g").alias("k"), F.lit(1).alias("own"), F.lit(0).alias("pred"), F.col("n").alias("n"))
    nxt = F.struct(F.try_add(F.col("g"), F.lit(1).cast("long")).alias("k"), F.lit(0).alias("own"),
                   F.lit(1).alias("pred"), F.lit(0).cast("long").alias("n"))
    pairs = summary.select("file_name", F.inline(F.array(own, F.when(F.col("g").isNotNull(), nxt)))).where(
        F.col("own").isNotNull() & ~((F.col("pred") == 1) & F.col("k").isNull()))
    per_key = pairs.groupBy("file_name", "k").agg(F.sum("n").alias("n"), F.max("own").alias("own"),
                                                  F.max("pred").alias("pred"))
    present = (F.col("own") == 1) & F.col("k").isNotNull()
    tot = per_key.groupBy("file_name").agg(
        F.sum("n").alias("s_t"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).alias("nonnull"),
        F.count_if(present).alias("nonempty"),
        F.count_if(present & (F.col("pred") == 0)).alias("runs"),
    )
    failed = F.col("nonnull") - F.col("nonempty") + F.greatest(F.col("runs") - 1, F.lit(0))
    return tot.select("file_name", F.col("s_t").cast("long").alias("s_t"), failed.cast("long").alias("s_f"))


