"""Delivered batches: are they what was announced, and what do they change?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def classify_redeliveries(rows: DataFrame, key: str, batch: str, line: str, values: list[str]) -> DataFrame:
    """Per batch, how many of its rows are new, repeated and corrected.

    Batches follow each other in order of ``batch``, their rows in order of
    ``line``. A row is compared with the row of the same key before it: none
    makes it new, equal ``values`` (NULL equals NULL) repeated, others corrected.

    Rows are first compared within their key and batch. Only the first and last
    of each then meet those of the key's other batches, so a key that fills
    many batches is not sorted as one group.
    """
    content = F.struct(*[F.col(v) for v in values])
    inside = Window.partitionBy(key, batch).orderBy(line)
    compared = rows.select(key, batch, line, content.alias("now"), F.lag(content).over(inside).alias("before"))
    per_key = compared.groupBy(key, batch).agg(
        F.count_if(F.col("before").isNotNull() & F.col("now").eqNullSafe(F.col("before"))).alias("same"),
        F.count_if(F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"),
        F.min_by("now", line).alias("first"),
        F.max_by("now", line).alias("last"),
    )
    earlier = F.lag("last").over(Window.partitionBy(key).orderBy(batch))
    joined = per_key.withColumn("earlier", earlier)
    known, equal = F.col("earlier").isNotNull(), F.col("first").eqNullSafe(F.col("earlier"))
    return joined.groupBy(batch).agg(
        F.count_if(~known).alias("new_rows"),
        (F.sum("same") + F.count_if(known & equal)).alias("repeated_rows"),
        (F.sum("changed") + F.count_if(known & ~equal)).alias("corrected_rows"),
    )


def judge_deliveries(announced: DataFrame, rows: DataFrame, branches: DataFrame, path: str) -> DataFrame:
    """Accept or reject each delivery, and store its rows accordingly.

    A delivery is accepted when its row count and amount equal what was
    announced and at most a tenth of its rows are bad: without an account or an
    amount, or with an unknown branch. Good rows of accepted deliveries are
    written unchanged to ``<path>/accepted``, all others with a ``reason`` to
    ``<path>/quarantine``. Returns one verdict per delivery, from
    ``<path>/verdicts``.
    """
    spark = rows.sparkSession
    known = branches.select(F.col("branch_code").alias("_branch")).where("_branch IS NOT NULL").distinct()
    problem = (F.when(F.col("account_no").isNull(), "no account").when(F.col("amount_usd").isNull(), "no amount")
               .when(F.col("_branch").isNull(), "unknown branch"))
    marked = rows.join(known, F.col("branch_code") == F.col("_branch"), "left").select(
        *[rows[c] for c in rows.columns], problem.alias("_problem"))

    received = marked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("received_rows"), F.count("_problem").alias("bad_rows"),
        F.sum("amount_usd").alias("_amount"))
    totals = announced.select("delivery_id", "row_count", "amount_total").join(received, "delivery_id", "full")
    count, bad = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("received_rows", "bad_rows"))
    match = (F.col("row_count") == count) & (F.col("amount_total") == F.coalesce(F.col("_amount"), F.lit(0)))
    judged = totals.select("delivery_id", count.alias("received_rows"), bad.alias("bad_rows"),
                           F.coalesce(match, F.lit(False)).alias("totals_match"))
    accepted = F.col("totals_match") & (F.col("bad_rows") * 10 <= F.col("received_rows"))
    judged = judged.withColumn("status", F.when(accepted, "ACCEPTED").otherwise("REJECTED"))
    judged.write.parquet(f"{path}/verdicts")
    verdicts = spark.read.schema(judged.schema).parquet(f"{path}/verdicts")

    status = verdicts.select(F.col("delivery_id").alias("_delivery"), "totals_match", F.col("status").alias("_status"))
    sorted_rows = marked.join(status, F.col("delivery_id") == F.col("_delivery"), "left")
    good = F.coalesce(F.col("_status") == "ACCEPTED", F.lit(False)) & F.col("_problem").isNull()
    reason = F.coalesce("_problem", F.when(F.col("totals_match"), "too many bad rows in the delivery")
                        .otherwise("the delivery differs from its announced totals"))
    sorted_rows.where(good).select(*rows.columns).write.parquet(f"{path}/accepted")
    sorted_rows.where(~good).select(*rows.columns, reason.alias("reason")).write.parquet(f"{path}/quarantine")
    return verdicts
