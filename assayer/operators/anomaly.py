"""Unusual values flagged by a robust model learned per peer group.

The model is the median and the median absolute deviation (MAD) of a value
within each peer group (for transactions: channel and currency). Both come
from one KLL sketch per group, learned in a single read: sketches have a
bounded size and merge map-side, so a group holding a third of the rows costs
no more than others. Merging the groups' sketches gives the model of all rows,
by which groups with fewer than ``min_rows`` values are judged, since they are
too small to have a norm of their own. A NULL in a group column forms a group
like any other value.
A row's modified z-score is 0.6745 * (x - median) / MAD; above the threshold
(3.5 by default) it is flagged. Amounts are compared on a signed log scale,
so that refunds and very large payments are judged by their magnitude.
Groups whose MAD is zero fall back to the mean absolute deviation (scaled by
1.2533), for which their rows alone are read once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import new_work_dir

CONSISTENCY = 0.6745
MEAN_AD_SCALE = 1.2533
#: Sketches of this size place a quantile within about 0.05% of the rows.
SKETCH_SIZE = 8192
#: Evenly spaced quantiles that stand for a group's values when its MAD is taken.
POINTS = 1000


def signed_log(col: Column) -> Column:
    """sign(x) * ln(1 + |x|) as a double."""
    x = col.cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, read back from the shared folder, so that Spark knows their size."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _beside(rows: DataFrame, model: DataFrame, groups: list[str]) -> DataFrame:
    """Rows with their group's model; NULL matches NULL. Without groups the model is one row."""
    renamed = model.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return rows.join(renamed, same).drop(*[f"_{g}" for g in groups])


def _with_shape(sketches: DataFrame) -> DataFrame:
    """Rows with the median and MAD of the values in their ``_sketch``."""
    ranks = F.expr("array(" + ", ".join(f"{(i + 0.5) / POINTS}D" for i in range(POINTS)) + ")")
    median = F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5))
    points = F.kll_sketch_get_quantile_double("_sketch", ranks)
    # A generator keeps Spark from reading the sketch again for every point.
    read = sketches.select("*", F.inline(F.array(F.struct(median.alias("median"), points.alias("_points")))))
    away = F.array_sort(F.transform("_points", lambda q: F.abs(q - F.col("median"))), )
    return read.withColumn("mad", F.element_at(away, POINTS // 2)).drop("_points")


def _with_mean_ad(x: DataFrame, model: DataFrame, groups: list[str]) -> DataFrame:
    """The model with ``mean_ad``, which is taken only of groups whose MAD is zero."""
    flat = model.where("mad = 0").select(*groups, "median")
    if flat.isEmpty():
        return model.withColumn("mean_ad", F.lit(None).cast("double"))
    away = _beside(x, flat, groups).groupBy(*groups).agg(F.avg(F.abs(F.col("_x") - F.col("median"))).alias("mean_ad"))
    renamed = away.withColumnsRenamed({g: f"_{g}" for g in groups})
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return model.join(renamed, same, "left").drop(*[f"_{g}" for g in groups])


def peer_models(df: DataFrame, groups: list[str], value: Column) -> tuple[DataFrame, DataFrame]:
    """Rows, median, MAD and mean absolute deviation of ``value``: per group, and of all rows.

    The sketches are written apart from what is read from them, which is much smaller.
    """
    x = df.select(*groups, value.cast("double").alias("_x")).where("_x IS NOT NULL")
    learned = x.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("_x", SKETCH_SIZE).alias("_sketch"))
    sketches = _written(learned, "peer-sketches")
    found = _written(_with_shape(sketches).drop("_sketch"), "peer-shapes")
    merged = sketches.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("_sketch", SKETCH_SIZE).alias("_sketch"))
    everyone = _with_shape(merged.where("n IS NOT NULL")).drop("_sketch")
    return _with_mean_ad(x, found, groups), _with_mean_ad(x, everyone, [])


def flag_unusual(df: DataFrame, groups: list[str], value: Column, keep: list[str], threshold: float = 3.5,
                 min_rows: int = 30) -> DataFrame:
    """Rows whose robust score against their peer group exceeds ``threshold``.

    Output: ``keep`` columns, the groups, score (signed), median and spread.
    The finished model is written down. By its own size, Spark broadcasts it if
    it is small, and then neither moves nor sorts the rows beside it.
    """
    fields = ["median", "mad", "mean_ad"]
    per_group, everyone = peer_models(df, groups, value)
    model = per_group.join(everyone.select(F.struct(*fields).alias("_all"))).select(
        *groups, F.when(F.col("n") >= min_rows, F.struct(*fields)).otherwise(F.col("_all")).alias("_m")).select(*groups, "_m.*")
    model = _written(model, "peer-model")
    columns = [*keep, *[c for c in groups if c not in keep]]
    scored = _beside(df.select(*columns, value.alias("_x")).where(F.col("_x").isNotNull()), model, groups)
    scale = (F.when(F.col("mad") > 0, F.col("mad") / F.lit(CONSISTENCY))
             .when(F.col("mean_ad") > 0, F.col("mean_ad") * F.lit(MEAN_AD_SCALE)))
    score = (F.col("_x") - F.col("median")) / scale
    return scored.withColumn("score", score).where(F.abs("score") > threshold).select(
        *columns, "score", "median", scale.alias("spread"))
