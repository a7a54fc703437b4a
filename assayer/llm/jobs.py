"""The operators applied to the tables of a data folder.

Each function takes (spark, folder) and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm import byte_bpe, near_duplicates, packing, quality_model, quality_rules, secret_scan, token_counts, token_files, url_filter, vector_search, whitening
from assayer.session import new_work_dir

#: Documents of more tokens don't fit a model's context.
CONTEXT_TOKENS = 4096

#: A document is predicted good from this score on.
GOOD_SCORE = 0.3

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per form, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    counts = [count(kind) for kind in range(3)]
    fixed = secret_scan.span_text(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    path = packing.default_tokenizer("byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), path, end_id=0, with_ids=False)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def held_out() -> Column:
    """Whether a document's label is kept for checking, not for fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fitted_quality_model(spark: SparkSession, folder: str) -> quality_model.QualityModel:
    """The quality model of a folder's documents and labels."""
    return quality_model.fit_quality_model(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document."""
    scored = quality_model.score_quality(_table(spark, folder, "documents"), fitted_quality_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back."""
    out = new_work_dir(spark, "token-files")
    path = packing.default_tokenizer("word_bpe_49k.json")
    files = token_files.write_token_files(_table(spark, folder, "documents"), path, out, end_id=2)
    return token_files.read_token_files(files, out)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule outcomes of every document."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    measures = [m for m in quality_rules.MEASURES if m != "n_words"]
    return ledger.select("doc_id", "n_words", *measures, (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    path = packing.default_tokenizer("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether they exceed a model's context."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), packing.default_tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every embedding on its leading components, one row each.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of vectors; a sum beyond a bigint raises an error.
    """
    vectors = whitening.whole_vectors(_table(spark, folder, "embeddings"), 64, 1_000_000)
    model = whitening.fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = whitening.whiten(vectors, model)
    error = whitening.identity_error(found, model)
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("vector", sums, lambda x, s: (x * model.n - s) * (x * model.n - s))
    explained = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances]).cast("array<double>")
    # Summed before the components become rows, which would repeat the sum for each.
    summed = found.select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), "whitened")
    rows = summed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
