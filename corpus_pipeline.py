"""From raw documents to packed training sequences, in five stages.

Documents that fail the quality rules go, then those that the quality
classifier rejects, then all but one of each group of near-duplicates. Secrets
are cut out of what is left, and the texts are tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.llm import jobs, near_duplicates, packing, quality_model, quality_rules, secret_scan
from assayer.llm.storage import stored


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.passing_documents(docs, "v1")


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled bad.

    The model is fitted on the raw documents: the rules leave few bad ones.
    """
    return quality_model.good_documents(docs, jobs.fitted_quality_model(spark, sf_dir), jobs.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group."""
    return near_duplicates.without_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", classify_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
