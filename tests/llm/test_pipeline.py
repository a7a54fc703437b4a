"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(600)]
    rows = [(i, " ".join(draw.choices(words, k=120)), "en", "s", 0) for i in range(120)]
    rows += [(200, rows[5][1], "en", "s", 0), (5, rows[5][1], "en", "s", 0)]
    rows += [(300, rows[6][1] + " zz", "en", "s", 0), (301, "short", "en", None, None), (302, None, None, None, None)]
    rows += [(400 + i, " ".join(w + "$$$" for w in draw.choices(words, k=90)), "en", "s", 0) for i in range(60)]
    rows += [(500, " ".join(draw.choices(words, k=60)) + " password=hunter2hunter2", "en", "s", 0)]  # an invented password
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], int(r[0] < 400)) for r in rows if r[0] < 100 or 400 <= r[0] < 500], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns, name
    left = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(left) == [*range(120), 500] and docs.count() == 121
    assert left[500]["text"].endswith(" [REDACTED]") and left[500]["n_chars"] == len(left[500]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(left)
