"""Quality scores from how well two dictionaries compress a text.

One Zstandard dictionary is built from good labelled texts and one from bad
ones. A text is compressed in blocks with each; the difference of the two sizes
over their sum says which kind it resembles. A logistic curve fitted to further
labelled texts turns that number into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionaries(good: list[str], bad: list[str], most: int) -> tuple[bytes, bytes]:
    """Two dictionaries of like size, at most half of the smaller side's text."""
    sides = [[data[i:i + BLOCK] for t in texts for data in [t.encode()] for i in range(0, len(data), BLOCK)] for texts in (good, bad)]
    size = max(1024, min(most, *(sum(map(len, blocks)) // 2 for blocks in sides)))

    def build(blocks: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
        except zstandard.ZstdError:  # too little text to choose from: take it as it is
            return b" ".join(blocks)[-size:] or b" " * 8

    return build(sides[0]), build(sides[1])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def difference(self, text: str | None) -> float:
        """Between -1 and 1; higher when the good dictionary compresses better. 0 for no text."""
        data = (text or "").encode()
        sizes = [sum(len(_compressor(d).compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for d in (self.good, self.bad)]
        return (sizes[1] - sizes[0]) / max(1, sum(sizes))

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.difference(text) + self.offset))))


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic fit, by Newton's method."""
    scale = float(np.abs(x).max()) or 1.0
    design, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * w
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
    return float(w[0] / scale), float(w[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 3000, max_chars: int = 20_000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` calls good (``quality`` 1) or bad (0).

    At most ``sample`` documents of each label are used, the same ones every
    time, and of those only texts of up to ``max_chars``; so the driver never
    holds more than ``2 * sample * max_chars`` characters. Each half of them is
    scored with dictionaries built from the other half to fit the curve; the
    final dictionaries are built from all. Rows with a null are left out. With
    only one label, every text gets that label's score.
    """
    mark = F.xxhash64("doc_id").alias("mark")
    known = [labels.where((F.col("quality") == label) & F.col("doc_id").isNotNull()).select("doc_id", "quality", mark).distinct() for label in (0, 1)]
    chosen = known[0].orderBy("mark").limit(sample).union(known[1].orderBy("mark").limit(sample))
    # The documents are read past this short list, and not shuffled.
    found = docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.groupBy("mark", "doc_id", "quality").agg(F.min("text").alias("text")).collect()
    texts: dict[int, list[str]] = {label: [r["text"] for r in sorted(rows, key=lambda r: r["mark"]) if r["quality"] == label] for label in (0, 1)}
    whole = _dictionaries(texts[1], texts[0], dictionary_bytes)
    if not texts[0] or not texts[1]:
        return QualityModel(*whole, 0.0, 4.0 if texts[1] else -4.0 if texts[0] else 0.0)
    seen = []
    for half in (0, 1):
        model = QualityModel(*_dictionaries(texts[1][half::2], texts[0][half::2], dictionary_bytes), 0.0, 0.0)
        seen += [(model.difference(t), label) for label in (0, 1) for t in texts[label][1 - half::2]]
    return QualityModel(*whole, *_logistic(*np.array(seen, float).T))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return needed.mapInArrow(score, "doc_id bigint, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) >= least for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
