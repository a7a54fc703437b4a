"""Near-duplicate documents by an inverted join of MinHash signatures.

Each text becomes its set of word shingles, and the set a signature of 256
minima. A document is posted under values of signature coordinates; a posting
skips on to the next two coordinates, so that documents sharing one common
phrase do not meet. Documents that meet have the collisions of their whole
signatures counted, and pairs above a threshold are confirmed on their full
sets.

Groups of copies may be very large, so their pairs are never written out.
Documents with equal sets count as one. Each other document is first compared
with the best-connected document of its posting lists. That settles most
groups; after it, only documents that ended in different components and still
meet are compared with each other. No cap is set anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.components import connected_components
from assayer.llm.storage import stored

COORDINATES = 256
POSTINGS, STEPS = 20, 3
#: Short signatures keep one bit of every minimum.
LONGS = COORDINATES // 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_random = np.random.RandomState(20_011)
_FACTORS = _random.randint(0, 1 << 31, COORDINATES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.randint(0, 1 << 32, COORDINATES, dtype=np.uint32)


def text_words(text: str | None) -> list[bytes]:
    """Words with A to Z in lower case; white space is the ASCII kind only."""
    return (text or "").encode().translate(_LOWER).split()


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``size`` words; fewer words count as one run."""
    words = text_words(text)
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the shingles."""
    words = text_words(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of each coordinate's hash function over the set."""
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(folded), 2048):
        np.minimum(low, (folded[i:i + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    return low


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document with words: set size, hash of the set, postings, short signature."""
    shifts = np.arange(64, dtype=np.uint64)
    salts = np.arange(1, POSTINGS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, posts, bits = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), size)
                low = signature(hashes).astype(np.uint64)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None)
                key = salts.copy()
                for step in low[:POSTINGS * STEPS].reshape(POSTINGS, STEPS).T:
                    key = (key ^ step) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(31)
                posts.append(key.view(np.int64))
                mixed = (low * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)
                bits.append((mixed.reshape(LONGS, 64) << shifts).sum(axis=1, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(posts, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "posts", "bits"],
            )

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key bigint, posts array<bigint>, bits array<bigint>")


def _collisions(a: Column, b: Column) -> Column:
    """Number of coordinates whose bits are equal."""
    different = F.lit(0)
    for i in range(LONGS):
        different = different + F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
    return F.lit(COORDINATES) - different


def _least_collisions(percent: int) -> int:
    """What a similar enough pair reaches but for four standard deviations.

    Equal minima have equal bits, and so have half of the others.
    """
    equal = (1 + percent / 100) / 2
    return int(COORDINATES * equal - 4 * (COORDINATES * equal * (1 - equal)) ** 0.5)


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures collide often enough, with the number of collisions."""
    short = sets.select("doc_id", "bits")
    return (
        pairs.join(short.withColumnsRenamed({"doc_id": "a", "bits": "bits_a"}), "a")
        .join(short.withColumnsRenamed({"doc_id": "b", "bits": "bits_b"}), "b")
        .select("a", "b", _collisions(F.col("bits_a"), F.col("bits_b")).alias("collisions"))
        .where(F.col("collisions") >= _least_collisions(percent))
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int | None, set] = (None, set())
        for batch in batches:
            same = []
            for a, x, y in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True):
                x = x.as_py()
                if last[0] != (a, x):
                    last = ((a, x), shingle_set(x, size))
                other = shingle_set(y.as_py(), size)
                shared = len(last[1] & other)
                same.append(bool(other) and 100 * shared >= percent * (len(last[1]) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    texts = docs.select("doc_id", "text")
    both = pairs.select("a", "b").join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b").join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _links_across(shared: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one posting list that are in different components.

    In a large group of copies there are many pairs just below the limit. They
    are told apart inside the join, so that only links come out of it.
    """
    label = F.coalesce("component", "doc_id").alias("label")
    labelled = shared.select("post", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select("post", "doc_id", label)
    mixed = labelled.groupBy("post").agg(F.min("label").alias("main"), F.max("label").alias("other")).where("main <> other")
    lists = stored(labelled.join(mixed.select("post", "main"), "post").join(sets, "doc_id"), "open-postings")

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All members of the lists, and those outside each list's main component."""
        return rows, rows.where("label <> main").select(*[F.col(c).alias(f"{c}_x") for c in rows.columns])

    apart = (
        (F.col("post") == F.col("post_x")) & (F.col("label") != F.col("label_x"))
        & ((F.col("label") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_x")))
        & (_collisions(F.col("bits"), F.col("bits_x")) >= _least_collisions(percent))
    )
    some, others = sides(lists)
    close = some.join(others, apart, "left_semi").select("doc_id").union(others.join(some, apart, "left_semi").select("doc_id_x")).distinct()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py(), size).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    full = docs.select("doc_id", "text").join(close, "doc_id", "left_semi").mapInArrow(hashed, "doc_id bigint, shingles array<bigint>")
    some, others = sides(stored(lists.join(full, "doc_id"), "close-postings"))
    first_list = F.array_min(F.array_intersect("posts", "posts_x")) == F.col("post")
    both = F.size(F.array_intersect("shingles", "shingles_x"))
    linked = (100 + percent) * both >= percent * (F.size("shingles") + F.size("shingles_x"))
    return some.join(others, apart & first_list & linked).select(F.col("doc_id").alias("a"), F.col("doc_id_x").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's set size, component and whether it is the one to keep.

    Documents are linked when their sets' intersection is at least ``percent``
    hundredths of their union; ``component_id`` is the smallest ``doc_id``
    reachable over links. Texts without words are linked with nothing. Rows
    sharing a ``doc_id`` are one document with several texts. Rows without a
    ``doc_id`` are linked with nothing, have no component and are kept.

    A pair exactly at the limit is missed with a probability below one in ten
    thousand; closer pairs, less.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(_signatures(texts, shingle_words), "signatures")
    known = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    first = known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    placed = known.join(first, "set_key")
    copies = placed.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    sets = placed.where("doc_id = first_id").dropDuplicates(["doc_id", "set_key"]).select("doc_id", "posts", "bits")

    posted = sets.select("doc_id", F.explode("posts").alias("post"))
    lists = posted.groupBy("post").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(posted.join(lists, "post"), "postings")

    # Each list's best-connected document, and each document's best match of those.
    weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weight, "doc_id").groupBy("post").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("hub"))
    met = shared.join(hubs, "post").select((-F.col("hub").getField("col2")).alias("a"), F.col("doc_id").alias("b")).where("a <> b").distinct()
    best = Window.partitionBy("b").orderBy(F.desc("collisions"), "a")
    nearest = _close(met, sets, percent).withColumn("r", F.row_number().over(best)).where("r = 1")
    links = stored(copies.union(_confirmed(nearest, texts, shingle_words, percent)), "links")
    groups = stored(connected_components(links), "components")

    more = stored(_links_across(shared, groups, sets, texts, shingle_words, percent), "links")
    if not more.isEmpty():
        groups = stored(connected_components(links.union(more)), "components")

    component = F.coalesce(F.col("component"), F.col("doc_id"))
    return signed.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates.

    The document with the smallest ``doc_id`` stays. Of rows sharing a
    ``doc_id`` one stays; rows without one all do.
    """
    judged = stored(near_duplicates(docs, shingle_words, percent), "duplicates")
    left = docs.join(judged.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = judged.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
