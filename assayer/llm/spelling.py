"""Grouping of spelling variants by one-edit neighbourhoods over a small alphabet.

Every letter is hashed to one of a few symbols, so that a word becomes a short
reduced word. Two words one edit apart have reduced words that are equal or one
edit apart. Over few symbols, all reduced words within one edit can be listed;
joined with the reduced vocabulary they give every candidate, which is then
verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.storage import stored

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Fewer symbols list fewer reduced words, but give more candidates to verify.
SYMBOLS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, a row per word of every text, with A to Z in lower case.

    A null or empty text has no words. Other columns are ignored.
    """
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), CAPITALS, CAPITALS.lower()), F.lit(WORD), 0)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of all words long and frequent enough."""
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def reduced_neighbours(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced words within one edit of words of one length, a row per word, and which of them count.

    The first column is the reduced word itself. Then come those with one symbol
    less, and those with one symbol replaced by a higher one. Words with one
    symbol more or a lower one find this word the other way round, so that every
    pair is listed once.
    """
    size = len(words[0])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), size).astype(np.uint64)
    symbol = (codes * np.uint64(2654435761) % np.uint64(2**32) >> np.uint64(16)) % np.uint64(symbols) + np.uint64(1)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, BASE)]))
    here, shifted = symbol * powers[1:], symbol * powers[:-1]  # symbol i at place i, and moved up by one
    whole = here.sum(axis=1, dtype=np.uint64)[:, None]
    before = np.cumsum(here, axis=1) - here
    after = shifted.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(shifted, axis=1)
    fewer = before + after
    first_of_run = np.column_stack([np.ones(len(words), bool), symbol[:, 1:] != symbol[:, :-1]])  # the rest give the same word
    found, counts = [whole, fewer], [np.ones_like(whole, bool), first_of_run]
    for step in range(1, symbols):
        found.append(whole + np.uint64(step) * powers[1:])
        counts.append(symbol + np.uint64(step) <= symbols)
    return np.concatenate(found, axis=1), np.concatenate(counts, axis=1)


def _with_keys(words: DataFrame) -> DataFrame:
    """Add ``keys``, the hashed reduced neighbourhood of each word, its own reduced word first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for i in range(0, len(rows), max(1, 200_000 // (int(length) * SYMBOLS))):
                    part = rows[i:i + max(1, 200_000 // (int(length) * SYMBOLS))]
                    keys, real = reduced_neighbours([texts[r] for r in part])
                    ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))])
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[real].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(part)).columns, lists], ["word", "n", "keys"])

    return words.select("word", "n").mapInArrow(add, "word string, n bigint, keys array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each once.

    ``words`` has distinct ``word`` values and their ``n``. Returns ``a``,
    ``n_a``, ``b`` and ``n_b``.
    """
    keyed = stored(_with_keys(words), "reduced-words")
    listed = keyed.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.posexplode("keys").alias("place", "key"))
    reduced = keyed.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.get("keys", F.lit(0)).alias("key"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    # Words with the same reduced word find each other twice.
    return listed.join(reduced, "key").where(((F.col("place") > 0) | (F.col("a") < F.col("b"))) & one_edit).select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that follow from it.

    Each round doubles the steps taken. As each form is twice as frequent as the
    one before, there are at most as many steps as a count has bits.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word.

    ``words`` has distinct ``word`` values with their counts ``n``. A word's
    ``form`` is the most frequent word one edit away (of several, the first in
    code-point order), if it is at least ``times`` as frequent, else null.
    ``root`` is the last form reached from it, or the word itself, ``n_near`` the
    number of words one edit away, and ``form_n`` the form's count. Null and
    empty words are left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as frequent, or chains could be long or closed")
    known = stored(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    pairs = stored(near_words(known), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("near")).alias("best")).union(
        pairs.select(F.col("b"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("near")))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    judged = stored(
        known.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
        ), "judged-words",
    )
    found = judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
