"""Packing of tokenized documents into training sequences.

A sequence has three limits: tokens, segments (pieces of documents), and
loss-bearing tokens (those after a document's prompt). This is vector bin
packing: the next piece is the one whose needs, as a vector, have the largest
dot product with what the sequence has left. When no waiting piece fits whole,
one is cut to fill the gap. What remains at the end of a task is closed in
sequences of a power of two tokens, which need no padding.

Each task packs its own partition in one pass, so nothing is shuffled and a
lost task is simply run again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.library_encoder import library_encoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many pieces wait to be chosen from."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    waiting: int = 256


class Packer:
    """Packs pieces, given one document at a time, for one task.

    ``add`` and ``finish`` return rows of (document key, start, length,
    sequence, offset, loss tokens). A document is (key, tokens, prompt tokens).
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.left = self.full.copy()
        self.needs = np.zeros((limits.waiting, 3))
        self.pieces: list[tuple[int, int, int, int]] = []  # key, start, stop, prompt
        self.sequence = 0

    @staticmethod
    def _need(start: int, stop: int, prompt: int) -> tuple[int, int, int]:
        return stop - start, 1, max(0, stop - max(start, prompt))

    def _place(self, piece: tuple[int, int, int, int], stop: int) -> tuple[int, int, int, int, int, int]:
        key, start, _, prompt = piece
        need = self._need(start, stop, prompt)
        row = (key, start, stop - start, self.sequence, int(self.full[0] - self.left[0]), need[2])
        self.left = self.left - need
        return row

    def _close(self) -> None:
        self.sequence += 1
        self.left = self.full.copy()

    def _wait(self, at: int, piece: tuple[int, int, int, int]) -> None:
        self.pieces[at:at + 1] = [piece]
        self.needs[at] = self._need(*piece[1:])

    def _drop(self, at: int) -> None:
        last = self.pieces.pop()
        if at < len(self.pieces):
            self._wait(at, last)

    def _longest_cut(self, piece: tuple[int, int, int, int]) -> int:
        """Where the piece must end to fit what is left."""
        _, start, stop, prompt = piece
        return int(min(stop, start + self.left[0], max(start, prompt) + self.left[2]))

    def _step(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Place one waiting piece, or the first part of one."""
        needs = self.needs[:len(self.pieces)]
        score = needs @ (self.left / self.full**2)
        score[(needs > self.left).any(axis=1)] = -1
        best = int(score.argmax())
        if score[best] >= 0:
            yield self._place(self.pieces[best], self.pieces[best][2])
            self._drop(best)
        else:
            best = int(needs[:, 0].argmax())
            piece = self.pieces[best]
            cut = self._longest_cut(piece) if self.left[1] else piece[1]
            if cut > piece[1]:
                yield self._place(piece, cut)
                self._wait(best, (piece[0], cut, piece[2], piece[3]))
            else:
                self._close()
        if not self.left[0]:
            self._close()

    def add(self, key: int, tokens: int, prompt: int = 0) -> Iterator[tuple[int, int, int, int, int, int]]:
        if not tokens:
            return
        self.pieces.append((key, 0, tokens, prompt))
        self.needs[len(self.pieces) - 1] = self._need(0, tokens, prompt)
        while len(self.pieces) == self.limits.waiting:
            yield from self._step()

    def finish(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Place what waits; the last sequences have a power of two tokens each."""
        while self.pieces:
            waiting = int(self.needs[:len(self.pieces), 0].sum() + self.full[0] - self.left[0])
            if self.left[0] == self.full[0] and waiting < self.limits.tokens:
                size = 1 << (waiting.bit_length() - 1)
                self.full = np.array([size, self.limits.segments, self.limits.loss_tokens], float)
                self.left = self.full.copy()
            yield from self._step()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, limits: Limits = Limits(), prompt_chars: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and pack them.

    Returns one row per piece: the document, where the piece starts in it, its
    length, the CRC-32 of its ids, the document's length, its sequence and
    offset there, its loss-bearing tokens and, unless ``with_ids`` is false,
    its ids as little-endian unsigned 32-bit numbers. ``prompt_chars`` names a
    column with the number of leading characters that bear no loss; null is 0.

    A null text counts as empty and still has its end id. Repeated rows are
    packed each; a null ``doc_id`` stays null. An empty table gives no rows.
    Limits on segments or loss can leave a sequence short of its tokens.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    prompt = F.coalesce(F.col(prompt_chars), F.lit(0)).cast("long") if prompt_chars else F.lit(0).cast("long")
    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), prompt.alias("prompt"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = library_encoder(definition), Packer(limits)
        base = TaskContext.get().partitionId() << 33
        held: dict[int, list] = {}  # key: doc_id, ids, tokens still to place
        key = 0

        def rows(placed: Iterator) -> Iterator[tuple]:
            for at, start, length, sequence, offset, loss in placed:
                doc = held[at]
                ids = doc[1][4 * start:4 * (start + length)]
                yield doc[0], start, length, zlib.crc32(ids), len(doc[1]) // 4, base + sequence, offset, loss, ids if with_ids else None
                doc[2] -= length
                if not doc[2]:
                    del held[at]

        def table(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 8 + [pa.binary()]
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            columns = zip(*found, strict=True) if found else [[]] * 9
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts, prompts = part.column("text").to_pylist(), part.column("prompt").to_pylist()
                encoded = encode(texts)
                starts = {j: len(encode([texts[j][:p]])[0]) // 4 for j, p in enumerate(prompts) if p > 0}
                found: list[tuple] = []
                for j, (doc_id, ids) in enumerate(zip(part.column("doc_id").to_pylist(), encoded, strict=True)):
                    ids += end
                    held[key] = [doc_id, ids, len(ids) // 4]
                    found += rows(packer.add(key, len(ids) // 4, starts.get(j, 0)))
                    key += 1
                yield table(found)
        yield table(list(rows(packer.finish())))

    packed = needed.mapInArrow(pack, SCHEMA)
    return packed if with_ids else packed.drop("ids")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
