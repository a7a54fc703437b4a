"""Byte-level BPE by longest matches and backtracking.

The bytes of a piece of text, read as Latin-1 characters, go through an
Aho-Corasick automaton of the whole vocabulary. The encoding is built from the
left with the longest tokens first; a token may follow another only if merging
their joined bytes gives back exactly these two. A sequence of which all
neighbours agree in this way is the one that applying the merges in order of
rank gives, so a piece needs no merging at all. Which tokens may be neighbours
is remembered, as is the encoding of each piece.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.chunk_cache import MAX_CHUNKS, ChunkCache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PAIRS = 2_000_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(split)
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self._automaton.make_automaton()
        self._pairs: dict[tuple[int | None, int], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._chunks = ChunkCache(lambda chunks: [self._encode_text(c) for c in chunks], self._encode_text)

    def _merged(self, data: bytes) -> list[int]:
        """The encoding by its definition: merge the lowest-ranked pair until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            found = min(((self.ranks[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.ranks), default=None)
            if found is None:
                return [self.ranks[p] for p in parts]
            parts[found[1]:found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]

    def _may_follow(self, before: int | None, token: int) -> bool:
        known = self._pairs.get((before, token))
        if known is None:
            pair = [token] if before is None else [before, token]
            known = self._merged(b"".join(map(self.tokens.__getitem__, pair))) == pair
            self._pairs[before, token] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split text."""
        if data in self.ranks:
            return [self.ranks[data]]
        starting: list[list[tuple[int, int]]] = [[] for _ in data]  # shortest first
        for last, (size, rank) in self._automaton.iter(data.decode("latin-1")):
            starting[last + 1 - size].append((size, rank))
        ids: list[int] = []
        ends = [0]
        # Tokens that agree so far are the encoding of the bytes before them, so
        # a place is reached in one way only and its choices can be used up.
        while ends[-1] < len(data):
            choices = starting[ends[-1]]
            while choices:
                size, rank = choices.pop()
                after = ends[-1] + size
                if (after == len(data) or starting[after]) and self._may_follow(ids[-1] if ids else None, rank):
                    ids.append(rank)
                    ends.append(after)
                    break
            else:
                if not ids:
                    raise ValueError("the vocabulary lacks some single bytes")
                ids.pop()
                ends.pop()
        return ids

    def _encode_text(self, text: str) -> bytes:
        if len(self._pairs) > MAX_PAIRS:
            self._pairs.clear()
        if len(self._pieces) > MAX_CHUNKS:
            self._pieces.clear()
        out = []
        for piece in self._pattern.findall(text):
            ids = self._pieces.get(piece)
            if ids is None:
                ids = self._pieces[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return self._chunks.encode(texts)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(definition: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(definition))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _definition(ranks_path: str) -> bytes:
    with open(ranks_path, "rb") as file:
        return file.read()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 500):
            yield batch.slice(i, 500)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's ids as little-endian unsigned 32-bit numbers.

    A null text counts as empty and has no ids; repeated rows are all returned.
    """
    definition = _definition(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids = _loaded(definition).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``bytes`` of documents that :func:`encode_documents` encoded."""
    definition = _definition(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            data = [_loaded(definition).decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "bytes"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id bigint, bytes binary")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every document and keep only digests of both.

    ``ids_sha256`` is that of the decimal ids joined by commas, and
    ``decoded_sha256`` that of the decoded bytes. One pass, nothing shuffled.
    """
    definition = _definition(ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition)
        decimal = {rank: str(rank) for rank in bpe.tokens}.__getitem__
        for part in _parts(batches):
            encoded = bpe.encode(part.column("text").to_pylist())
            of_ids, of_text = [], []
            for data in encoded:
                ids = np.frombuffer(data, "<u4").tolist()
                of_ids.append(hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in encoded], pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _texts(docs).mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
