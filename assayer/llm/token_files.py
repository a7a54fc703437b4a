"""Token-id files: one long array of ids with Elias-Fano document boundaries.

A file holds documents in ascending ``doc_id`` order: a fixed header, the
document ids and the boundaries as two Elias-Fano lists, then all ids as
little-endian unsigned numbers of two or four bytes. File names sort in
document order, so a folder of files is one corpus.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.library_encoder import library_encoder
from assayer.llm.elias_fano import EliasFano
from assayer.llm.storage import stored

#: Mark, bytes per id, documents without an id, smallest document id.
HEAD = struct.Struct("<4sBQq")
MARK = b"TIDS"
#: Documents whose boundaries are read at a time.
BLOCK = 4096


class TokenFile:
    """One file's documents; ``ids(i)`` reads the ids of document i only."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        mark, self.width, self.without_id, self.least = HEAD.unpack_from(view)
        if mark != MARK:
            raise ValueError("not a token-id file")
        self.keys, size = EliasFano.from_bytes(view[HEAD.size:])
        self.ends, more = EliasFano.from_bytes(view[HEAD.size + size:])
        self._ids = view[HEAD.size + size + more:]

    def __len__(self) -> int:
        return self.ends.n

    def doc_ids(self, first: int, count: int) -> list[int | None]:
        """The ids of ``count`` documents from document ``first`` on."""
        without = max(0, min(count, self.without_id - first))
        return [None] * without + (self.keys.values(first + without - self.without_id, count - without) + self.least).tolist()

    def between(self, begin: int, end: int) -> np.ndarray:
        """The token ids from place ``begin`` up to ``end``."""
        return np.frombuffer(self._ids[begin * self.width:end * self.width], f"<u{self.width}")

    def ids(self, i: int) -> np.ndarray:
        return self.between(self.ends[i - 1] if i else 0, self.ends[i])


def file_bytes(doc_ids: list[int | None], encoded: list[bytes], width: int) -> bytes:
    """A file's contents. Documents come sorted by id, those without one first."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(ids) // 4 for ids in encoded])
    ids = np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{width}")
    head = HEAD.pack(MARK, width, len(doc_ids) - len(known), least)
    return b"".join([head, EliasFano.encode(known - least).to_bytes(), EliasFano.encode(ends).to_bytes(), ids.tobytes()])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_tokens: int = 1 << 24) -> DataFrame:
    """Write documents to ``folder`` and return the list of files.

    Texts are dealt out by ranges of ``doc_id``, and each task tokenizes and
    writes its range. ``file_tokens`` is the size at which a task starts its
    next file. A task that is run again writes the same files again; each
    appears under its name only when whole. A null text counts as empty and
    still has its end id; repeated rows are all kept; rows without a ``doc_id``
    come first. The list has ``file``, ``n_docs`` and ``n_tokens``.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, context = library_encoder(definition), TaskContext.get()
        from tokenizers import Tokenizer

        width = 2 if max(Tokenizer.from_str(definition.decode()).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        written = size = 0

        def flush() -> pa.RecordBatch:
            nonlocal written, size
            name = f"{context.partitionId():06d}-{written:05d}.tids"
            draft = f"{root}/.{name}-{context.taskAttemptId()}"
            with store.open_output_stream(draft) as out:
                out.write(file_bytes(doc_ids, encoded, width))
            store.move(draft, f"{root}/{name}")
            row = pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(doc_ids)], "n_tokens": [size]})
            doc_ids.clear()
            encoded.clear()
            written, size = written + 1, 0
            return row

        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                doc_ids += part.column("doc_id").to_pylist()
                new = [ids + end for ids in encode(part.column("text").to_pylist())]
                encoded += new
                size += sum(map(len, new)) // 4
                if size >= file_tokens:
                    yield flush()
        if doc_ids:
            yield flush()

    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dealt = needed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(dealt.mapInArrow(write, "file string, n_docs bigint, n_tokens bigint"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: where it starts in the whole corpus, its
    number of ids and their CRC-32 as little-endian unsigned 32-bit numbers."""
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    # One row per file; each holds millions of ids, so this list stays short.
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as source:
                    found = TokenFile(source.read())
                start = 0
                for first in range(0, len(found), BLOCK):
                    ends = found.ends.values(first, min(BLOCK, len(found) - first))
                    starts = np.concatenate([[start], ends[:-1]])
                    crcs = [zlib.crc32(found.between(a, b).astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.doc_ids(first, len(ends)), pa.int64()), pa.array(starts + base), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    start = int(ends[-1])

    return placed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, schema)
