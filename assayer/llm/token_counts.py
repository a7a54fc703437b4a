"""Token counts of byte-pair encoding, without the tokens.

A text starts as single characters. Neighbours that the vocabulary knows as one
piece wait in a heap, and the pair of lowest rank is joined again and again;
the characters are a linked list, so that a merge touches its neighbours only.
The number of tokens is that of the characters less that of the merges. No
token is ever built or looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A space inside a normalised text.
SPACE = "▁"
#: Chunks that are remembered before those not met since as many others came are forgotten.
MAX_CHUNKS = 500_000
#: Longer chunks are counted each time, so that the remembered ones take bounded memory.
MAX_CHUNK_CHARS = 64


def _closed_letters(pieces: list[str]) -> set[str]:
    """Letters and digits that no piece joins with any other kind of character, but for spaces before them.

    A text can be cut before and after every run of them without changing its merges.
    """
    letters = {c for piece in pieces for c in piece if c.isalnum()}
    mixed = [set(piece.lstrip(SPACE)) for piece in pieces if len(piece) > 1]
    while True:
        open_letters = {c for piece in mixed if not piece <= letters for c in piece & letters}
        if not open_letters:
            return letters
        letters -= open_letters


class PairMerger:
    """Counts tokens with the vocabulary of a SentencePiece BPE model.

    Characters outside the vocabulary count as their bytes. Models with pieces
    defined by users, or with unused ones, follow other rules and are refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as definition

        parsed = definition.ModelProto.FromString(model)
        kinds = definition.ModelProto.SentencePiece
        if parsed.trainer_spec.model_type != definition.TrainerSpec.BPE or not parsed.trainer_spec.byte_fallback:
            raise ValueError("not a BPE model with bytes for unknown characters")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in parsed.pieces):
            raise ValueError("the model has user-defined or unused pieces")
        normal = [p for p in parsed.pieces if p.type == kinds.NORMAL]
        order = {score: rank for rank, score in enumerate(sorted({p.score for p in normal}, reverse=True))}
        self.ranks = {p.piece: order[p.score] for p in normal}
        self.characters = {p for p in self.ranks if len(p) == 1}
        if not set().union(*self.ranks) <= self.characters:
            raise ValueError("a piece has characters that are no pieces themselves")
        self._normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        letters = re.escape("".join(sorted(_closed_letters(list(self.ranks))))) or SPACE
        self._chunks = re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{SPACE}{letters}]+|{SPACE}+")
        self._known: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def count_chunk(self, text: str) -> int:
        """Tokens of a normalised text, by merging."""
        ranks, size = self.ranks, len(text)
        # after[i] is where the symbol that starts at i ends and the next one starts; 0 marks a symbol merged away.
        after, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := text[i:i + 2]) in ranks]
        heapify(pairs)
        merges = 0
        while pairs:
            _, left, end = heappop(pairs)
            right = after[left]
            if not right or right == size or after[right] != end:
                continue  # one of the two has been merged since
            merges += 1
            after[left], after[right], before[end] = end, 0, left
            if end < size and (rank := ranks.get(text[left:after[end]])) is not None:
                heappush(pairs, (rank, left, after[end]))
            if left and (rank := ranks.get(text[before[left]:end])) is not None:
                heappush(pairs, (rank, before[left], end))
        more_bytes = 0 if self.characters.issuperset(text) else sum(len(c.encode()) - 1 for c in text if c not in self.characters)
        return size + more_bytes - merges

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        chunks = [self._chunks.findall(self._normalize(text)) for text in texts]
        if len(self._known) > MAX_CHUNKS:
            self._known, self._older = {}, self._known
        known, older, long = self._known, self._older, {}
        for chunk in set().union(*chunks).difference(known):
            found = older.get(chunk)
            (known if len(chunk) <= MAX_CHUNK_CHARS else long)[chunk] = self.count_chunk(chunk) if found is None else found
        if not long:
            return [sum(map(known.__getitem__, parts)) for parts in chunks]
        return [sum(long[part] if part in long else known[part] for part in parts) for parts in chunks]


@lru_cache(maxsize=2)
def _merger(model: bytes) -> PairMerger:
    return PairMerger(model)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the UTF-8 text) and ``n_tokens`` of every document.

    Counts equal those of the SentencePiece library without begin, end or other
    special tokens. A null text counts as empty and has no tokens; repeated rows
    and rows without a ``doc_id`` are all returned; an empty table gives no
    rows. Other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    needed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(model)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                counts = pa.array(merger.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    return needed.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
