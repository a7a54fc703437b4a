"""Word-by-word encoding of texts, remembering each word's ids.

Byte-level tokenizers never merge across a single space or line break between
visible characters, nor between a letter or digit and the punctuation after it,
so texts fall apart there into chunks that can be encoded on their own. Most
chunks of a corpus repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

#: Chunks that one Python worker gathers before it forgets those not met since as many others came.
MAX_CHUNKS = 500_000
#: The same for their characters, as texts without spaces are long chunks.
MAX_CHARACTERS = 16_000_000
#: Punctuation encoded apart from the word before it. The apostrophe isn't here: it can join what follows.
MARKS = ".,;:!?&%#*$|<>()"


class ChunkCache:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_chunks`` encodes many chunks, each starting with the space or line
    break before it. ``encode_text`` encodes a whole text, and is used where
    white space other than single spaces and line breaks occurs.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]], encode_text: Callable[[str], bytes]):
        self._encode_chunks = encode_chunks
        self._encode_text = encode_text
        self._known: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}
        self._characters = 0
        self._marks: dict[str, bytes] = {}
        self._lead = len(encode_text("\n"))

    def _learn(self, new: set[str]) -> None:
        """Add chunks that are not known yet."""
        known, older = self._known, self._older
        self._characters += sum(map(len, new))
        ending: list[tuple[str, str]] = []
        fresh: set[str] = set()
        for chunk in new:
            if chunk in older:
                known[chunk] = older[chunk]
                continue
            word = chunk.rstrip(MARKS)
            if word != chunk and word[-1:].lower().isalnum():
                ending.append((chunk, word))
                if word in known:
                    continue
                chunk = word
            fresh.add(chunk)
        known.update(dict.fromkeys(fresh))
        regular = [c for c in fresh if c.split() == [c[1:] if c[:1] == "\n" else c]]
        known.update(zip(regular, self._encode_chunks([c if c[0] == "\n" else " " + c for c in regular]), strict=True))
        for chunk, word in ending:
            ids = known[word]
            known[chunk] = None if ids is None else ids + self._mark_ids(chunk[len(word):])

    def _mark_ids(self, marks: str) -> bytes:
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._encode_text("a" + marks)[len(self._encode_text("a")):]
            if len(self._marks) < MAX_CHUNKS:
                self._marks[marks] = ids
        return ids

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        # A line break put before each text makes its first word like any other.
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        if len(self._known) > MAX_CHUNKS or self._characters > MAX_CHARACTERS:
            self._known, self._older, self._characters = {}, self._known, 0
        self._learn(set().union(*split).difference(self._known))
        known, out = self._known.__getitem__, []
        for text, chunks in zip(texts, split, strict=True):
            try:
                out.append(b"".join(map(known, chunks))[self._lead:])
            except TypeError:  # a chunk without ids of its own
                out.append(self._encode_text(text))
        return out
