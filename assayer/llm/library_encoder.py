"""Fast encoding with tokenizer files of the tokenizers library.

Two common kinds of byte-pair tokenizers are read into tiktoken, which merges
several times as fast and remembers nothing: byte-level ones, and those that
lower-case words, drop white space and mark the end of each word. In the latter,
a space after every word and every run of symbols stands for that mark. Files of
any other kind are applied by the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

from assayer.llm.byte_bpe import SPLIT

#: What Unicode calls white space.
SPACES = " \t\n\v\f\r\x85\xa0                　"
WORD_END = "</w>"
#: How the two kinds normalise and split texts, as their files state it.
BYTE_LEVEL = {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}}
WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}

Encoder = Callable[[list[str]], list[bytes]]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible ones as they are, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(model: dict, special: set[str]) -> dict[bytes, int] | None:
    """Token bytes to id, with a space for the end of a word; None if ids don't follow the order of merges."""
    vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    letters = _byte_letters()
    ranks: dict[bytes, int] = {}
    for token, number in vocabulary.items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(map(letters.__getitem__, token.removesuffix(suffix) if ends else token)) + b" " * ends] = number
    first = max(vocabulary.get(letter + end, -1) for letter in letters for end in {"", suffix})
    return ranks if merged == sorted(merged) and first < merged[0] else None


def _category(kind: str) -> str:
    """All characters of a Unicode category, as ranges for a regular expression."""
    found, start = [], None
    for code in range(sys.maxunicode + 2):
        hit = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == kind
        if hit and start is None:
            start = code
        elif not hit and start is not None:
            found.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(found)


def _word_marker() -> Callable[[str], str]:
    """Lower-cases a text and puts a space after every piece that is encoded on its own."""
    letters, numbers = _category("L"), _category("N")
    apart = re.compile(f"([^{SPACES}{letters}](?:(?<=')(?:[stmd]|re|ve|ll)|(?<![{numbers}])[^{SPACES}{letters}{numbers}]*)?)")

    def mark(text: str) -> str:
        if text.isascii():
            text = text.lower()
        else:
            text = unicodedata.normalize("NFC", text)
            # A whole word's lower case can end in another sigma than its letters' have.
            text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        for space in SPACES[1:]:
            if space in text:
                text = text.replace(space, " ")
        return " ".join(apart.split(text)) + " "

    return mark


@lru_cache(maxsize=2)
def library_encoder(definition: bytes) -> Encoder:
    """An encoder for the contents of a tokenizers library file.

    It gives each text's ids as little-endian unsigned 32-bit numbers, without
    special tokens; their strings in a text are ordinary text.
    """
    parsed = json.loads(definition)
    model, form = parsed["model"], {key: parsed[key] for key in ("normalizer", "pre_tokenizer")}
    suffix = model.get("end_of_word_suffix") or ""
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
    if plain and (form, suffix) in ((BYTE_LEVEL, ""), (WORDS, WORD_END)):
        ranks = _ranks(model, {token["content"] for token in parsed["added_tokens"]})
        if ranks:
            return _by_ranks(ranks, _word_marker() if suffix else None)
    return _by_library(definition)


def _by_ranks(ranks: dict[bytes, int], mark: Callable[[str], str] | None) -> Encoder:
    import tiktoken

    encode = tiktoken.Encoding("own", pat_str="[^ ]+ " if mark else SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda texts: [array("I", encode(mark(text) if mark else text)).tobytes() for text in texts]


def _by_library(definition: bytes) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return lambda texts: list(encode(texts))
