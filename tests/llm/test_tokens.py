"""Encoders, packing and token files: exact round trips and the libraries' own results."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from assayer.llm import byte_bpe, chunk_cache, elias_fano, library_encoder, packing, token_counts, token_files

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def library(name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoding_equals_library(name, odd_texts):
    texts = [t or "" for t in odd_texts]
    with open(os.path.join(FOLDER, name), "rb") as file:
        definition = file.read()
    expected = [library(name)(t) for t in texts]
    assert [ids(x) for x in library_encoder.library_encoder(definition)(texts)] == expected
    assert [ids(x) for x in library_encoder._by_library(definition)(texts)] == expected


def random_texts(n: int) -> list[str]:
    """Short texts of letters, accents, marks and white space that tokenizers treat differently."""
    pick = random.Random(5)
    characters = "aB éßİŉΣσς.,'<>|\n\t 1²½٣\u0301\u0345ªʰ中한!?&ᅡᄀ s"
    return ["".join(pick.choices(characters, k=pick.randint(1, 12))) for _ in range(n)]


def test_words_and_marks_are_encoded_as_the_library_does():
    texts = random_texts(5000)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(os.path.join(FOLDER, name), "rb") as file:
            encode = library_encoder.library_encoder(file.read())
        assert [ids(x) for x in encode(texts)] == list(map(library(name), texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_token_is_encoded_as_the_library_does(name):
    """Words of the vocabulary itself, alone and joined, show any merge that isn't the library's."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    words = [t.replace("</w>", "").replace("Ġ", " ") for t in tokenizer.get_vocab()]
    texts = [" ".join(words[i:i + 3]) + "".join(words[i:i + 2]) for i in range(0, len(words), 2)]
    with open(os.path.join(FOLDER, name), "rb") as file:
        encode = library_encoder.library_encoder(file.read())
    assert [ids(x) for x in encode(texts)] == list(map(library(name), texts))


@pytest.mark.parametrize("limit", ["MAX_CHUNKS", "MAX_CHARACTERS"])
def test_forgotten_chunks_are_learnt_again(monkeypatch, limit):
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    texts = random_texts(2000)
    whole = byte_bpe.ByteBpe(ranks).encode(texts)
    monkeypatch.setattr(chunk_cache, limit, 300)
    own = byte_bpe.ByteBpe(ranks)
    assert [x for i in range(0, len(texts), 100) for x in own.encode(texts[i:i + 100])] == whole


def test_backtracking_gives_exact_merges(odd_texts, odd_docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    own, known = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = random_texts(3000)
    assert [ids(x) for x in own.encode(texts)] == list(map(known.encode_ordinary, texts))
    texts = [t or "" for t in odd_texts]
    assert [ids(x) for x in own.encode(texts)] == list(map(known.encode_ordinary, texts))

    encoded = byte_bpe.encode_documents(odd_docs, path)
    decoded = sorted((r["doc_id"] or -1, bytes(r["bytes"]).decode()) for r in byte_bpe.decode_documents(encoded, path).collect())
    assert decoded == sorted((r["doc_id"] or -1, r["text"] or "") for r in odd_docs.collect())
    digests = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(odd_docs, path).collect()}
    for i, text in enumerate(texts):
        assert digests[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert digests[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, known.encode_ordinary(text))).encode()).hexdigest()


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 64, 8), packing.Limits(100, 10, 40, 16)])
def test_packer_keeps_every_token_and_limit(limits):
    draw = random.Random(3)
    documents = [(draw.choice([0, 1, 5, 60, 64, 100, draw.randint(1, 3000)]), draw.choice([0, 0, 7, 5000])) for _ in range(400)]
    packer = packing.Packer(limits)
    rows = [row for key, (tokens, prompt) in enumerate(documents) for row in packer.add(key, tokens, prompt)] + list(packer.finish())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for key, start, length, sequence, offset, loss in rows:
        assert loss == max(0, start + length - max(start, documents[key][1]))
        pieces[key].append((start, length))
        sequences[sequence].append((offset, length, loss))
    for key, (tokens, _) in enumerate(documents):
        assert sorted(p for start, length in pieces[key] for p in range(start, start + length)) == list(range(tokens))
    for held in sequences.values():
        assert sorted(p for offset, length, _ in held for p in range(offset, offset + length)) == list(range(sum(x[1] for x in held)))
        assert sum(x[1] for x in held) <= limits.tokens and len(held) <= limits.segments and sum(x[2] for x in held) <= limits.loss_tokens


def test_packed_ids_are_the_documents_ids(odd_docs, odd_texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, path, prompt_chars="block").collect()
    encode = library("byte_bpe_50k.json")
    for i, text in enumerate(odd_texts):
        if i == 4:
            continue  # there twice
        found = b"".join(bytes(r["ids"]) for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]))
        assert ids(found) == encode(text) + [0]
    sizes = defaultdict(int)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(bytes(r["ids"]))
        sizes[r["sequence_id"]] += r["length"]
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5] * 700, list(range(1000)), sorted(random.Random(1).choices(range(10**12), k=900)), [0, 0, 1 << 40]])
def test_elias_fano_round_trip(values):
    coded, size = elias_fano.EliasFano.from_bytes(memoryview(elias_fano.EliasFano.encode(np.array(values, np.int64)).to_bytes() + b"rest"))
    assert coded.values(0, len(values)).tolist() == values
    assert all(coded.values(i, 300).tolist() == values[i:i + 300] for i in range(0, len(values) - 300, 97))
    assert [coded[i] for i in range(len(values))] == values


def test_token_files_hold_the_corpus_in_order(odd_docs, odd_texts, tmp_path):
    path, folder = os.path.join(FOLDER, "word_bpe_49k.json"), str(tmp_path / "ids")
    files = token_files.write_token_files(odd_docs, path, folder, end_id=2, file_tokens=500)
    found = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r["start"])
    keys = [r["doc_id"] for r in found]
    assert keys == [None, *sorted([*range(len(odd_texts)), 4])]
    encode, start = library("word_bpe_49k.json"), 0
    for r in found:
        expected = encode("no id here" if r["doc_id"] is None else odd_texts[r["doc_id"]]) + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    name = files.orderBy("file").first()["file"]
    one = token_files.TokenFile((tmp_path / "ids" / name).read_bytes())
    assert one.ids(0).tolist() == encode("no id here") + [2]

    empty = str(tmp_path / "none")
    assert token_files.read_token_files(token_files.write_token_files(odd_docs.limit(0), path, empty, 2), empty).count() == 0


def test_token_counts_equal_the_library(odd_docs, odd_texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = random_texts(3000) + ["<s>", "</s> <unk>", "<0x41>", " " * 999, "a" * 5000, "²." * 9, "▁ ▁▁x", "the end\x00"]
    with open(path, "rb") as file:
        merger = token_counts.PairMerger(file.read())
    expected = [len(known.encode(t)) for t in texts]
    assert merger.count(texts) == expected == merger.count(texts)
    found = {(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(odd_docs, path).collect()}
    assert found == {(r["doc_id"], len((r["text"] or "").encode()), len(known.encode(r["text"] or ""))) for r in odd_docs.collect()}
    assert token_counts.count_tokens(odd_docs.limit(0), path).count() == 0


def test_token_counts_forget_chunks(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_CHUNKS", 200)
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        merger = token_counts.PairMerger(file.read())
    texts = random_texts(1000)
    whole = merger.count(texts)
    assert [n for i in range(0, 1000, 50) for n in merger.count(texts[i:i + 50])] == whole
    assert len(merger._known) < 1000
