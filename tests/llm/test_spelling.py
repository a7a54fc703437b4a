"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from assayer.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(500)}
    words |= {"colour", "color", "colr", "colours", "𝒳𝒴𝒵", "𝒳𝒴", "a" * 40, "a" * 41, "a" * 20 + "b" + "a" * 20}
    counts = {w: draw.choice([1, 2, 3, 8, 100, 4000]) for w in sorted(words)}
    counts |= {"q" * 9 + "z" * i: 2 ** i for i in range(12)}  # a chain of forms
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("", 5, "x")], "word string, n long, key string")
    found = spelling.spelling_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == expected(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(table, times=1)


def test_vocabulary_counts_whole_texts(spark):
    texts = ["Hello hello, HELLO-world!", "world×world 1hello2 Ärger ärger", None, "", "world " * 500]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = spelling.document_words(docs)
    assert {r["word"]: r["n"] for r in spelling.vocabulary(words, 5, 1).collect()} == {"hello": 4, "world": 501, "world×world": 1, "Ärger": 1, "ärger": 1}
    assert [tuple(r) for r in spelling.vocabulary(words, 5, 5).collect()] == [("world", 501)]
    assert spelling.document_words(docs.limit(0)).count() == 0
