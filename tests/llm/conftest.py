"""Small hand-made documents shared by the tests of this folder."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts that tend to break things; all are made up for the tests."""
    draw = random.Random(7)
    mixed = ["".join(draw.choices("ab 'st\n\té1日.,!  #", k=draw.randint(1, 80))) for _ in range(60)]
    return [
        None, "", " ", "\n\n", "one", "  lead", "trail ", "a  b", "x \n y\t z", "a b c", "é ́a", "'s don't I'll  ''",
        "aaaaaaaaaaaaaaa aaaa", "a\x1cc d", "日本語 テキスト", "🙂🙂 🙂\n🙂", "a\r\nb", "İstanbul ΣΑΣ", "x" * 3000, "word " * 4000, *mixed,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts, a repeated row, a null id, and columns whose names operators use themselves."""
    rows = [(i, t, 1, "x") for i, t in enumerate(odd_texts)] + [(4, "one", 1, "x"), (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, block int, ids string").repartition(3)
