"""Small document tables with odd rows, invented for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept boolean, size string, bits long, row int, target double, component_id long"
SYLLABLES = {"en": "the and ing er on th re at", "fr": "le que eau oi ent ai ou ux"}


def prose(words: int, seed: int, lang: str = "en") -> str:
    """Invented words that end in a few sentences."""
    rng, parts = random.Random(seed), SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + ("." if i % 9 == 8 else "") for i in range(words))


def as_table(spark, texts: list, **columns):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, columns.get("langs", ["en"] * len(texts))[i], columns.get("sources", ["a"] * len(texts))[i], len(t or ""), 7, False, "x", 1, 2, 3.0, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> list:
    base = prose(120, 1)
    return [base, None, "", " \n\t ", base, base + " more", "é ß   ñ", "!!", prose(30_000, 2), *(prose(80, i) for i in range(3, 40)), *(prose(80, i, "fr") for i in range(3, 20))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """Null, empty, blank and very long texts, copies, repeated rows, null labels and clashing columns."""
    n = len(odd_texts)
    docs = as_table(spark, odd_texts, langs=[*["en"] * 46, *["fr"] * (n - 47), None], sources=[["a", "b", None, "c"][i % 4] for i in range(n)])
    return docs.union(docs.where("doc_id in (0, 1, 12)"))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
