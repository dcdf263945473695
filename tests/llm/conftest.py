"""Small corpora for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, id string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from texts; `kept` and `id` are extra columns whose names operators use too."""

    def build(texts, langs=None, sources=None):
        rows = [
            (i, t, langs[i] if langs else "en", sources[i] if sources else None, len(t or ""), None, "x")
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up prose from a seed: `prose(seed, words)`."""

    def write(seed, words):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("aeioubdfgklmnprst") for _ in range(draw.randint(2, 7))) for _ in range(words))

    return write
