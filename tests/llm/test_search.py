"""Ranks equal a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from orderlens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def ranked(texts, queries, top):
    docs = {i: Counter(terms(text)) for i, text in enumerate(texts) if terms(text)}
    lengths = {i: sum(own.values()) for i, own in docs.items()}
    holders, length = Counter(t for own in docs.values() for t in own), sum(lengths.values())
    weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
    found = []
    for item, text in queries.items():
        scores = []
        for i, own in docs.items():
            long = 25 + 75 * lengths[i] * len(docs) // length
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * long)) for t in terms(text))
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_ranks_equal_plain_scoring(spark, corpus, monkeypatch):
    draw = random.Random(8)
    words = ["The", "the", "of", "Ö2", "ö2", *(f"w{i}" for i in range(40))]
    text = lambda size: draw.choice(" ,\n").join(draw.choices(words, range(len(words), 0, -1), k=size))
    texts = [text(draw.randint(1, 60)) for _ in range(300)]
    texts += [None, "", "!?", *texts[:40], "the " * 50_000]
    queries = {i: text(draw.randint(1, 30)) for i in range(25)} | {90: "missing", 91: "", 92: None}
    asked = spark.createDataFrame([*queries.items(), (3, queries[3])], "item_id int, text string")
    want = ranked(texts, queries, 10)
    for size in (search.QUERY_BYTES, 400):
        monkeypatch.setattr(search, "QUERY_BYTES", size)
        assert sorted(tuple(r) for r in search.rank_documents(corpus(texts), asked).collect()) == want


def test_empty_tables(spark, corpus):
    asked = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert search.rank_documents(corpus(["x"]).filter("doc_id < 0"), asked).count() == 0
    assert search.rank_documents(corpus(["some words"]), asked.filter("item_id = 2")).count() == 0


def test_shared_sums_add_up_every_query():
    draw = np.random.default_rng(2)
    queries = [draw.zipf(1.3, draw.integers(1, 40)) % 50 for _ in range(80)]
    plan, scores = search.share_sums(queries, 50), draw.integers(0, 1000, (50, 7))
    assert (plan.add_up(scores) == [scores[q].sum(axis=0) for q in queries]).all()
    additions = sum(len(left) for left, _ in plan.levels) + len(plan.operands) - len(queries)
    assert additions < sum(len(query) - 1 for query in queries)
