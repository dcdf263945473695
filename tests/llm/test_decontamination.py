"""Phrase search in shards, and what is reported and cut."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from orderlens.llm import decontaminate
from orderlens.llm.fm_index import FMIndex


@pytest.mark.parametrize("seed", range(25))
def test_the_index_finds_every_occurrence(seed):
    draw = random.Random(seed)
    words, symbols = draw.choice([1, 2, 9]), []
    while len(symbols) < 200:
        piece = [draw.randint(1, words) for _ in range(draw.randint(1, 40))] + [0]
        symbols += piece * draw.choice([1, 1, 3])
    index, size = FMIndex(np.array(symbols)), draw.randint(1, 5)
    phrases = np.array([[draw.randint(1, words) for _ in range(size)] for _ in range(20)])
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        want = [i for i in range(len(symbols)) if symbols[i : i + size] == phrase.tolist()]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_overlap_and_removal(spark, corpus, prose):
    item, other = prose(5, 15), prose(6, 40)
    texts = [f"{other} {item.upper()}. {other}", other, None, "", f"{item[:-3]}", "Tiny phrase, here", item, "ab " * 50_000]
    benchmark = spark.createDataFrame([(7, item), (8, "tiny PHRASE"), (9, None), (None, "")], "item_id int, text string")
    docs = corpus(texts)
    got = {r.doc_id: r for r in decontaminate.benchmark_overlap(docs, benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i]["items"]) for i in (0, 1, 2, 3, 5, 6)] == [
        (95, 15, ["7"]), (40, 0, []), (0, 0, []), (0, 0, []), (3, 2, ["8"]), (15, 15, ["7"]),
    ]
    assert got[4].n_hit in (14, 15) and got[7].n_words == 50_000
    clean = {r.doc_id: r for r in decontaminate.remove_benchmark(docs, benchmark).collect()}
    assert clean[0].text == f"{other}  . {other}" and clean[5].text == " , here" and clean[0].id == "x"
    assert (clean[1].text, clean[2].text, clean[3].text) == (other, None, "") and 6 not in clean


def plain_overlap(text, items, window=10):
    """Words, words hit and items found, by trying every place of every window."""
    words = [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    hit, found = set(), set()
    for item, content in items.items():
        own = [w.lower() for w in re.findall(r"\w+", content or "")]
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words)):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("size", [decontaminate.BENCHMARK_BYTES, 300])
def test_overlap_equals_trying_every_place(spark, corpus, monkeypatch, size):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", size)
    draw = random.Random(11)
    some = lambda n: [draw.choice(["a", "b", "Ab", "é1"]) for _ in range(n)]
    items = {i: " ".join(some(draw.choice([0, 1, 9, 10, 14, 30]))) for i in range(2, 22)} | {50: None}
    texts = []
    for _ in range(120):
        pieces = [draw.choice([" ".join(some(5)), "other, words.", items[draw.randint(2, 21)]]) for _ in range(6)]
        texts.append(" ".join(pieces))
    items = {i: text for i, text in items.items() if len((text or "").split()) != 1}
    asked = spark.createDataFrame([*items.items()], "item_id int, text string")
    docs = corpus([*texts, None, "", texts[0]])
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_overlap(docs, asked).collect()}
    assert got == {i: plain_overlap(text, items) for i, text in enumerate([*texts, None, "", texts[0]])}
    left = {r.doc_id: r.text for r in decontaminate.remove_benchmark(docs, asked).collect()}
    assert {i for i in got if i not in left} == {i for i, (words, hit, _) in got.items() if hit and hit == words}
    assert all(len(re.findall(r"\w+", left[i] or "")) == words - hit for i, (words, hit, _) in got.items() if i in left)


def test_an_empty_benchmark_hits_nothing(spark, corpus):
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.benchmark_overlap(corpus(["a b c", None]), nothing).filter("n_hit = 0").count() == 2
    assert decontaminate.benchmark_overlap(corpus(["a"]).filter("doc_id < 0"), nothing).count() == 0
