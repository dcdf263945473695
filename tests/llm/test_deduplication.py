"""Exact copies, near copies and shared lines."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup, line_dedup, near_dup, storage
from orderlens.llm.components import connected_components

ODD = ["Same Text", None, "", "same text", "ÄPFEL", "äPFEL", " \n !", "word " * 30_000, "Same Text"]


def test_exact_copies_keep_the_largest_id(corpus):
    index = exact_dedup.new_index_name()
    got = {r.doc_id: r for r in exact_dedup.deduplicate(corpus(ODD), index).collect()}
    assert [got[i].keep_id for i in range(9)] == [8, 2, 2, 8, 4, 5, 6, 7, 8]
    assert [got[i].group_size for i in (0, 1, 4)] == [3, 2, 1]
    assert got[1].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert [i for i in got if got[i].kept] == [i for i in got if got[i].keep_id == i]


def test_the_index_remembers_earlier_batches(corpus):
    index = exact_dedup.new_index_name()
    first = corpus(["one", "two"])
    exact_dedup.deduplicate(first, index)
    later = corpus(["x", "y", "TWO", "three"]).filter("doc_id > 1")
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()}
    assert got == {2: (1, False), 3: (3, True)}
    assert {r.kept for r in exact_dedup.deduplicate(first, index).collect()} == {True}


def test_an_index_grows_with_its_texts(spark, corpus, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_BUCKET", 10)
    index = exact_dedup.new_index_name()
    exact_dedup.deduplicate(corpus(["first"]), index)
    exact_dedup.deduplicate(corpus([f"text {i}" for i in range(300)]), index)
    table, buckets = exact_dedup._current_table(spark, index)
    assert buckets == 60 and spark.table(table).count() == 301
    again = exact_dedup.deduplicate(corpus([f"text {i}" for i in range(300)]), index)
    assert again.filter("kept").count() == 300 and exact_dedup._current_table(spark, index) == (table, 60)


def test_two_batches_give_the_rows_of_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()
    folded = {d["doc_id"]: "".join(c.lower() if c in string.ascii_uppercase else c for c in d["text"] or "") for d in docs}
    last, size = {}, Counter(folded.values())
    for doc, text in folded.items():
        last[text] = max(doc, last.get(text, doc))
    want = [(i, last[t], size[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in sorted(folded.items())]
    assert sorted(tuple(r) for r in exact_dedup.deduplicate_documents(spark, folder).collect()) == want


def test_near_duplicates_equal_comparing_all_pairs(spark, data_dir):
    """Groups hold every pair of texts at 0.8 or more, and nothing that no such pairs link."""
    folder = os.path.join(data_dir, "sf0.01")
    texts = {d["doc_id"]: d["text"] for d in pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()}
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower()) for i, t in texts.items()}
    bags = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, w in words.items() if w}
    holders = {}
    for i, bag in bags.items():
        for shingle in bag:
            holders.setdefault(shingle, []).append(i)
    met = {(a, b) for own in holders.values() for a, b in itertools.combinations(own, 2)}
    alike = [(a, b) for a, b in met if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    group = {i: i for i in texts}
    for _ in alike:
        before = dict(group)
        for a, b in alike:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicate_documents(spark, folder).collect()}
    assert len(alike) > 50 and np.mean([got[a] == got[b] for a, b in alike]) >= 0.99
    assert all(group[i] == group[got[i]] for i in got)


def test_near_copies_with_text_ids_and_repeated_ids(corpus, prose):
    long = prose(1, 300)
    docs = corpus([long, long + " more", prose(2, 50), None]).withColumn("doc_id", F.concat(F.lit("d"), F.col("doc_id")))
    twice = docs.unionByName(docs.withColumn("text", F.lit(prose(5, 80))).filter("doc_id = 'd2'")).unionByName(docs)
    rows = near_dup.near_duplicates(twice).collect()
    assert len(rows) == 9 and {r.class_id for r in rows if r.doc_id in ("d0", "d1")} == {"d0"}
    assert len(exact_dedup.deduplicate(twice, exact_dedup.new_index_name()).collect()) == 9


def test_empty_tables(corpus):
    empty = corpus(["x"]).filter("doc_id < 0")
    assert exact_dedup.deduplicate(empty, exact_dedup.new_index_name()).count() == 0
    assert near_dup.near_duplicates(empty).count() == 0
    assert line_dedup.remove_shared_lines(empty).count() == 0


def test_near_copies_share_a_class(corpus, prose):
    long = prose(1, 400)
    edited = [" ".join("changed" if k == 40 * n else w for k, w in enumerate(long.split())) for n in range(1, 9)]
    texts = [long, *edited, prose(2, 400), long.upper(), "a b", "a, b!", None, "", "!!", "word " * 30_000]
    got = {r.doc_id: r for r in near_dup.near_duplicates(corpus(texts)).collect()}
    assert {got[i].class_id for i in (*range(9), 10)} == {0}
    assert [got[i].class_id for i in (9, 11, 12, 13, 14, 15, 16)] == [9, 11, 11, 13, 14, 15, 16]
    assert all(r.kept == (r.doc_id == r.class_id) for r in got.values())


def test_similar_texts_meet_in_a_crowd_of_less_similar_ones(corpus, prose, monkeypatch):
    passage = prose(1, 400)
    crowd = [f"{passage} {prose(10 + n, 56)}" for n in range(120)]
    pairs = {20 * n: f"{crowd[20 * n]} {prose(500 + n, 8)}" for n in range(6)}
    docs = corpus([*crowd, *pairs.values()])
    wanted = {**{n: n for n in range(120)}, **{120 + k: n for k, n in enumerate(pairs)}}
    for block in (near_dup.TEXTS_PER_BLOCK, 25):
        monkeypatch.setattr(near_dup, "TEXTS_PER_BLOCK", block)
        assert {r.doc_id: r.class_id for r in near_dup.near_duplicates(docs).collect()} == wanted


def test_buckets_of_texts_that_come_twice_all_stay(spark):
    grouped = spark.createDataFrame([(n // 2, n, n) for n in range(8)] * 2, "bucket bigint, node bigint, component bigint")
    assert sorted((r.bucket, r.node) for r in near_dup._mixed_buckets(grouped).collect()) == [(n // 2, n) for n in range(8)]


def test_every_text_of_a_repeated_id_counts(corpus, prose):
    one, two = prose(1, 300), prose(2, 300)
    docs = corpus([one, f"{one} more", f"{two} more", two]).withColumn("doc_id", F.col("doc_id") % 3)
    got = sorted((r.doc_id, r.class_id) for r in near_dup.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (2, 0)]


def test_a_crowded_bucket_is_split_to_texts_that_agree_in_more_bands(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "TEXTS_PER_BLOCK", 20)
    worded = spark.createDataFrame([(i, [7, 1000 + i // 2, 2000 + i]) for i in range(60)], "id bigint, bands array<bigint>")
    grouped = worded.selectExpr("7L bucket", "id node", "id component")
    members = near_dup._mixed_buckets(grouped).groupBy("bucket").agg(F.sort_array(F.collect_list("node")))
    # Texts that agree in no more than this band may be similar too, so all of them stay together.
    assert sorted(r[1] for r in members.collect()) == [list(range(60))]


def test_signatures_estimate_weighted_jaccard():
    codes = np.arange(1, 301, dtype=np.uint64)
    weights = np.array([np.tile([1, 2, 7], 100), np.tile([2, 2, 4], 100)])
    signatures = near_dup.bag_minhash(np.tile(codes, 2), np.repeat([0, 1], 300), weights.ravel(), 2, 4000)
    true = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((signatures[0] == signatures[1]).mean() - true) < 0.04


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 20)] + [(100, i) for i in range(50, 99)] + [(200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert {got[i] for i in range(21)} == {0} and {got[i] for i in (*range(50, 99), 100)} == {50}
    assert got[200] == got[201] == 200 and len(got) == 73


def test_lines_on_many_sites_go(corpus):
    texts = [f"own line {i}\n Cookie Notice \n\nrare" for i in range(12)] + [None, "", "cookie notice"]
    sites = [f"site{i}" for i in range(12)] + [None, None, "site0"]
    sites[3] = sites[2]
    docs = corpus(texts, sources=sites)
    got = {r.doc_id: r for r in line_dedup.remove_shared_lines(docs, min_sites=11).collect()}
    assert got[0].text == "own line 0\n" and got[0].lines_removed == 2
    assert (got[12].text, got[13].text, got[14].text) == (None, "", "")
    kept = line_dedup.remove_shared_lines(docs, min_sites=12).filter("lines_removed > 0")
    assert kept.count() == 0


def test_steps_go_once_the_result_is_stored(spark, corpus, prose, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    docs = corpus([prose(k % 3, 60) for k in range(9)])
    found = storage.store_result(spark, lambda: near_dup.near_duplicates(docs), "groups")
    assert [path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir()] == ["groups"]
    assert found.filter("kept").count() == 3
    with pytest.raises(ZeroDivisionError):
        storage.store_result(spark, lambda: storage.store(docs, "docs") and 1 / 0, "failed")
    assert len(list(tmp_path.iterdir())) == 1


def test_a_temporary_index_leaves_no_table(spark, corpus):
    with exact_dedup.temporary_index(spark) as index:
        assert exact_dedup.deduplicate(corpus(["a", "A", "b"]), index).filter("kept").count() == 2
        assert any(index in table.name for table in spark.catalog.listTables())
    assert not any(index in table.name for table in spark.catalog.listTables())
