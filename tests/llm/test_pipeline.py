"""Every stage decides about odd documents without losing or multiplying others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """A folder with documents that each stage has something to do with."""
    path = tmp_path_factory.mktemp("corpus")
    item = prose(900, 20)
    texts = [prose(k, 120) for k in range(40)]
    texts += [texts[0], texts[1].upper(), f"{texts[2]} more", f"{prose(50, 100)} {item} {prose(51, 100)}", item, None, "", "12 34 !"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "a", 1, 2, True) for i, t in enumerate(texts)]
    clashing = "lang_pred string, tokens int, copies int, kept boolean"
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {clashing}")
    docs.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_language_stage_drops_texts_without_letters(spark, folder):
    docs = documents(spark, folder)
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert ids(kept) == list(range(45)) and kept.columns == docs.columns
    assert {(r.lang, r.lang_pred) for r in kept.collect()} == {("en", "a")}


def test_copies_go_but_for_one(spark, folder):
    docs = documents(spark, folder)
    exact = pipeline.drop_exact_copies(spark, docs, folder)
    assert ids(exact) == [i for i in range(48) if i not in (0, 1, 45)]
    near = pipeline.drop_near_copies(spark, docs, folder)
    assert ids(near) == [i for i in range(48) if i not in (40, 41, 42)]


def test_benchmark_passages_are_cut(spark, folder):
    clean = {r.doc_id: r for r in pipeline.cut_benchmark_passages(spark, documents(spark, folder), folder).collect()}
    assert 44 not in clean and len(clean[43].text.split()) == 200 and clean[43].n_chars == len(clean[43].text)
    assert clean[5] == documents(spark, folder).filter("doc_id = 5").first() and len(clean) == 47


def test_mixing_stage_replaces_clashing_columns(spark, folder):
    docs = documents(spark, folder)
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert sorted(mixed.columns) == sorted(docs.columns) and mixed.filter("copies < 1 or tokens < 1").count() == 0


def test_repeated_ids_do_not_multiply_rows(spark, folder):
    docs = documents(spark, folder).filter("doc_id < 40")
    other = docs.filter("doc_id = 3").withColumn("text", F.lit("another text under the same number"))
    for name, stage in pipeline.STAGES[:-1]:
        assert ids(stage(spark, docs.unionByName(other), folder)) == sorted([*range(40), 3]), name
    assert pipeline.mix_sources(spark, docs.unionByName(other), folder).groupBy("doc_id").count().filter("count > 2").count() == 0


def test_all_stages_and_no_documents(spark, folder, tmp_path):
    whole = pipeline.run(spark, folder)
    assert set(ids(whole)) <= set(range(45)) - {0, 1, 44} and whole.count() > 5
    documents(spark, folder).filter("doc_id < 0").write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
