"""Turn raw documents into a training mix: a fixed order of stages, each a table.

Every stage takes the documents that the one before kept, decides about all of
them, and is written out before the next begins. What a stage wrote on the way is then
deleted; the documents that each stage kept stay.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, exact_dedup, language, mixing, near_dup
from orderlens.llm.storage import read_table, store, store_result


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language and set `lang` to the predicted one."""
    model = language.train(docs.filter(~language.held_out()))
    found = language.predict(docs, model).filter(F.col("lang_pred") != language.UNKNOWN)
    predicted = found.groupBy(F.col("doc_id").alias("predicted id")).agg(F.min("lang_pred").alias("predicted language"))
    kept = docs.join(predicted, F.col("doc_id") == F.col("predicted id"))
    return kept.select(*[F.col("predicted language" if c == "lang" else c).alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    with exact_dedup.temporary_index(spark) as index:
        decided = store(exact_dedup.deduplicate(docs, index), "exact-copies")
    return _without_dropped(docs, decided)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without_dropped(docs, near_dup.near_duplicates(docs))


def _without_dropped(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Rows that repeat an id stay or go together; they stay if any of them is kept."""
    dropped = decided.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages of `benchmark` out of the texts."""
    clean = decontaminate.remove_benchmark(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents to the target weights.

    Adds `tokens` and `copies`, which says how often each is used, in place of columns of these names.
    """
    chosen = mixing.mix_documents(docs, mixing.document_levels(), weights=mixing.FORM_WEIGHTS).filter("copies > 0")
    used = chosen.groupBy("doc_id").agg(F.max("tokens").alias("tokens"), F.max("copies").alias("copies"))
    return docs.drop("tokens", "copies").join(used, "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
