"""Language identification by known words, with back-off to character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.storage import read_table, store
from orderlens.llm.wordcodes import LETTER_BYTES, WordFinder, Words, mix, text_chunks

GRAMS = (5, 4, 3, 2, 1)
WORD = 0
"""Kind of a whole word among the counted units; n-grams have their length."""

SAMPLE_PER_LANGUAGE = 3000
"""About so many labelled documents of each language are counted."""
MAX_UNITS = 300_000
"""Words and n-grams that a model keeps: for each language an equal share, its most frequent ones."""
UNKNOWN = "und"
SMOOTHING = 0.5

NO_MODEL = {"langs": [], "units": np.zeros(0, np.uint64), "scores": np.zeros((0, 0))}


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict:
    """Log frequencies of words and character n-grams in each language.

    Rows without text or language are left out. From languages with more than
    SAMPLE_PER_LANGUAGE documents a share is taken by a hash of id and text, so a model
    doesn't depend on the order of rows, and a text with very many copies can't fill it.
    Counts are summed by Spark; the driver gets MAX_UNITS units at most. If no text has
    letters, the model knows no language.
    """
    place = F.xxhash64(id_col, text_col).alias("place")
    labelled = docs.select(F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"), place).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return NO_MODEL
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, SAMPLE_PER_LANGUAGE / sizes[lang])])
    sample = labelled.filter(F.pmod("place", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words = WordFinder(LETTER_BYTES)
        for batch in batches:
            places = np.array([langs.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for first, last in text_chunks(batch.column("text")):
                words = find_words(batch.column("text").slice(first, last - first))
                own = places[first:last][words.texts]
                for kind in (WORD, *GRAMS):
                    codes, of = (words.codes(), np.arange(len(own))) if kind == WORD else _grams(words, kind)
                    if not len(codes):
                        continue
                    units, at = np.unique(codes, return_inverse=True)
                    counts = np.bincount(at * len(langs) + own[of], minlength=len(units) * len(langs))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(units), kind)),
                            pa.array(units.view(np.int64)),
                            *(pa.array(c.astype(np.int64)) for c in counts.reshape(-1, len(langs)).T),
                        ],
                        ["kind", "unit", *names],
                    )

    names = [f"n{i}" for i in range(len(langs))]
    sums = [F.sum(n).alias(n) for n in names]
    counted = sample.select("text", "lang").mapInArrow(count, "kind bigint, unit bigint, " + ", ".join(f"{n} bigint" for n in names))
    units = store(counted.groupBy("kind", "unit").agg(*sums), "language-units")
    by_language = units.select("kind", "unit", F.posexplode(F.array(*names)).alias("lang", "times")).filter("times > 0")
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "kind", "unit"))
    kept = by_language.withColumn("order", order).filter(F.col("order") <= MAX_UNITS // len(langs)).select("kind", "unit").distinct()
    table = units.join(kept, ["kind", "unit"]).toArrow()
    if not table.num_rows:
        return NO_MODEL
    kind, unit = table["kind"].to_numpy(), table["unit"].to_numpy().view(np.uint64)
    counts = np.stack([table[n].to_numpy() for n in names], axis=1) + SMOOTHING
    scores = np.zeros(counts.shape)
    for k in np.unique(kind):
        scores[kind == k] = np.log(counts[kind == k] / counts[kind == k].sum(axis=0))
    order = np.argsort(unit)
    return {"langs": langs, "units": unit[order], "scores": scores[order].astype(np.float32)}


def _grams(words: Words, size: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of `size` characters inside words, and the word each is in."""
    among = np.arange(len(words.starts)) if among is None else among
    heads = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    first = np.searchsorted(heads, words.starts[among])
    counts = np.maximum(np.searchsorted(heads, words.ends[among]) - first - size + 1, 0)
    of = np.repeat(np.arange(len(among)), counts)
    at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    codes = words.codes(heads[at], np.minimum(heads[at + size], words.ends[among[of]]))
    return mix(codes + np.uint64(size)), among[of]


def _look_up(model: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(model["units"], codes)
    at[at == len(model["units"])] = 0
    return at, model["units"][at] == codes


def word_scores(words: Words, model: dict) -> np.ndarray:
    """Log frequency of every word in every language.

    A word that the model lacks gets the mean of its longest known n-grams; one
    without any counts nothing.
    """
    at, known = _look_up(model, words.codes())
    scores = np.where(known[:, None], model["scores"][at], np.float32(0))
    left = np.flatnonzero(~known)
    for size in GRAMS:
        if not len(left):
            break
        codes, of = _grams(words, size, left)
        at, known = _look_up(model, codes)
        at, of = at[known], of[known]
        times = np.bincount(of, minlength=len(words.starts))
        for lang in range(scores.shape[1]):
            sums = np.bincount(of, model["scores"][at, lang], minlength=len(words.starts))
            scores[left, lang] += sums[left] / np.maximum(times[left], 1)
        left = left[times[left] == 0]
    return scores


def predict(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicted language of every whole text.

    Returns one row per document: the id, `lang_pred` and `score`, the
    probability of that language among the model's. A text that is null or has no
    letter gets `und` and 0, as does every text if the model knows no language.
    Each row of a repeated id is predicted alone. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words, model = WordFinder(LETTER_BYTES), shared.value
        names = np.array(model["langs"], object)
        for batch in batches:
            for first, last in text_chunks(batch.column("text")):
                words = find_words(batch.column("text").slice(first, last - first))
                totals = np.zeros((len(words.starts) + 1, len(names)))
                np.cumsum(word_scores(words, model), axis=0, out=totals[1:], dtype=np.float64)
                sums = totals[words.bounds[1:]] - totals[words.bounds[:-1]]
                best = sums.argmax(axis=1)
                share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(names[best], pa.string()), pa.array(share)],
                    ["id", "lang_pred", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = rows.filter(~has_letter if model["langs"] else F.lit(True)).select(
        "id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model["langs"]:
        known = rows.filter(has_letter).mapInArrow(score, f"id {kind}, lang_pred string, score double")
        unknown = known.unionByName(unknown)
    return unknown.withColumnRenamed("id", id_col)


def held_out(id_col: str | Column = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model trained on the documents not held out."""
    docs = read_table(spark, folder, "documents")
    return predict(docs, train(docs.filter(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
