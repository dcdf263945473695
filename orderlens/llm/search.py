"""Rank all documents for many queries at once, sharing the work that queries have in common."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.storage import read_table, store
from orderlens.llm.wordcodes import WordFinder, text_chunks

TOP = 10
QUERY_BYTES = 2 << 20
"""Queries are answered in parts of about this size, each in a pass over the counted terms."""
BLOCK_CELLS = 4 << 20
"""Partial scores that a task holds at once."""


@dataclass
class SharedSums:
    """How to add up the queries' terms, where sets of terms in several queries are added once.

    Terms are the first nodes. Each level adds nodes in pairs, of earlier levels only.
    """

    terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    operands: np.ndarray
    """Nodes whose sum is a query's score, one query after the other."""
    starts: np.ndarray
    """Where each query's operands begin."""

    @property
    def nodes(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    def add_up(self, scores: np.ndarray) -> np.ndarray:
        """Scores of queries (rows) in documents (columns) from those of terms."""
        partial = np.empty((self.nodes, scores.shape[1]), np.int64)
        partial[: self.terms], first = scores, self.terms
        for left, right in self.levels:
            np.add(partial[left], partial[right], out=partial[first : first + len(left)])
            first += len(left)
        return np.add.reduceat(partial[self.operands], self.starts, axis=0)


def share_sums(queries: list[np.ndarray], terms: int) -> SharedSums:
    """Mine the sets of terms that queries share, and plan each one's sum once.

    Queries list their terms (numbers below `terms`, repeats included), none empty.
    With the terms that most queries hold first, shared sets lie side by side. Neighbours
    that occur together more than once become one node, until there are none.
    """
    uses = Counter(term for query in queries for term in set(query.tolist()))
    rows = [sorted(query.tolist(), key=lambda term: (-uses[term], term)) for query in queries]
    levels, nodes = [], terms
    while True:
        times = Counter(pair for row in rows for pair in zip(row, row[1:]))
        made: dict[tuple[int, int], int] = {}
        for place, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair = tuple(row[at : at + 2])
                if times[pair] > 1 and times[pair] >= times[tuple(row[at + 1 : at + 3])]:
                    joined.append(made.setdefault(pair, nodes + len(made)))
                    at += 2
                else:
                    joined.append(row[at])
                    at += 1
            rows[place] = joined
        if not made:
            break
        left, right = np.array(list(made)).T
        levels.append((left, right))
        nodes += len(made)
    starts = np.cumsum([0, *map(len, rows[:-1])])
    return SharedSums(terms, levels, np.array([node for row in rows for node in row]), starts)


class Leaders:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.least = top, np.ones(queries, np.int64)
        """`least` is the score that a document needs to get in."""
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents (columns) with their scores in each query (rows)."""
        query, at = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        score, own = scores[query, at], ids[at]
        if self.id is not None:
            query, score, own = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, own)))
        order = np.lexsort((np.unique(own, return_inverse=True)[1], -score, query))
        query, score, own = query[order], score[order], own[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.top - 1
        self.least[query[last]] = score[last]
        kept = place < self.top
        self.query, self.score, self.id = query[kept], score[kept], own[kept]


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find the `top` documents for every query by a BM25 score in whole numbers.

    A term scores more the fewer documents hold it (`df`), the more often it occurs in
    the document (`tf`), and the shorter the document is. Terms are runs of ASCII letters
    and digits or non-ASCII characters, with A-Z read as a-z. Sets of terms that queries
    share are scored once per document, in blocks of documents, and each task keeps only
    its best documents for each query.

    Returns `item_id`, `rank` (from 1), the document's id and `score` (above 0). Equal
    scores rank by id. Different texts with one item id are one query; repeated rows
    count once. A null or empty query finds nothing, and a null text has no terms.
    Documents without an id aren't ranked. Each row of a repeated id is ranked. Other
    columns are ignored.
    """
    asked = queries.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text <> ''").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    ranked = docs.sparkSession.createDataFrame([], f"item {queries.schema[item_col].dataType.simpleString()}, rank int, id {kind}, score bigint")
    for part in range(parts):
        own = asked.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        found = _rank_part(rows, own, top, kind)
        ranked = ranked if found is None else ranked.unionByName(found)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_part(docs: DataFrame, asked: DataFrame, top: int, kind: str) -> DataFrame | None:
    """Ranks for queries that fit into memory together; none if they have no terms."""
    asked = asked.toArrow().combine_chunks()
    items = asked["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = WordFinder()(asked["text"].combine_chunks())
    if not len(words.starts):
        return None
    vocabulary, terms = np.unique(words.codes(), return_inverse=True)
    of = items.indices.to_numpy()[words.texts]
    order = np.argsort(of, kind="stable")
    filled, firsts = np.unique(of[order], return_index=True)
    plan = share_sums(np.split(terms[order], firsts[1:]), len(vocabulary))

    counted = store(_count_terms(docs, vocabulary, kind), "terms").filter("length > 0")
    totals = counted.agg(F.count("*").alias("docs"), F.sum("length").alias("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * totals["docs"] + 2) / (2 * holders + 1))).astype(np.int64)
    best = _score(counted.filter("id is not null and size(terms) > 0"), plan, weights, totals, top, kind)
    names = pa.table({"query": pa.array(np.arange(len(filled))), "item": items.dictionary.take(pa.array(filled))})
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(F.broadcast(docs.sparkSession.createDataFrame(names)), "query")
        .select("item", "rank", "id", "score")
    )


def _count_terms(docs: DataFrame, vocabulary: np.ndarray, kind: str) -> DataFrame:
    """Each document's `length` in terms, and how often it holds terms of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words, size = WordFinder(), len(vocabulary)
        for batch in batches:
            for first, last in text_chunks(batch.column("text")):
                words = find_words(batch.column("text").slice(first, last - first))
                codes = words.codes()
                at = np.minimum(np.searchsorted(vocabulary, codes), size - 1)
                known = vocabulary[at] == codes
                places, times = np.unique(words.texts[known] * size + at[known], return_counts=True)
                bounds = pa.array(np.searchsorted(places, np.arange(last - first + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, last - first),
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(places % size, pa.int32())),
                        pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
                    ],
                    ["id", "length", "terms", "times"],
                )

    return docs.mapInArrow(count, f"id {kind}, length bigint, terms array<int>, times array<bigint>")


def _score(counted: DataFrame, plan: SharedSums, weights: np.ndarray, totals, top: int, kind: str) -> DataFrame:
    """The best documents of each task for each query."""
    docs, length = totals["docs"], totals["length"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders, type_of_id = Leaders(len(plan.starts), top), None
        step = max(1, BLOCK_CELLS // (plan.nodes + len(plan.operands)))
        for batch in batches:
            type_of_id = batch.schema.field("id").type
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                term = terms.flatten().to_numpy()
                long = 25 + 75 * part.column("length").to_numpy() * docs // length
                scores = np.zeros((plan.terms, part.num_rows), np.int64)
                scores[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long[doc]))
                leaders.add(plan.add_up(scores), ids[first : first + step])
        if leaders.id is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaders.query), pa.array(leaders.id, type_of_id), pa.array(leaders.score)], ["query", "id", "score"]
            )

    return counted.mapInArrow(score, f"query bigint, id {kind}, score bigint")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each item of `benchmark`."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
