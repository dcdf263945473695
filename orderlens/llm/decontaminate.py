"""Find and cut benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.fm_index import GAP, FMIndex
from orderlens.llm.storage import read_table, store
from orderlens.llm.wordcodes import WordFinder, text_chunks

WINDOW_WORDS = 10
SHARD_WORDS = 500_000
SHARD_BYTES = 16 << 20
BENCHMARK_BYTES = 8 << 20
"""A larger benchmark is searched in parts of about this size, one pass over the documents for each."""


@dataclass
class Phrases:
    """The benchmark's windows, as numbers of its own words from 1 up."""

    words: np.ndarray
    """Sorted codes of all benchmark words."""
    windows: list[np.ndarray]
    """Different windows, one array for each length."""
    items: list[np.ndarray]
    """Numbers of the items that hold each window, one window after the other."""
    bounds: list[np.ndarray]
    """Window i is in the items bounds[i] to bounds[i + 1]."""
    shortest: int


@dataclass
class Hits:
    """What a shard's search found, by document of the shard."""

    words: np.ndarray
    items: list[np.ndarray]
    spans: list[np.ndarray]
    """Merged passages: the first word and the one behind the last, the first byte and the one behind the last."""


def benchmark_phrases(texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    """All runs of `window` words of each text; a shorter text is one phrase."""
    found = WordFinder()(pa.array(texts, pa.string()))
    vocabulary, numbers = np.unique(found.codes(), return_inverse=True)
    sizes = np.diff(found.bounds)
    widths = np.minimum(sizes, window)
    counts = np.where(sizes > 0, sizes - widths + 1, 0)
    item = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + found.bounds[item]
    phrases = Phrases(vocabulary, [], [], [], int(widths[widths > 0].min(initial=window)) if len(vocabulary) else 0)
    for width in np.unique(widths[widths > 0]):
        own = widths[item] == width
        windows, which = np.unique(numbers[start[own][:, None] + np.arange(width)] + 1, axis=0, return_inverse=True)
        held = np.unique(which.ravel() * len(texts) + item[own])
        phrases.windows.append(windows)
        phrases.items.append(held % len(texts))
        phrases.bounds.append(np.searchsorted(held, np.arange(len(windows) + 1) * len(texts)))
    return phrases


class Shard:
    """Documents gathered until there are enough for an index.

    A phrase can only lie in a run of benchmark words at least as long as the
    shortest phrase. The index holds these runs; all other words are gaps.
    """

    def __init__(self, phrases: Phrases, find_words: WordFinder) -> None:
        self.phrases, self.find_words = phrases, find_words
        self.counts: list[np.ndarray] = []
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.docs = self.size = self.bytes = 0

    def add(self, column: pa.Array) -> None:
        for first, last in text_chunks(column):
            found = self.find_words(column.slice(first, last - first))
            self.counts.append(np.diff(found.bounds))
            self.bytes += len(found.data)
            if self.phrases.shortest and len(found.starts):
                self._keep_runs(found)
            self.docs += last - first

    def _keep_runs(self, found) -> None:
        codes, known = found.codes(), self.phrases.words
        number = np.searchsorted(known, codes)
        number[number == len(known)] = 0
        inside = known[number] == codes
        texts = found.texts
        breaks = np.ones(len(codes) + 1, bool)
        breaks[1:-1] = (inside[1:] != inside[:-1]) | (texts[1:] != texts[:-1])
        edges = np.flatnonzero(breaks)
        firsts, lengths = edges[:-1], np.diff(edges)
        good = inside[firsts] & (lengths >= self.phrases.shortest)
        firsts, lengths = firsts[good], lengths[good]
        if not len(firsts):
            return
        ends = np.cumsum(lengths + 1) - 1
        at = np.arange(ends[-1] + 1) + np.repeat(firsts - (ends - lengths), lengths + 1)
        symbols = np.append(number, 0)[at] + 1
        symbols[ends] = GAP
        at[ends] = firsts
        origin, place = found.offsets[texts[at]], at - found.bounds[texts[at]]
        self.parts.append((symbols, texts[at] + self.docs, place, found.starts[at] - origin, found.ends[at] - origin))
        self.size += len(symbols)

    def search(self) -> Hits:
        """Index the shard, find every phrase in it, and merge the occurrences."""
        counts = np.concatenate([*self.counts, np.zeros(0, np.int64)])
        empty = np.zeros(0, np.int64)
        hits = Hits(counts, [empty] * self.docs, [np.zeros((0, 4), np.int64)] * self.docs)
        if not self.parts:
            return hits
        symbols, docs, places, starts, ends = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        index, depth = FMIndex(symbols), np.zeros(len(symbols) + 1, np.int64)
        met: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
        for phrases, items, bounds in zip(self.phrases.windows, self.phrases.items, self.phrases.bounds, strict=True):
            common = np.flatnonzero((phrases < len(index.base)).all(axis=1))
            if not len(common):
                continue
            low, high = index.search(phrases[common])
            times = high - low
            phrase = np.repeat(common, times)
            rows = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times - low, times)
            at = index.locate(rows)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + phrases.shape[1], -1)
            phrase, doc = np.unique(np.stack([phrase, docs[at]]), axis=1)
            owners = bounds[phrase + 1] - bounds[phrase]
            held = np.arange(owners.sum()) - np.repeat(np.cumsum(owners) - owners - bounds[phrase], owners)
            met.append(np.unique(np.stack([np.repeat(doc, owners), items[held]]), axis=1))
        covered = np.cumsum(depth[:-1]) > 0
        pairs = np.unique(np.concatenate(met, axis=1), axis=1)
        edges = np.diff(np.concatenate([[0], covered, [0]]).astype(np.int8))
        firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        spans = np.stack([places[firsts], places[lasts] + 1, starts[firsts], ends[lasts]], axis=1)
        every = np.arange(self.docs + 1)
        own_spans, own_items = np.searchsorted(docs[firsts], every), np.searchsorted(pairs[0], every)
        for doc in np.unique(docs[firsts]):
            hits.spans[doc] = spans[own_spans[doc] : own_spans[doc + 1]]
            hits.items[doc] = pairs[1][own_items[doc] : own_items[doc + 1]]
        return hits


def _shards(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator:
    """Batches of a shard with the hits of their documents."""
    find_words = WordFinder()
    shard, held = Shard(phrases, find_words), []
    for batch in batches:
        step = max(1, batch.num_rows * SHARD_BYTES // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            shard.add(part.column("text"))
            held.append(part)
            if shard.size >= SHARD_WORDS or shard.bytes >= SHARD_BYTES:
                yield held, shard.search()
                shard, held = Shard(phrases, find_words), []
    if held:
        yield held, shard.search()


SPAN = ["first_word", "end_word", "first", "end"]
FOUND = f"words bigint, items array<string>, spans array<struct<{', '.join(f'{n}: bigint' for n in SPAN)}>>"


def _search(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `words`, `items` and `spans` to documents with `doc` and `text`; `benchmark` has `item` and `text`."""
    rows = benchmark.select("text", F.col("item").cast("string")).collect()
    names = [row["item"] for row in rows]
    shared = docs.sparkSession.sparkContext.broadcast((vars(benchmark_phrases([row["text"] for row in rows])), names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names = shared.value
        for held, hits in _shards(batches, Phrases(**parts)):
            first = 0
            for batch in held:
                own = slice(first, first + batch.num_rows)
                first += batch.num_rows
                items = pa.array([sorted({names[i] for i in doc} - {None}) for doc in hits.items[own]], pa.list_(pa.string()))
                bounds = np.cumsum([0, *map(len, hits.spans[own])])
                columns = np.concatenate(hits.spans[own]).T
                spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], SPAN))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hits.words[own]), items, spans], [*batch.schema.names, "words", "items", "spans"])

    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL(FOUND).fields])
    return docs.mapInArrow(scan, schema)


def _merged(spans: Column) -> Column:
    """Passages of several searches, where those that overlap or touch become one."""
    span = lambda *ends: F.struct(*[end.alias(name) for end, name in zip(ends, SPAN, strict=True)])

    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        longer = span(last["first_word"], F.greatest(last["end_word"], new["end_word"]), last["first"], F.greatest(last["end"], new["end"]))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when(new["first_word"] <= last["end_word"], joined).otherwise(F.concat(done, F.array(new)))

    ordered = F.array_sort(spans)
    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.slice(ordered, 2, F.size(ordered)), F.slice(ordered, 1, 1), add))


def _find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str, item_text_col: str, item_col: str) -> DataFrame:
    """Each document as `doc`, its `text`, number of `words`, `items` found and merged `spans`."""
    asked = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text <> ''")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    found = _search(rows, asked if parts == 1 else asked.filter(_part(parts) == 0))
    for part in range(1, parts):
        before = store(found, "passages").select("doc", "text", F.struct("items", "spans").alias("earlier"))
        both = _search(before, asked.filter(_part(parts) == part))
        found = both.select(
            "doc", "text", "words",
            F.array_sort(F.array_union("earlier.items", "items")).alias("items"),
            _merged(F.concat("earlier.spans", "spans")).alias("spans"),
        )
    return found


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("item", "text"), F.lit(parts))


def _words_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end_word"] - span["first_word"])


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document lies in benchmark passages of ten words or more.

    Documents are gathered into shards, each with an FM-index of its own. Every
    run of ten words of a benchmark item is searched there (an item of fewer
    words is searched whole), and overlapping occurrences are merged. Words are
    runs of letters, digits and non-ASCII characters, with A-Z read as a-z. A large
    benchmark is searched in parts, whose passages are merged.

    Returns one row per document: the id, `n_words`, `n_hit` (words inside an
    occurrence), `items` (ids of the items found, as sorted text) and `spans`
    (first and end word, first and end byte of each merged passage in the UTF-8 text).
    A null text has no words. A null item id isn't listed, but its words are hit.
    Each row of a repeated id is searched alone. Other columns are ignored. An empty
    benchmark hits nothing.
    """
    found = _find_passages(docs.select(id_col, text_col), benchmark, text_col, item_text_col, item_col)
    return found.select(F.col("doc")[id_col].alias(id_col), F.col("words").alias("n_words"), _words_hit().alias("n_hit"), "items", "spans")


def remove_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text"
) -> DataFrame:
    """The documents with every benchmark passage cut out of their text.

    Finds what `benchmark_overlap` finds. Clean documents and all other columns
    stay as they are. A cut leaves one space. A document with no words left is
    dropped; one that had none before stays.
    """
    found = _find_passages(docs, benchmark, text_col, item_text_col, item_text_col)
    clean = F.size("spans") == 0
    content = F.col("text").cast("binary")
    zero = F.array(F.lit(0).cast("long"))
    starts, ends = F.concat(zero, F.col("spans.end")), F.concat(F.col("spans.first"), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda start, end: F.substring(content, (start + 1).cast("int"), (end - start).cast("int")).cast("string"))
    text = F.when(clean, F.col("text")).otherwise(F.array_join(pieces, " "))
    kept = found.filter(clean | (_words_hit() < F.col("words")))
    return kept.select(*[(text if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with `benchmark`, with a digest of the items found."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
