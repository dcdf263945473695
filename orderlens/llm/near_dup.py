"""Near-duplicate documents by BagMinHash signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import attach, read_table, store
from orderlens.llm.wordcodes import WordFinder, Words, mix, shingles, text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
"""At similarity 0.8 two documents miss every band with a chance of 1 in 20,000."""

MEMBERS_PER_BLOCK = 500
TEXTS_PER_BLOCK = 1000
SHINGLES_AT_ONCE = 4096
POINTS_AT_ONCE = 4096


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Group documents whose multisets of five-word shingles overlap by `similarity` or more.

    Overlap is weighted Jaccard: shared shingles over all shingles, repeats
    counted. Documents linked through others are in one group. Equal multisets
    are merged first, so copies cost one row each. The rest share a bucket when
    a band of their signatures agrees. In each bucket every text is first compared
    with the one that meets most others, which gathers most groups at a cost linear
    in the size of the bucket. Where texts of a bucket are still in different groups,
    all of them outside its largest group are then compared with all others, in blocks of
    TEXTS_PER_BLOCK. So no pair that shares a bucket is missed, however crowded it is, but
    the work for a crowd of different texts around one long passage grows with its square.

    One changed word changes five shingles, so 0.8 allows about one changed word in 45.

    Returns one row per document: the id, `class_id` (smallest id of its group)
    and `kept` (true for one document of each group). A text of fewer than five
    words is one shingle. A null text or one without words is a group of its own.
    Ids may be numbers or text. Different texts with one id are compared as one document.
    Other columns are ignored. An empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = store(
        docs.mapInArrow(
            _sketch_batches,
            f"id {id_type.simpleString()}, content_a bigint, content_b bigint, bands array<bigint>",
        ),
        "sketches",
    )
    worded = sketches.filter("bands is not null")
    content = ["content_a", "content_b"]
    contents = store(
        worded.groupBy(*content).agg(F.min("id").alias("node"), F.count("*").alias("copies")), "contents"
    )
    labels = _link(docs, contents, worded, similarity)
    classes = contents.join(labels, "node", "left").select(
        *content, F.coalesce("component", "node").alias("class_id"), "copies"
    )
    grouped = attach(worded.select("id", *content), classes, content, "copies").select("id", "class_id")
    alone = sketches.filter("bands is null").select("id", F.col("id").alias("class_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept")
    )


def _link(docs: DataFrame, contents: DataFrame, worded: DataFrame, similarity: float) -> DataFrame:
    """Components (`node`, `component`) of different texts that are similar."""
    nodes = worded.join(contents.select(F.col("node").alias("id")), "id", "left_semi")
    banded = nodes.select(F.col("id").alias("node"), F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = store(attach(banded, store(sizes, "bucket-sizes"), "bucket", "members"), "buckets")
    central = store(buckets.groupBy("node").agg(F.sum("members").alias("meets")), "centrality")
    texts = store(docs.join(central.select(F.col("node").alias("id")), "id"), "bucket-texts")
    buckets = store(buckets.select("bucket", "node").join(central, "node"), "buckets")

    rank = F.struct((-F.col("meets")).alias("order"), "node")
    leads = buckets.groupBy("bucket").agg(F.min(rank)["node"].alias("lead"), F.count("*").alias("members"))
    leads = store(leads, "leads")
    led = store(attach(buckets, leads, "bucket", "members").filter("node <> lead").select("bucket", "lead", "node"), "led")
    pairs = store(led.select("lead", F.col("node").alias("member")).distinct(), "pairs")
    labels = store(connected_components(_verify(pairs, texts, similarity)), "components")
    links = store(_compare_groups(led.select("bucket", "node"), labels, texts, similarity), "similar")
    if links.isEmpty():
        return labels
    gathered = labels.select(F.col("component").alias("a"), F.col("node").alias("b"))
    return store(connected_components(gathered.unionByName(links)), "components")


def _compare_groups(buckets: DataFrame, labels: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Edges `a`, `b` that link the groups of a bucket wherever two of their texts are similar.

    The texts outside a bucket's largest group are dealt into rows, all its texts into
    columns, and each crossing of a row and a column is compared on its own, so no task
    holds a whole large bucket.
    """
    grouped = buckets.join(labels, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    members = _mixed_buckets(grouped)
    outside = F.col("component") != F.col("largest.component")
    rows = F.ceil((F.col("members") - F.col("largest.size")) / TEXTS_PER_BLOCK)
    columns = F.ceil(F.col("members") / TEXTS_PER_BLOCK)
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    kept = ["bucket", F.col("node").alias("id"), "component"]
    crossings = (
        members.select(*kept, own(columns).alias("column"), every(rows).alias("row"))
        .unionByName(members.filter(outside).select(*kept, own(rows).alias("row"), every(columns).alias("column")))
        .distinct()
    )
    place = ["bucket", "row", "column"]
    streamed = texts.select("id", "text").join(crossings, "id").repartition(*place).sortWithinPartitions(*place)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words, here, held, kind = WordFinder(), None, [], None
        for batch in batches:
            kind = batch.schema.field("id").type
            ids, components = batch.column("id").to_pylist(), batch.column("component").to_pylist()
            places = list(zip(*[batch.column(name).to_pylist() for name in place], strict=True))
            edges = []
            for first, last in text_chunks(batch.column("text")):
                codes, bounds = _bags(find_words(batch.column("text").slice(first, last - first)))
                for row in range(first, last):
                    if places[row] != here:
                        edges += _links_between(held, similarity)
                        here, held = places[row], []
                    held.append((ids[row], components[row], codes[bounds[row - first] : bounds[row - first + 1]]))
            yield _edge_batch(edges, kind)
        if held:
            yield _edge_batch(_links_between(held, similarity), kind)

    kind = texts.schema["id"].dataType.simpleString()
    return streamed.select("id", "text", "component", *place).mapInArrow(compare, f"a {kind}, b {kind}")


def _mixed_buckets(grouped: DataFrame) -> DataFrame:
    """All members of the buckets that hold several groups. Buckets of the same texts are given once.

    Their codes only tell sets of texts apart, as a text that came twice would cancel itself out.
    """
    grouped = store(grouped.distinct(), "bucket-groups")
    codes = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"code{k}") for k in (0, 1)]
    mixed = (
        grouped.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), *codes)
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "component")).alias("largest"),
            F.sum("size").alias("members"),
            F.count("*").alias("groups"),
            *[F.bit_xor(f"code{k}").alias(f"code{k}") for k in (0, 1)],
        )
        .filter("groups > 1")
        .dropDuplicates(["members", "code0", "code1"])
    )
    return attach(grouped, store(mixed, "mixed-buckets"), "bucket", "members")


def _links_between(held: list[tuple], similarity: float) -> list[tuple]:
    """Links that connect all similar texts of different groups, from (id, group, bag) of each text."""
    if len(held) < 2:
        return []
    ids, groups, bags = zip(*held, strict=True)
    sizes = np.array([len(bag) for bag in bags])
    _, place, uses = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    common = uses > 1
    wanted = common[place]
    text, shingle = np.repeat(np.arange(len(bags)), sizes)[wanted], (np.cumsum(common) - 1)[place[wanted]]
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    shared = np.zeros((len(bags), len(bags)), np.float32)
    for start in range(0, int(common.sum()), SHINGLES_AT_ONCE):
        first, last = np.searchsorted(shingle, [start, start + SHINGLES_AT_ONCE])
        holds = np.zeros((len(bags), min(SHINGLES_AT_ONCE, int(common.sum()) - start)), np.float32)
        holds[text[first:last], shingle[first:last] - start] = 1
        shared += holds @ holds.T
    group = np.unique(np.array(groups), return_inverse=True)[1]
    similar = shared / np.maximum(1.0, sizes[:, None] + sizes - shared) >= similarity
    similar &= group[:, None] != group
    edges, unseen = [], np.ones(len(bags), bool)
    for start in np.flatnonzero(similar.any(axis=1)):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            one = reached.pop()
            found = np.flatnonzero(similar[one] & unseen)
            unseen[found] = False
            edges += [(ids[one], ids[other]) for other in found]
            reached += found.tolist()
    return edges


def _edge_batch(edges: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], kind) for k in (0, 1)], ["a", "b"])


def _verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle multisets overlap enough, as edges `a`, `b`.

    The members of a lead are dealt into blocks. Each block gets the lead's text
    first and then streams its members past it, so a task holds one lead at a time.
    A lead whose id repeats with other texts is held with all of them.
    """
    block = F.pmod(F.xxhash64("member"), F.ceil(F.col("members") / MEMBERS_PER_BLOCK)).alias("block")
    sizes = pairs.groupBy("lead").agg(F.count("*").alias("members"))
    members = attach(pairs, sizes, "lead", "members").select("lead", block, F.col("member").alias("id"))
    leads = members.select("lead", "block", F.col("lead").alias("id")).distinct()
    roles = members.unionByName(leads)
    streamed = (
        texts.select("id", "text")
        .join(roles, "id")
        .repartition("lead", "block")
        .sortWithinPartitions("lead", "block", F.col("id") != F.col("lead"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_words, here, bags = WordFinder(), None, []
        for batch in batches:
            ids, leads, blocks = [batch.column(name).to_pylist() for name in ("id", "lead", "block")]
            edges = []
            for first, last in text_chunks(batch.column("text")):
                codes, bounds = _bags(find_words(batch.column("text").slice(first, last - first)))
                for row in range(first, last):
                    own = codes[bounds[row - first] : bounds[row - first + 1]]
                    if (leads[row], blocks[row]) != here:
                        here, bags = (leads[row], blocks[row]), []
                    if ids[row] == leads[row]:
                        if not any(np.array_equal(bag, own) for bag in bags):
                            bags.append(own)
                    elif not bags:
                        raise RuntimeError("a member came before its lead")
                    elif any(_overlap(bag, own) >= similarity for bag in bags):
                        edges.append((leads[row], ids[row]))
            yield _edge_batch(edges, batch.schema.field("id").type)

    kind = texts.schema["id"].dataType.simpleString()
    return streamed.select("lead", "block", "id", "text").mapInArrow(compare, f"a {kind}, b {kind}")


def _bags(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of each text's shingles, repeats numbered apart, and where each text's begin."""
    codes, texts = shingles(words.codes(), words.bounds, SHINGLE_WORDS)
    order = np.lexsort((codes, texts))
    codes, texts = codes[order], texts[order]
    repeat = _repeats(codes, texts)
    return codes + mix(repeat.astype(np.uint64)), np.searchsorted(texts, np.arange(len(words.bounds)))


def _repeats(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each entry of sorted runs has come before in its run."""
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])
    heads = np.flatnonzero(new)
    return np.arange(len(codes)) - np.repeat(heads, np.diff(np.append(heads, len(codes))))


def _overlap(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags whose entries are unique."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / max(1, len(one) + len(other) - shared)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find_words = WordFinder()
    for batch in batches:
        for first, last in text_chunks(batch.column("text")):
            ids = batch.column("id").slice(first, last - first)
            words = find_words(batch.column("text").slice(first, last - first))
            codes, texts = shingles(words.codes(), words.bounds, SHINGLE_WORDS)
            order = np.argsort(codes + mix(texts.astype(np.uint64)))
            codes, texts = codes[order], texts[order]
            heads = np.flatnonzero(_repeats(codes, texts) == 0)
            weights = np.diff(np.append(heads, len(codes)))
            codes, texts = codes[heads], texts[heads]
            signature = bag_minhash(codes, texts, weights, len(ids), BANDS * BAND_ROWS)
            contents = np.zeros((2, len(ids)), np.uint64)
            entries = mix(codes + mix(weights.astype(np.uint64)))
            np.add.at(contents[0], texts, entries)
            np.add.at(contents[1], texts, mix(entries + np.uint64(1)))
            filled = np.diff(words.bounds) > 0
            bands = _bands(signature)[filled].ravel()
            offsets = np.concatenate([[0], np.cumsum(filled)]) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(contents[0].view(np.int64)),
                    pa.array(contents[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32(), mask=np.append(~filled, False)), pa.array(bands)
                    ),
                ],
                ["id", "content_a", "content_b", "bands"],
            )


def _bands(signature: np.ndarray) -> np.ndarray:
    """One bucket code for each text and band.

    Values are rounded, as processors may differ in the last digit of a logarithm.
    """
    parts = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    codes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(BAND_ROWS):
        codes = mix(codes + parts[:, :, row])
    return codes.view(np.int64)


def bag_minhash(codes: np.ndarray, bags: np.ndarray, weights: np.ndarray, count: int, size: int) -> np.ndarray:
    """BagMinHash signatures (`count` x `size`) of bags of weighted elements.

    Weights are whole numbers. Each unit of weight owns a Poisson process of
    points in time for every signature position; a position's value is the time
    of the first point of any unit that the bag holds. Two bags then agree in a
    position with a chance equal to their weighted Jaccard similarity. The units
    1, 2, 3-4, 5-8, ... of an element share one process each, and a point falls on
    one of its units at random, so a heavy element costs the logarithm of its
    weight. Points come in order of time, and an element is left once its next
    point is later than every value of its bag.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1 if len(weights) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(codes)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 1 << np.maximum(level - 1, 0), 1)
    reach = weights[owner] - np.where(level > 0, width, 0)
    seed = mix(codes[owner] + mix(level.astype(np.uint64)))
    bag, time, step = bags[owner], np.zeros(len(owner)), 1
    values = np.full(count * size, np.inf)
    while len(bag):
        points = max(1, POINTS_AT_ONCE // len(bag))
        steps = np.arange(step, step + points, dtype=np.uint64)
        draw = mix(seed[:, None] + steps * np.uint64(0x9E3779B97F4A7C15))
        times = -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / (width[:, None] * float(size))
        times[:, 0] += time
        times = np.cumsum(times, axis=1)
        place = mix(draw)
        position = ((place >> np.uint64(32)) % np.uint64(size)).astype(np.int64) + bag[:, None] * size
        held = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % width[:, None] < reach[:, None]
        np.minimum.at(values, position[held], times[held])
        latest = values.reshape(count, size).max(axis=1)
        going = times[:, -1] <= latest[bag]
        bag, time, seed = bag[going], times[going, -1], seed[going]
        width, reach = width[going], reach[going]
        step += points
    return values.reshape(count, size)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of `documents`."""
    return near_duplicates(read_table(spark, folder, "documents"))
