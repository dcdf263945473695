"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import attach, read_table, store

ROWS_PER_BUCKET = 5_000_000


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null reads as empty text.

    Spark lower-cases pure ASCII text byte by byte, which is much faster than
    `translate`; both give the same result there.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find which documents repeat a text of this batch or of an earlier one.

    `index` names a catalog table, bucketed and sorted by digest, that holds one
    row per text seen so far. It is created on first use. Texts that it lacks are
    found by a sort-merge anti-join and appended with the largest id that has
    them, so passing a batch again after a failure changes nothing. An index that has
    outgrown its buckets is written anew with more of them, under the same name and a
    higher number of buckets; the smaller one stays until somebody drops it.

    Returns one row per document: the id, `keep_id` (the document that stays for
    this text), `group_size` (documents of this batch with the text), `kept` and
    `text_sha256`. Null and empty texts are equal. Of rows that repeat the kept id
    all count as kept. Other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    digests = store(
        docs.select(
            F.col(id_col).alias("id"), F.unhex(F.sha2(fold_case(F.col(text_col)), 256)).alias("digest")
        ),
        "digests",
    )
    groups = store(
        digests.groupBy("digest").agg(F.max("id").alias("last_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    new = groups.select("digest", F.col("last_id").alias("keep_id"))
    table, buckets = _current_table(spark, index)
    if table:
        new = new.join(spark.table(table).hint("merge"), "digest", "left_anti")
    else:
        buckets = 8 + groups.count() // ROWS_PER_BUCKET
        table = _table_name(index, buckets)
    _write(new, table, buckets)
    rows = spark.table(table).count()
    if rows > 2 * ROWS_PER_BUCKET * buckets:
        buckets = 2 * rows // ROWS_PER_BUCKET
        larger = _table_name(index, buckets)
        _write(spark.table(table), larger, buckets)
        table = larger
    owners = groups.join(spark.table(table), "digest").select("digest", "keep_id", "group_size")
    return attach(digests, owners, "digest", "group_size").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _table_name(index: str, buckets: int) -> str:
    """A table for the index; the last part differs after a write that broke off."""
    return f"{index}_b{buckets}_{uuid.uuid4().hex[:8]}"


def _current_table(spark: SparkSession, index: str) -> tuple[str | None, int]:
    """The table of an index with the most buckets, and their number."""
    database, _, name = index.rpartition(".")
    tables = [t.name for t in spark.catalog.listTables(database or None, f"{name}_b*".lower())]
    sizes = [(int(found[1]), table) for table in tables if (found := re.fullmatch(rf"{re.escape(name.lower())}_b(\d+)_[0-9a-f]+", table))]
    if not sizes:
        return None, 0
    buckets, table = max(sizes)
    return f"{database}.{table}" if database else table, buckets


def _write(rows: DataFrame, table: str, buckets: int) -> None:
    (
        rows.repartition(buckets, "digest")
        .write.mode("append")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(table)
    )


def new_index_name() -> str:
    """A name for an index that starts empty."""
    return f"text_digests_{uuid.uuid4().hex}"


@contextmanager
def temporary_index(spark: SparkSession) -> Iterator[str]:
    """An index for one run. It goes when the block ends, so store results within the block."""
    index = new_index_name()
    try:
        yield index
    finally:
        for table in spark.catalog.listTables(None, f"{index}_b*"):
            spark.sql(f"DROP TABLE {table.name}")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates within `documents`, starting from an empty index.

    The documents pass in two batches, larger ids first. So the second meets the index
    that the first has filled, and the largest id of each text still stays.
    """
    docs = read_table(spark, folder, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    with temporary_index(spark) as index:
        batches = [store(deduplicate(docs.filter(part), index), "batch-duplicates") for part in (later, ~later)]
    found = batches[0].unionByName(batches[1]).drop("group_size")
    sizes = store(found.groupBy("text_sha256").agg(F.count("*").alias("group_size")), "group-sizes")
    return attach(found, sizes, "text_sha256", "group_size").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
