"""Remove lines that many sites share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import attach, read_table, store

MIN_SITES = 10
SKETCH_BITS = 8
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
"""Three standard errors of a sketch, as a share of the count."""


def line_key(line: Column) -> Column:
    """Lines are equal when they differ in case or outer spaces only."""
    return F.xxhash64(F.trim(F.lower(line)))


def remove_shared_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every line that appears on `min_sites` sites or more.

    Sites are counted by a HyperLogLog sketch per line, merged by aggregation. A line
    on one site only needs none. Where the estimate is too close to the
    threshold to tell, the line's sites are counted exactly.

    Returns one row per document: the id, `text` without those lines, and
    `lines_removed`. Blank lines stay. A null text stays null. Documents without a
    site count as one site together. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    lines = store(
        docs.select("id", F.xxhash64("site").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .filter(F.trim("line") != "")
        .select("id", "site", line_key(F.col("line")).alias("line")),
        "lines",
    )
    spread = (
        lines.groupBy("line")
        .agg(F.min("site").alias("low"), F.max("site").alias("high"), F.count("*").alias("times"))
        .filter("low <> high")
        .select("line", "times")
    )
    sketches = attach(lines, store(spread, "spread-lines"), "line", "times").groupBy("line", "times")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    counted = store(sketches.agg(sites.alias("sites")), "line-sites")
    near = counted.filter(F.abs(F.col("sites") - min_sites) <= SKETCH_ERROR * min_sites)
    exact = attach(lines, near.select("line", "times"), "line", "times").groupBy("line", "times")
    shared = (
        counted.filter(F.col("sites") > min_sites * (1 + SKETCH_ERROR))
        .select("line", "times")
        .unionByName(
            exact.agg(F.count_distinct("site").alias("sites"))
            .filter(F.col("sites") >= min_sites)
            .select("line", "times")
        )
    )
    cuts = (
        attach(lines, store(shared, "shared-lines"), "line", "times")
        .groupBy("id")
        .agg(F.collect_set("line").alias("cut"), F.count("*").alias("removed"))
    )
    kept = F.filter(F.split("text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("cut", line_key(x)))
    return docs.join(cuts, "id", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce("removed", F.lit(0)).alias("lines_removed"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """`documents` without the lines that ten sources or more share."""
    return remove_shared_lines(read_table(spark, folder, "documents"))
