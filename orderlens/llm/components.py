"""Connected components of an edge table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (`a`, `b`) with the smallest node it is linked to.

    Each pass hangs the neighbours of a node under its smallest neighbour, first
    the larger ones, then the smaller ones, until every component is a star. The
    number of passes grows with the logarithm of the longest chain. Adaptive
    execution splits the joins on a node with very many links. Each pass is
    written out, so a lost executor never replays earlier ones. Only a count and
    a checksum reach the driver.

    Returns `node` and `component`. No edges give no rows.
    """
    edges = store(_oriented(edges), "links")
    state = _state(edges)
    while True:
        edges = store(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return leaves.unionByName(roots).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its smaller to its larger node."""
    return (
        edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    larger = both.filter("b > a").join(smallest, "a")
    return _oriented(larger.select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(smallest, "b")
    return _oriented(
        moved.select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(
            smallest.select(F.col("least").alias("a"), "b")
        )
    )
