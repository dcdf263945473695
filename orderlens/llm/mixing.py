"""Mixing sources to target weights under a token budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, store

BLOCK_BITS = 12
FORM, LANG, SOURCE = "form", "lang", "source"

FORM_WEIGHTS = {("long",): 0.3, ("article",): 0.6, ("short",): 0.1}
"""Target shares of the token budget by text form."""


def text_form(tokens: Column) -> Column:
    """Domain of a text by its length: long reads, articles and short notes."""
    return F.when(tokens >= 2000, "long").when(tokens >= 100, "article").otherwise("short")


def count_tokens(text: Column) -> Column:
    """Tokens of a text: its runs of characters other than spaces."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(
    leaves: DataFrame,
    levels: list[str],
    budget: float,
    weights: Mapping[tuple[str, ...], float],
    max_epochs: int,
    temper: float = 0.5,
) -> DataFrame:
    """Tokens that each leaf of the tree is to give.

    `leaves` has one row per leaf: the `levels` from the root down, and `tokens`. A
    node's budget goes to its children by weight. No child gets more than
    `max_epochs` times its tokens; what it can't use goes to its siblings by their
    weights. Only when all siblings are full does their parent hold less, and its
    own siblings take the rest.

    `weights` maps a path such as ("web", "en") to its share of the parent's budget.
    Children that aren't listed divide what the listed ones leave of 1, by their tokens
    to the power of `temper`. If the listed shares come to 1 or more, they count in
    proportion. A weight of 0, listed or left, keeps a child and all below it out.

    Each level's weights are worked out once, from the stored leaves, so the query plans
    grow in proportion to the number of levels.

    Returns the levels, `tokens` and `budget`.
    """
    leaves = store(leaves, "mix-leaves")
    used = leaves.withColumn("weights", F.array().cast("array<double>"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        nodes = _weights(nodes, path, {k: v for k, v in weights.items() if len(k) == depth}, temper)
        used = used.join(nodes.select(*path, "weight"), path).withColumn("weights", F.array_append("weights", F.col("weight"))).drop("weight")
    is_open = F.forall("weights", lambda weight: weight > 0)
    used = store(used.withColumn("room", F.when(is_open, F.col("tokens") * float(max_epochs)).otherwise(0.0)), "mix-rooms")
    limit = used.agg(F.sum("room")).first()[0] or 0
    parents = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = used.groupBy(*path).agg(F.sum("room").alias("room"), F.max(F.col("weights")[depth - 1]).alias("weight"))
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(float(min(budget, limit))))
        else:
            nodes = nodes.join(parents, path[:-1])
        parents = _share(nodes, path).select(*path, "budget")
    return leaves.join(parents, levels)


def _weights(nodes: DataFrame, path: list[str], listed: Mapping[tuple[str, ...], float], temper: float) -> DataFrame:
    """Add each node's `weight` among its siblings."""
    share = F.lit(None).cast("double")
    for names, value in listed.items():
        here = F.lit(True)
        for level, name in zip(path, names, strict=True):
            here = here & (F.col(level) == name)
        share = F.when(here, F.lit(float(value))).otherwise(share)
    family = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
    size = F.pow("tokens", F.lit(temper))
    left = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("share").over(family), F.lit(0.0)))
    others = F.sum(F.when(F.col("share").isNull(), size)).over(family)
    return nodes.withColumn("share", share).withColumn("weight", F.coalesce("share", left * size / others))


def _share(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Deal each parent's budget to its children by weight, none beyond its room.

    With the children sorted by room for their weight, the ones that fill up come
    first. The highest level reached along this order is where all others stand.
    """
    family = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
    # Nodes without room come first, whatever their weight.
    order = family.orderBy(F.when(F.col("room") > 0, F.col("room") / F.nullif("weight", F.lit(0.0))).otherwise(0.0), path[-1])
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return nodes.withColumn("level", F.coalesce((F.col("budget") - before) / F.nullif(open_weight, F.lit(0.0)), F.lit(0.0))).withColumn(
        "budget", F.greatest(F.lit(0.0), F.least("room", F.col("weight") * F.max("level").over(family)))
    )


def mix_documents(
    docs: DataFrame,
    levels: Mapping[str, Column],
    budget_share: float = 0.5,
    weights: Mapping[tuple[str, ...], float] | None = None,
    max_epochs: int = 4,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Decide how often each document is used so that sources meet their target weights.

    The budget is `budget_share` of all tokens, dealt by `leaf_budgets` down the tree
    that `levels` (name to column) describes. A leaf gives whole epochs of its
    documents first, then the start of the next epoch's order, which a hash of
    seed, epoch and id defines, up to the document that meets its remaining budget
    most closely. Blocks of that order are summed first, so a leaf with most of the
    corpus is never sorted whole.

    Returns the id, the levels, `tokens` and `copies` of every document. One with
    no tokens gets 0 copies. A null level reads as "unknown". Documents that repeat an
    id are used alike. Other columns are ignored.
    """
    names = list(levels)
    rows = store(
        docs.select(
            F.col(id_col).alias("id"),
            count_tokens(F.col(text_col)).alias("tokens"),
            *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()),
        ),
        "mix-tokens",
    )
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    leaves = rows.filter("tokens > 0").groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = store(
        leaf_budgets(leaves, names, total * budget_share, weights or {}, max_epochs).select(
            *names,
            F.floor(F.col("budget") / F.col("tokens")).alias("epochs"),
            F.floor(F.col("budget") % F.col("tokens")).alias("rest"),
        ),
        "mix-plan",
    )
    place = F.xxhash64(F.lit(seed), "epochs", "id")
    planned = (
        rows.join(plan, names, "left").withColumn("place", place).withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))
    )
    cuts = store(_cuts(planned.filter("tokens > 0"), names), "mix-cuts")
    in_part = F.coalesce(F.col("place") < F.col("cut"), F.lit(False)).cast("int")
    return planned.join(cuts, names, "left").select(
        F.col("id").alias(id_col),
        *names,
        "tokens",
        F.when(F.col("tokens") > 0, F.coalesce("epochs", F.lit(0)) + in_part).otherwise(0).cast("int").alias("copies"),
    )


def _cuts(planned: DataFrame, names: list[str]) -> DataFrame:
    """For each leaf the place in its order where the remaining budget ends."""
    order = Window.partitionBy(*names).orderBy("block")
    blocks = planned.groupBy(*names, "block", "rest").agg(F.sum("tokens").alias("size"))
    cut_blocks = (
        blocks.withColumn("before", F.sum("size").over(order) - F.col("size"))
        .filter("before <= rest and before + size > rest")
        .select(*names, "block", "before")
    )
    inside = Window.partitionBy(*names).orderBy("place")
    return (
        planned.join(cut_blocks, [*names, "block"])
        .withColumn("middle", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens") / 2)
        .groupBy(*names)
        .agg(F.coalesce(F.min(F.when(F.col("middle") > F.col("rest"), F.col("place"))), F.max("place") + 1).alias("cut"))
    )


def document_levels() -> dict[str, Column]:
    """The tree of `documents`: text form, then language, then source."""
    return {
        FORM: text_form(count_tokens(F.col("text"))),
        LANG: F.col("lang"),
        SOURCE: F.col("source"),
    }


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used in a mix of half the corpus's tokens."""
    return mix_documents(read_table(spark, folder, "documents"), document_levels(), weights=FORM_WEIGHTS)
