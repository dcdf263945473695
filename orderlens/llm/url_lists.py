"""Judge web captures by the blocklist entries in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.storage import store


def list_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into the spans of time in which an entry was listed.

    `changes` has `entry` (a host), `changed_at` and `listed` (false when taken off).
    If one moment has both, the entry counts as listed. Rows with a null are left out.

    Returns `entry`, `since` and `until`, which is null while the entry is still listed.
    """
    moments = (
        changes.dropna(subset=["entry", "changed_at", "listed"])
        .groupBy(F.lower("entry").alias("entry"), F.col("changed_at").alias("since"))
        .agg(F.max("listed").alias("listed"))
    )
    following = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return moments.withColumn("until", following).filter("listed").select("entry", "since", "until")


def covering_hosts(url: Column) -> Column:
    """The URL's host and the domains above it, the most specific first."""
    host = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1)
    labels = F.split(host, r"\.")
    return F.when(
        host != "",
        F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."),
        ),
    )


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Find for every capture the list entry that covered its host at fetch time.

    `captures` has the id, `url` and `fetched_at`. Both sides are joined by host and
    calendar month, so a long history of one entry isn't met in full by each capture;
    adaptive execution splits the hosts with very many captures.

    Returns one row per capture: the id, `blocked`, and `entry`, the most specific
    one in force. A capture without a URL, a host or a time isn't blocked. Rows that
    repeat an id are judged as one. Other columns are ignored.
    """
    fetched = captures.select(F.col(id_col).alias("id"), "url", "fetched_at")
    span = fetched.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).first()
    month = lambda at: F.trunc(at, "month")
    active = (
        list_intervals(changes)
        .withColumn("start", F.greatest("since", F.lit(span["first"])))
        .withColumn("end", F.least("until", F.lit(span["last"])))
        .filter("start <= end")
        .withColumn("month", F.explode(F.sequence(month("start"), month("end"), F.expr("interval 1 month"))))
        .select("entry", "month", "since", "until")
    )
    asked = fetched.select("id", "fetched_at", F.explode(covering_hosts(F.col("url"))).alias("entry"))
    found = (
        asked.withColumn("month", month("fetched_at"))
        .join(store(active, "active-entries"), ["entry", "month"])
        .filter((F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
        .groupBy("id")
        .agg(F.max_by("entry", F.length("entry")).alias("entry"))
    )
    return (
        fetched.select("id").distinct().join(found, "id", "left")
        .select(F.col("id").alias(id_col), F.col("entry").isNotNull().alias("blocked"), "entry")
    )
