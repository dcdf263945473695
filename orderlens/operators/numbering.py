"""Ids for order lines, which have no key of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import LINE_COLUMNS, clean_order_lines
from orderlens.sources.shared import keep

_PLACE_BITS = 33
"""Bits of a generated id that number the rows of one partition."""


def order_line_ids(lines: DataFrame) -> DataFrame:
    """Cleaned order lines, numbered from 1 without gaps in the order of their columns.

    The same lines get the same ids on every run, and later orders leave the ids of
    earlier ones alone. Identical lines get neighbouring ids; NULL comes last.

    Lines are dealt to tasks by ranges of that order and sorted there. The ranges are
    then counted, and each starts where the one before it ends, so no task ever sees
    more than its own range. The dealt lines are written first, because another run of
    the same plan could draw the ranges elsewhere.
    Columns: line_id bigint and the six line columns.
    """
    order = [F.col(c).asc_nulls_last() for c in LINE_COLUMNS]
    dealt = keep(
        clean_order_lines(lines)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "dealt-lines",
    ).withColumn("range", F.shiftright("place", _PLACE_BITS))
    # One row per range, so a single task can add them up.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("lines")).select(
        "range", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")
    )
    within = F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return dealt.join(F.broadcast(starts), "range").select((F.col("before") + within + 1).alias("line_id"), *LINE_COLUMNS)
