"""Collection helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def repeat_join(items: Column, sep: str = ", ") -> Column:
    """Join ``array<struct<..., name, units>>`` names, each repeated ``units`` times.

    The array is expected to be sorted already; order is kept.
    """
    repeated = F.transform(items, lambda x: F.array_repeat(x["name"], x["units"].cast("int")))
    return F.array_join(F.flatten(repeated), sep)


def nonempty_or_null(arr: Column, value: Column) -> Column:
    """``value`` when ``arr`` has elements, else NULL."""
    return F.when(F.size(arr) > 0, value)
