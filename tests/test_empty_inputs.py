"""Every report runs on empty tables; one-row reports still return their one row."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from orderlens.plans import reports
from orderlens.sources import RAW_SCHEMAS

REPORTS = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__]

ONE_ROW = {
    "units_ordered": (0,), "distinct_orders": (0,), "largest_delivered_order": (None,),
    "units_with_both_modifiers": (None,), "delivery_duration_range": (None, None, None),
    "prep_time_correlation": (0, None), "prep_time_model": (0, None, None, None),
    "approx_distinct_orders": (0,),
}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, ddl in RAW_SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(spark, empty_dir, name):
    got = [tuple(r) for r in getattr(reports, name)(spark, empty_dir).collect()]
    if name in ONE_ROW:
        assert got == [ONE_ROW[name]]
    else:
        assert got == []
