"""Column helpers against plain-Python definitions on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions import (
    elapsed_minutes,
    id_list,
    minute_field,
    parse_distance,
    parse_duration,
    round_half_away,
    rounded_ratio,
    strip_unit,
    week_block,
)


def _py_round(num: int, den: int) -> int:
    q = Decimal(num) / Decimal(den)
    return int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=1, max_size=40))
def test_round_half_away_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_half_away(F.col("n"), F.col("d"))).collect()]
    assert got == [_py_round(n, d) for n, d in pairs]


def test_rounded_ratio_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (5, 1000), (-5, 1000), (7, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.33"), Decimal("0.67"), Decimal("0.01"), Decimal("-0.01"), None]


def _py_ids(text):
    text = "" if text is None or text == "null" else text
    out = []
    for piece in text.split(","):
        piece = piece.strip(" ")
        body = piece[1:] if piece.startswith("-") else piece
        if body and body.isascii() and body.isdigit() and abs(int(piece)) < 2**63:
            out.append(int(piece))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just("null"),
                          st.text(alphabet="0123456789, -x", max_size=20)), min_size=1, max_size=30))
def test_id_list_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(id_list("t")).collect()]
    assert got == [_py_ids(t) for t in texts]


def test_unit_suffixes_trim_as_character_sets(spark):
    df = spark.createDataFrame([("13.4km",), ("13.4 km",), ("km",), ("20",), ("m20k",)], "t string")
    got = [r[0] for r in df.select(strip_unit(F.col("t"), ("km",))).collect()]
    assert got == ["13.4", "13.4 ", "", "20", "m20k"]
    parsed = [r[0] for r in df.select(parse_distance(F.col("t"))).collect()]
    assert parsed == [Decimal("13.400"), Decimal("13.400"), None, Decimal("20.000"), None]
    durations = spark.createDataFrame([("25",), ("25mins",), ("25 minute",), ("25minutes",), ("approx 20",),
                                       ("null",), (None,)], "t string")
    assert [r[0] for r in durations.select(parse_duration(F.col("t"))).collect()] == [25, 25, 25, 25, None,
                                                                                      None, None]


def test_time_fields(spark):
    start = dt.datetime(2020, 1, 1, 10, 0, 0)
    ends = [start + dt.timedelta(minutes=75, seconds=30), start - dt.timedelta(minutes=5, seconds=30),
            start + dt.timedelta(hours=2, minutes=59, seconds=59)]
    df = spark.createDataFrame([(start, e) for e in ends], "s timestamp_ntz, e timestamp_ntz")
    got = [tuple(r) for r in df.select(minute_field(F.col("s"), F.col("e")),
                                       elapsed_minutes(F.col("s"), F.col("e"))).collect()]
    assert got == [(15, 75), (-5, -5), (59, 179)]
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 8),), (dt.date(2020, 12, 31),)], "d date")
    assert [r[0] for r in days.select(week_block(F.col("d"))).collect()] == [1, 2, 53]
