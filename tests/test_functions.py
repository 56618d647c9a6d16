"""Scalar rules: region labels, UTC dates, coordinates, rounding and the grid projection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from covermap.functions.columns import degrees, map_coordinate, region_label, utc_date

LABELS = [
    ("STA1W_3", "STA-1W C3"),
    ("STA1W_5B", "STA-1W C5B"),
    ("STA2_3", "STA-2 C3"),
    ("STA34_1B", "STA-34 C1B"),
    ("STA5_1A", "STA-56 C1A"),
    ("STA56_1", "STA-566 C1"),
    ("STA2_3_X", "STA-2 C3_X"),
    ("sta2_4", "sta2 C4"),
    ("STA1W_3 ", "STA-1W C3 "),
]


def test_region_labels_rewrite_first_match_only(spark):
    df = spark.createDataFrame(LABELS + [(None, None)], "region string, expected string")
    got = df.select(region_label("region").alias("got"), "expected").collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2020, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date("t")).first()[0] == dt.date(2020, 1, 31)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2020, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_coordinates_trim_and_round_half_even(spark):
    rows = [(" 26.60050",), ("26.6015",), ("-80.64535",), ("<Null>",), ("",), (None,), ("2?",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(degrees("t").alias("d"), map_coordinate("t").alias("m"),
                    F.bround(degrees("t"), 4).alias("m4")).collect()
    assert got[0].d == 26.6005 and got[0].m == 26.6
    assert got[1].m == 26.602
    assert got[2].m4 == -80.6454
    assert all(r.d is None for r in got[3:])


CONTROL_POINTS = [
    (656166.667, 0.0, -81.0, 24.3333333),
    (656166.667, 823772.974, -81.0, 26.6),
    (852227.096, 824232.642, -80.4, 26.6),
    (688899.668, 751089.503, -80.9, 26.4),
]
