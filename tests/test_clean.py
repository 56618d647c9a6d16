"""Row filters and column steps on a few made-up rows, including nulls and odd text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from covermap.operators import clean, reshape

UTC = dt.timezone.utc


def test_status_location_and_region_filters(spark):
    rows = [(1, "Visited", "26.6", "STA1W_3"), (2, None, "<Null>", "STA1W_3"), (3, "NOT VISITED - dry", "26.6", "x"),
            (4, "Not  Visited", None, "STA2_3"), (5, "not visited (too deep)", "26.6", "STA2_3"),
            (6, "Not Visited – access closed", " 26.6", "STA2_3")]
    df = spark.createDataFrame(rows, "record_id long, sav_status string, lat_dd string, region string")
    assert sorted(r.record_id for r in clean.drop_unvisited(df).collect()) == [1, 2, 4]
    assert sorted(r.record_id for r in clean.drop_unlocated(df).collect()) == [1, 3, 5, 6]
    assert sorted(r.record_id for r in clean.filter_regions(df, ["STA2_3"]).collect()) == [4, 5, 6]


def test_zero_handling_dates_and_projection(spark):
    ts = dt.datetime(2020, 2, 29, 23, 59, tzinfo=UTC)
    df = spark.createDataFrame([(1, ts, 0.0, None, 2.0)], "record_id long, date timestamp, chara double, "
                               "hydrilla double, typha double")
    zeroed = clean.cover_zero_to_null(df, ("chara", "hydrilla")).first()
    assert (zeroed.chara, zeroed.hydrilla) == (None, None)
    filled = clean.zero_filled(df, ("chara", "hydrilla")).first()
    assert (filled.chara, filled.hydrilla) == (0.0, 0.0)
    parts = clean.date_parts(df).first()
    assert (parts.obs_date, parts.year, parts.month, parts.day) == (dt.date(2020, 2, 29), 2020, 2, 29)
    proj = clean.project_observations(df, {"record_id": "row_id", "typha": "cattail"})
    assert proj.columns == ["row_id", "cattail"]
    long = reshape.unpivot_cover(df, ["record_id"], ("chara", "hydrilla", "typha"))
    assert long.count() == 3
    assert clean.exclude_species(long, ["typha"]).filter(F.col("species") == "typha").count() == 0
