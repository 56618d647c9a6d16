"""Hand-worked facet order and cover flags."""

from __future__ import annotations

from pyspark.sql import functions as F
from covermap.operators.visits import typed_survey


def test_only_covers_outside_the_range_are_amiss(spark, data_root):
    row = spark.read.parquet(f"{data_root}/sf0.001/sav_records.parquet").filter("chara is not null").limit(1)
    for cover, ok in ((1.5, True), (0.0, True), (3.0, True), (float("nan"), True), (None, True), (3.1, False), (-1.0, False)):
        changed = row.withColumns({s: F.lit(0.0) for s in ("ceratophyllum", "hydrilla", "najas_guadalupensis", "najas_marina",
                                                           "potamogeton", "vallisneria", "utricularia")})
        assert typed_survey(changed.withColumn("chara", F.lit(cover).cast("double"))).first().cover_ok is ok, cover
