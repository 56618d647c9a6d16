"""Tables written by jobs equal the input of their latest run."""

from __future__ import annotations
from covermap.plans.visits import merge_visit_batch
from covermap.sources.sinks import read_runs, write_partitioned
from fixtures import golden_records, write_tables


def test_rows_that_left_the_input_are_gone(spark, scratch):
    first = spark.createDataFrame([("A", 1), ("B", 2), ("", 3), (None, 4)], "region string, n int")
    path = f"{scratch}/table"
    assert sorted(map(str, write_partitioned(first, path).collect())) == sorted(map(str, first.collect()))
    again = write_partitioned(first.filter("n <> 2"), path)
    assert {(r.region, r.n) for r in again.collect()} == {("A", 1), ("", 3), (None, 4)}
    assert read_runs(spark, path, first.schema).count() == 3


def test_an_unfinished_run_is_not_read(spark, scratch):
    df = spark.createDataFrame([("A", 1)], "region string, n int")
    path = f"{scratch}/table"
    assert read_runs(spark, path, df.schema) is None
    write_partitioned(df, path)
    # A run that broke off before it got into the manifest.
    df.union(df).write.parquet(f"{path}/run-99999999999999999999-broken")
    assert read_runs(spark, path, df.schema).count() == 1


def test_merging_the_same_visits_twice_changes_nothing(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/sav_records.parquet").limit(300)
    once = merge_visit_batch(spark, rows, f"{scratch}/log").collect()
    assert sorted(map(str, merge_visit_batch(spark, rows, f"{scratch}/log").collect())) == sorted(map(str, once))
