"""The corpus pipeline from end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from covermap.llm.language import documents_in_languages, learn_languages, least_scores


def test_stages_keep_the_columns_and_only_drop_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{tables}/documents.parquet")
    after = corpus_pipeline.run(spark, tables)
    assert after.columns == [*before.columns, "rate"]
    assert 0 < after.count() < before.count()
    assert after.drop("rate", "lang").exceptAll(before.drop("lang")).count() == 0
    assert after.filter("not rate > 0").count() == 0


def test_rows_with_repeated_or_no_ids_are_treated_one_by_one(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").select(F.lit(None).cast("long").alias("doc_id"), "text").limit(1)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.union(item), tables)
    assert kept.filter("doc_id is null").count() == 0
    text = corpus_pipeline.mix_domains(spark, docs, tables).orderBy(F.desc("rate"), "doc_id").first().text
    added = spark.createDataFrame([(None, text), (None, text), (-1, text), (-1, text), (-1, text)], "doc_id long, text string")
    mixed = corpus_pipeline.mix_domains(spark, docs.union(added), tables)
    assert mixed.filter("doc_id is null").count() == 2 and mixed.filter("doc_id = -1").count() == 3


def test_texts_of_other_languages_and_nonsense_are_dropped(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    profiles = learn_languages(docs)
    least = least_scores(docs, profiles)
    # Made-up texts: letters in no order of any language, and signs without letters.
    odd = [(-1, "xqzv kjwx qqpz vvkx zzxj wqkv " * 30, None), (-2, "1234 !!", None), (-3, None, None)]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    kept = documents_in_languages(rows, profiles, least)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() >= 0.995 * docs.filter("text rlike '\\\\p{L}'").count()
    assert kept.filter("lang is null").count() == 0
    english = documents_in_languages(rows, profiles, least, ["en"])
    labelled = english.filter("lang is not null").groupBy("lang").count().collect()
    counts = {r.lang: r["count"] for r in labelled}
    assert counts["en"] > 50 * sum(n for lang, n in counts.items() if lang != "en")


def test_columns_named_like_intermediate_ones_survive(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    names = ["row", "dropped", "leaked", "drawn", "domain", "repeated"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("*", *[F.lit(7).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.filter(" and ".join(f"{n} = 7" for n in names)).count() == docs.count() > 0


def test_near_duplicates_with_repeated_or_no_ids(spark):
    words = [f"word{i}" for i in range(200)]
    text, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    docs = spark.createDataFrame([(1, text), (1, other), (None, near), (None, None), (2, None)], "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs.coalesce(1), "").collect()}
    assert (1, other) in kept and (None, None) in kept and (2, None) in kept
    assert len(kept & {(1, text), (None, near)}) == 1 and len(kept) == 4
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
