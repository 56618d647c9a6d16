"""From raw documents to a weighted training set, in four stages.

Each stage takes the session, the documents kept so far and the folder of tables, and returns
the documents that it keeps. ``run`` writes what each stage returns and hands the written table
to the next, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.llm.decontamination import find_benchmark_items
from covermap.llm.language import documents_in_languages, learn_languages, least_scores
from covermap.llm.mixing import mix_documents
from covermap.llm.ngram_join import one_of_each_group
from covermap.llm.queries import DOMAIN_SHARES, domain_labels, table
from covermap.llm.shared import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in a known language; the labelled ones teach which there are.

    Null and empty texts, texts without letters and texts that resemble no language go. A null
    ``lang`` becomes the language found. Repeated rows are treated alike."""
    profiles = learn_languages(docs)
    return documents_in_languages(docs, profiles, least_scores(docs, profiles))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its five-word shingles."""
    return one_of_each_group(docs)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``__row``, as ids may repeat or be null. Stored, so that
    the numbers stay the same wherever they are read."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark. Null and empty texts hold none; repeated
    rows are judged one by one."""
    rows = numbered(docs)
    leaks = find_benchmark_items(rows.select(F.col("__row").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("__leaked")).distinct())
    return rows.join(leaked, F.col("__row") == F.col("__leaked"), "left_anti").drop("__row")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document the ``rate`` at which to draw it for the wanted mix of domains, and
    drop those that are never drawn. A column ``rate`` of the input is replaced; repeated rows and
    rows without an id are treated one by one."""
    rows = numbered(docs.drop("rate"))
    labels = (domain_labels(table(spark, sf_dir, "labels")).join(rows.select("doc_id", "__row"), "doc_id")
              .select(F.col("__row").alias("doc_id"), "domain"))
    rates = mix_documents(rows.select(F.col("__row").alias("doc_id"), "text"), labels, DOMAIN_SHARES)
    drawn = rates.filter("rate > 0").select(F.col("doc_id").alias("__drawn"), "rate")
    return rows.join(drawn, F.col("__row") == F.col("__drawn")).drop("__row", "__drawn")


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
