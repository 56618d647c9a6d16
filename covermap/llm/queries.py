"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.llm.decontamination import find_benchmark_items
from covermap.llm.language import fold, identify_languages, learn_languages
from covermap.llm.mixing import mix_documents
from covermap.llm.ngram_join import similar_documents
from covermap.llm.scoring import score_documents
from covermap.llm.shared import new_folder, stored
from covermap.llm.tokens import count_tokens
from covermap.llm.toxicity import learn_toxicity, score_toxicity
from covermap.llm.warc import read_captures, write_archives


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """Path of the 32k piece vocabulary."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "piece_bpe_32k.model")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return find_benchmark_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; the model learns from nine tenths of them.
    ``held_out`` marks the tenth that it didn't see."""
    docs = table(spark, tables_dir, "documents")
    scores = score_documents(docs, docs.filter(fold("doc_id", 10) != 0), piece_model())
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary, and whether it exceeds 4096."""
    return count_tokens(table(spark, tables_dir, "documents"), piece_model())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones. ``held_out``
    marks the third whose labels were not seen."""
    docs = table(spark, tables_dir, "documents")
    profiles = learn_languages(docs.filter(fold("doc_id", 3) != 1))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels. ``held_out`` marks the
    fifth whose labels were not seen."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.filter(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and list the captures read back from them, with the
    page whose payload a revisit refers to."""
    path = new_folder(spark)
    write_archives(table(spark, tables_dir, "pages"), path)
    digest = F.sha2(F.col("response.payload"), 256)
    captures = read_captures(spark, path).select(
        "capture_id", F.col("metadata")["page-id"].cast("long").alias("page_id"),
        F.col("response.payload_length").alias("payload_bytes"),
        F.when(F.col("response.record_type") == "response", digest)
        .otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("original_id"))
    captures = stored(captures)
    originals = (captures.join(captures.select(F.col("original_id").alias("capture_id")).distinct(), "capture_id", "left_semi")
                 .select(F.col("capture_id").alias("original_id"), F.col("page_id").alias("refers_to")))
    return (captures.join(originals, "original_id", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


# Share of the words of a training set that each labelled domain should have.
DOMAIN_SHARES = {"good": 0.94, "poor": 0.05, "toxic": 0.01}


def domain_labels(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to draw each document, so that good text makes up 94 per cent and toxic text one."""
    return mix_documents(table(spark, tables_dir, "documents"), domain_labels(table(spark, tables_dir, "labels")), DOMAIN_SHARES)
