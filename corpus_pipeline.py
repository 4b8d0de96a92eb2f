"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import decontamination, line_dedup, ngram_join, token_codec, toxicity
from ledgerkit.llm.tables import keep_ids, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, scores below 0.5."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.score(model, F.coalesce("text", F.lit(""))) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; a document with nothing of its own left goes."""
    cleaned = line_dedup.drop_repeated_lines(docs, drop_copies=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = ngram_join.ngram_components(docs)
    return keep_ids(docs, groups.filter("component_id <> doc_id").select("doc_id").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    done = token_codec.encode(docs, path, decoded=True)
    return done.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
