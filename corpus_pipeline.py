"""Prepare a text corpus for training: filter, de-duplicate, mix and pack.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept (the documents table at first) and ``folder`` holds the other
tables, and decides for all rows of ``docs``. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railwatch.llm import mixing, ngram_join, packing, quality, substrings
from railwatch.llm.storage import read, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, read(spark, folder, "labels").where(~quality.held_out()))
    return quality.score(docs, model).where(F.col("score") >= quality.THRESHOLD).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates; a repeated row stays once."""
    found = ngram_join.near_duplicates(docs)
    surplus = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that start in an earlier document; n_chars follows the text."""
    return substrings.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each source its target share: a document appears as often as the mix takes it, in whole copies."""
    # A document's own row decides how often it appears; rows that share an id share their mean.
    rows = mixing.mix(docs).groupBy("row_id", F.col("doc_id").alias("_doc_id"), "size").agg(F.sum("length").alias("taken"))
    copies = rows.where("size > 0").groupBy("_doc_id").agg((F.sum("taken") / F.sum("size")).alias("_copies"))
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.round("_copies").cast("int")))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize with the byte-level tokenizer in ``TOKENIZER_DIR`` and pack into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to shared storage and read again."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
