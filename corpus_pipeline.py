"""Turns raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables. All stages but the last return documents; `run`
writes every stage's result to the shared folder and reads it back, so that a
lost executor costs no more than one stage's tasks.

Document ids may be missing or stand twice, so the first stage gives every row a
key of its own, the last column from then on, by which all stages choose rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.llm.jobs import toxicity_labels
from woodshop.llm.language_id import identify
from woodshop.llm.near_copies import near_copies
from woodshop.llm.packing import pack
from woodshop.llm.repeats import without_repeats
from woodshop.llm.storage import free_name, written
from woodshop.llm.toxicity import toxicity


def _chosen(docs: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """The documents whose key is in the only column of `rows`."""
    return docs.join(rows.toDF(key), key, "left_semi").select(*docs.columns)


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no language that the corpus labels."""
    key = free_name("row_id", docs)
    docs = written(docs.withColumn(key, F.monotonically_increasing_id()), "documents")
    found = identify(
        docs,
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        key,
        text=F.col("text"),
        declared=F.col("lang"),
        suffix=F.lit("").cast("string"),
        host=F.col("source"),
    )
    return _chosen(docs, key, found.where("accepted").select("id"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents."""
    key = docs.columns[-1]
    scores = toxicity(docs, toxicity_labels(spark, sf_dir), id_col=key)
    return _chosen(docs, key, scores.where("score < 0.5").select("doc_id"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first row of each group of near copies."""
    key = docs.columns[-1]
    return _chosen(docs, key, near_copies(docs, id_col=key).where("doc_id = component_id").select("doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand more than once in what is left."""
    cut = without_repeats(docs, id_col=docs.columns[-1]).withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of equal length."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_known_languages),
    ("toxicity", not_toxic),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = written(stage(spark, out, sf_dir), name)
    return out
