"""Jobs over the corpus tables: each takes the session and the folder that
holds one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.llm.contamination import contamination
from woodshop.llm.language_id import identify
from woodshop.llm.near_copies import near_copies
from woodshop.llm.packing import pack
from woodshop.llm.pieces import decode, encode
from woodshop.llm.repeats import without_repeats
from woodshop.llm.top_matches import top_matches, whole_components
from woodshop.llm.toxicity import toxicity
from woodshop.llm.url_filter import Rule, host, judge

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: a row for each
    piece, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(_documents(spark, folder), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in passages of 35 words or more that
    the corpus repeats, and a digest of the rest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with its host, path, fitting rule and verdict."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it stays when one
    document of each group is kept."""
    groups = near_copies(_documents(spark, folder))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _held_out(doc_id) -> Column:
    """One document in five, whose label no model may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All labels outside the held-out fifth: `doc_id`, `toxic`."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return labels.where(~_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, with the fifth marked on which the score can
    be tested."""
    scores = toxicity(_documents(spark, folder), toxicity_labels(spark, folder))
    return scores.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's language, from its visible text, the language its markup
    declares, its address and the other pages of its host. The text models
    learn from the labelled documents."""
    html, of_url = F.col("html"), host(F.col("url"))
    visible = F.regexp_replace(html, r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>|&[a-z]+;", " ")
    return identify(
        spark.read.parquet(f"{folder}/pages.parquet"),
        _documents(spark, folder),
        "page_id",
        text=visible,
        declared=F.nullif(F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1), F.lit("")),
        suffix=F.nullif(F.substring_index(of_url, ".", -1), F.lit("")),
        host=F.nullif(of_url, F.lit("")),
    ).withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_components(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return top_matches(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in SentencePiece ids: how many, their checksum, and a
    digest of the text that decoding gives back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encode(_documents(spark, folder), model)
    texts = decode(ids.select(F.struct("doc_id", F.crc32("ids").alias("crc"), F.octet_length("ids").alias("size")).alias("of"), "ids"), model, "of")
    return texts.select(
        "doc_id.doc_id",
        F.expr("doc_id.size div 4").alias("n_ids"),
        F.col("doc_id.crc").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in passages of 10 words or more that
    some benchmark item holds, and those items."""
    found = contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
