"""Language identification by fusing evidence: what the text looks like, the
language it declares, the suffix of its address, and what its host usually
holds.

Each language has a naive Bayes model of character trigrams. The other evidence
enters as likelihood ratios learned from the corpus itself: how often a
declaration or suffix goes with each language that the texts alone suggest. A
host's prior is its own documents' languages drawn towards those of its suffix,
and these towards the whole corpus, so a host with few documents says little.
All counts are grouped aggregations over every document, combined in two steps
so that one large host is no burden.

A text without letters has no evidence of its own. A document's language is the
most probable one; where the text's characters fit no model, because they are
no words of any known language, it is `und` (undetermined) and rejected.
Training takes at most `TRAINING_DOCS` different texts of each labelled language,
chosen by their hash, so every labelled language has a model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woodshop.llm.storage import written

TRAINING_DOCS = 1_000  # of each language
UNDETERMINED = "und"
BUCKET_BITS = 15  # trigrams are counted by the first bits of their hash
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
TRUST = 0.1  # how far a character's evidence counts: neighbouring ones are not independent
HOST_WEIGHT, SUFFIX_WEIGHT = 10.0, 50.0  # documents that the wider group's shares count as
UNKNOWN_SHARE = 0.5  # of a text's trigrams, at which it is in no known language


class Trigrams(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # by bucket and language
    known: np.ndarray  # sorted hashes of the trigrams seen in training

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood of each text's trigrams by language, and the
        share of trigrams that no training text has."""
        scores, unknown = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for i, text in enumerate(texts):
            at = trigrams(text)
            if len(at):
                scores[i] = bucket_counts(at) @ self.log_likelihood
                place = np.minimum(np.searchsorted(self.known, at), len(self.known) - 1)
                unknown[i] = (self.known[place] != at).mean() if len(self.known) else 1.0
        return scores, unknown


def trigrams(text: str) -> np.ndarray:
    """Hashes of the runs of three characters, lower-cased; all that is no
    letter counts as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    signs = (codes == 0xD7) | (codes == 0xF7) | ((codes >= 0x2000) & (codes < 0x3040))
    letters = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xC0) & ~signs)
    if not letters.any():
        return np.zeros(0, np.uint64)
    kept = np.concatenate([[32], np.where(letters, codes, 32), [32]]).astype(np.uint64)
    kept = kept[np.append(True, (kept[1:] != 32) | (kept[:-1] != 32))]
    key = (kept[:-2] * np.uint64(0x9E3779B1) + kept[1:-1]) * np.uint64(0x85EBCA77) + kept[2:]
    return (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def bucket_counts(hashes: np.ndarray) -> np.ndarray:
    return np.bincount((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)


def train(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> Trigrams:
    """Models from `text` and `lang`; rows without a language are left out."""
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = texts.select("lang", "draw").distinct().withColumn("rank", rank).where(F.col("rank") <= training_docs).drop("rank")
    # few hashes for each language, so they go to every task and only chosen texts move
    chosen = texts.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text")).select("lang", "text")

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            seen: dict[str, np.ndarray] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = trigrams(text)
                totals[lang] = totals.get(lang, 0) + bucket_counts(found)
                seen[lang] = np.union1d(seen.get(lang, found[:0]), found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.string()), *(pa.array([x.tobytes() for x in of.values()], pa.binary()) for of in (totals, seen))],
                ["lang", "counts", "seen"],
            )

    sums: dict[str, np.ndarray] = {}
    known = np.zeros(0, np.uint64)
    for row in chosen.mapInArrow(count, "lang string, counts binary, seen binary").toLocalIterator():  # a row a language and batch
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.frombuffer(bytes(row["counts"]), np.int64)
        known = np.union1d(known, np.frombuffer(bytes(row["seen"]), np.uint64))
    languages = sorted(sums)
    if not languages:
        return Trigrams([], np.zeros((BUCKETS, 0)), known)
    counts = np.stack([sums[x] for x in languages], 1).astype(float)
    smooth = counts + SMOOTHING
    return Trigrams(languages, np.log(smooth / smooth.sum(0)), known)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)


def _text_evidence(model):
    def judge(batches):
        import pyarrow as pa

        for whole in batches:
            for i in range(0, whole.num_rows, 256):
                batch = whole.slice(i, 256)
                scores, unknown = model.value.judge([t or "" for t in batch.column(1).to_pylist()])
                width = len(model.value.languages)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * width, pa.int32()), pa.array(scores.ravel())),
                        pa.array(unknown),
                        *(batch.column(k) for k in (2, 3, 4)),
                    ],
                    ["id", "fit", "unknown", "declared", "suffix", "host"],
                )

    return judge


def identify(docs: DataFrame, labelled: DataFrame, id_col: str, text: Column, declared: Column, suffix: Column,
             host: Column, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """`id`, `language`, `probability` and `accepted` for each row. `declared`,
    `suffix` and `host` may be null: they then say nothing."""
    spark = docs.sparkSession
    model = train(labelled, training_docs)
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.lower(declared).alias("declared"), suffix.alias("suffix"), host.alias("host")
    )
    kind = rows.schema["id"].dataType.simpleString()
    if not model.languages:
        return rows.select(
            "id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted")
        )
    judged = rows.mapInArrow(
        _text_evidence(spark.sparkContext.broadcast(model)),
        f"id {kind}, fit array<double>, unknown double, declared string, suffix string, host string",
    )
    # counts multiply the evidence, so a long text would drown everything else
    judged = written(judged.withColumn("fit", F.transform("fit", lambda x: x * TRUST)), "text-evidence")
    n = len(model.languages)
    best = F.array_position("fit", F.array_max("fit")) - 1
    # the languages that texts alone suggest, counted by host; wider groups sum these counts
    shown = judged.where("fit[0] != 0").select("declared", "suffix", "host", best.cast("int").alias("k"))
    counts = written(shown.groupBy("declared", "suffix", "host", "k").agg(F.count("*").alias("n")), "language-counts")

    def by(*keys):
        sums = [F.sum(F.when(F.col("k") == k, F.col("n")).otherwise(0)).cast("double").alias(f"n{k}") for k in range(n)]
        return counts.groupBy(*keys).agg(*sums).select(*keys, F.array(*(f"n{k}" for k in range(n))).alias("_".join(("n", *keys))))

    whole = np.ones(n)
    for row in counts.groupBy("k").agg(F.sum("n").alias("n")).collect():  # a row a language
        whole[row["k"]] += row["n"]
    share = F.array(*(F.lit(float(x)) for x in whole / whole.sum()))

    def drawn(own: Column, wider: Column, weight: float) -> Column:
        """Shares of a group's counts, drawn towards the wider group's."""
        return F.when(own.isNull(), wider).otherwise(
            F.zip_with(own, wider, lambda x, w: (x + weight * w) / (total(own) + weight))
        )

    hosts = (
        by("suffix", "host")
        .join(by("suffix"), "suffix")
        .withColumn("of_suffix", drawn(F.col("n_suffix"), share, SUFFIX_WEIGHT))
        .withColumn("prior", drawn(F.col("n_suffix_host"), F.col("of_suffix"), HOST_WEIGHT))
        .select("suffix", "host", "prior")
    )
    declarations = by("declared").select(
        "declared",
        F.zip_with(drawn(F.col("n_declared"), share, HOST_WEIGHT), share, lambda x, w: F.log(x / w)).alias("says"),
    )
    posterior = F.zip_with(
        F.zip_with("fit", F.transform(F.coalesce("prior", share), lambda x: F.log(x)), lambda x, y: x + y),
        F.coalesce("says", F.array_repeat(F.lit(0.0), n)),
        lambda x, y: x + y,
    )
    top = F.array_max("log_posterior")
    languages = F.array(*map(F.lit, model.languages))
    accepted = (F.col("unknown") < UNKNOWN_SHARE) & (F.col("fit")[0] != 0)
    return (
        judged.join(hosts, ["suffix", "host"], "left")
        .join(declarations, "declared", "left")
        .withColumn("log_posterior", posterior)
        .select(
            "id",
            F.when(accepted, F.element_at(languages, F.array_position("log_posterior", top).cast("int")))
            .otherwise(UNDETERMINED)
            .alias("language"),
            (1 / total(F.transform("log_posterior", lambda x: F.exp(x - top)))).alias("probability"),
            accepted.alias("accepted"),
        )
    )
