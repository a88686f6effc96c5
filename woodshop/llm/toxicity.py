"""Toxicity: two character-level Kneser-Ney models, one of toxic and one of
ordinary documents, whose likelihoods are compared word by word.

Both models predict a word's next character from the three before it, so their
tables grow with the languages' spelling, not with the number of words. Their own
counts come from every labelled document but those that calibrate the score.
What is taken off them backs off to shorter contexts that both models share,
with continuation counts over all documents. So a rare or new word is judged by
what its parts have in common with known ones, and where neither class knows
more, the two likelihoods cancel out. A word counts once for each document that
has it.

A word's evidence is the difference of its two log-likelihoods divided by the
square root of its length: a long word is no surer for its length alone, but many
telling characters count for more than one. Logistic regression on labelled
documents that the models did not count makes a score of these things: the mean
evidence of the document's most toxic word, three words and eight words, the mean
over its whole text where that is positive, and how many different words it has,
as more words make a chance likeness more probable. A negative mean says no more
than none: else a text of unknown words would look toxic for its lack of ordinary
ones. Null and wordless texts have the evidence of no words and score low.

Counts and evidence stay in distributed tables. Texts are read once, into chunks
that hold each of their words once, and are never shuffled: labels come to the
chunks by document id. A chunk sends each run of four characters that its words
have only once, with its counts, and gets its evidence back; words and documents
are scored inside their chunk. Characters are UTF-16 units here, so that a run of
four is one number.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from woodshop.llm.storage import in_buckets, written

CALIBRATION_DOCS = 5_000  # about so many labelled documents calibrate the score,
CALIBRATION_SHARE = 0.25  # but no larger share of them
DISCOUNT = 0.75
NO_WORDS = -1.0  # evidence of a text without words
DOCS_IN_CHUNK = 4096
TEXT_PIECE = 1 << 20  # characters of a text that are split into words at once
WORD = re.compile(r"[^\W\d_]{1,64}")  # longer runs of letters are several words
OPEN, CLOSE = "\x02", "\x03"  # around a word
ORDER, UNIT = 4, 16  # units in a run, bits in a unit
STRONGEST = (1, 3, 8)  # numbers of words whose mean evidence counts
FEATURES = [*(f"strongest_{n}" for n in STRONGEST), "overall", "variety"]


def _word_counts(text: str) -> Counter:
    """How often a text has each word, without a list of all of them."""
    counts: Counter = Counter()
    low = 0
    while low < len(text):
        high = text.find(" ", low + TEXT_PIECE)
        high = len(text) if high < 0 else high
        counts.update(WORD.findall(text[low:high].lower()))
        low = high
    return counts


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype(np.uint32).tobytes(), 1)


def _unpacked(data) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data.as_py()), np.uint32).astype(np.int64)


def _runs(spelling: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of characters in words written one after the other,
    then for each character the place of the run that it ends, and its word."""
    units = np.frombuffer(spelling, np.uint16)
    run = np.zeros(max(len(units) - ORDER + 1, 0), np.uint64)
    for i in range(ORDER):
        run = run << np.uint64(UNIT) | units[i : i + len(run)]
    ends = units[ORDER - 1 :] if len(run) else units[:0]
    word = np.cumsum(ends == ord(CLOSE)) - (ends == ord(CLOSE))
    inside = ends != ord(OPEN)
    runs, place = np.unique(run[inside], return_inverse=True)
    return runs.view(np.int64), place, word[inside]


def _chunks(batches):
    """(id, key, text) to a row for each chunk of documents."""
    import pyarrow as pa

    for whole in batches:
        for i in range(0, whole.num_rows, DOCS_IN_CHUNK):
            batch = whole.slice(i, DOCS_IN_CHUNK)
            places: dict[str, int] = {}
            docs, times = [], []
            for text in batch.column(2):
                counts = _word_counts(text.as_py() or "")
                docs.append(np.array([places.setdefault(word, len(places)) for word in counts], np.uint32))
                times.append(np.fromiter(counts.values(), np.uint32, len(counts)))
            spelling = "".join(OPEN * (ORDER - 1) + word + CLOSE for word in places).encode("utf-16-le", "surrogatepass")
            sizes = np.array([len(x) for x in docs])
            ids = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["id", "key"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([uuid.uuid4().int >> 65], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    *(pa.array([_packed(x)], pa.binary()) for x in (sizes, np.concatenate(docs), np.concatenate(times))),
                    pa.array([zlib.compress(spelling, 1)], pa.binary()),
                ],
                ["chunk", "docs", "sizes", "places", "times", "spelling"],
            )


def _run_counts(batches):
    """Chunks with the labels of their documents to a row for each different run
    of characters: how many documents of each class have it, once a word."""
    import pyarrow as pa

    for batch in batches:
        for i in range(batch.num_rows):
            chunk, sizes, places, spelling, labels = (batch.column(k)[i] for k in range(5))
            sizes, places = _unpacked(sizes), _unpacked(places)
            runs, place, word = _runs(zlib.decompress(spelling.as_py()))
            kind = np.full(len(sizes), -1)
            if labels.is_valid:
                at, toxic, calibrates = (labels.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                kind[at] = np.where(calibrates, -1, toxic)
            of_doc, n_words = np.repeat(kind, sizes), int(word[-1]) + 1 if len(word) else 0
            counts = [np.bincount(place, np.bincount(places[of_doc == k], minlength=n_words)[word], len(runs)) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(runs), chunk.as_py())), pa.array(np.arange(len(runs), dtype=np.int32)), pa.array(runs),
                 *(pa.array(x.astype(np.int64)) for x in counts)],
                ["chunk", "place", "run", "toxic", "ordinary"],
            )


def _context(run: str = "run") -> Column:
    """All units of a run but the last."""
    return F.shiftrightunsigned(run, UNIT)


def _suffix(size: int) -> Column:
    """All units of a run of `size` but the first."""
    return F.col("run").bitwiseAND(F.lit((1 << UNIT * (size - 1)) - 1))


def _shared(runs: DataFrame) -> DataFrame:
    """`suffix`, a run of one character less than `runs`, and `shared`, the
    probability of its last character after the others."""
    levels = {ORDER: runs}
    for size in range(ORDER, 1, -1):
        shorter = levels[size].groupBy(_suffix(size).alias("run")).agg(F.count("*").alias("n"))
        levels[size - 1] = written(shorter, "continuations")
    lower = None
    for size in range(1, ORDER):
        context = Window.partitionBy(_context())
        rows = levels[size].select(
            "run", "n", _suffix(size).alias("suffix"), F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds")
        )
        rows = rows.withColumn("shared", 1 / (F.col("kinds") + 1)) if lower is None else rows.join(lower, "suffix")
        p = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("shared")) / F.col("total")
        lower = rows.select(F.col("run").alias("suffix"), p.alias("shared"))
    return lower


def run_evidence(counts: DataFrame) -> DataFrame:
    """`run` and `evidence`, how much likelier its last character is after the
    others in toxic than in ordinary documents, from how many of each have it."""
    runs = written(counts.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "character-counts")
    context = Window.partitionBy(_context())
    totals = {f"{name}_{kind}": F.sum(value).over(context) for name in ("toxic", "ordinary")
              for kind, value in (("total", F.col(name)), ("kinds", (F.col(name) > 0).cast("int")))}

    def likelihood(name: str) -> Column:
        total = F.greatest(F.col(f"{name}_total"), F.lit(1))
        rest = F.when(F.col(f"{name}_total") > 0, DISCOUNT * F.col(f"{name}_kinds") / total).otherwise(1.0)
        return F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total + rest * F.col("shared")

    return (
        runs.withColumns(totals | {"suffix": _suffix(ORDER)}).join(_shared(runs), "suffix")
        .select("run", F.log(likelihood("toxic") / likelihood("ordinary")).alias("evidence"))
    )


def _features(batches):
    """Chunks with their runs' evidence to a row for each document; `toxic` is
    its label if it calibrates the score."""
    import pyarrow as pa

    for batch in batches:
        for i in range(batch.num_rows):
            docs, sizes, places, times, spelling, labels, found = (batch.column(k)[i] for k in range(7))
            sizes, places, times = map(_unpacked, (sizes, places, times))
            runs, place, word = _runs(zlib.decompress(spelling.as_py()))
            evidence = np.zeros(len(runs))
            if found.is_valid:
                at, value = (found.values.field(k).to_numpy() for k in (0, 1))
                evidence[at] = value
            values = np.bincount(word, evidence[place]) / np.sqrt(np.bincount(word))
            out = np.tile([NO_WORDS] * len(STRONGEST) + [0.0, 0.0], (len(sizes), 1))
            for k, end in enumerate(np.cumsum(sizes)):
                if sizes[k]:
                    own, often = values[places[end - sizes[k] : end]], times[end - sizes[k] : end]
                    best = np.sort(own)[-STRONGEST[-1] :]
                    out[k] = *(best[-n:].mean() for n in STRONGEST), max(own @ often / often.sum(), 0.0), np.log(sizes[k])
            toxic: list[int | None] = [None] * len(sizes)
            for label in labels.as_py() or []:
                if label["calibrates"]:
                    toxic[label["place"]] = label["toxic"]
            yield pa.RecordBatch.from_arrays([docs.values.field(0), pa.array(toxic, pa.int32()), *map(pa.array, out.T.copy())], ["doc_id", "toxic", *FEATURES])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the features and offset that fit best."""
    if len(set(y.tolist())) < 2:
        return np.array([0.0, 4.0, 0.0, 0.0, 0.0, -5.0])  # too few examples: so much evidence is even odds
    middle = x.mean(0)  # a feature that hardly varies must not stand in for the offset
    features, w = np.column_stack([x - middle, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) + 1e-2 * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
    w[-1] -= w[:-1] @ middle
    return w


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "doc_id",
             calibration_docs: int = CALIBRATION_DOCS) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of every document. `labels` has `doc_id` and
    `toxic` (0 or 1) of some, found in the documents' `label_col`; rows without a
    label are left out. `doc_id` is the documents' `id_col`. Without examples of
    both classes nothing can be told apart, and all score 0."""
    kind, key_kind = (docs.schema[name].dataType.simpleString() for name in (id_col, label_col))
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("key"), F.col("toxic").cast("int").alias("toxic"))
    n, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(0.0).alias("score"))
    share = min(CALIBRATION_SHARE, calibration_docs / n)
    known = known.withColumn("calibrates", F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("key"), F.col(text_col).alias("text"))
    split = rows.mapInArrow(
        _chunks, f"chunk bigint, docs array<struct<id:{kind},key:{key_kind}>>, sizes binary, places binary, times binary, spelling binary"
    )
    with in_buckets(split, "word_chunks", "chunk") as chunks:
        of_docs = chunks.select("chunk", F.posexplode("docs.key").alias("place", "key")).join(known, "key")
        labelled = written(of_docs.groupBy("chunk").agg(F.collect_list(F.struct("place", "toxic", "calibrates")).alias("labels")), "chunk-labels")
        told = chunks.join(labelled, "chunk", "left")
        runs = written(
            told.select("chunk", "sizes", "places", "spelling", "labels")
            .mapInArrow(_run_counts, "chunk bigint, place int, run bigint, toxic bigint, ordinary bigint"),
            "chunk-runs",
        )
        found = runs.select("chunk", "place", "run").join(run_evidence(runs), "run").groupBy("chunk").agg(
            F.collect_list(F.struct("place", "evidence")).alias("found"))
        features = written(
            told.join(found, "chunk", "left").select("docs", "sizes", "places", "times", "spelling", "labels", "found")
            .mapInArrow(_features, f"doc_id {kind}, toxic int, " + ", ".join(f"{name} double" for name in FEATURES)),
            "toxicity-features",
        )
    sample = features.where("toxic is not null").select("toxic", *FEATURES).toArrow()
    *weights, offset = _logistic(np.column_stack([sample.column(name).to_numpy() for name in FEATURES]), sample.column("toxic").to_numpy().astype(float)).tolist()
    odds = sum((F.col(name) * w for name, w in zip(FEATURES, weights, strict=True)), F.lit(offset))
    return features.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
