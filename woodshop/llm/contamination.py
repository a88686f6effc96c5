"""Benchmark decontamination: which words of a document also stand in test
items, found by winnowing.

A window is `size` words in a row; an item of fewer words is one window of its
own length. A window's fingerprint is the least hash of the word k-grams in it,
so equal windows have equal fingerprints wherever they stand, and no shared
window is missed. Documents send on only windows whose fingerprint some item may
have, by a bitmap of fixed size; all that it lets through is joined with the
items' windows on the fingerprint and on the hash of all words. Overlapping hits
then merge into spans. Texts are never shuffled.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z. Null texts have no words. Repeated documents each get a row, repeated
items each count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woodshop.llm.storage import written
from woodshop.llm.words import MARKS, Words, text_slices

WINDOW = 10
GRAM = 5
BITS = 1 << 26  # of the bitmap: 8 MB


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window."""
    gram = min(GRAM, size)
    at, hashes = words.windows(size)
    starts, grams = words.windows(gram)
    of_word = np.zeros(len(words.start), np.uint64)
    of_word[starts] = grams
    least = of_word[at]
    for i in range(1, size - gram + 1):
        np.minimum(least, of_word[at + i], out=least)
    return at, least, hashes


def item_windows(items: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every different window of the items, with the items that hold it."""
    import pyarrow as pa

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), lower=True, separators=MARKS)
                lengths = np.diff(words.first)
                for n in range(1, size + 1):
                    at, prints, hashes = _windows(words, n)
                    item = np.searchsorted(words.first, at, "right") - 1
                    own = (lengths[item] == n) | (n == size)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("item_id").take(pa.array(item[own])),
                            pa.array(np.full(own.sum(), n, np.int32)),
                            pa.array(prints[own].view(np.int64)),
                            pa.array(hashes[own].view(np.int64)),
                        ],
                        ["item_id", "size", "print", "words"],
                    )

    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    kind = rows.schema["item_id"].dataType.simpleString()
    cuts = rows.mapInArrow(cut, f"item_id {kind}, size int, print bigint, words bigint")
    return cuts.groupBy("size", "print", "words").agg(F.collect_set("item_id").alias("items"))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, modulo the number of bits."""
    bit = F.pmod("print", F.lit(BITS))
    rows = windows.groupBy(F.expr(f"pmod(print, {BITS}) div 64").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))).alias("bits")
    ).toArrow()  # BITS / 64 rows at most
    out = np.zeros(BITS // 64, np.int64)
    out[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return out.view(np.uint8)


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each document: `doc_id`, `n_words`, `spans` (`start`, `end`) of the
    words that stand in windows of test items, and those `items`."""
    import pyarrow as pa

    windows = written(item_windows(items, size, item_col, item_text_col), "item-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # `size` rows at most
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(windows))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    window = "struct<start:bigint,size:int,print:bigint,words:bigint>"
    schema = f"row bigint, doc_id {kind}, n_words bigint, windows array<{window}>"

    def search(batches):
        from pyspark import TaskContext

        bits, row = known.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), lower=True, separators=MARKS)
                found = []
                for n in sizes:
                    at, prints, hashes = _windows(words, n)
                    bit = prints & np.uint64(BITS - 1)
                    maybe = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    found.append((at[maybe], np.full(len(maybe), n, np.int32), prints[maybe], hashes[maybe]))
                at, lengths, prints, hashes = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [
                    np.zeros(0, kind) for kind in (np.int64, np.int32, np.uint64, np.uint64)]
                order = np.argsort(at, kind="stable")
                at = at[order]
                doc = np.searchsorted(words.first, at, "right") - 1
                values = pa.StructArray.from_arrays(
                    [
                        pa.array(at - words.first[doc]),
                        pa.array(lengths[order]),
                        pa.array(prints[order].view(np.int64)),
                        pa.array(hashes[order].view(np.int64)),
                    ],
                    ["start", "size", "print", "words"],
                )
                cuts = pa.array(np.searchsorted(at, words.first), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(part.num_rows)),
                        part.column("doc_id"),
                        pa.array(np.diff(words.first)),
                        pa.ListArray.from_arrays(cuts, values),
                    ],
                    ["row", "doc_id", "n_words", "windows"],
                )
                row += part.num_rows

    searched = written(rows.mapInArrow(search, schema), "searched")
    hits = searched.select("row", F.inline("windows")).join(windows, ["size", "print", "words"])
    in_order = Window.partitionBy("row").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        hits.withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
             F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    )
    none = [F.coalesce(x, F.array()).alias(x) for x in ("spans", "items")]
    return searched.drop("windows").join(spans, "row", "left").select("doc_id", "n_words", *none)
