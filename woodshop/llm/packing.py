"""Packing: documents tokenised, joined end to end and cut into sequences of
equal length.

Pass one tokenises every text once and writes the ids to the shared folder,
with each document's place among the tokens of its task. The tasks' totals, a
row each, give every task its global offset by a prefix sum. Pass two adds the
two and cuts each document at the multiples of the sequence length. Only the
last sequence of all is shorter than the rest. A null text counts as empty: it
holds the end token alone.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woodshop.llm.merges import Merges, joined
from woodshop.llm.storage import written
from woodshop.llm.words import Words

SEQUENCE_LENGTH = 4096
CACHED_WORDS = 1_000_000
TEXTS_AT_ONCE = 1024

# Latin letters that no normalisation changes but lower-casing, and one mark
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

_encoders: dict[tuple[str, int], WordEncoder] = {}


class WordEncoder:
    """Encodes many texts at once by their distinct words, and remembers the
    words' ids.

    For byte-pair tokenizers that lower-case, mark a word's end and never join
    characters across white space, which makes a text's ids those of its words
    in a row. Words of Western European letters, with or without a stop or comma
    behind, are merged here by the tokenizer's own vocabulary and merges. The
    tokenizer itself encodes all others."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(
            [ids[a] for a, _ in pairs], [ids[b] for _, b in pairs], [ids[a + b] for a, b in pairs], range(len(pairs))
        )
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.uint32)
        self.last = np.array([ids[x + end] for x in letters], np.uint32)
        self.end_id = end_id
        self._forget()

    def _forget(self):
        # known words by hash: where their ids begin in `ids`, and how many there are
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([self.end_id], np.uint32)

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of an Arrow array of texts in a row, each text's followed by
        the end token, and the places where texts begin and end."""
        if len(self.keys) > CACHED_WORDS:
            self._forget()
        words = Words(texts)
        hashes, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        new = np.append(self.keys, np.uint64(0))[at] != hashes if len(self.keys) else np.ones(len(hashes), bool)
        if len(hashes) and not at[-1] < len(self.keys):
            new |= at == len(self.keys)
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
            ids, sizes = self._learn([data[a:b].decode() for a, b in spans])
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, at[new], sizes)
            self.ids = np.append(self.ids, ids)
            at = np.searchsorted(self.keys, hashes)
        ends = words.first[1:]
        first = np.insert(self.first[at][which], ends, 0)
        size = np.insert(self.size[at][which], ends, 1)
        cuts = np.append(0, np.cumsum(size))[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return joined(self.ids, first, size, np.arange(len(size))), cuts

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and how many each has."""
        stems, marks, other = [], [], []
        for i, word in enumerate(words):
            found = _PLAIN.fullmatch(word)
            if found:
                stems.append(found[1].lower().encode())
                marks.append(found[2])
            else:
                stems.append(b"")
                marks.append("")
                other.append(i)
        lengths = np.fromiter(map(len, stems), np.int64, len(stems))
        data = np.frombuffer(b"".join(stems), np.uint8)
        symbols = self.inner[data]
        lasts = np.cumsum(lengths)[lengths > 0] - 1
        symbols[lasts] = self.last[data[lasts]]
        ids, sizes = self.merges.apply(symbols, lengths)
        ends = np.cumsum(sizes)
        more = {i: self.last[[ord(mark)]] for i, mark in enumerate(marks) if mark}
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        more |= {i: np.array(x.ids, np.uint32) for i, x in zip(other, encoded, strict=True) if x.ids}
        if more:
            where, counts = np.array(list(more)), np.array([len(x) for x in more.values()])
            ids = np.insert(ids, np.repeat(ends[where], counts), np.concatenate(list(more.values())))
            sizes[where] += counts
        return ids, sizes


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


def _encoder(path: str, end_id: int) -> WordEncoder:
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = WordEncoder(path, end_id)
    return _encoders[path, end_id]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `ids` (binary, little-endian unsigned 32-bit, the end token
    last), `n_tokens`, and the place of the document: `task` and `task_start`,
    the tokens before it in that task."""

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, task, start = _encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids, cuts = encoder.encode(part.column(1))
                data = pa.py_buffer(ids.astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.Array.from_buffers(
                            pa.binary(), part.num_rows, [None, pa.py_buffer((4 * cuts).astype(np.int32)), data]
                        ),
                        pa.array(np.diff(cuts)),
                        pa.array(np.full(part.num_rows, task, np.int64)),
                        pa.array(start + cuts[:-1]),
                    ],
                    ["doc_id", "ids", "n_tokens", "task", "task_start"],
                )
                start += len(ids)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary, n_tokens bigint, task bigint, task_start bigint")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """The pieces of all documents: `doc_id`, `start` (tokens of the document
    before the piece), `length`, `doc_tokens`, `sequence_id`, `offset` (place
    in the sequence, without gaps) and `ids`."""
    tokens = written(tokenize(docs, tokenizer, end_id, id_col, text_col), "tokens")
    # one row for each task of pass one
    before = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total")).select(
        "task",
        (F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")).alias(
            "before"
        ),
    )
    first, last = F.col("first"), F.col("first") + F.col("n_tokens")

    def piece(k):
        start = F.greatest(k * length, first)
        size = F.least((k + 1) * length, last) - start
        inside = start - first
        return F.struct(
            inside.alias("start"),
            size.alias("length"),
            k.alias("sequence_id"),
            (start - k * length).alias("offset"),
            F.substring(F.col("ids"), (inside * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
        )

    sequences = F.sequence(F.floor(first / length), F.floor((last - 1) / length))
    return (
        tokens.join(F.broadcast(before), "task")
        .withColumn("first", F.col("before") + F.col("task_start"))
        .select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(sequences, piece)).alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")
    )
