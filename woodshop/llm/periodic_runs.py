"""Periodic runs: stretches where a text repeats the same few words over and
over, as looping generators and broken crawls leave them.

A run of period q is a stretch in which all words q apart are equal, of at least
four periods and six words, that no neighbouring word extends; q is its smallest
period. Every word of a run stands in it four times or more. Words that are
rarer in their segment therefore split it, and so on in the parts, until no
rare word is left; most texts vanish here.

The rest is scanned for lags. For periods from 2**k to 2**(k+1), windows of
2**(k+1) words are named by the pair of their halves' names, so equal names mean
equal words. Inside a run the next window of the same name begins exactly one
period later, for all windows in a row; a stretch of equal lags thus gives the
run's start, period and length. The work grows with n log n, not with the number
of lags.

Null and empty texts have no runs and stay empty. A document's words must fit
into one task's memory; nothing is shuffled. Repeated rows each get a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.llm.repeats import kept_texts
from woodshop.llm.words import Words, text_slices

LEAST_PERIODS = 4
LEAST_WORDS = 6


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order (equal keys by place), the keys' ranks, and where in the
    order each rank begins."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    opens = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(opens) - 1
    return order, ranks, np.flatnonzero(opens)


def _segments(at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers the stretches of neighbouring words of one text."""
    opens = np.append(True, (np.diff(text[at]) != 0) | (np.diff(at) != 1))
    return np.cumsum(opens)[: len(at)] - 1


def split_at_rare_words(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the words that are left when words too rare for a run have
    split their segments until none is left."""
    at, done = np.arange(len(words)), []
    while len(at):
        segment = _segments(at, text)
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[long], segment[long]
        _, ranks, first = _ranks(segment * (len(words) + 1) + words[at])
        rare = np.diff(np.append(first, len(at)))[ranks] < LEAST_PERIODS
        split = np.bincount(segment, rare)[segment] > 0
        done.append(at[~split])
        at = at[split & ~rare]
    return np.sort(np.concatenate(done)) if done else at


def runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period. `words` are
    numbers below their count, equal for equal words; `text`, which rises, tells
    whose they are."""
    at = split_at_rare_words(words, text)
    segment = _segments(at, text)
    longest = np.bincount(segment).max() if len(at) else 0
    _, names, _ = _ranks(segment * (len(words) + 1) + words[at])
    found, half = [], 1
    while LEAST_PERIODS * half <= longest:
        size = 2 * half
        # windows over a segment's end have a name of their own, as words are named by segment
        order, names, _ = _ranks(names[: len(names) - half] * len(at) + names[half:])
        following = names[order][1:] == names[order][:-1]
        if not following.any():
            break
        lag = np.zeros(len(names) + 2, np.int64)  # with none before the first and behind the last
        lag[1 + order[:-1][following]] = np.diff(order)[following]
        change = np.flatnonzero(np.diff(lag))
        start, end, period = change[:-1], change[1:], lag[change[:-1] + 1]
        length = end - start - 1 + size + period
        good = (period >= half) & (period < size) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append((at[start[good]], length[good], period[good]))
        half = size
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def without_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: `doc_id`, its `runs` (`start`, `length`, `period`, in
    words), and the `text` with each run cut down to its first period, words
    joined by single blanks."""
    import pyarrow as pa

    def collapse(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"))
                n = len(words.start)
                text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
                start, length, period = runs(_ranks(words.hash)[1], text)
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                texts, _, _ = kept_texts(words, np.cumsum(change)[:-1] > 0)
                values = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[text[start]]), pa.array(length), pa.array(period)],
                    ["start", "length", "period"],
                )
                cuts = pa.array(np.searchsorted(start, words.first), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(cuts, values), texts.cast(pa.string())],
                    ["doc_id", "runs", "text"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    )
