"""Substring dedup: word passages that stand more than once in the corpus,
found by their windows' hashes and removed from every text.

Every window of `size` words is hashed. Documents are grouped into chunks; each
chunk sends its distinct hashes (those it holds twice, twice) to buckets, as
one packed block for each bucket, so a passage that fills a third of the corpus
costs a bucket at most two numbers a chunk. A bucket answers each block with one
bit per hash: counted more than once or not. Back in its chunk, a document loses
all words under a repeated window; neighbouring and overlapping windows merge
into maximal intervals.

A window is compared with all windows of the input, those of its own document
included, and not with what is left after removals. Null texts and texts of
fewer than `size` words lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.llm.storage import free_name

WINDOW = 35
DOCS_IN_CHUNK = 512
BYTES_IN_BUCKET = 8_000_000
LEAST_BUCKETS_PER_PARTITION = 4

_BLOCKS = "bucket int, chunk bigint, hashes binary"
_ANSWERS = "chunk bigint, bucket int, repeated binary"


def _blocks(hashes, buckets: int):
    """Sorted hashes, each at most twice, with the cuts between the buckets."""
    import numpy as np

    hashes = np.sort(hashes)
    third = np.zeros(len(hashes), bool)
    third[2:] = hashes[2:] == hashes[:-2]
    hashes = hashes[~third]
    width = (1 << 64) // buckets + 1
    cuts = np.searchsorted(hashes, np.array([i * width for i in range(buckets)], np.uint64))
    return hashes, np.append(cuts, len(hashes))


def _packed(hashes) -> bytes:
    """Sorted hashes as their differences, first all lowest bytes, then the next:
    the highest bytes are nearly all zero and vanish when Spark compresses them."""
    import numpy as np

    return np.diff(hashes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes):
    import numpy as np

    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0], dtype=np.uint64)


def without_repeats(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with each text's kept words joined by single blanks, and three
    more columns: `n_words`, `n_removed` and `removed`, the intervals (`start`,
    `end`) of removed words. Where `docs` has such a column, the new one gets an
    underscore behind its name."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = n_docs // DOCS_IN_CHUNK + 1
    buckets = max((n_bytes or 0) // BYTES_IN_BUCKET, LEAST_BUCKETS_PER_PARTITION * partitions)

    names = docs.columns
    text_at = names.index(text_col)
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))  # names may clash with those used here
    chunked = plain.withColumn("chunk", F.pmod(F.xxhash64(f"c{names.index(id_col)}"), F.lit(chunks))).repartition("chunk")

    def send(key, rows):
        import numpy as np

        from woodshop.llm.words import Words

        _, hashes = Words(rows.column(f"c{text_at}").combine_chunks()).windows(size)
        hashes, cuts = _blocks(hashes, buckets)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "bucket": pa.array(full, pa.int32()),
                "chunk": pa.array(np.full(len(full), key[0].as_py()), pa.int64()),
                "hashes": pa.array([_packed(hashes[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
            }
        )

    def count(rows):
        import numpy as np

        blocks = [_unpacked(x) for x in rows.column("hashes").to_pylist()]
        together = np.concatenate(blocks)
        order = np.argsort(together, kind="stable")
        ranked = together[order]
        same = np.zeros(len(ranked) + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]
        repeated = np.zeros(len(ranked), bool)
        repeated[order] = same[1:] | same[:-1]
        parts = np.split(repeated, np.cumsum([len(x) for x in blocks])[:-1])
        told = [i for i, x in enumerate(parts) if x.any()]
        return pa.table(
            {
                "chunk": rows.column("chunk").take(pa.array(told, pa.int64())),
                "bucket": rows.column("bucket").take(pa.array(told, pa.int64())),
                "repeated": pa.array([np.packbits(parts[i]).tobytes() for i in told], pa.binary()),
            }
        )

    out_schema = plain.limit(0).selectExpr("*", *(f"cast(null as {kind}) {name}" for name, kind in (
        ("n_words", "bigint"), ("n_removed", "bigint"), ("removed", "array<struct<start:bigint,end:bigint>>")))).schema
    arrow = to_arrow_schema(out_schema)

    def remove(rows, answers):
        import numpy as np

        from woodshop.llm.words import Words

        rows = rows.combine_chunks()
        words = Words(rows.column(f"c{text_at}").combine_chunks())
        at, own = words.windows(size)
        hashes, cuts = _blocks(own, buckets)
        repeated = np.zeros(len(hashes), bool)
        for bucket, bits in zip(answers.column("bucket").to_pylist(), answers.column("repeated").to_pylist(), strict=True):
            low, high = cuts[bucket], cuts[bucket + 1]
            repeated[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        n = len(words.start)
        change = np.zeros(n + 1, np.int64)
        if len(at):
            hit = at[repeated[np.searchsorted(hashes, own)]]
            np.add.at(change, hit, 1)
            np.add.at(change, hit + size, -1)
        gone = np.cumsum(change)[:-1] > 0
        texts, spans, span_cuts = kept_texts(words, gone)
        removed_before = np.append(0, np.cumsum(gone))
        columns = {name: rows.column(name) for name in arrow.names if name in rows.column_names}
        columns[f"c{text_at}"] = texts
        columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
        columns["n_removed"] = pa.array(np.diff(removed_before[words.first]), pa.int64())
        columns["removed"] = pa.ListArray.from_arrays(pa.array(span_cuts, pa.int32()), spans)
        return pa.table([columns[f.name].cast(f.type) for f in arrow], schema=arrow)

    answers = (
        chunked.groupBy("chunk").applyInArrow(send, _BLOCKS).groupBy("bucket").applyInArrow(count, _ANSWERS)
    )
    out = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, out_schema)
    return out.toDF(*names, *(free_name(name, docs) for name in ("n_words", "n_removed", "removed")))


def kept_texts(words, gone):
    """Texts of the words that are not gone, and the intervals of those that
    are, counted from each text's first word."""
    import numpy as np
    import pyarrow as pa

    data, n = words.data, len(words.start)
    stay = np.flatnonzero(~gone)
    # a kept word's bytes and one blank behind each but a text's last
    length = words.end[stay] - words.start[stay]
    kept_first = np.searchsorted(stay, words.first)
    blank = np.ones(len(stay), np.int64)
    lasts = kept_first[1:][np.diff(kept_first) > 0] - 1
    blank[lasts] = 0
    ends = np.append(0, np.cumsum(length + blank))
    out = np.full(int(ends[-1]), 32, np.uint8)
    shift = np.repeat(ends[:-1] - words.start[stay], length)
    source = np.arange(int(length.sum())) + np.repeat(words.start[stay] - np.append(0, np.cumsum(length))[:-1], length)
    out[source + shift] = data[source]
    texts = pa.Array.from_buffers(
        pa.large_string(), len(words.first) - 1, [None, pa.py_buffer(ends[kept_first].astype(np.int64)), pa.py_buffer(out)]
    )
    # intervals end with their text
    opens, closes = gone.copy(), gone.copy()
    inner = words.first[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    before = np.append(False, gone[:-1])
    before[inner] = False
    after = np.append(gone[1:], False)
    after[inner - 1] = False
    opens &= ~before
    closes &= ~after
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text_of = np.searchsorted(words.first, start, "right") - 1
    base = words.first[text_of]
    spans = pa.StructArray.from_arrays(
        [pa.array(start - base, pa.int64()), pa.array(end - base, pa.int64())], ["start", "end"]
    )
    return texts, spans, np.searchsorted(start, words.first)
