"""Near-duplicate documents by an inverted join of MinHash signatures, every
link confirmed on the full sets.

A document's set holds its distinct runs of five words, A-Z lower-cased; a text
of fewer words is one run, and a text without words has an empty set and no
links. Two documents are linked when their sets' Jaccard similarity reaches the
threshold. The steps:

1. Documents with equal sets become one, the one with the smallest id.
2. Each posts its signature under the first `PREFIX` coordinates, one list for
   each coordinate and value. Values that only one document has are dropped. In
   a list, signatures are compared and pairs with at least `MATCHES` equal
   coordinates retained; the connected ones form a neighbourhood. Two linked
   documents share no list with probability 0.25**16 at similarity 0.75, and
   match too seldom with probability below one in a million.
3. Within a neighbourhood, full sets are compared and links confirmed; these
   links' connected components are the result.

Long lists and large neighbourhoods are cut into blocks, each pair of blocks a
group of its own, so no task sees an unbounded list. A group returns a spanning
forest of its links, not the links, so results grow with the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.llm.components import components
from woodshop.llm.storage import written

SHINGLE = 5
COORDINATES, MATCHES, PREFIX = 128, 72, 16
LEAST_PERCENT = 75  # similarity from which on these find practically every link
LIST_BLOCK, SET_BLOCK = 512, 256
SHORT_LIST = 24  # lists up to this length are compared together


def word_sets(texts, size: int = SHINGLE) -> list:
    """The distinct shingles of each text, as sorted hashes."""
    import numpy as np

    from woodshop.llm.words import Words

    words = Words(texts, lower=True)
    n_words = np.diff(words.first)
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[cuts[i] : cuts[i + 1]]) for i in range(len(n_words))]
    for short in range(1, size):
        which = np.flatnonzero(n_words == short)
        if len(which):
            at, hashes = words.windows(short)
            whole = hashes[np.searchsorted(at, words.first[which])]
            for i, h in zip(which, whole, strict=True):
                sets[i] = np.array([h])
    return sets


def signatures(sets: list):
    """The smallest value of each set under each coordinate's own hash; sets
    must not be empty."""
    import numpy as np

    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 32, COORDINATES, np.uint64).astype(np.uint32) | np.uint32(1)
    masks = rng.integers(0, 1 << 32, COORDINATES, np.uint64).astype(np.uint32)
    together = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out, x = np.empty((len(sets), COORDINATES), np.uint32), np.empty_like(together)
    for c in range(COORDINATES):
        np.multiply(np.bitwise_xor(together, masks[c], out=x), factors[c], out=x)
        out[:, c] = np.minimum.reduceat(x, starts)
    return out


def _sketch(batches):
    import hashlib

    import numpy as np
    import pyarrow as pa

    for whole in batches:
        for i in range(0, whole.num_rows, 256):
            batch = whole.slice(i, 256)
            sets = word_sets(batch.column(1))
            full = [k for k, s in enumerate(sets) if len(s)]
            found: list = [None] * len(sets)
            if full:
                for k, row in zip(full, signatures([sets[k] for k in full]), strict=True):
                    found[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(found, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "signature"],
            )


def _blocks(key: Column, members: Column, item: Column, block: int) -> Column:
    """The groups that an item of a list joins: the list itself, or one for
    each pair of blocks that holds the item's block."""
    n = F.ceil(members / block).cast("int")
    own = F.pmod(F.xxhash64(item), n).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n - 1), lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other))
    )


def _forest(linked, ids):
    """Edges that connect what the matrix `linked` connects."""
    import numpy as np

    left = np.ones(len(ids), bool)
    edges = []
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        reached = [root]
        while reached:
            new = np.flatnonzero(linked[reached].any(0) & left)
            left[new] = False
            edges += [(ids[root], ids[k]) for k in new]
            reached = new.tolist()
    return edges


def _edge_table(edges, kind):
    import pyarrow as pa

    return pa.table({"a": pa.array([e[0] for e in edges], kind), "b": pa.array([e[1] for e in edges], kind)})


def _short_list_pairs(lists, short, who):
    """Places of the two rows of every pair of documents that meet in a short
    list, each pair once however many lists it shares."""
    import numpy as np

    first, second = [], []
    for apart in range(1, SHORT_LIST):
        at = np.flatnonzero((lists[apart:] == lists[:-apart]) & short[apart:])
        first.append(at)
        second.append(at + apart)
    a, b = np.concatenate(first), np.concatenate(second)
    once = np.unique(who[a] * (int(who.max(initial=0)) + 1) + who[b], return_index=True)[1]
    return a[once], b[once]


def _match_lists(rows):
    """Forests of each list's pairs with enough equal coordinates."""
    import numpy as np

    rows = rows.combine_chunks().sort_by([("list", "ascending"), ("doc_id", "ascending")])
    lists, ids = rows.column("list").to_numpy(), rows.column("doc_id").to_pylist()
    signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
    cuts = np.append(np.flatnonzero(np.append(True, lists[1:] != lists[:-1])), len(lists))
    sizes = np.diff(cuts)
    a, b = _short_list_pairs(lists, np.repeat(sizes <= SHORT_LIST, sizes), np.unique(ids, return_inverse=True)[1])
    edges = set()
    for low in range(0, len(a), 10_000):
        i, j = a[low : low + 10_000], b[low : low + 10_000]
        enough = (signs[i] == signs[j]).sum(1) >= MATCHES
        edges.update((ids[x], ids[y]) for x, y in zip(i[enough].tolist(), j[enough].tolist(), strict=True))
    for k in np.flatnonzero(sizes > SHORT_LIST):
        low, high = cuts[k], cuts[k + 1]
        part = np.ascontiguousarray(signs[low:high].T)
        equal = np.zeros((high - low, high - low), np.uint8)
        for column in part:
            equal += column[:, None] == column[None, :]
        edges.update(_forest(equal >= MATCHES, ids[low:high]))
    return _edge_table(sorted(edges), rows.schema.field("doc_id").type)


def _confirm(percent: int):
    def links(rows):
        """Forests of each neighbourhood's links by full sets."""
        import numpy as np

        rows = rows.combine_chunks().sort_by([("list", "ascending"), ("doc_id", "ascending")])
        lists, ids = rows.column("list").to_numpy(), rows.column("doc_id").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        cuts = np.append(np.flatnonzero(np.append(True, lists[1:] != lists[:-1])), len(lists))
        edges = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high - low < 2:
                continue
            sizes = np.array([len(s) for s in sets[low:high]])
            shared = _shared(sets[low:high], sizes)
            edges += _forest(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared), ids[low:high])
        return _edge_table(edges, rows.schema.field("doc_id").type)

    return links


def _shared(sets, sizes):
    """How many shingles each two sets have in common."""
    import numpy as np

    n = len(sets)
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    common = np.bincount(places, minlength=len(values)) > 1
    owner, places = owner[common[places]], (np.cumsum(common) - 1)[places[common[places]]]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    total, width = np.zeros((n, n), np.float32), 4096
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(places, [low, low + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], places[a:b] - low] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _with_sets(batches):
    import pyarrow as pa

    for whole in batches:
        for i in range(0, whole.num_rows, 256):
            batch = whole.slice(i, 256)
            sets = pa.array([s.tobytes() for s in word_sets(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], ["list", "doc_id", "shingles"])


def _in_groups(rows: DataFrame, function, id_type: str) -> DataFrame:
    """Runs `function` over whole lists, many lists to a call."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("bundle", F.pmod("list", F.lit(8 * partitions)))
        .groupBy("bundle")
        .applyInArrow(function, f"a {id_type}, b {id_type}")
    )


def near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest id that links
    reach from the document, itself included. Links need
    100 * intersection >= percent * union; `percent` is `LEAST_PERCENT` or more,
    as signatures miss links of less similar documents."""
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketches = written(
        rows.mapInArrow(_sketch, f"doc_id {kind}, n_shingles bigint, set_id binary, signature binary"), "sketches"
    )
    firsts = written(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "distinct-sets"
    )
    posts = (
        sketches.join(firsts, ["set_id", "doc_id"], "left_semi")
        .dropDuplicates(["doc_id"])
        .select(
            "doc_id",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.lit(PREFIX - 1)),
                    lambda c: F.xxhash64(c, F.substring(F.col("signature"), c * 4 + 1, F.lit(4))),
                )
            ).alias("post"),
        )
    )
    posts = written(posts, "posts")
    lists = posts.groupBy("post").agg(F.count("*").alias("members")).where("members > 1")
    shared = posts.join(lists, "post").select(
        "doc_id", F.explode(_blocks(F.col("post"), F.col("members"), F.col("doc_id"), LIST_BLOCK)).alias("list")
    )
    signed = shared.join(sketches.select("doc_id", "signature"), "doc_id")
    near = components(_in_groups(signed, _match_lists, kind), "neighbourhoods")

    sizes = near.groupBy("component").agg(F.count("*").alias("members"))
    placed = near.join(sizes, "component").select(
        F.col("node").alias("doc_id"),
        _blocks(F.col("component"), F.col("members"), F.col("node"), SET_BLOCK).alias("lists"),
    )
    full = (
        placed.join(rows, "doc_id")
        .select(F.explode("lists").alias("list"), "doc_id", "text")
        .mapInArrow(_with_sets, f"list bigint, doc_id {kind}, shingles binary")
    )
    linked = components(_in_groups(full, _confirm(percent), kind), "links")

    classes = firsts.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component")
    )
    return sketches.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
