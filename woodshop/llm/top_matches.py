"""Exact top-k search by inner product with the threshold algorithm.

Queries and candidates are dealt into blocks, and each pair of blocks is a task
of its own. In a block, every dimension has its candidates in the order of their
value. Queries read all these lists from their better ends, a few entries deeper
each time, and what they meet is scored for all of them at once. The values that
a query has reached bound the score of every candidate not met yet; once that
bound is below its k-th best score, it stops. The best of all blocks are ranked
at the end.

Components are turned into whole numbers, so scores are exact and ties certain.
Vectors that are null, or hold a null or non-finite component, take no part. A
shorter vector counts as zero in the components that it lacks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_IN_BLOCK, QUERIES_IN_BLOCK = 4096, 4096
QUERIES_AT_ONCE = 256
LEAST_BLOCKS, LEAST_QUERY_BLOCKS = 3, 5
FIRST_DEPTH = 32


def whole_components(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """`id` and `x`, each component as floor(scale * component)."""
    finite = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return vectors.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("x")
    )


def _matrix(vectors) -> np.ndarray:
    """An Arrow column of lists as rows of equal length, zeros behind short ones."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))  # exact below 2**53
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class SortedLists:
    """A block's candidates, sorted in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.up = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and scores of the k best, equal scores by the
        smaller id. Queries and candidates have the same dimensions."""
        n = len(self.ids)
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        active, unmet = np.arange(len(queries)), np.ones(n, bool)
        depth, step = 0, FIRST_DEPTH
        while depth < n and len(active):
            last = min(depth + step, n)
            low, high = self.up[depth:last], self.up[n - last : n - depth]
            wanted = queries[active]
            seen = np.zeros(n, bool)
            seen[low[:, (wanted < 0).any(0)]] = True
            seen[high[:, (wanted > 0).any(0)]] = True
            new = np.flatnonzero(seen & unmet if last < n else unmet)
            unmet[new] = False
            scores = wanted @ self.vectors[new].T
            scores[query_ids[active][:, None] == self.ids[new]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(new) > k else np.full(len(active), -np.inf)
            dims = np.arange(queries.shape[1])
            bounds = np.minimum(wanted, 0) @ self.vectors[low[-1], dims] + np.maximum(wanted, 0) @ self.vectors[high[0], dims]
            going = np.ones(len(active), bool)
            for i, query in enumerate(active):
                own = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
                places, values = np.append(found[query][0], new[own]), np.append(found[query][1], scores[i, own])
                order = np.lexsort((places, -values))[:k]
                found[query] = places[order], values[order]
                going[i] = len(order) < k or values[order[-1]] <= bounds[i]
            active = active[going]
            depth, step = last, step * 2
        return found


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row of `vectors` (`id`, `x`) that `is_query` marks, its k best
    among all others: `query_id`, `rank`, `id`, `score`."""
    kind = vectors.schema["id"].dataType.simpleString()
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(LEAST_BLOCKS, -(-n // CANDIDATES_IN_BLOCK))
    parts = max(LEAST_QUERY_BLOCKS, -(-n_queries // QUERIES_IN_BLOCK))
    draw = F.xxhash64("id")
    candidates = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.pmod(draw, F.lit(blocks)).cast("int").alias("block"), "id", "x"
    )
    queries = vectors.where(is_query).select(
        F.pmod(draw, F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "x"
    )

    def search(wanted, block):
        import pyarrow as pa

        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if wanted.num_rows and block.num_rows:
            queries, vectors = _matrix(wanted.column("x")), _matrix(block.column("x"))
            width = max(queries.shape[1], vectors.shape[1])
            queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
            lists, query_ids = SortedLists(block.column("id").to_numpy(), vectors), wanted.column("id").to_numpy()
            for i in range(0, len(queries), QUERIES_AT_ONCE):
                some = query_ids[i : i + QUERIES_AT_ONCE]
                for query_id, (places, scores) in zip(some.tolist(), lists.best(some, queries[i : i + QUERIES_AT_ONCE], k), strict=True):
                    out["query_id"] += [query_id] * len(places)
                    out["id"] += lists.ids[places].tolist()
                    out["score"] += scores.astype(np.int64).tolist()
        id_type = wanted.schema.field("id").type
        return pa.table(
            {"query_id": pa.array(out["query_id"], id_type), "id": pa.array(out["id"], id_type), "score": pa.array(out["score"], pa.int64())}
        )

    found = (
        queries.groupBy("part", "block")
        .cogroup(candidates.groupBy("part", "block"))
        .applyInArrow(search, f"query_id {kind}, id {kind}, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
