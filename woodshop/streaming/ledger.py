"""Micro-batch sink that keeps a deduplicated ledger of arrived rows and a
current result table, restart-safe and without deleting anything.

For every micro-batch (foreachBatch), in a fresh attempt folder:

1. rows whose key is already in the committed ledger are dropped; the rest
   are written to `ledger/batch=<id>/attempt=<uuid>`;
2. the result keys the new rows affect are recomputed from the whole
   ledger and merged with the previous result into `current/<id>-<uuid>`;
3. only then the commit file `_commits/<id>` is created, naming the
   attempt. Readers see committed attempts only.

A batch replayed after a stop finds its commit file and does nothing, or,
if it never committed, starts a new attempt; half-written attempts are
never read. Late rows need no special path: they land in the ledger and
their keys are recomputed from every row the ledger holds, in business
order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from woodshop.sources.storage import Storage


def stream_source(folder: str, name: str) -> str:
    """Path pattern of one table for a file stream: matches the table's
    file or folder `<name>.parquet` (new files in a folder are picked up)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


class LedgerSink:
    """foreachBatch target. `key` identifies a row (repeats are dropped);
    `affected(new_rows, ledger)` gives the result keys to recompute (columns
    `result_key`); `compute(ledger, keys)` recomputes their result rows from
    the full ledger."""

    def __init__(
        self,
        root: str,
        key: list[str],
        result_key: list[str],
        affected: Callable[[DataFrame, DataFrame], DataFrame],
        compute: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.root = root.rstrip("/")
        self.key = key
        self.result_key = result_key
        self.affected = affected
        self.compute = compute

    def commits(self, spark: SparkSession) -> dict[int, str]:
        fs = Storage(spark)
        out = {}
        for name in fs.names(f"{self.root}/_commits"):
            if name.isdigit():
                out[int(name)] = fs.read_text(f"{self.root}/_commits/{name}")
        return out

    def ledger(self, spark: SparkSession, schema=None) -> DataFrame | None:
        paths = [f"{self.root}/ledger/batch={b}/attempt={a}" for b, a in sorted(self.commits(spark).items())]
        if not paths:
            return None
        return spark.read.parquet(*paths)

    def current(self, spark: SparkSession) -> DataFrame | None:
        commits = self.commits(spark)
        if not commits:
            return None
        b = max(commits)
        return spark.read.parquet(f"{self.root}/current/{b}-{commits[b]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self.commits(spark):
            return
        attempt = uuid.uuid4().hex
        old = self.ledger(spark)
        new = batch.dropDuplicates(self.key)
        if old is not None:
            new = new.join(old.select(*self.key), self.key, "left_anti")
        new_path = f"{self.root}/ledger/batch={batch_id}/attempt={attempt}"
        new.write.parquet(new_path)
        new = spark.read.parquet(new_path)
        full = new if old is None else old.unionByName(new)
        keys = self.affected(new, full).dropDuplicates(self.result_key)
        fresh = self.compute(full, keys)
        previous = self.current(spark)
        if previous is not None:
            fresh = previous.join(keys, self.result_key, "left_anti").unionByName(fresh)
        fresh.write.parquet(f"{self.root}/current/{batch_id}-{attempt}")
        Storage(spark).create_text(f"{self.root}/_commits/{batch_id}", attempt)


def run_available(stream: DataFrame, sink: LedgerSink, checkpoint: str) -> None:
    """Process everything available now, then stop. A second call with the
    same checkpoint continues where the first one ended."""
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
