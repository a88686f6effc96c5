"""Ordered per-key folds for requests that must see the effect of earlier
requests on the same key (stock that may not go negative, capacity that
fills up, leaves that may not overlap).

The rows are hash-partitioned by the key and sorted within each partition
by (key, order); `mapInArrow` then streams every partition once through a
small Python step function that keeps the state of the current key only.
Memory per task is the state of one key, however many requests that key
has (a very busy key still costs one sorted, spillable stream), and the
result does not depend on how Spark splits the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Step = Callable[[Any, dict], tuple[Any, Iterable[dict]]]
Finish = Callable[[tuple, Any], Iterable[dict]]


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    step: Step,
    schema: T.StructType,
    init: Callable[[dict], Any] | None = None,
    finish: Finish | None = None,
    batch_rows: int = 4096,
) -> DataFrame:
    """Run `step(state, row) -> (state, output rows)` over the rows of each
    key in `order`. `init(first_row)` builds the key's starting state (None
    when omitted); `finish(key, state)` may emit rows when a key ends."""
    arrow_schema = to_arrow_schema(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        state: Any = None
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None and finish is not None:
                        out.extend(finish(current, state))
                    current = k
                    state = init(row) if init is not None else None
                state, emitted = step(state, row)
                out.extend(emitted)
                if len(out) >= batch_rows:
                    yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in out], schema=arrow_schema)
                    out = []
        if current is not None and finish is not None:
            out.extend(finish(current, state))
        if out:
            yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in out], schema=arrow_schema)

    # Shuffle on an explicit hash of the key. A plain repartition by the key
    # columns may be dropped by the planner when the input already looks
    # hash-partitioned by them (for instance a union of two such inputs),
    # which would split one key over several partitions.
    # Without a fixed count, adaptive execution may merge small partitions;
    # merging keeps every key whole.
    return (
        df.withColumn("_fold_bucket", F.xxhash64(*keys))
        .repartition("_fold_bucket")
        .sortWithinPartitions(*keys, *order)
        .drop("_fold_bucket")
        .mapInArrow(run, schema)
    )
