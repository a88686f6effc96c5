"""Intermediate tables in the folder that the cluster shares, and columns added
to tables whose own columns may have any name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from woodshop.session import ensure_checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet and read back, so that its work runs once and
    survives lost executors."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def in_buckets(df: DataFrame, name: str, key: str) -> Iterator[DataFrame]:
    """As `written`, but in buckets by `key`: joins on it move only the other
    side. The table is known to the session until the block ends."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{table}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).option("compression", "zstd").bucketBy(buckets, key).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def free_name(name: str, df: DataFrame) -> str:
    """`name`, with underscores behind it if `df` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
