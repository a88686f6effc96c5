"""Typed snapshot of the twelve raw tables.

Each file is checked against its declared schema (a mismatch stops the job
before anything is published), exact repeated rows are dropped (nested
lists compare element by element), column defaults fill nulls, and every
table is written into one new version folder. The version is published
only after all twelve tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.sources import storage
from woodshop.sources.schemas import SCHEMAS, TABLE_NAMES
from woodshop.sources.tables import table_path

# Column defaults of the business schema, applied where the value is null.
DEFAULTS: dict[str, dict[str, object]] = {
    "part_master": {"unit_space_needed": 1},
    "product_master": {"unit_space_needed": 1, "is_active": True},
    "staff_members": {"is_active": True},
    "supplier_offers": {"pack_size": 1},
    "furniture_orders": {"order_discount": "0.00"},
}


class SchemaMismatch(ValueError):
    pass


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def checked_read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table and fail when its file schema differs from the
    declared one (names, order and types; nullability aside)."""
    df = spark.read.parquet(table_path(folder, name))
    found, declared = _strip_nullability(df.schema), _strip_nullability(SCHEMAS[name])
    if found != declared:
        raise SchemaMismatch(f"{name}: file schema {found.simpleString()} != declared {declared.simpleString()}")
    return df


def with_defaults(name: str, df: DataFrame) -> DataFrame:
    fills = DEFAULTS.get(name, {})
    cols = []
    for f in df.schema.fields:
        if f.name in fills:
            cols.append(F.coalesce(F.col(f.name), F.lit(fills[f.name]).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_snapshot(spark: SparkSession, folder: str, root: str) -> str:
    """Write one new published version of all tables; returns its folder."""
    frames = {name: checked_read(spark, folder, name) for name in TABLE_NAMES}
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    for name, df in frames.items():
        with_defaults(name, df.dropDuplicates()).write.parquet(f"{target}/{name}")
    storage.publish(spark, root, version)
    return target


def load_raw_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and publish a snapshot, then report rows read and written per
    table (the counts are read back from the files)."""
    root = root or storage.work_root(spark, "snapshots")
    target = write_snapshot(spark, folder, root)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"
        )
        for name in TABLE_NAMES
        for kind, path in (("read", table_path(folder, name)), ("written", f"{target}/{name}"))
    ]
    return (
        reduce(lambda a, b: a.unionByName(b), counts)
        .groupBy("table_name")
        .agg(
            F.sum(F.when(F.col("kind") == "read", F.col("n"))).alias("rows_read"),
            F.sum(F.when(F.col("kind") == "written", F.col("n"))).alias("rows_written"),
        )
    )
