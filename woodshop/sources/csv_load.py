"""Bulk load of delimited text exports: a file, or a folder of files, per table.

Columns bind by position, so misspelled header names do not matter; a UTF-8
byte order mark and quoted separators, quotes and line breaks are handled by
the CSV reader; an empty field is null, all other text stays as it is; 0/1
flags become booleans; an identity column left blank is numbered 1..n in order
of file name, then of row.

Spark reads files in any order, large ones first, but each file in one piece,
as its fields may hold line breaks. So every file's rows are numbered among
themselves, and the files' row counts, one small row a file, give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.sources import storage
from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.tables import table_path


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def number_in_order(df: DataFrame, column: str, part: str, position: str) -> DataFrame:
    """Fill `column` with 1..n by `part`, then by `position`. The positions of
    one part must follow each other without gaps; `df` must be written already,
    so that both passes see the same ones."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(F.col(part).alias("_part")).agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = parts.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1)
    return (
        df.join(offsets, F.col(part) == F.col("_part"))
        .withColumn(column, F.col("_offset") + F.col(position))
        .drop("_part", "_first", "_rows", "_offset")
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    identity: str | None = None,
    flags: tuple[str, ...] = (),
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Read one exported table: positional columns, typed by `schema`;
    `flags` are 0/1 columns, `identity` is numbered when the files leave it
    blank, `defaults` fill empty values."""
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .schema(_text_schema(schema))
        .csv(path)
    )
    if identity is not None and raw.filter(F.col(identity).isNotNull()).isEmpty():
        placed = raw.withColumn("_file", F.col("_metadata.file_name")).withColumn("_row", F.monotonically_increasing_id())
        raw = number_in_order(storage.materialize(placed, "csv"), identity, "_file", "_row")
    cols = []
    for f in schema.fields:
        c = F.nullif(F.col(f.name), F.lit("")) if f.name != identity else F.col(f.name)
        if f.name in flags:
            typed = F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))
        else:
            typed = c.cast(f.dataType)
        if defaults and f.name in defaults:
            typed = F.coalesce(typed, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(typed.alias(f.name))
    return raw.select(*cols)


def load_clients(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load the client records of all CSV files in `path` and publish them as
    the typed table customer_accounts."""
    root = root or storage.work_root(spark, "clients")
    version = storage.new_version(root)
    target = table_path(f"{root.rstrip('/')}/versions/{version}", "customer_accounts")
    schema = SCHEMAS["customer_accounts"]
    load_csv(spark, path, schema, identity="client_id").write.parquet(target)
    storage.publish(spark, root, version)
    return spark.read.schema(schema).parquet(target)
