"""Current status of every order, kept from status rows read as a stream.

The current row of an order is its row with the highest row_id, even when
a late row starts earlier; rows sharing a row_id count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.sources.schemas import SCHEMAS
from woodshop.sources.storage import lasting_root
from woodshop.sources.tables import Tables
from woodshop.streaming.ledger import LedgerSink, run_available, stream_source

_COLS = ("status_id", "start_date", "planned_end_date", "end_date")


def current_status(t: Tables, rows: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Per order: its highest-row_id row and the number of distinct rows."""
    rows = rows.filter(F.col("track") == "order").dropDuplicates(["row_id"])
    if orders is not None:
        rows = rows.join(orders, rows["subject_id"] == orders["order_id"], "left_semi")
    names = t.codes("order_status").select(F.col("code_id").alias("status_id"), F.col("code_name").alias("status_name"))
    return (
        rows.groupBy(F.col("subject_id").alias("order_id"))
        .agg(F.max(F.struct("row_id", *_COLS)).alias("s"), F.count(F.lit(1)).alias("status_rows"))
        .select("order_id", *[F.col(f"s.{c}").alias(c) for c in _COLS], "status_rows")
        .join(names, "status_id", "left")
        .select("order_id", "status_id", "status_name", "start_date", "planned_end_date", "end_date", "status_rows")
    )


def order_status_batch(t: Tables) -> DataFrame:
    return current_status(t, t.raw("status_history"))


def order_status_stream(spark: SparkSession, folder: str, root: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Run the stream over all status rows available, then return the
    current status table; a later call over the same source resumes."""
    t = Tables(spark, folder)
    root = root or lasting_root(spark, "streams/order_status", source or folder)
    stream = (
        spark.readStream.schema(SCHEMAS["status_history"])
        .parquet(source or stream_source(folder, "status_history"))
        .filter(F.col("track") == "order")
    )

    def affected(new: DataFrame, full: DataFrame) -> DataFrame:
        return new.select(F.col("subject_id").alias("order_id"))

    def compute(full: DataFrame, keys: DataFrame) -> DataFrame:
        return current_status(t, full, keys)

    s = LedgerSink(root, ["row_id"], ["order_id"], affected, compute)
    run_available(stream, s, f"{root}/checkpoint")
    return s.current(spark)
