"""Typed access to the raw business tables.

`Tables` reads each Parquet table once per instance against its declared
schema and hands out cleaned views: exact repeated rows removed, defaults
applied where the business rules say so, nested lists exploded into
relational rows. Everything is lazy; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.sources.schemas import KEYS, LOG_SCHEMAS, MAY_REPEAT, SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and
    filter pushdown still apply: the schema only fixes the types)."""
    return spark.read.schema((SCHEMAS | LOG_SCHEMAS)[name]).parquet(table_path(folder, name))


class Tables:
    """The twelve raw tables of one extract folder plus cleaned views."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Build from DataFrames already in hand (tests, chained jobs)."""
        t = cls(spark, "")
        for name, df in frames.items():
            t._raw[name] = df
        return t

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some raw tables are replaced by new versions."""
        t = Tables(self.spark, self.folder)
        t._raw = dict(self._raw)
        t._raw.update(frames)
        return t

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def distinct(self, name: str) -> DataFrame:
        """Raw table with exact repeated rows counted once (every column
        compared; used where rows sharing a key must stay apart)."""
        df = self.raw(name)
        return df.dropDuplicates() if name in MAY_REPEAT else df

    def once(self, name: str, by: str, spread: str | None = None) -> DataFrame:
        """Raw table with repeated rows counted once, for the reports.

        Rows equal in the table's key are exact copies, so de-duplicating on
        (by, key) is the same as comparing whole rows, while only the columns
        a report uses are read. The rows are hash-partitioned on `by` first:
        that partitioning already satisfies the de-duplication and the join
        on `by` that follows, so the table is shuffled once, not twice. Where
        few values of `by` hold many rows, `spread` names the column to
        partition on instead, and the join may split its hot partitions."""
        df = self.raw(name)
        if name not in MAY_REPEAT:
            return df
        keys = list(dict.fromkeys([by, *KEYS[name]]))
        return df.repartition(spread or by).dropDuplicates(keys)

    # ---- dictionaries ---------------------------------------------------

    def codes(self, list_name: str) -> DataFrame:
        """One dictionary of code_lists: code_id, code_name, detail, rate.
        Spark broadcasts it as long as its file is small."""
        return (
            self.raw("code_lists")
            .filter(F.col("list_name") == list_name)
            .select("code_id", "code_name", "detail", "rate")
        )

    # ---- cleaned fact and master views ------------------------------------

    @cached_property
    def orders(self) -> DataFrame:
        return self.once("furniture_orders", by="order_id").drop("payments")

    @cached_property
    def lines(self) -> DataFrame:
        return self.once("order_lines", by="order_id")

    @cached_property
    def status(self) -> DataFrame:
        return self.once("status_history", by="subject_id")

    def track(self, name: str) -> DataFrame:
        """Status rows of one track ('order' or 'production')."""
        return self.status.filter(F.col("track") == name)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.once("part_purchases", by="offer_id", spread="order_part_id")

    @cached_property
    def offers(self) -> DataFrame:
        return self.raw("supplier_offers")

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("product_master")

    @cached_property
    def parts(self) -> DataFrame:
        return self.raw("part_master")

    @cached_property
    def staff(self) -> DataFrame:
        return self.raw("staff_members")

    @cached_property
    def clients(self) -> DataFrame:
        return self.raw("customer_accounts")

    @cached_property
    def productions(self) -> DataFrame:
        return self.raw("production_runs")

    @cached_property
    def work_log(self) -> DataFrame:
        return self.once("work_log", by="entry_id")

    @cached_property
    def requests(self) -> DataFrame:
        return self.once("change_requests", by="request_id")

    # ---- nested lists as rows ---------------------------------------------

    def recipe(self) -> DataFrame:
        """product_id, part_id, quantity_needed: one row per recipe entry
        (a part listed twice stays twice)."""
        return self.products.select(
            "product_id", F.explode("recipe").alias("r")
        ).select("product_id", "r.part_id", "r.quantity_needed")

    def vat_periods(self) -> DataFrame:
        return self.products.select(
            "product_id", F.explode("vat_periods").alias("v")
        ).select("product_id", "v.vat_id", "v.start_date", "v.end_date")

    def leaves(self) -> DataFrame:
        return self.staff.select(
            "employee_id", F.explode("leaves").alias("l")
        ).select("employee_id", "l.start_date", "l.end_date", "l.reason")

    def crew(self) -> DataFrame:
        return self.productions.select(
            "production_id", F.explode("crew").alias("c")
        ).select("production_id", "c.employee_id", "c.hours_logged")

    def payments(self) -> DataFrame:
        return self.once("furniture_orders", by="order_id").select(
            "order_id", F.explode("payments").alias("p")
        ).select("order_id", "p.payment_id", "p.amount", "p.payment_date")

    def part_stock(self) -> DataFrame:
        """part_id with stock columns, parts without a stock row left out."""
        return self.parts.filter(F.col("stock").isNotNull()).select(
            "part_id", *_stock_cols()
        )

    def product_stock(self) -> DataFrame:
        return self.products.filter(F.col("stock").isNotNull()).select(
            "product_id", *_stock_cols()
        )


def _stock_cols() -> list[Column]:
    return [
        F.col("stock.available_units").alias("available_units"),
        F.col("stock.min_units").alias("min_units"),
        F.col("stock.max_units").alias("max_units"),
    ]
