"""A consistent copy of the business tables.

Rows with a disputed key, a broken value check or a reference to nothing are
set aside, and so is everything that refers to a row set aside, until every
reference left leads to a row that stays. Tables are decided in the order of
their references, each against the tables already published, so one pass is
enough; only the staff refer to themselves, and there each round follows no
more than the supervisors rejected in the round before.

Only keys travel: a table's columns are read in full once, when its rows are
written. The published version is a folder like the one read, so every job
(this one included) runs on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from woodshop.operators import quality
from woodshop.sources import storage
from woodshop.sources.tables import Tables, table_path

# Every table stands behind those it refers to.
REFERENCE_ORDER = (
    "code_lists", "staff_members", "customer_accounts", "part_master", "product_master", "supplier_offers",
    "furniture_orders", "production_runs", "order_lines", "status_history", "part_purchases",
)
# Contact details are often wrong and break nothing that depends on the row.
TOLERATED = ("email", "phone", "detail")
REASONS = ("key", "check", "reference", "parent")


def _same(key: tuple[str, ...], prefix: str = "k_") -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in key])


def _named(keys: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return keys.select(*[F.col(c).alias(f"k_{c}") for c in key], *[c for c in keys.columns if c not in key])


def _broken(t: Tables, kept: Tables, name: str) -> DataFrame:
    """Keys of the rows or list elements that break a rule, with the place of
    the reason in `REASONS`. References are looked up in `kept`. Repeated keys and
    missing values are written down first: where they are few, the rows that hold
    them are found without sending the whole table through a shuffle."""
    key = quality.PRIMARY_KEYS[name]
    disputed = quality.disputed_keys(t, name, storage.materialize(quality.repeated_keys(t, name), "repeated-keys"))
    out = [disputed.select(*key, F.lit(0).alias("fault"))]
    passed = [
        F.coalesce(valid, F.lit(True)) | ~F.coalesce(F.lit(True) if only is None else only, F.lit(False))
        for frame, only, column, valid in quality.check_rules() if frame == name and column not in TOLERATED
    ]
    if passed:
        rows = quality.rows_of(t, name).filter(~reduce(Column.__and__, passed))
        out.append(rows.select(*key, F.lit(1).alias("fault")))
    for _, _, frame, column, target, only in quality.reference_rules(kept):
        if frame != name:
            continue
        rows = quality.rows_of(t, name)
        rows = (rows if only is None else rows.filter(only)).select(*key, F.col(column).cast("bigint").alias("value"))
        values = rows.select("value").filter("value is not null").distinct()
        missing = storage.materialize(values.join(target(), F.col("value") == F.col("target"), "left_anti"), "missing-references")
        out.append(rows.join(missing, "value", "left_semi").select(*key, F.lit(2).alias("fault")))
    return reduce(DataFrame.unionByName, out).groupBy(*key).agg(F.min("fault").alias("fault"))


def _with_subordinates(t: Tables, rejected: DataFrame) -> DataFrame:
    """Rejected staff with all who report to them, over any number of steps."""
    reports = t.staff.select("employee_id", "supervisor_id")
    latest = rejected
    while not latest.isEmpty():
        bosses = latest.select(F.col("employee_id").alias("supervisor_id")).distinct()
        followers = reports.join(bosses, "supervisor_id", "left_semi").join(rejected, "employee_id", "left_anti")
        latest = storage.materialize(followers.select("employee_id", F.lit(2).alias("fault")).distinct(), "subordinates")
        rejected = rejected.unionByName(latest)
    return rejected


def _rejected_elements(t: Tables, kept: Tables, name: str, rejected: DataFrame) -> DataFrame:
    """Keys of list elements that break a rule or belong to a rejected row."""
    key, (_, owner, _) = quality.PRIMARY_KEYS[name], quality.LISTS[name]
    orphans = quality.rows_of(t, name).select(*{owner, *key}).join(_named(rejected.select(owner), (owner,)), _same((owner,)), "left_semi")
    both = _broken(t, kept, name).unionByName(orphans.select(*key, F.lit(3).alias("fault")))
    return both.groupBy(*key).agg(F.min("fault").alias("fault"))


def _without_elements(rows: DataFrame, t: Tables, name: str, rejected: DataFrame) -> DataFrame:
    """`rows` whose list `name` has lost its rejected and repeated elements."""
    key, (_, owner, column) = quality.PRIMARY_KEYS[name], quality.LISTS[name]
    fields = [c for c in key if c != owner]
    gone = (
        quality.rows_of(t, name).select(*{owner, *key}).join(_named(rejected, key), _same(key))
        .groupBy(F.col(owner).alias("k_" + owner)).agg(F.collect_set(F.struct(*fields)).alias("gone"))
    )

    def stays(element: Column) -> Column:
        return ~F.exists("gone", lambda g: reduce(Column.__and__, [g[c].eqNullSafe(element[c]) for c in fields]))

    left = F.array_distinct(F.when(F.col("gone").isNull(), F.col(column)).otherwise(F.filter(column, stays)))
    return rows.join(gone, _same((owner,)), "left").withColumn(column, left).drop("gone", "k_" + owner)


def publish_consistent_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the consistent tables and, under `quarantine/`, all rows and list
    elements set aside; publish the version when all are written. Returns each
    rejected key with the first reason that applies. Exact repeats count once."""
    root = root or storage.work_root(spark, "consistent")
    version = storage.new_version(root)
    target = f"{root.rstrip('/')}/versions/{version}"
    t = kept = Tables(spark, folder)
    report = []

    def set_aside(name: str, rejected: DataFrame) -> None:
        key = quality.PRIMARY_KEYS[name]
        reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("fault") + 1)
        rows = quality.rows_of(t, name).join(_named(rejected.select(*key, reason.alias("rejected_for")), key), _same(key))
        rows.drop(*[f"k_{c}" for c in key]).dropDuplicates().write.parquet(f"{target}/quarantine/{name}")
        report.append(rejected.select(F.lit(name).alias("table_name"), quality.key_text(key).alias("key_text"), reason.alias("reason")))

    for name in REFERENCE_ORDER:
        key = quality.PRIMARY_KEYS[name]
        rejected = storage.materialize(_broken(t, kept, name), "rejected")
        if name == "staff_members":
            rejected = _with_subordinates(t, rejected)
        rows = t.distinct(name).join(_named(rejected.select(*key), key), _same(key), "left_anti")
        for part in [x for x, (parent, _, _) in quality.LISTS.items() if parent == name]:
            elements = storage.materialize(_rejected_elements(t, kept, part, rejected), "rejected")
            rows = _without_elements(rows, t, part, elements)
            set_aside(part, elements)
        set_aside(name, rejected)
        path = table_path(target, name)
        rows.select(*t.raw(name).columns).write.parquet(path)
        kept = kept.with_frames(**{name: spark.read.schema(t.raw(name).schema).parquet(path)})
    reduce(DataFrame.unionByName, report).write.parquet(f"{target}/rejections")
    storage.publish(spark, root, version)
    return spark.read.parquet(f"{target}/rejections")
