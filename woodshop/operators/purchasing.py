"""Part stock, supplier offers and part purchase reports.

Join order matters at scale: the offer dimension (offers with their part and
supplier) is assembled first and the purchase fact table is joined to it once,
so the large table is shuffled a single time on offer_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables


def _suppliers(t: Tables) -> DataFrame:
    return t.codes("supplier").select(
        F.col("code_id").alias("supplier_id"), F.col("code_name").alias("supplier_name")
    )


def offer_dimension(t: Tables, need_part: bool = True, need_supplier: bool = True) -> DataFrame:
    """Offers with part_name and supplier_name; offers whose part or supplier
    code is missing are left out when the respective flag is set."""
    df = t.offers
    if need_part:
        df = df.join(t.parts.select("part_id", "part_name"), "part_id")
    if need_supplier:
        df = df.join(_suppliers(t), "supplier_id")
    return df


def planned_delivery(order_date: str = "order_date", days: str = "delivery_days"):
    return F.date_add(F.col(order_date), F.col(days))


def part_stock_status(t: Tables) -> DataFrame:
    """Every stocked part with its levels; warns when stock is strictly below
    the minimum."""
    return t.parts.filter(F.col("stock").isNotNull()).select(
        "part_id",
        "part_name",
        F.col("stock.available_units").alias("available_units"),
        F.col("stock.min_units").alias("min_units"),
        F.col("stock.max_units").alias("max_units"),
        F.when(F.col("stock.available_units") < F.col("stock.min_units"), E.BELOW_MINIMUM)
        .otherwise(E.STOCK_OK)
        .alias("status_note"),
    )


def supplier_offers_detail(t: Tables) -> DataFrame:
    """Each offer of a known part and supplier, with rounded price."""
    return offer_dimension(t).select(
        "offer_id",
        "part_name",
        "supplier_name",
        E.money("price").alias("price"),
        "delivery_days",
        F.coalesce("pack_size", F.lit(1)).alias("pack_size"),
    )


def part_order_status(t: Tables) -> DataFrame:
    """Each purchase with its part, pack details and delivery state."""
    dim = offer_dimension(t, need_supplier=False).select(
        "offer_id", "part_name", "pack_size", "delivery_days"
    )
    return t.purchases.join(dim, "offer_id").select(
        "order_part_id",
        "part_name",
        "pack_quantity",
        F.coalesce("pack_size", F.lit(1)).alias("parts_in_pack"),
        F.when(F.col("order_delivered").isNull(), E.NOT_DELIVERED)
        .otherwise(E.DELIVERED)
        .alias("delivery_status"),
        planned_delivery().alias("planned_delivery_date"),
        F.col("order_delivered").alias("actual_delivery_date"),
    )


def _late_purchases(t: Tables, as_of) -> DataFrame:
    now = E.ts(as_of)
    dim = offer_dimension(t).filter(F.col("delivery_days").isNotNull()).select(
        "offer_id", "part_name", "supplier_name", "delivery_days"
    )
    planned = planned_delivery()
    late = (F.col("order_delivered") > planned) | (
        F.col("order_delivered").isNull() & (E.midnight(planned) < now)
    )
    return (
        t.purchases.join(dim, "offer_id")
        .filter(late)
        .select(
            "order_part_id",
            "part_name",
            "supplier_name",
            "order_date",
            planned.alias("planned_delivery_date"),
            F.col("order_delivered").alias("actual_delivery_date"),
            F.datediff(
                F.coalesce(F.col("order_delivered"), F.to_date(now)), planned
            ).alias("delay_days"),
            F.when(F.col("order_delivered").isNull(), E.OVERDUE_UNDELIVERED)
            .otherwise(E.DELIVERED_LATE)
            .alias("delay_type"),
        )
    )


def delivery_delays(t: Tables, as_of) -> DataFrame:
    """Purchases delivered after plan, or undelivered with the plan's midnight
    before `as_of` (a plan due today is already late after midnight)."""
    return _late_purchases(t, as_of).drop("order_date")


def late_part_orders(t: Tables, as_of, deadline: dt.date | str | None) -> DataFrame:
    """The late purchases of `delivery_delays` planned on or before `deadline`;
    no deadline gives no rows."""
    df = _late_purchases(t, as_of).filter(F.col("planned_delivery_date") <= E.day(deadline))
    return df.select(
        "order_part_id",
        "part_name",
        "supplier_name",
        "order_date",
        "planned_delivery_date",
        "actual_delivery_date",
        "delay_days",
        F.col("delay_type").alias("status_opoznienia"),
    )


def supplier_summary(t: Tables, as_of) -> DataFrame:
    """Per supplier: purchase value, mean delay, purchases and late purchases.
    Undelivered purchases are measured at as_of's date, so one due today is
    not late here."""
    today = F.to_date(E.ts(as_of))
    offers = t.offers.join(_suppliers(t), "supplier_id").select(
        "offer_id", "supplier_id", "supplier_name", "price", "delivery_days"
    )
    planned = planned_delivery()
    effective = F.coalesce(F.col("order_delivered"), today)
    return (
        t.purchases.join(offers, "offer_id")
        .groupBy("supplier_id", "supplier_name")
        .agg(
            F.sum(F.col("price") * F.col("pack_quantity")).alias("v"),
            F.avg(F.datediff(effective, planned).cast("double")).alias("avg_delay"),
            F.count(F.lit(1)).alias("total_orders"),
            F.count(F.when(effective > planned, 1)).alias("delayed_orders_count"),
        )
        .select(
            "supplier_id",
            F.col("supplier_name").alias("company_name"),
            E.money("v").alias("total_value"),
            "avg_delay",
            "total_orders",
            "delayed_orders_count",
        )
    )


def part_offers_by_deadline(t: Tables, as_of, deadline: dt.date | str | None) -> DataFrame:
    """Offers that would arrive by `deadline` (midnight) if ordered at as_of;
    no deadline keeps every offer."""
    potential = E.add_days(E.ts(as_of), F.col("delivery_days"))
    df = offer_dimension(t).filter(F.col("delivery_days").isNotNull())
    if deadline is not None:
        df = df.filter(potential <= E.midnight(E.day(deadline)))
    return df.select(
        "part_id",
        "offer_id",
        "part_name",
        F.col("supplier_name").alias("company_name"),
        E.money("price").alias("price"),
        "delivery_days",
        potential.alias("potential_delivery_date"),
    )


def supplier_offer_search(t: Tables, info: str) -> DataFrame:
    """Offers of suppliers whose id equals `info` or whose name contains it,
    case-insensitively; the text is literal (no wildcards)."""
    needle = F.lower(F.lit(info))
    sup = t.codes("supplier").filter(
        (E.int_text("code_id") == F.lit(info)) | F.lower("code_name").contains(needle)
    )
    sup = sup.select(F.col("code_id").alias("supplier_id"), F.col("code_name").alias("company_name"))
    return (
        t.offers.join(sup, "supplier_id")
        .join(t.parts.select("part_id", "part_name"), "part_id")
        .select(
            "offer_id",
            "supplier_id",
            "company_name",
            "part_name",
            E.money("price").alias("price"),
            "delivery_days",
            F.coalesce("pack_size", F.lit(1)).alias("pack_size"),
        )
    )


def pending_part_stock(t: Tables) -> DataFrame:
    """Per part: units ordered but not delivered, and how many purchases."""
    return (
        t.purchases.filter(F.col("order_delivered").isNull())
        .join(t.offers.select("offer_id", "part_id", "pack_size"), "offer_id")
        .groupBy("part_id")
        .agg(
            F.sum(
                F.col("pack_quantity").cast("bigint") * F.coalesce("pack_size", F.lit(1))
            ).alias("pending_units"),
            F.count(F.lit(1)).alias("pending_orders"),
        )
    )


def supplier_delay_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery delay per supplier.

    percentile_approx keeps a bounded-size sketch per supplier and merges
    partial sketches across partitions, so a supplier with a huge share of
    purchases costs no more memory than a small one."""
    offers = (
        t.offers.filter(F.col("delivery_days").isNotNull())
        .join(_suppliers(t).select("supplier_id"), "supplier_id")
        .select("offer_id", "supplier_id", "delivery_days")
    )
    delay = F.datediff(F.col("order_delivered"), planned_delivery())
    q = F.percentile_approx(delay, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        t.purchases.filter(F.col("order_delivered").isNotNull())
        .join(offers, "offer_id")
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
        .select(
            "supplier_id",
            "deliveries",
            F.col("q")[0].cast("int").alias("p50_delay"),
            F.col("q")[1].cast("int").alias("p90_delay"),
        )
    )
