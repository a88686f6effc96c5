"""Cost and profit reports per category or product and period.

Facts are first reduced to one row per (product, year, period) with a
map-side partial aggregate; only that small result meets the product
dimension (unit costs, hours, category). All per-unit terms are linear in
quantity, so summing quantities first and multiplying after gives the same
exact decimals as multiplying per line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators.catalog import product_categories, product_unit_costs, sales_lines
from woodshop.sources.tables import Tables

ALL_ID = "ALL"


def _zero() -> Column:
    return F.lit(0).cast("decimal(19,4)")

ALL_CATEGORIES = "Wszystkie Kategorie"


def period_number(d: str, period: int, weeks: bool = True) -> Column:
    if period == 1:
        return F.quarter(d)
    if period == 2:
        return F.month(d)
    if period == 3 and weeks:
        return E.us_week(d)
    return F.lit(0)


def period_label(period: int, polish: bool, weeks: bool = True) -> Column:
    p = F.col("period")
    if period == 1:
        return F.concat(F.lit("Q"), p.cast("string"))
    if period == 2:
        return E.polish_month(p) if polish else E.english_month(p)
    if period == 3 and weeks:
        return F.concat(F.lit("Week "), p.cast("string"))
    return F.lit("Annual")


def product_dimension(t: Tables) -> DataFrame:
    """Products of a known category with unit parts cost (0 when unpriced),
    priced recipe entries, hours per unit and category name."""
    costs = product_unit_costs(t)
    return (
        t.products.select("product_id", "product_name", "category_id", "needed_hours")
        .join(product_categories(t), "category_id")
        .join(costs, "product_id", "left")
        .select(
            "product_id", "product_name", "category_id", "category_name", "needed_hours",
            F.coalesce("unit_cost", _zero()).alias("unit_cost"),
            F.coalesce("priced_entries", F.lit(0)).alias("priced_entries"),
        )
    )


def _group_cols(by_category: bool) -> tuple[Column, Column]:
    if by_category:
        return F.col("category_id").cast("string"), F.col("category_name")
    return F.col("product_id").cast("string"), F.col("product_name")


def _sales_by_product_period(t: Tables, period: int, weeks: bool = True) -> DataFrame:
    return (
        sales_lines(t)
        .groupBy(
            "product_id",
            F.year("order_date").alias("year"),
            period_number("order_date", period, weeks).alias("period"),
        )
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(E.line_value()).alias("sales"),
        )
    )


def cost_profit_report(t: Tables, by_category: bool = True, period: int = 2) -> DataFrame:
    """Sales and production cost and profit per group and period. Production
    facts are the status rows of each production (one fact per row, dated by
    the row's start), costed at parts cost plus hours x the supervisor's
    base salary."""
    dim = product_dimension(t)
    sales = _sales_by_product_period(t, period).select(
        "product_id", "year", "period", "units", F.lit(0).cast("bigint").alias("produced"),
        "sales", F.lit(0).cast("decimal(38,6)").alias("salary_hours"), F.lit(False).alias("made"),
    )
    rows = t.track("production").select(F.col("subject_id").alias("production_id"), "start_date")
    runs = t.productions.select("production_id", "product_id", "quantity", "supervisor_id")
    salary = t.staff.select(F.col("employee_id").alias("supervisor_id"), "base_salary")
    made = (
        rows.join(runs, "production_id")
        .join(salary, "supervisor_id")
        .groupBy(
            "product_id",
            F.year("start_date").alias("year"),
            period_number("start_date", period).alias("period"),
        )
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("produced"),
            F.sum(F.col("quantity") * F.col("base_salary")).alias("salary_hours"),
        )
        .select(
            "product_id", "year", "period", F.lit(0).cast("bigint").alias("units"), "produced",
            F.lit(0).cast("decimal(38,6)").alias("sales"), "salary_hours", F.lit(True).alias("made"),
        )
    )
    facts = sales.unionByName(made).join(dim, "product_id")
    parts = F.col("produced") * F.col("unit_cost")
    prod_cost = parts + F.col("needed_hours") * F.col("salary_hours")
    gid, gname = _group_cols(by_category)
    agg = facts.groupBy(gid.alias("id"), gname.alias("name"), "year", "period").agg(
        F.sum("units").alias("total_sold_units"),
        F.sum("produced").alias("total_produced_units"),
        F.sum(F.col("produced") * F.col("needed_hours")).alias("hours"),
        F.sum(parts).alias("parts"),
        F.sum("sales").alias("sales"),
        F.sum(F.when(F.col("made"), prod_cost).otherwise(_zero())).alias("costs"),
    )
    return agg.select(
        "id", "name", "year", period_label(period, polish=False).alias("period_label"),
        "total_sold_units", "total_produced_units",
        E.money("hours").alias("total_produced_working_hours"),
        E.money("parts").alias("total_parts_cost"),
        E.money("sales").alias("total_sales"),
        E.money("costs").alias("total_production_costs"),
        E.money(F.col("sales") - F.col("costs")).alias("net_profit"),
    )


def production_costs(t: Tables, by_category: bool = True, period: int = 2) -> DataFrame:
    """Production side of the cost and profit report: periods with output."""
    return cost_profit_report(t, by_category, period).filter(F.col("total_produced_units") > 0).select(
        "id", "name", "year", "period_label", "total_produced_units", "total_produced_working_hours",
        "total_parts_cost", "total_production_costs",
    )


def sales_cost_profit_report(
    t: Tables, by_category: bool = True, period: int = 2, hour_price: Decimal | str | int = 0
) -> DataFrame:
    """Sales-only cost model: each sold unit costs its parts plus its hours
    at `hour_price`."""
    rate = F.lit(Decimal(str(hour_price)))
    facts = _sales_by_product_period(t, period).join(product_dimension(t), "product_id")
    unit = F.col("unit_cost") + F.col("needed_hours") * rate
    gid, gname = _group_cols(by_category)
    agg = facts.groupBy(gid.alias("id"), gname.alias("name"), "year", "period").agg(
        F.sum("units").alias("total_units"),
        F.sum(F.col("units") * F.col("needed_hours")).alias("total_hours"),
        F.sum("sales").alias("sales"),
        F.sum(F.col("units") * unit).alias("costs"),
    )
    return agg.select(
        "id", "name", "year", period_label(period, polish=True).alias("period_label"),
        "total_units", F.col("total_hours").cast("bigint").alias("total_hours"),
        E.money("sales").alias("total_sales"),
        E.money("costs").alias("total_costs"),
        F.when(F.col("total_units") == 0, F.lit(0).cast(E.MONEY_OUT))
        .otherwise(E.money_ratio(F.col("costs"), F.col("total_units")))
        .alias("avg_unit_cost"),
        E.money(F.col("sales") - F.col("costs")).alias("net_profit"),
    )


def parts_cost_report(t: Tables, by_category: bool = True, period: int = 2) -> DataFrame:
    """Sales against estimated parts cost per category (or overall) and
    period. A line counts once per priced recipe entry of its product, units
    and sales included (the report's established definition)."""
    facts = (
        _sales_by_product_period(t, period, weeks=False)
        .join(product_dimension(t).filter(F.col("priced_entries") > 0), "product_id")
    )
    if by_category:
        gid, gname = F.col("category_id").cast("string"), F.col("category_name")
    else:
        gid, gname = F.lit(ALL_ID), F.lit(ALL_CATEGORIES)
    agg = facts.groupBy(gid.alias("id"), gname.alias("category_name"), "year", "period").agg(
        F.sum(F.col("units") * F.col("priced_entries")).alias("total_units"),
        F.sum(F.col("sales") * F.col("priced_entries")).alias("sales"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("costs"),
    )
    return agg.select(
        "id", "category_name", "year", period_label(period, polish=True, weeks=False).alias("period_label"),
        F.col("total_units").cast("bigint").alias("total_units"),
        E.money("sales").alias("total_sales"),
        E.money("costs").alias("total_est_costs"),
        F.when(F.col("total_units") == 0, F.lit(0).cast(E.MONEY_OUT))
        .otherwise(E.money_ratio(F.col("costs"), F.col("total_units")))
        .alias("avg_unit_cost"),
        E.money(F.col("sales") - F.col("costs")).alias("net_income"),
    )
