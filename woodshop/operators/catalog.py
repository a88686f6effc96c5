"""Product catalog reports: sales, stock, profitability, revenue, recipes.

Recipes are expanded per product and reduced to one row per product before
they meet the order lines, so the line table is never multiplied by the
bill of materials: a line carries its product's per-unit figures instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.sources.tables import Tables


def avg_part_price(t: Tables) -> DataFrame:
    """part_id, avg_price: mean of the part's non-null offer prices rounded
    half up to 4 places; parts without a priced offer have no row."""
    return (
        t.offers.filter(F.col("price").isNotNull())
        .groupBy("part_id")
        .agg(F.round(F.avg("price"), 4).alias("avg_price"))
    )


def product_unit_costs(t: Tables) -> DataFrame:
    """Per product with a recipe: priced_entries (recipe entries whose part
    has an average price), unit_cost (sum of quantity_needed x avg price over
    them; missing prices count 0) and parts_per_unit (sum of quantity_needed
    over every entry)."""
    return (
        t.recipe()
        .join(avg_part_price(t), "part_id", "left")
        .groupBy("product_id")
        .agg(
            F.count("avg_price").alias("priced_entries"),
            F.coalesce(
                F.sum(F.col("quantity_needed") * F.col("avg_price")), F.lit(0)
            ).alias("unit_cost"),
            F.sum(F.col("quantity_needed").cast("bigint")).alias("parts_per_unit"),
        )
    )


def sales_lines(t: Tables, need_order: bool = True) -> DataFrame:
    """Distinct order lines with their order's date, client and discount.
    need_order=False keeps lines of missing orders (order columns null) and
    adds has_order."""
    orders = t.orders.select("order_id", "order_date", "client_id", "order_discount")
    if need_order:
        return t.lines.join(orders, "order_id")
    return t.lines.join(
        orders.withColumn("has_order", F.lit(True)), "order_id", "left"
    ).withColumn("has_order", F.coalesce("has_order", F.lit(False)))


def product_categories(t: Tables) -> DataFrame:
    return t.codes("product_category").select(
        F.col("code_id").alias("category_id"), F.col("code_name").alias("category_name")
    )


def category_performance(t: Tables) -> DataFrame:
    """Per product category: sales value, parts consumed, parts cost and
    income after parts. A line counts once per priced recipe entry of its
    product (the established definition of this report), computed here as
    line value x priced_entries without multiplying rows."""
    costs = product_unit_costs(t).join(
        t.products.select("product_id", "category_id"), "product_id"
    )
    lines = sales_lines(t, need_order=False).join(costs, "product_id")
    priced = F.col("has_order") & (F.col("priced_entries") > 0)
    agg = lines.groupBy("category_id").agg(
        F.sum(F.when(priced, E.line_value() * F.col("priced_entries"))).alias("sales"),
        F.sum(F.when(priced, F.col("quantity") * F.col("unit_cost"))).alias("cost"),
        F.max(F.when(priced, F.lit(1))).alias("has_pairs"),
        F.sum(F.col("quantity") * F.col("parts_per_unit")).alias("total_parts_consumed"),
    )
    sales = F.when(F.col("has_pairs") == 1, F.col("sales"))
    cost = F.when(F.col("has_pairs") == 1, F.col("cost"))
    return product_categories(t).join(agg, "category_id", "left").select(
        "category_id",
        "category_name",
        E.money(sales).alias("total_sales_value"),
        F.col("total_parts_consumed").cast("bigint").alias("total_parts_consumed"),
        E.money(cost).alias("total_estimated_parts_cost"),
        E.money(sales - cost).alias("net_income_after_parts"),
    )


def product_sales_summary(t: Tables) -> DataFrame:
    """Units sold (all lines) and sales value (lines of existing orders) per
    product; products never sold keep nulls."""
    agg = (
        sales_lines(t, need_order=False)
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_units_sold"),
            F.sum(F.when(F.col("has_order"), E.line_value())).alias("v"),
        )
    )
    return t.products.select("product_id", "product_name").join(agg, "product_id", "left").select(
        "product_id", "product_name", "total_units_sold", E.money("v").alias("total_sales_value")
    )


def product_last_order(t: Tables) -> DataFrame:
    """Latest order date per product that appears on a line of an existing order."""
    last = sales_lines(t).groupBy("product_id").agg(F.max("order_date").alias("last_order_date"))
    return t.products.select("product_id", "product_name").join(last, "product_id")


def product_stock_status(t: Tables) -> DataFrame:
    """Stocked products with an alert: below minimum first, then empty."""
    a, m = F.col("stock.available_units"), F.col("stock.min_units")
    return t.products.filter(F.col("stock").isNotNull()).select(
        "product_id",
        "product_name",
        a.alias("available_units"),
        m.alias("min_units"),
        F.col("stock.max_units").alias("max_units"),
        F.when(a < m, E.BELOW_MINIMUM).when(a == 0, E.OUT_OF_STOCK).otherwise(E.STOCK_OK).alias("stock_alert"),
    )


def product_profitability(t: Tables) -> DataFrame:
    """List price against parts cost from average offer prices."""
    costs = product_unit_costs(t).select("product_id", "unit_cost")
    p = t.products.select("product_id", "product_name", "base_price").join(costs, "product_id", "left")
    cost = F.coalesce(F.col("unit_cost"), F.lit(0))
    margin = F.col("base_price") - cost
    return p.select(
        "product_id",
        "product_name",
        E.money("base_price").alias("product_sale_price"),
        E.money(cost).alias("total_parts_cost"),
        E.money(margin).alias("gross_profit_margin"),
        F.when(F.col("base_price") > 0, E.money_ratio(margin * 100, F.col("base_price")))
        .otherwise(F.lit(0).cast(E.MONEY_OUT))
        .alias("margin_percentage"),
    )


def year_range(col: str, year: int, month: int | None):
    """Range predicate for one year or month, written so that Parquet
    statistics can skip row groups (no function wraps the column)."""
    if month is None:
        lo, hi = f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    else:
        ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
        lo, hi = f"{year:04d}-{month:02d}-01", f"{ny:04d}-{nm:02d}-01"
    return (F.col(col) >= E.ts(lo + " 00:00:00")) & (F.col(col) < E.ts(hi + " 00:00:00"))


def revenue_report(
    t: Tables, year: int, month: int | None = None, by_categories: bool = True, by_weeks: bool = True
) -> DataFrame:
    """Units, revenue and distinct orders for one year (or month), per
    category or product, optionally per week (week 1 holds 1 January,
    weeks start on Sunday)."""
    orders = t.orders.filter(year_range("order_date", year, month)).select(
        "order_id", "order_date", "order_discount"
    )
    products = t.products.select("product_id", "product_name", "category_id").join(
        product_categories(t), "category_id"
    )
    df = t.lines.join(orders, "order_id").join(products, "product_id")
    if by_categories:
        gid, gname = F.col("category_id").cast("bigint"), F.col("category_name")
    else:
        gid, gname = F.col("product_id"), F.col("product_name")
    keys = [
        gid.alias("group_id"),
        gname.alias("group_name"),
        F.year("order_date").alias("report_year"),
        (F.month("order_date") if month is not None else F.lit(None).cast("int")).alias("report_month"),
        (E.us_week("order_date") if by_weeks else F.lit(None).cast("int")).alias("report_week"),
    ]
    return df.groupBy(*keys).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("total_units_sold"),
        E.money(F.sum(E.line_value())).alias("total_revenue"),
        F.countDistinct("order_id").alias("number_of_orders"),
    )


def recipe_details(t: Tables, search: str) -> DataFrame:
    """Bill of materials of products whose id equals `search` or whose name
    equals it ignoring case (blanks count)."""
    match = (E.int_text("product_id") == F.lit(search)) | (
        F.lower("product_name") == F.lower(F.lit(search))
    )
    prods = t.products.filter(match).select(
        "product_id", F.col("product_name").alias("for_product"), F.explode("recipe").alias("r")
    ).select("product_id", "for_product", "r.part_id", "r.quantity_needed")
    cats = t.codes("part_category").select(
        F.col("code_id").alias("category_id"), F.col("code_name").alias("part_category")
    )
    parts = t.parts.select("part_id", "part_name", "category_id").join(cats, "category_id", "left")
    return prods.join(parts, "part_id").select(
        "product_id", "part_id", "part_name", "quantity_needed", "part_category", "for_product"
    )


def product_buyer_counts(t: Tables, rsd: float = 0.02) -> DataFrame:
    """Lines and approximate distinct buyers per product and month.

    Lines are first summed per buyer, so the cost stays flat however many
    lines one product has. A HyperLogLog++ sketch then estimates the buyers;
    as a window function it is built for one product and month after the
    other, where a grouped one would hold kilobytes for each at once. The
    estimate is clamped to [1, lines], which only ever moves it closer to the
    exact count. A 2% relative standard error keeps nearly every group within
    5% of the exact count, small groups exactly through the sketch's linear
    counting."""
    per_buyer = sales_lines(t).groupBy("product_id", F.trunc("order_date", "month").alias("month"), "client_id").agg(
        F.count(F.lit(1)).alias("n"))
    estimate = F.approx_count_distinct("client_id", rsd).over(Window.partitionBy("product_id", "month"))
    agg = per_buyer.withColumn("est", estimate).groupBy("product_id", "month").agg(
        F.sum("n").alias("lines"), F.max("est").alias("est"))
    return agg.select(
        "product_id",
        "month",
        "lines",
        F.least(F.greatest(F.col("est"), F.lit(1)), F.col("lines")).cast("bigint").alias("buyers"),
    )
