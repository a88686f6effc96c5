"""Client reports: purchase statistics, contact book, purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators.catalog import sales_lines
from woodshop.sources.tables import Tables


def _client_stats(t: Tables, clients: DataFrame, name_cols: list[str]) -> DataFrame:
    # Lines are reduced per client first; only then meet the client table.
    per_client = (
        sales_lines(t)
        .withColumn("v", E.line_value())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders_count"),
            F.sum("v").alias("s"),
            F.avg("v").alias("a"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return clients.join(per_client, "client_id").select(
        "client_id",
        *name_cols,
        "total_orders_count",
        E.money("s").alias("total_orders_value"),
        E.money("a").alias("average_order_value"),
        "last_order_date",
    )


def client_company_stats(t: Tables) -> DataFrame:
    """Per company client: order lines (the established 'orders count' counts
    lines), total and mean line value, last order date."""
    clients = t.clients.filter(F.col("company_name").isNotNull()).select("client_id", "company_name", "nip")
    return _client_stats(t, clients, ["company_name", "nip"])


def client_individual_stats(t: Tables) -> DataFrame:
    """The same figures for person clients (first_name present)."""
    clients = t.clients.filter(F.col("first_name").isNotNull()).select("client_id", "first_name", "last_name")
    return _client_stats(t, clients, ["first_name", "last_name"])


def client_contact_book(t: Tables) -> DataFrame:
    """One contact line per client; companies win over person names."""
    company = F.col("company_name").isNotNull()
    return t.clients.select(
        "client_id",
        F.when(company, F.col("company_name")).otherwise(E.full_name()).alias("client_display_name"),
        "email",
        "phone",
        "city",
        "address",
        F.when(company, E.COMPANY).otherwise(E.PERSON).alias("client_type"),
    )


def match_client(info: str):
    """A client matches by id written in digits or by e-mail, ignoring case
    and surrounding blanks."""
    key = info.strip().lower()
    return (E.int_text("client_id") == F.lit(key)) | (E.ci("email") == F.lit(key))


def client_purchase_history(t: Tables, as_of, client_info: str, date_from: str | None,
                            date_to: str | None = None) -> DataFrame:
    """Lines bought by one client from `date_from` up to as_of (and, when
    given, up to the day `date_to`), with rounded prices and line values;
    no start date gives no rows."""
    now = E.ts(as_of)
    clients = t.clients.filter(match_client(client_info)).select(
        "client_id", F.col("email").alias("client_email")
    )
    orders = (
        t.orders.filter(
            (F.to_date("order_date") >= E.day(date_from)) & (F.col("order_date") <= now)
            & (F.lit(date_to is None) | (F.to_date("order_date") <= E.day(date_to)))
        )
        .select("order_id", "client_id", "order_date", "order_discount")
        .join(clients, "client_id")
    )
    return (
        t.lines.join(orders, "order_id")
        .join(t.products.select("product_id", "product_name"), "product_id")
        .select(
            "item_id",
            "client_id",
            "client_email",
            "order_id",
            "order_date",
            "product_name",
            "quantity",
            E.money("unit_price").alias("unit_price"),
            "order_discount",
            E.money(E.line_value()).alias("final_line_value"),
        )
    )
