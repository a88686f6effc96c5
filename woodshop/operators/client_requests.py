"""Requests about clients: registration and partial updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.functions import expr as E
from woodshop.operators import requests as R
from woodshop.sources.tables import Tables

ORDER = ["requested_at", "request_id"]
CONTACT = ["email", "phone", "city", "address", "city_code"]


def add_clients(t: Tables) -> DataFrame:
    """Register company or private clients; a company needs its name and tax
    number, a person both names."""
    is_company = R.arg_bool_json("is_company")
    r = R.accepted(t, "add_client").select("request_id", "m", is_company.alias("is_company"))
    outcome = (
        F.when(F.col("is_company").isNull(), "bad_value")
        .when(F.col("is_company") & (~R.has("company_name") | ~R.has("nip")), "missing_company_fields")
        .when(~F.col("is_company") & (~R.has("first_name") | ~R.has("last_name")), "missing_person_fields")
        .otherwise("accepted")
    )
    name = F.when(F.col("is_company"), R.arg("company_name")).otherwise(E.full_name(R.arg("first_name"), R.arg("last_name")))
    return r.select("request_id", "is_company", F.when(outcome == "accepted", name).alias("display_name"), outcome.alias("outcome"))


def update_clients(t: Tables) -> DataFrame:
    """All ten client columns after the requests, for each existing client
    named by one. Contact fields take the last given value; a company's
    name and tax number, or a person's names, likewise (whether a client is
    a company or a person never changes, since names are never cleared)."""
    keys = CONTACT + ["company_name", "nip", "first_name", "last_name"]
    reqs = R.accepted(t, "update_client").select(
        "request_id", "requested_at", R.arg_int("client_id").alias("client_id"), *[R.arg(k).alias(k) for k in keys]
    )
    last = reqs.groupBy("client_id").agg(*[
        F.max_by(F.col(k), F.when(F.col(k).isNotNull(), F.struct(*[F.col(c) for c in ORDER]))).alias(k) for k in keys
    ])
    c, u = t.clients.alias("c"), last.alias("u")
    company = F.col("c.company_name").isNotNull()
    person = ~company & F.col("c.first_name").isNotNull()

    def pick(k, allowed):
        return F.when(allowed, F.coalesce(F.col(f"u.{k}"), F.col(f"c.{k}"))).otherwise(F.col(f"c.{k}")).alias(k)

    return c.join(u, "client_id").select(
        "client_id",
        *[F.coalesce(F.col(f"u.{k}"), F.col(f"c.{k}")).alias(k) for k in CONTACT],
        pick("company_name", company), pick("nip", company), pick("first_name", person), pick("last_name", person),
    )
