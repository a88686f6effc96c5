"""The business request log: parsing, validation and typed access to args.

Each request is a row (request_id, requested_at, action, args) where args is
a JSON object. Intake keeps each request_id once, normalises the action,
parses args into a map<string,string> (JSON numbers become their text, JSON
null becomes null) and decides whether the request is accepted or goes to
quarantine with a reason. Jobs that apply requests read only accepted ones
and process them in (requested_at, request_id) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woodshop.sources.tables import Tables

# Actions of the request log with the keys that must be present and non-null
# for the request to be routed. Creating and upserting actions, and VAT
# changes, are checked by their own jobs; updates need only their target id.
ACTION_KEYS: dict[str, tuple[str, ...]] = {
    "deliver_part_order": ("order_part_id", "delivered"),
    "adjust_part_stock": ("part_id", "change"),
    "place_part_order": ("offer_id", "packs"),
    "set_order_status": ("order_id", "status"),
    "add_order_line": (),
    "delete_order_line": ("order_id", "product_id"),
    "confirm_order": ("order_id",),
    "upsert_order": (),
    "upsert_payment": (),
    "start_production": ("production_id",),
    "finish_production": ("production_id", "final_status"),
    "upsert_production": (),
    "set_crew": ("production_id", "employee_id"),
    "remove_crew": ("production_id", "employee_id"),
    "replace_crew": ("production_id", "old_employee_id", "new_employee_id"),
    "add_time_off": (),
    "add_employee": (),
    "update_employee": ("employee_id",),
    "add_client": (),
    "update_client": ("client_id",),
    "upsert_product": (),
    "upsert_recipe": (),
    "update_product_vat": (),
    "add_part_type": (),
    "upsert_supplier": (),
    "upsert_supplier_offer": (),
    "upsert_shipper": (),
    "add_role": (),
    "add_product_category": (),
    "add_work_place": (),
}

ARGS_MAP = T.MapType(T.StringType(), T.StringType())


def parsed(t: Tables) -> DataFrame:
    """Every distinct request with its normalised action, parsed args map
    `m`, `accepted` and the quarantine `reason`."""
    return parse(t.requests)


def parse(requests: DataFrame, actions: tuple[str, ...] | None = None) -> DataFrame:
    """Parse and validate raw request rows (request_id, requested_at,
    action, args); with `actions`, only requests of those actions are parsed
    (the filter runs on the raw action, before any JSON is read)."""
    action = F.lower(F.trim(F.col("action")))
    if actions is not None:
        requests = requests.filter(action.isin(*actions))
    body = F.trim(F.col("args"))
    # As the only element of a list: text behind a complete object, which a
    # parser of single objects would ignore, makes the list invalid.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(ARGS_MAP), strict)
    m = F.when(body.startswith("{") & body.endswith("}") & (F.size(listed) == 1), listed[0])
    required = F.create_map(*[
        x for a, keys in ACTION_KEYS.items() for x in (F.lit(a), F.array(*[F.lit(k) for k in keys]).cast("array<string>"))
    ])
    df = requests.select("request_id", "requested_at", action.alias("action"), "args", m.alias("m"))
    # One lookup of the action's required keys and one pass over them keeps
    # the parsed map referenced only a few times (it is costly to rebuild).
    missing = F.exists(required[F.col("action")], lambda k: F.element_at(F.col("m"), k).isNull())
    reason = (
        F.when(~F.col("action").isin(*ACTION_KEYS), F.lit("unknown_action"))
        .when(F.col("m").isNull(), F.lit("bad_json"))
        .when(missing, F.lit("missing_key"))
    )
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def reduce_or(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def change_request_intake(t: Tables) -> DataFrame:
    """One row per request: normalised action, accepted, quarantine reason."""
    return parsed(t).select("request_id", "requested_at", "action", "accepted", "reason")


def accepted(t: Tables, *actions: str) -> DataFrame:
    """Accepted requests of the given actions: request_id, requested_at,
    action, m (args map)."""
    return parse(t.requests, actions).filter(F.col("accepted")).select(
        "request_id", "requested_at", "action", "args", "m"
    )


# ---- typed argument access ---------------------------------------------------------

def arg(key: str) -> Column:
    return F.col("m")[key]


def has(key: str) -> Column:
    return arg(key).isNotNull()


def is_int(key: str) -> Column:
    """True when the value is an integer (as number or text); false when
    absent."""
    return F.coalesce(F.trim(arg(key)).rlike(r"^-?[0-9]+$"), F.lit(False))


def arg_int(key: str) -> Column:
    """Integer value (numeric text allowed); null when absent or not an integer."""
    return F.when(is_int(key), F.expr(f"try_cast(trim(m['{key}']) AS BIGINT)"))


def is_decimal(key: str) -> Column:
    """True when the value is a decimal number; false when absent."""
    return F.coalesce(F.trim(arg(key)).rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.lit(False))


def arg_decimal(key: str, precision: int = 19, scale: int = 4) -> Column:
    return F.when(is_decimal(key), F.expr(f"try_cast(trim(m['{key}']) AS DECIMAL({precision},{scale}))"))


def arg_date(key: str) -> Column:
    """A YYYY-MM-DD date; null when absent or not a valid date."""
    return F.when(
        arg(key).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.expr(f"try_cast(m['{key}'] AS DATE)")
    )


def arg_timestamp(key: str) -> Column:
    """A 'YYYY-MM-DD hh:mm:ss' timestamp (a bare date is taken at midnight)."""
    return F.when(
        arg(key).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"),
        F.expr(f"try_cast(m['{key}'] AS TIMESTAMP_NTZ)"),
    )


def arg_bool_json(key: str) -> Column:
    """True/false only when the JSON value is a boolean literal (a quoted
    "true" is text, not a boolean)."""
    lit = F.regexp_extract(F.col("args"), '"' + key + r'"\s*:\s*(true|false)\b', 1)
    return F.when(lit == "true", F.lit(True)).when(lit == "false", F.lit(False))


def seq_order() -> list[Column]:
    return [F.col("requested_at"), F.col("request_id")]
