"""Declared schemas of the twelve raw business tables.

Every table is read against these types; `load_raw_snapshot` fails when a file
does not match them. Nullability is not enforced by the reader (Parquet files
mark every column nullable), the quality rules report missing required values.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(3, 2)

_STOCK = T.StructType(
    [
        T.StructField("available_units", T.IntegerType()),
        T.StructField("min_units", T.IntegerType()),
        T.StructField("max_units", T.IntegerType()),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "code_lists": _struct(
        ("list_name", T.StringType()),
        ("code_id", T.IntegerType()),
        ("code_name", T.StringType()),
        ("detail", T.StringType()),
        ("rate", RATE),
    ),
    "staff_members": _struct(
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("base_salary", MONEY),
        ("is_active", T.BooleanType()),
        ("role_id", T.IntegerType()),
        ("supervisor_id", T.LongType()),
        ("hired_date", T.DateType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        (
            "leaves",
            T.ArrayType(
                _struct(
                    ("start_date", T.DateType()),
                    ("end_date", T.DateType()),
                    ("reason", T.StringType()),
                )
            ),
        ),
    ),
    "customer_accounts": _struct(
        ("client_id", T.LongType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("city", T.StringType()),
        ("address", T.StringType()),
        ("city_code", T.StringType()),
        ("company_name", T.StringType()),
        ("nip", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
    ),
    "furniture_orders": _struct(
        ("order_id", T.LongType()),
        ("client_id", T.LongType()),
        ("shipper_id", T.IntegerType()),
        ("order_date", T.TimestampNTZType()),
        ("delivery_city", T.StringType()),
        ("delivery_address", T.StringType()),
        ("delivery_city_code", T.StringType()),
        ("supervisor_id", T.LongType()),
        ("order_discount", RATE),
        (
            "payments",
            T.ArrayType(
                _struct(
                    ("payment_id", T.LongType()),
                    ("amount", MONEY),
                    ("payment_date", T.TimestampNTZType()),
                )
            ),
        ),
    ),
    "order_lines": _struct(
        ("item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
    ),
    "status_history": _struct(
        ("row_id", T.LongType()),
        ("track", T.StringType()),
        ("subject_id", T.LongType()),
        ("status_id", T.IntegerType()),
        ("start_date", T.TimestampNTZType()),
        ("planned_end_date", T.TimestampNTZType()),
        ("end_date", T.TimestampNTZType()),
        ("recorded_at", T.TimestampNTZType()),
    ),
    "product_master": _struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category_id", T.IntegerType()),
        ("base_price", MONEY),
        ("unit_space_needed", T.IntegerType()),
        ("is_active", T.BooleanType()),
        ("needed_hours", T.IntegerType()),
        ("stock", _STOCK),
        (
            "recipe",
            T.ArrayType(_struct(("part_id", T.LongType()), ("quantity_needed", T.IntegerType()))),
        ),
        (
            "vat_periods",
            T.ArrayType(
                _struct(
                    ("vat_id", T.IntegerType()),
                    ("start_date", T.DateType()),
                    ("end_date", T.DateType()),
                )
            ),
        ),
    ),
    "part_master": _struct(
        ("part_id", T.LongType()),
        ("part_name", T.StringType()),
        ("category_id", T.IntegerType()),
        ("unit_space_needed", T.IntegerType()),
        ("stock", _STOCK),
    ),
    "supplier_offers": _struct(
        ("offer_id", T.LongType()),
        ("supplier_id", T.IntegerType()),
        ("part_id", T.LongType()),
        ("price", MONEY),
        ("delivery_days", T.IntegerType()),
        ("pack_size", T.IntegerType()),
    ),
    "part_purchases": _struct(
        ("order_part_id", T.LongType()),
        ("offer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("pack_quantity", T.IntegerType()),
        ("order_delivered", T.DateType()),
    ),
    "production_runs": _struct(
        ("production_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("work_place_id", T.IntegerType()),
        ("supervisor_id", T.LongType()),
        (
            "crew",
            T.ArrayType(_struct(("employee_id", T.LongType()), ("hours_logged", T.IntegerType()))),
        ),
    ),
    "change_requests": _struct(
        ("request_id", T.LongType()),
        ("requested_at", T.TimestampNTZType()),
        ("action", T.StringType()),
        ("args", T.StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Logs that reports read but snapshots leave where they are: they only grow.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "work_log": _struct(
        ("entry_id", T.LongType()),
        ("production_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("work_date", T.DateType()),
        ("hours", T.IntegerType()),
    ),
}

# Key column of each table. Rows equal in the key are exact copies in the
# tables that may repeat rows; code_lists is keyed by (list_name, code_id).
KEYS: dict[str, tuple[str, ...]] = {
    "code_lists": ("list_name", "code_id"),
    "staff_members": ("employee_id",),
    "customer_accounts": ("client_id",),
    "furniture_orders": ("order_id",),
    "order_lines": ("item_id",),
    "status_history": ("row_id",),
    "product_master": ("product_id",),
    "part_master": ("part_id",),
    "supplier_offers": ("offer_id",),
    "part_purchases": ("order_part_id",),
    "production_runs": ("production_id",),
    "change_requests": ("request_id",),
    "work_log": ("entry_id",),
}

# Tables whose files may hold exact repeated rows.
MAY_REPEAT: frozenset[str] = frozenset(
    {"furniture_orders", "order_lines", "status_history", "part_purchases", "change_requests", "work_log"}
)
