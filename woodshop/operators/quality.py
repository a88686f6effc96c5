"""Data-quality rules over the raw tables: keys, references, value checks,
unique combinations, required values and lengths, overlapping intervals.

Rules are declared as data and turned into one Spark job each; the reports
are unions of small per-rule results. Nothing here repairs or drops input
rows: the reports describe what breaks the declared rules.

Nested lists are checked as rows of their own ("table.list"), each element
carrying its parent's id; exact repeated rows and repeated elements of one
list count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woodshop.sources.storage import materialize
from woodshop.sources.tables import Tables

# Nested lists: frame name -> (parent table, parent id column, list column).
LISTS: dict[str, tuple[str, str, str]] = {
    "staff_members.leaves": ("staff_members", "employee_id", "leaves"),
    "furniture_orders.payments": ("furniture_orders", "order_id", "payments"),
    "product_master.recipe": ("product_master", "product_id", "recipe"),
    "product_master.vat_periods": ("product_master", "product_id", "vat_periods"),
    "production_runs.crew": ("production_runs", "production_id", "crew"),
}

# Primary keys of tables and of list elements.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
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
    "staff_members.leaves": ("employee_id", "start_date"),
    "furniture_orders.payments": ("payment_id",),
    "product_master.recipe": ("product_id", "part_id"),
    "product_master.vat_periods": ("product_id", "vat_id", "start_date"),
    "production_runs.crew": ("production_id", "employee_id"),
}


def rows_of(t: Tables, name: str) -> DataFrame:
    """The rows of a table, or the elements of a nested list with their
    parent's key, repeated ones included."""
    if name not in LISTS:
        return t.raw(name)
    parent, pid, col = LISTS[name]
    return t.raw(parent).select(pid, F.explode(col).alias("e")).select(pid, "e.*")


def key_text(cols: tuple[str, ...] | list[str]) -> Column:
    """Key values joined by '|': integers in decimal, dates as YYYY-MM-DD."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- primary keys -------------------------------------------------------------

def repeated_keys(t: Tables, name: str) -> DataFrame:
    """Hashes of the keys that stand in more than one row, copies included."""
    return rows_of(t, name).groupBy(F.xxhash64(*PRIMARY_KEYS[name]).alias("key_hash")).count().filter("count > 1").select("key_hash")


def disputed_keys(t: Tables, name: str, repeated: DataFrame) -> DataFrame:
    """Keys held by two or more distinct rows, with their number. Only rows whose
    key is among the repeated ones are compared in full. Two keys with one hash
    cost a comparison more."""
    key = PRIMARY_KEYS[name]
    return (
        rows_of(t, name).withColumn("key_hash", F.xxhash64(*key)).join(repeated, "key_hash", "left_semi")
        .dropDuplicates().groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    )


def pk_violations(t: Tables) -> DataFrame:
    """Key values held by two or more distinct rows (or list elements)."""
    repeated = materialize(_union([
        repeated_keys(t, name).select(F.lit(name).alias("table_name"), "key_hash") for name in PRIMARY_KEYS
    ]), "repeated-keys")
    return _union([
        disputed_keys(t, name, repeated.filter(F.col("table_name") == name).select("key_hash"))
        .select(F.lit(name).alias("table_name"), key_text(key).alias("key_text"), "rows")
        for name, key in PRIMARY_KEYS.items()
    ])


# ---- references -----------------------------------------------------------------

def _codes(t: Tables, list_name: str) -> DataFrame:
    return t.codes(list_name).select(F.col("code_id").cast("bigint").alias("target"))


def _ids(t: Tables, table: str, col: str) -> DataFrame:
    return t.raw(table).select(F.col(col).cast("bigint").alias("target")).distinct()


def reference_rules(t: Tables):
    """(table_name, column_name, frame, value column, target ids, row filter)."""
    def staff() -> DataFrame:
        return _ids(t, "staff_members", "employee_id")

    return [
        ("furniture_orders", "client_id", "furniture_orders", "client_id", lambda: _ids(t, "customer_accounts", "client_id"), None),
        ("furniture_orders", "shipper_id", "furniture_orders", "shipper_id", lambda: _codes(t, "shipper"), None),
        ("furniture_orders", "supervisor_id", "furniture_orders", "supervisor_id", staff, None),
        ("order_lines", "order_id", "order_lines", "order_id", lambda: _ids(t, "furniture_orders", "order_id"), None),
        ("order_lines", "product_id", "order_lines", "product_id", lambda: _ids(t, "product_master", "product_id"), None),
        ("status_history", "subject_id", "status_history", "subject_id", lambda: _ids(t, "furniture_orders", "order_id"), F.col("track") == "order"),
        ("status_history", "subject_id", "status_history", "subject_id", lambda: _ids(t, "production_runs", "production_id"), F.col("track") == "production"),
        ("status_history", "status_id", "status_history", "status_id", lambda: _codes(t, "order_status"), F.col("track") == "order"),
        ("status_history", "status_id", "status_history", "status_id", lambda: _codes(t, "production_status"), F.col("track") == "production"),
        ("staff_members", "supervisor_id", "staff_members", "supervisor_id", staff, None),
        ("staff_members", "role_id", "staff_members", "role_id", lambda: _codes(t, "role"), None),
        ("product_master", "category_id", "product_master", "category_id", lambda: _codes(t, "product_category"), None),
        ("product_master", "recipe.part_id", "product_master.recipe", "part_id", lambda: _ids(t, "part_master", "part_id"), None),
        ("product_master", "vat_periods.vat_id", "product_master.vat_periods", "vat_id", lambda: _codes(t, "vat"), None),
        ("part_master", "category_id", "part_master", "category_id", lambda: _codes(t, "part_category"), None),
        ("supplier_offers", "supplier_id", "supplier_offers", "supplier_id", lambda: _codes(t, "supplier"), None),
        ("supplier_offers", "part_id", "supplier_offers", "part_id", lambda: _ids(t, "part_master", "part_id"), None),
        ("part_purchases", "offer_id", "part_purchases", "offer_id", lambda: _ids(t, "supplier_offers", "offer_id"), None),
        ("production_runs", "product_id", "production_runs", "product_id", lambda: _ids(t, "product_master", "product_id"), None),
        ("production_runs", "work_place_id", "production_runs", "work_place_id", lambda: _codes(t, "work_place"), None),
        ("production_runs", "supervisor_id", "production_runs", "supervisor_id", staff, None),
        ("production_runs", "crew.employee_id", "production_runs.crew", "employee_id", staff, None),
    ]


def fk_violations(t: Tables) -> DataFrame:
    """Reference values that point to nothing, with the number of distinct
    referencing rows or list elements holding each. Nulls are not checked."""
    rules = []
    for table, column, fname, col, target, cond in reference_rules(t):
        df = rows_of(t, fname)
        if cond is not None:
            df = df.filter(cond)
        rules.append((table, column, target, df.withColumn("missing_value", F.col(col).cast("bigint"))))
    # Only the distinct values meet the referenced tables. What is missing is
    # written down first: where it is small, the rows that hold it are then found
    # without sending whole tables through a shuffle.
    missing = []
    for n, (_, _, target, df) in enumerate(rules):
        values = df.select("missing_value").filter(F.col("missing_value").isNotNull()).distinct()
        missing.append(values.join(target(), F.col("missing_value") == F.col("target"), "left_anti").select(F.lit(n).alias("rule"), "missing_value"))
    missing = materialize(_union(missing), "missing-references")
    out = [
        df.join(missing.filter(F.col("rule") == n).select("missing_value"), "missing_value", "left_semi")
        .dropDuplicates().groupBy("missing_value").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_value", "rows")
        for n, (table, column, _, df) in enumerate(rules)
    ]
    return (
        _union(out)
        .groupBy("table_name", "column_name", "missing_value")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


# ---- value checks -------------------------------------------------------------------

EMAIL_PATTERN = r"(?s)^.+@.+\..+$"


def valid_email(c: str) -> Column:
    return F.col(c).rlike(EMAIL_PATTERN)


def valid_phone(c: str) -> Column:
    """All digits, or '+' and a digit with characters 2-13 all digits."""
    p = F.col(c)
    return p.rlike(r"^[0-9]+$") | (p.rlike(r"^\+[0-9]") & F.substring(p, 2, 12).rlike(r"^[0-9]*$"))


def _between01(c: str) -> Column:
    return (F.col(c) >= 0) & (F.col(c) <= 1)


def check_rules():
    """(frame, row filter, column_name, validity)."""
    g = F.col
    return [
        ("customer_accounts", None, "email", valid_email("email")),
        ("customer_accounts", None, "phone", valid_phone("phone")),
        ("staff_members", None, "email", valid_email("email")),
        ("staff_members", None, "phone", valid_phone("phone")),
        ("staff_members", None, "base_salary", g("base_salary") >= 0),
        ("code_lists", g("list_name") == "supplier", "detail", valid_email("detail")),
        ("code_lists", g("list_name") == "vat", "rate", _between01("rate")),
        ("staff_members.leaves", None, "end_date", g("end_date") >= g("start_date")),
        ("part_master", None, "available_units", g("stock.available_units") >= 0),
        ("part_master", None, "min_units", g("stock.min_units") >= 0),
        ("part_master", None, "unit_space_needed", g("unit_space_needed") > 0),
        ("product_master", None, "available_units", g("stock.available_units") >= 0),
        ("product_master", None, "min_units", g("stock.min_units") >= 0),
        ("product_master", None, "unit_space_needed", g("unit_space_needed") >= 0),
        ("product_master", None, "needed_hours", g("needed_hours") >= 0),
        ("product_master", None, "base_price", g("base_price") >= 0),
        ("product_master.recipe", None, "quantity_needed", g("quantity_needed") > 0),
        ("product_master.vat_periods", None, "end_date", g("end_date") >= g("start_date")),
        ("order_lines", None, "quantity", g("quantity") > 0),
        ("order_lines", None, "unit_price", g("unit_price") >= 0),
        ("part_purchases", None, "order_delivered", g("order_delivered") >= g("order_date")),
        ("part_purchases", None, "pack_quantity", g("pack_quantity") > 0),
        ("status_history", None, "planned_end_date", g("planned_end_date") >= g("start_date")),
        ("furniture_orders", None, "order_discount", _between01("order_discount")),
        ("furniture_orders.payments", None, "amount", g("amount") >= 0),
        ("production_runs", None, "quantity", g("quantity") > 0),
        ("production_runs.crew", None, "hours_logged", g("hours_logged") >= 0),
        ("supplier_offers", None, "price", g("price") >= 0),
        ("supplier_offers", None, "delivery_days", g("delivery_days") >= 0),
        ("supplier_offers", None, "pack_size", g("pack_size") > 0),
    ]


def check_violations(t: Tables) -> DataFrame:
    """Rows breaking a declared value check; a null value passes. Each table
    is read once: all its checks are evaluated in one pass and the names of
    the failing columns are exploded into rows."""
    by_frame: dict[str, list] = {}
    for fname, cond, column, valid in check_rules():
        by_frame.setdefault(fname, []).append((cond, column, valid))
    out = []
    for fname, rules in by_frame.items():
        failing = F.array(*[
            F.when((cond if cond is not None else F.lit(True)) & ~F.coalesce(valid, F.lit(True)), F.lit(column))
            for cond, column, valid in rules
        ])
        out.append(
            rows_of(t, fname)
            .select(key_text(PRIMARY_KEYS[fname]).alias("key_text"), F.explode(failing).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .select(F.lit(fname).alias("table_name"), "key_text", "column_name")
        )
    return _union(out).dropDuplicates()


# ---- unique combinations ------------------------------------------------------------

UNIQUE_NAME_LISTS = ("part_category", "product_category", "role", "shipper", "order_status", "production_status")


def _unique_group(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    folded = [F.lower(F.rtrim(F.col(c))) for c in cols]
    return (
        df.groupBy(F.concat_ws("|", *[F.coalesce(x, F.lit("")) for x in folded]).alias("value_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(",".join(cols)).alias("columns"), "value_text", "rows")
    )


def unique_violations(t: Tables) -> DataFrame:
    """Name and contact combinations declared unique that occur more than
    once, compared ignoring case and trailing blanks."""
    codes = t.raw("code_lists")
    out = [
        _unique_group(codes.filter(F.col("list_name") == ln), f"code_lists.{ln}", ["code_name"])
        for ln in UNIQUE_NAME_LISTS
    ]
    out.append(_unique_group(codes.filter(F.col("list_name") == "supplier"), "code_lists.supplier", ["code_name", "detail"]))
    clients = t.raw("customer_accounts")
    out.append(_unique_group(clients, "customer_accounts", ["phone", "email"]))
    out.append(_unique_group(clients.filter(F.col("company_name").isNotNull()), "customer_accounts", ["company_name", "nip"]))
    out.append(_unique_group(t.raw("staff_members"), "staff_members", ["email", "phone"]))
    return _union(out)


# ---- required values and lengths ------------------------------------------------------

# Required columns per frame (declared NOT NULL without a default).
REQUIRED: dict[str, tuple[str, ...]] = {
    "code_lists": ("list_name", "code_id", "code_name"),
    "staff_members": ("employee_id", "first_name", "last_name", "base_salary", "role_id", "hired_date", "email", "phone"),
    "staff_members.leaves": ("start_date", "end_date", "reason"),
    "customer_accounts": ("client_id", "email", "phone", "city", "address", "city_code"),
    "furniture_orders": ("order_id", "client_id", "shipper_id", "order_date", "delivery_city", "delivery_address",
                         "delivery_city_code", "supervisor_id"),
    "furniture_orders.payments": ("payment_id", "amount", "payment_date"),
    "order_lines": ("item_id", "order_id", "product_id", "quantity", "unit_price"),
    "status_history": ("row_id", "track", "subject_id", "status_id", "start_date", "planned_end_date"),
    "product_master": ("product_id", "product_name", "base_price", "category_id", "needed_hours"),
    "product_master.recipe": ("part_id", "quantity_needed"),
    "product_master.vat_periods": ("vat_id", "start_date"),
    "part_master": ("part_id", "part_name", "category_id"),
    "supplier_offers": ("offer_id", "supplier_id", "part_id", "price", "delivery_days"),
    "part_purchases": ("order_part_id", "offer_id", "order_date", "pack_quantity"),
    "production_runs": ("production_id", "product_id", "quantity", "supervisor_id"),
    "production_runs.crew": ("employee_id", "hours_logged"),
}

# Declared maximum text lengths per frame and column.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "staff_members": {"first_name": 100, "last_name": 100, "email": 150, "phone": 20},
    "staff_members.leaves": {"reason": 255},
    "customer_accounts": {"email": 150, "phone": 12, "city": 100, "address": 150, "city_code": 10,
                          "company_name": 255, "nip": 10, "first_name": 100, "last_name": 100},
    "furniture_orders": {"delivery_city": 100, "delivery_address": 150, "delivery_city_code": 10},
    "product_master": {"product_name": 255},
    "part_master": {"part_name": 255},
}

# Code list name lengths by list, and of the detail text.
CODE_NAME_LENGTH = {"part_category": 100, "product_category": 100, "role": 150, "shipper": 255,
                    "supplier": 255, "order_status": 30, "production_status": 30, "work_place": 255}
CODE_DETAIL_LENGTH = {"role": 255, "shipper": 150, "supplier": 150}


def null_length_violations(t: Tables) -> DataFrame:
    """Nulls in required columns ('null') and text over the declared maximum
    length ('too_long', with the length found); one pass per table. Only what is
    found is compared for repeated rows."""
    rules: dict[str, list] = {}
    for fname, cols in REQUIRED.items():
        for c in cols:
            rules.setdefault(fname, []).append((F.col(c).isNull(), c, "null", F.lit(None).cast("int")))
    for fname, cols in MAX_LENGTH.items():
        for c, n in cols.items():
            rules.setdefault(fname, []).append((F.length(c) > n, c, "too_long", F.length(c)))
    for list_name, n in CODE_NAME_LENGTH.items():
        rules.setdefault("code_lists", []).append(
            ((F.col("list_name") == list_name) & (F.length("code_name") > n), "code_name", "too_long", F.length("code_name")))
    for list_name, n in CODE_DETAIL_LENGTH.items():
        rules.setdefault("code_lists", []).append(
            ((F.col("list_name") == list_name) & (F.length("detail") > n), "detail", "too_long", F.length("detail")))
    out = []
    for fname, checks in rules.items():
        hits = F.array(*[
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("violation"), size.alias("length")))
            for bad, c, kind, size in checks
        ])
        out.append(
            rows_of(t, fname)
            .select(key_text(PRIMARY_KEYS[fname]).alias("key_text"), F.explode(hits).alias("h"))
            .filter(F.col("h").isNotNull())
            .select(F.lit(fname).alias("table_name"), "key_text", "h.column_name", "h.violation", "h.length")
        )
    return _union(out).dropDuplicates()


# ---- overlapping intervals ---------------------------------------------------------------

def _list_overlaps(t: Tables, table: str, owner: str, list_col: str, kind: str) -> DataFrame:
    """Overlapping pairs among the intervals of one row's list. The list is
    part of a single row, so pairs are formed inside that row with array
    functions (no shuffle); elements are sorted by start then end, so each
    unordered pair appears once with the earlier start first. A null end is
    open-ended; an interval ending before it starts covers no day."""
    overlap = """
        j > i
        AND ls[i].start_date <= coalesce(ls[i].end_date, ls[i].start_date)
        AND ls[j].start_date <= coalesce(ls[j].end_date, ls[j].start_date)
        AND (ls[i].end_date IS NULL OR ls[j].start_date <= ls[i].end_date)
        AND (ls[j].end_date IS NULL OR ls[i].start_date <= ls[j].end_date)"""
    pairs = F.expr(
        f"""
        flatten(transform(sequence(0, size(ls) - 1), i ->
          transform(filter(sequence(0, size(ls) - 1), j -> {overlap}),
                    j -> named_struct('a', ls[i].start_date, 'b', ls[j].start_date))))
        """
    )
    elems = F.array_sort(F.array_distinct(F.transform(F.col(list_col), lambda e: F.struct(
        e["start_date"].alias("start_date"), e["end_date"].alias("end_date"), e))))
    return (
        t.distinct(table)
        .select(F.col(owner).alias("owner_id"), elems.alias("ls"))
        .filter(F.size("ls") > 1)
        .select("owner_id", F.explode(pairs).alias("p"))
        .select(
            F.lit(kind).alias("kind"), "owner_id", F.lit(None).cast("string").alias("track"),
            F.col("p.a").cast("timestamp_ntz").alias("first_start"),
            F.col("p.b").cast("timestamp_ntz").alias("second_start"),
        )
    )


def interval_overlaps(t: Tables) -> DataFrame:
    """Overlapping leaves of one employee, overlapping VAT periods of one
    product (any rate), and subjects with several open status rows."""
    leaves = _list_overlaps(t, "staff_members", "employee_id", "leaves", "leave")
    vat = _list_overlaps(t, "product_master", "product_id", "vat_periods", "vat")
    open_rows = t.status.filter(F.col("end_date").isNull()).select("track", "subject_id", "row_id", "start_date")
    a, b = open_rows.alias("a"), open_rows.alias("b")
    first_is_a = (F.col("a.start_date") < F.col("b.start_date")) | (
        (F.col("a.start_date") == F.col("b.start_date")) & (F.col("a.row_id") < F.col("b.row_id"))
    )
    status = (
        a.join(b, (F.col("a.track") == F.col("b.track")) & (F.col("a.subject_id") == F.col("b.subject_id")))
        .filter(first_is_a)
        .select(
            F.lit("open_status").alias("kind"), F.col("a.subject_id").alias("owner_id"), F.col("a.track").alias("track"),
            F.col("a.start_date").alias("first_start"), F.col("b.start_date").alias("second_start"),
        )
    )
    return leaves.unionByName(vat).unionByName(status)


OVERLAP_TABLE = {"leave": "staff_members", "vat": "product_master", "open_status": "status_history"}


def violation_counts(found: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule from the rows that the key, reference,
    check, uniqueness and overlap reports have found."""
    mapping = F.create_map(*[F.lit(x) for kv in OVERLAP_TABLE.items() for x in kv])
    out = []
    for rule in ("pk", "fk", "check", "unique", "overlap"):
        table = mapping[F.col("kind")] if rule == "overlap" else F.col("table_name")
        number = F.count(F.lit(1)) if rule in ("check", "overlap") else F.sum("rows")
        out.append(found[rule].groupBy(table.alias("table_name")).agg(number.cast("bigint").alias("violations")).withColumn("rule", F.lit(rule)))
    return _union(out).select("table_name", "rule", "violations").filter(F.col("violations") > 0)
