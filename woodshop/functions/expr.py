"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_OUT = T.DecimalType(18, 2)

# Labels of the reports, kept in the business's own language.
BELOW_MINIMUM = "UWAGA: Poniżej minimum!"
STOCK_OK = "Stan OK"
OUT_OF_STOCK = "BRAK NA STANIE"
NOT_DELIVERED = "Nie dostarczone"
DELIVERED = "Dostarczone"
OVERDUE_UNDELIVERED = "Zaległe (nie dostarczone)"
DELIVERED_LATE = "Dostarczone po terminie"
COMPANY = "Firma"
PERSON = "Indywidualny"
DELAYED = "Opóźnienie"
IN_PRODUCTION = "W produkcji"
ON_TIME = "W terminie / Planowo"
WORKING = "Pracuje"
AVAILABLE_NOW = "Dostępny teraz"
BUSY = "Zajęte"
FREE = "Wolne"

# Polish month names in lower case, January to December.
POLISH_MONTHS = (
    "styczeń", "luty", "marzec", "kwiecień", "maj", "czerwiec",
    "lipiec", "sierpień", "wrzesień", "październik", "listopad", "grudzień",
)


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def ts(value: str | dt.datetime | Column) -> Column:
    """A time-zone-free timestamp literal (the data carries no zone)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def day(value: str | dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast(T.DateType())
    return F.lit(str(value)).cast(T.DateType())


def midnight(d: str | Column) -> Column:
    """A date taken as the timestamp of its midnight."""
    return c(d).cast(T.TimestampNTZType())


def money(x: str | Column) -> Column:
    """Round half away from zero to 2 places (Spark `round` on decimals is
    HALF_UP on the magnitude) and fix the output type."""
    return F.round(c(x), 2).cast(MONEY_OUT)


def money_ratio(amount: Column, parts: Column) -> Column:
    """amount / parts rounded once, half away from zero, to 2 places. A decimal
    division would be cut to a few places first and then rounded again. `amount`
    has at most 6 decimal places; `parts` is not 0."""
    size = F.abs(amount.cast("decimal(34,6)"))
    by = F.abs(parts.cast("decimal(27,6)"))
    cents = F.call_function("div", size * 200 + by, by * 2)
    sign = F.when((amount < 0) != (parts < 0), -1).otherwise(1)
    return (sign * cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY_OUT)


def discount_factor(discount: str | Column = "order_discount") -> Column:
    return F.lit(1) - F.coalesce(c(discount), F.lit(0).cast(T.DecimalType(3, 2)))


def line_value(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    discount: str | Column = "order_discount",
) -> Column:
    """quantity x unit_price x (1 - discount), exact decimal arithmetic."""
    return c(quantity) * c(price) * discount_factor(discount)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """'first last'; null when either part is null (string `+` semantics)."""
    return F.concat(c(first), F.lit(" "), c(last))


def lenient_name(first: str | Column, last: str | Column) -> Column:
    """'first last' with null parts taken as empty (CONCAT semantics)."""
    return F.concat(F.coalesce(c(first), F.lit("")), F.lit(" "), F.coalesce(c(last), F.lit("")))


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Calendar days between the dates of two values (time of day ignored)."""
    return F.datediff(F.to_date(c(end)), F.to_date(c(start)))


def add_days(t: str | Column, n: str | Column) -> Column:
    """Add whole days to a timestamp, keeping its time of day."""
    return F.timestamp_add("DAY", c(n), c(t))


def us_week(d: str | Column) -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on
    Sunday: (day of year + weekday of 1 January - 2) div 7 + 1, weekday
    counted 1 = Sunday."""
    d = F.to_date(c(d))
    return (
        F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1
    ).cast("int")


def english_month(m: str | Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), c(m), F.lit(1)), "MMMM")


def polish_month(m: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in POLISH_MONTHS]), c(m))


def ci(x: str | Column) -> Column:
    """Case- and surrounding-blank-insensitive form of a text value."""
    return F.lower(F.trim(c(x)))


def ci_rtrim(x: str | Column) -> Column:
    """Case- and trailing-blank-insensitive form (for unique names)."""
    return F.lower(F.rtrim(c(x)))


def int_text(x: str | Column) -> Column:
    """An id written in decimal digits."""
    return c(x).cast("string")
