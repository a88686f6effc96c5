"""The forecast is better than repeating the last month, and knows nothing of
the month it forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from woodshop.operators.demand import demand_forecast, monthly_units
from woodshop.sources.tables import Tables


def units(t, month):
    following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = monthly_units(t, F.lit(following)).filter(F.col("month") == F.lit(month)).collect()
    return {r.product_id: r.units for r in rows}


@pytest.mark.parametrize("month", [dt.date(2025, 6, 1), dt.date(2024, 2, 1), dt.date(2022, 3, 1)])
def test_errors_are_smaller_than_those_of_the_last_month_repeated(spark, sf001, month):
    t = Tables(spark, sf001)
    forecast = {r.product_id: r.forecast_units for r in demand_forecast(t, f"{month} 12:00:00").collect()}
    real, last = units(t, month), units(t, (month - dt.timedelta(days=1)).replace(day=1))
    assert len(forecast) > 20 and min(forecast.values()) >= 0

    def error(guess):
        return sum(abs(guess.get(p, 0) - real.get(p, 0)) for p in forecast)

    assert error(forecast) < error(last)


def test_later_orders_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    past = t.with_frames(furniture_orders=t.raw("furniture_orders").filter("order_date < '2024-09-01'"))
    whole, known = (demand_forecast(x, "2024-09-30 00:00:00").collect() for x in (t, past))
    assert sorted(whole) == sorted(known) and whole
