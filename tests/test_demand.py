"""Demand forecasts: better than repeating the last month, and right on histories worked out by hand."""

import datetime
import os

import pytest

from ledgerline import jobs
from ledgerline.plans import merchandising


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_beats_the_last_month(spark, data_root, scale):
    rows = jobs.product_demand_forecast(spark, os.path.join(data_root, scale)).collect()
    assert rows and all(r.forecast_units == r.forecast_units for r in rows)
    error = lambda name: sum((r[name] - r.actual_units) ** 2 for r in rows)
    assert error("backtest_units") <= error("previous_units")


def test_monthly_units_and_steady_demand(spark):
    day = datetime.date
    months = [day(2023 + k // 12, k % 12 + 1, 15) for k in range(18)]
    sales = [("A", "Tea", d, 7) for d in months] + [("A", "New", day(2024, 6, 30), 3), ("A", "Old", day(2022, 12, 31), 5), ("A", None, months[0], 1)]
    silver = spark.createDataFrame(sales, "source_company string, product_name string, order_date date, quantity long")
    found = {r.product_name: r for r in merchandising.product_demand_forecast(merchandising.monthly_units(silver)).collect()}
    assert set(found) == {"Tea", "New"}
    assert found["Tea"].backtest_units == found["Tea"].forecast_units == found["Tea"].actual_units == 7
    assert (found["New"].actual_units, found["New"].previous_units, found["New"].backtest_units) == (3, 0, 0.0)


def test_no_sales(spark):
    silver = spark.createDataFrame([], "source_company string, product_name string, order_date date, quantity long")
    assert merchandising.product_demand_forecast(merchandising.monthly_units(silver)).collect() == []
