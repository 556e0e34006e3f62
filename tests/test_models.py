"""Forecast and anomaly model on invented reports with gaps."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import models
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCKS, TRANSACTIONS, Inputs


@pytest.fixture(scope="module")
def reports(spark):
    """Outlet 1 closed long ago, outlet 2 misses a value, outlet 3 never states one."""
    end = dt.datetime(2025, 2, 24, 18, tzinfo=dt.timezone.utc)
    rows = [(i, 1, end - dt.timedelta(days=200 + i), D(100), 5) for i in range(14)]
    rows += [(100 + i, 2, end - dt.timedelta(days=i), None if i == 7 else D(1000 + i % 3), 5) for i in range(70)]
    rows += [(300, 3, end, None, None)]
    return spark.createDataFrame(rows, REPORTS)


def test_every_outlet_gets_a_forecast_from_stated_days(reports):
    rows = models.daily_revenue_forecast(reports, DEFAULT_CONFIG).collect()
    by_outlet = {o: [r for r in rows if r.outlet_id == o] for o in (1, 2, 3)}
    assert [len(x) for x in by_outlet.values()] == [7, 7, 7]
    assert all(r.forecast_revenue == pytest.approx(100) for r in by_outlet[1])
    assert all(1000 <= r.forecast_revenue <= 1002 for r in by_outlet[2])
    assert all(r.forecast_revenue is None for r in by_outlet[3])


def test_days_without_a_value_are_not_scored(spark, reports):
    inputs = Inputs(spark.createDataFrame([], TRANSACTIONS), reports, spark.createDataFrame([], STOCKS),
                    spark.createDataFrame([], PRODUCTS))
    rows = {(r.outlet_id, r.local_date): r for r in models.revenue_anomaly_model(inputs, DEFAULT_CONFIG).collect()}
    gap = rows[2, dt.date(2025, 2, 17)]
    assert (gap.reported_revenue, gap.revenue_score, gap.match_score, gap.flag) == (None, None, None, None)
    assert gap.typical_revenue >= 1000
