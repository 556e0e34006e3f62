"""Approximate queries stay inside their stated error against exact counts."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import sales as sal
from tillbook.operators import sketches as sk
from tillbook.sources import tables
from tillbook.sources.tables import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    return load_inputs(spark, os.path.join(data_root, request.param))


def test_distinct_products_within_five_percent(inputs):
    week = sal.current_week(inputs.transactions, inputs.stocks, inputs.products, DEFAULT_CONFIG)
    exact = dict(week.where(F.col("transaction_product_name").isNotNull()).groupBy("outlet_id")
                 .agg(F.count_distinct("transaction_product_name")).collect())
    est = dict(sk.distinct_products_approx(inputs).collect())
    assert set(est) == set(exact)
    good = [o for o in exact if abs(est[o] - exact[o]) <= 0.05 * exact[o]]
    assert len(good) >= 0.95 * len(exact)
    assert min(est.values()) >= 1


def test_heavy_hitters_meet_thresholds(inputs):
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, DEFAULT_CONFIG)
    named = lines.where(F.col("transaction_product_name").isNotNull())
    exact = dict(named.groupBy("transaction_product_name").count().collect())
    n = sum(exact.values())
    got = dict(sk.heavy_hitter_products(inputs).collect())
    assert {k for k, v in exact.items() if v >= 0.001 * n} <= set(got)
    assert not {k for k in got if exact[k] < 0.0009 * n}
    assert all(abs(got[k] - exact[k]) <= 0.0001 * n for k in got)


def test_tasks_that_drop_copies_follow_the_lines(inputs, monkeypatch):
    """Tasks sort lines by position and by id, so they must not get more of them with every line of the history."""
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    tasks = math.ceil(inputs.transactions.count() / 1000)
    plan = sk.heavy_hitter_products(inputs)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert tasks > 8
    for key in ("stock_id", "transaction_id"):
        assert any(f"hashpartitioning({key}" in line and f", {tasks})" in line for line in plan)
