"""Stock flow, receipts, demand and level shifts against plain versions, on invented rows."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import demand, level_shifts, stock_flow
from tillbook.operators import sales as sal
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCK_LEDGER, STOCKS, TRANSACTIONS, Inputs, load_inputs
from tillbook.streaming.receipts import LiveReceipts

UTC = dt.timezone.utc
START = dt.datetime(2025, 2, 1, 8, tzinfo=UTC)


def plain_layers(moves, as_of):
    """Units one by one: the n-th that goes out is the n-th that came in."""
    out = {}
    for stock in {m[2] for m in moves}:
        came, went, balance, opening = [], [], 0, None
        for i, _, s, at, kind, quantity, after in sorted(moves, key=lambda m: (m[3], m[0])):
            if s != stock or kind == "other":
                continue
            signed = quantity if kind in ("supply", "return", "inventory") else -quantity
            (came if signed > 0 else went).extend([(i, (at + dt.timedelta(hours=2)).date())] * int(abs(signed)))
            balance += signed
            if opening is None and after is not None:
                opening = max(after - balance, 0)
        came = [None] * int(opening or 0) + came
        for a, b in itertools.zip_longest(came, went):
            key = stock, a and a[0], b and b[0]
            age = ((b[1] if b else as_of) - a[1]).days if a else None
            out[key] = (out.get(key, (0,))[0] + 1, age)
    return out


@pytest.mark.parametrize("bucket_rows", [50_000, 7])
def test_age_layers_equal_a_plain_queue(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(stock_flow, "_BUCKET_ROWS", bucket_rows)
    rng, cfg = random.Random(1), DEFAULT_CONFIG.with_as_of("2025-02-24")
    moves = []
    for i in range(400):
        stock = 1 if rng.random() < 0.5 else rng.randint(2, 9)
        kind = rng.choice(["supply", "balance", "balance", "write_off", "return", "inventory", "other"])
        quantity = rng.choice([0, 1, 2, 3, 5, 20, -2]) if stock != 9 else 0
        at = START + dt.timedelta(hours=rng.randint(0, 500))
        moves.append((i, 5, stock, at, kind, quantity, rng.choice([None, None, rng.randint(-3, 40)])))
    moves.append((900, 5, 1, START + dt.timedelta(days=60), "supply", 7, 1))  # after as_of
    rows = [(*m[:5], D(m[5]), None if m[6] is None else D(m[6])) for m in moves]
    table = spark.createDataFrame(rows + rows[:40] + [(901, 5, None, START, "supply", D(1), None)], STOCK_LEDGER)
    found = {(r.stock_id, r.in_id, r.out_id): (r.quantity, r.age_days) for r in stock_flow.age_layers(table, cfg).collect()}
    assert found == plain_layers(moves[:-1], cfg.as_of)


def shop(spark, lines, reports=()):
    """Outlet 5 with positions 10 and 11 of products 1 and 2; lines are (id, position, time, price, quantity)."""
    rows = [(i, 5, s, t, "balance", "x", D(p), None if q is None else D(q), None) for i, s, t, p, q in lines]
    return Inputs(spark.createDataFrame(rows, TRANSACTIONS), spark.createDataFrame(list(reports), REPORTS),
                  spark.createDataFrame([(10, 1, 5), (11, 2, 5), (10, 1, 5)], STOCKS),
                  spark.createDataFrame([(1, "Brie", "kg"), (2, "Feta", "kg")], PRODUCTS))


def test_lost_sales_and_losses_by_hand(spark):
    def at(day, hour):
        return dt.datetime(2025, 1, day, hour, tzinfo=UTC)

    # Open 8-18 on three days; position 10 sells 6 in the 15 hours that it has stock.
    lines = [(1, 11, at(6, 8), "5", "1"), (2, 10, at(6, 10), "2", "4"), (3, 11, at(6, 18), "5", None), (4, 11, at(7, 8), "5", "1"),
             (5, 11, at(7, 18), "5", "1"), (6, 11, at(8, 8), "5", "1"), (7, 10, at(8, 13), "3", "2"), (8, 10, at(8, 12), "3", "9"),
             (9, 11, at(8, 18), "5", "1")]
    ledger = [(1, 5, 10, at(6, 17), "balance", D(1), D(0)), (2, 5, 10, at(7, 9), "balance", D(1), D(-1)),
              (3, 5, 10, at(8, 13), "supply", D(9), D(8)), (4, 5, 10, at(8, 14), "write_off", D(2), D(6)),
              (5, 5, 11, at(5, 9), "write_off", D(2), D(6)), (6, 5, 11, at(8, 19), "inventory", D(-3), D(3))]
    reports = [(1, 5, at(8, 19), D(100), 3), (2, 5, at(9, 19), None, 3)]
    inputs, table = shop(spark, lines, reports), spark.createDataFrame(ledger, STOCK_LEDGER)
    cfg = DEFAULT_CONFIG.with_as_of("2025-01-20")
    found = sorted(map(tuple, stock_flow.lost_sales(table, inputs, cfg).collect()))
    hours = {6: 1, 7: 10, 8: 5}
    assert [(r[0], r[1].day, r[2]) for r in found] == [(10, d, 5) for d in hours]
    assert [r[3] for r in found] == pytest.approx(list(hours.values()))
    assert [r[4] for r in found] == pytest.approx([h * 6 / 14 for h in hours.values()])
    assert [r[5] for r in found] == pytest.approx([h * 14 / 14 for h in hours.values()])
    (month,) = stock_flow.loss_report(table, inputs, cfg).collect()
    # The write-off at 14:00 takes the price of 13:00; the one on the 5th comes before any sale.
    assert (month.written_off, month.missing, month.unpriced, month.reported_revenue, month.loss_pct) == (6, 15, 1, 100, 21)


def test_late_lines_extend_and_join_receipts(spark, tmp_path):
    midnight = dt.datetime(2025, 1, 6, 22, tzinfo=UTC)  # in the shops' zone

    def line(i, seconds, quantity="1"):
        return i, 10, midnight + dt.timedelta(seconds=seconds), "2", quantity

    inputs = shop(spark, [line(1, -200), line(2, 50), line(3, 5000), line(4, 5120), line(5, 5241)])
    table = LiveReceipts(str(tmp_path), inputs.stocks, inputs.products)

    def receipts(*lines):
        table.merge(shop(spark, lines).transactions if lines else inputs.transactions)
        rows = sorted(map(tuple, table.read(spark).collect()))
        return [(round((r[1].replace(tzinfo=UTC) - midnight).total_seconds()), r[3], r[4]) for r in rows]

    assert receipts() == [(-200, 1, 2), (50, 1, 2), (5000, 2, 4), (5241, 1, 2)]
    assert receipts(line(6, -60, "3"), line(1, -200)) == [(-200, 1, 2), (-60, 2, 8), (5000, 2, 4), (5241, 1, 2)]
    assert receipts(line(7, -100, None), line(8, 5121)) == [(-200, 4, 10), (5000, 4, 8)]
    assert receipts() == [(-200, 4, 10), (5000, 4, 8)]


@pytest.mark.parametrize("as_of", ["2024-07-15", "2024-12-23", "2025-02-17"])
def test_demand_is_closer_than_the_last_weeks_mean(spark, data_root, as_of):
    inputs, cfg = load_inputs(spark, os.path.join(data_root, "sf0.01")), DEFAULT_CONFIG.with_as_of(as_of)
    forecast = demand.product_demand_forecast(inputs, cfg)
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, cfg.as_of - dt.timedelta(days=27),
                              cfg.as_of + dt.timedelta(days=7), ("product_id",))
    sold = F.col("product_qty").cast("double")
    keys = ["outlet_id", "product_id"]
    recent = lines.where(F.col("local_date") <= F.lit(cfg.as_of)).groupBy(*keys).agg((F.sum(sold) / 28).alias("mean"))
    actual = lines.where(F.col("local_date") > F.lit(cfg.as_of)).groupBy(*keys, "local_date").agg(F.sum(sold).alias("sold"))
    rows = forecast.join(recent, keys, "left").join(actual, [*keys, "local_date"], "left").fillna(0.0).toPandas()
    assert len(rows) == 7 * len(rows[keys].drop_duplicates()) and (rows.forecast_quantity >= 0).all()
    assert ((rows.forecast_quantity - rows.sold) ** 2).sum() <= 1.02 * ((rows["mean"] - rows.sold) ** 2).sum()
    week = rows.groupby(keys)[["forecast_quantity", "mean", "sold"]].sum()
    assert ((week.forecast_quantity - week.sold) ** 2).sum() <= 1.1 * ((week["mean"] - week.sold) ** 2).sum()


def plain_cuts(x, least_days=7):
    """All ways to cut, compared."""
    n = len(x)
    price = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0
    best = None
    for count in range(max(1, n // least_days)):
        for cuts in itertools.combinations(range(least_days, n - least_days + 1), count):
            edges = [0, *cuts, n]
            if any(b - a < least_days for a, b in zip(edges, edges[1:])) and count:
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
            if best is None or cost < best[0] - 1e-9:
                best = cost, edges[:-1]
    return best[1]


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for n in (1, 5, 13, 14, 20, 27, 33):
        for jump in (0, 3, 30):
            x = rng.normal(size=n) + np.where(np.arange(n) < n * 0.6, 0, jump)
            assert level_shifts.best_cuts(x) == plain_cuts(x)
    assert level_shifts.best_cuts(np.zeros(40)) == [0]


def test_planted_level_shifts_are_found(spark):
    first, rng = dt.datetime(2024, 6, 3, 19, tzinfo=UTC), random.Random(3)
    rows = []
    for day in range(120):
        at = first + dt.timedelta(days=day)
        base = (1000 if day < 50 else 1600) * (1.5 if at.weekday() > 4 else 1)
        rows.append((day, 5, at, D(round(base + rng.uniform(-40, 40), 2)), 9))
    rows += rows[:3] + [(500, 5, first + dt.timedelta(days=200), None, 1), (501, 6, first, D(0), 1)]
    found = sorted(map(tuple, level_shifts.revenue_level_shifts(spark.createDataFrame(rows, REPORTS)).collect()))
    assert [(r[0], r[1], r[3]) for r in found] == [(5, first.date(), 50), (5, first.date() + dt.timedelta(days=50), 70), (6, first.date(), 1)]
    assert found[0][5] is None and 50 < found[1][5] < 70 and found[2][4] == 0


def test_orders_are_what_stock_does_not_cover(spark):
    cfg, last = DEFAULT_CONFIG, dt.datetime(2025, 2, 24, 10, tzinfo=UTC)
    lines = [(10 * day + s, s, last - dt.timedelta(days=day), "5", "2") for day in range(28) for s in (10, 11)]
    ledger = [(1, 5, 10, last, "supply", D(4), D(4)), (2, 5, 10, last + dt.timedelta(days=3), "supply", D(90), D(94)),
              (3, 5, 11, last, "balance", D(4), D(-3))]
    rows = {r.product_name: r for r in demand.weekly_order_list(
        spark.createDataFrame(ledger, STOCK_LEDGER), shop(spark, lines), cfg).collect()}
    assert (rows["Brie"].in_stock, rows["Feta"].in_stock) == (4, -3)
    assert all(r.expected_quantity == pytest.approx(14, rel=0.1) for r in rows.values())
    assert rows["Brie"].order_quantity == pytest.approx(rows["Brie"].expected_quantity - 4)
    assert rows["Feta"].order_quantity == rows["Feta"].expected_quantity
