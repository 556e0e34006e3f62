"""Hand-checked answers on a tiny made-up shop, chosen so that common mistakes
(wrong week, UTC days, revenue after the pack rule, half-up rounding, ISO weeks,
strict history bounds, summing same-day reports) each give a different number."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, PackRule
from tillbook.operators import kpis as kp
from tillbook.operators import sales as sal
from tillbook.plans import weekly as wk
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCKS, TRANSACTIONS, Inputs

UTC = dt.timezone.utc
CFG = DEFAULT_CONFIG.__class__(
    as_of=dt.date(2025, 1, 20), weight_unit="kg",
    pack_rules=(PackRule(prefix="Goat", unit="kg", price=D("200.00"), factor=D("0.2")),))


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def shop(spark):
    # Invented rows for this test only.
    products = [(1, "Cheese", "kg"), (2, "Goat pack", "pcs"), (3, "Jar", "pcs")]
    stocks = [(10, 1, 5), (11, 1, 5), (20, 2, 5), (30, 3, 5), (40, 99, 5), (10, 1, 5)]
    lines = [
        (1, 5, 10, "2025-01-13 21:59:59", "balance", "Gouda", "100.00", "9.000"),   # a second before the week
        (2, 5, 10, "2025-01-13 22:00:00", "balance", "Gouda", "100.00", "1.500"),   # local midnight
        (3, 5, 11, "2025-01-16 10:00:00", "balance", "Gouda", "100.00", "2.500"),
        (4, 5, 20, "2025-01-15 10:00:00", "balance", "Goat herb", "50.00", "6.000"),  # pack rule
        (5, 5, 30, "2025-01-15 11:00:00", "balance", "Honey", "25.00", "20.000"),    # not by weight
        (6, 5, 10, "2025-01-17 10:00:00", "balance", "Brie", "200.00", "1.000"),
        (7, 5, 10, "2025-01-17 11:00:00", "balance", "Edam", "100.00", "2.000"),     # ties Brie
        (8, 5, 10, "2025-01-18 10:00:00", "balance", "Feta", "80.00", "0.500"),
        (9, 5, 10, "2025-01-20 06:00:00", "balance", "Ricotta", "40.00", "0.250"),   # on as_of
        (10, 5, 10, "2025-01-16 10:00:00", "other", "Gouda", "100.00", "50.000"),    # not a sale
        (11, 5, 40, "2025-01-16 10:00:00", "balance", "Ghost", "999.00", "1.000"),   # no product
        (12, 5, 77, "2025-01-16 10:00:00", "balance", "Ghost", "999.00", "1.000"),   # no stock
        (13, 4, 10, "2025-01-16 10:00:00", "balance", "Gouda", "100.00", "7.000"),
        (13, 4, 10, "2025-01-16 10:00:00", "balance", "Gouda", "100.00", "7.000"),   # resent copy
        (14, 5, 10, "2025-01-21 10:00:00", "balance", "Gouda", "100.00", "5.000"),   # after as_of
    ]
    reports = [
        (1, 5, "2024-12-31 18:00:00", "400.00", 4),   # Tue, 2024 week 53
        (2, 5, "2025-01-01 18:00:00", "300.00", 2),   # Wed, 2025 week 00
        (3, 5, "2025-01-07 18:00:00", "600.00", 5),   # first day of the previous week
        (4, 5, "2025-01-08 18:00:00", "500.00", 5),
        (5, 5, "2025-01-14 18:00:00", "800.00", 8),   # current week and history
        (6, 5, "2025-01-15 12:00:00", "300.00", 3),   # two reports on Wednesday
        (7, 5, "2025-01-15 18:00:00", "100.00", 1),
        (8, 5, "2025-01-20 06:00:00", "440.00", 4),   # Monday, not in the previous week
        (9, 4, "2025-01-16 18:00:00", "700.00", 0),   # zero purchases
        (9, 4, "2025-01-16 18:00:00", "700.00", 0),   # resent copy
        (10, 5, "2025-01-22 18:00:00", "999.00", 9),  # after as_of
    ]
    t = spark.createDataFrame(
        [(i, o, s, ts(d), ty, n, D(p), D(q), D("0")) for i, o, s, d, ty, n, p, q in lines], TRANSACTIONS)
    r = spark.createDataFrame([(i, o, ts(d), D(v), n) for i, o, d, v, n in reports], REPORTS)
    return Inputs(t, r, spark.createDataFrame(stocks, STOCKS), spark.createDataFrame(products, PRODUCTS))


def test_kpis(shop):
    rows = {r.outlet_id: r for r in kp.weekly_kpis(shop, CFG).collect()}
    five = rows[5]
    assert five.reported_revenue == D("1640.00")
    assert five.expected_revenue == D("1650.00")
    assert five.customers == 16
    assert five.avg_receipt == D("102")
    assert five.baseline_receipt == D("114")
    assert five.revenue_deviation_pct == D("-0.61")
    assert five.receipt_deviation_pct == D("-10.53")
    four = rows[4]
    assert (four.reported_revenue, four.expected_revenue, four.customers) == (D("700.00"), D("700.00"), 0)
    assert four.revenue_deviation_pct == D("0.00")
    assert four.avg_receipt is None and four.baseline_receipt is None and four.receipt_deviation_pct is None


def test_weekly_totals(shop):
    got = {(r.year, r.week_number): (r.revenue, r.purchases)
           for r in kp.weekly_totals(shop.reports, CFG).where(F.col("outlet_id") == 5).collect()}
    assert got == {(2024, "53"): (D("400.00"), 4), (2025, "00"): (D("300.00"), 2),
                   (2025, "01"): (D("1100.00"), 10), (2025, "02"): (D("1200.00"), 12),
                   (2025, "03"): (D("440.00"), 4)}


def test_rankings(shop):
    rev = [(r.product_name, r.revenue) for r in
           sal.top_by_revenue(shop.transactions, shop.stocks, shop.products, CFG)
           .where(F.col("outlet_id") == 5).orderBy("rank").collect()]
    assert rev == [("Honey", D("500.00")), ("Gouda", D("400.00")), ("Goat herb", D("300.00")),
                   ("Brie", D("200.00")), ("Edam", D("200.00"))]
    qty = [(r.product_name, r.quantity) for r in
           sal.top_by_quantity(shop.transactions, shop.stocks, shop.products, CFG)
           .where(F.col("outlet_id") == 5).orderBy("rank").collect()]
    assert qty == [("Gouda", D("4.000")), ("Edam", D("2.000")), ("Goat herb", D("1.200")),
                   ("Brie", D("1.000")), ("Feta", D("0.500"))]


def test_message(shop):
    report = {r.outlet_id: r for r in wk.weekly_report(shop, CFG).collect()}
    text = report[5].caption
    assert "<b>1640.00 руб</b>" in text and "<b>-0.61%)</b>" in text
    assert "<b>102 руб</b>" in text and "<b>-10.53%)</b>" in text
    assert "1 Honey 500.00 руб\n2 Gouda 400.00 руб\n" in text
    assert "3 Goat herb 1.200 кг\n" in report[5].top_quantity
    assert "n/a" in report[4].caption
    assert [s.position for s in report[5].series] == [1, 2, 7]
