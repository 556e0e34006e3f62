"""Receipts, price runs and stock figures worked out by hand, on invented rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import assortment, quality, sequences, stock_flow, stock_ledger
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCK_LEDGER, STOCKS, TRANSACTIONS, Inputs

CFG = DEFAULT_CONFIG.with_as_of("2025-02-24")  # shops are two hours ahead of UTC


def t(text):
    return dt.datetime.fromisoformat(text)


def utc(text):
    return t(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shop(spark):
    """Inputs made of sale lines (id, outlet, stock, time, price) and reports (id, outlet, time, purchases)."""
    stocks = spark.createDataFrame([(10, 1, 5), (10, 1, 5), (20, 9, 5), (30, None, 5)], STOCKS)
    products = spark.createDataFrame([(1, "Gouda", "кг")], PRODUCTS)

    def make(lines, reports=()):
        return Inputs(
            spark.createDataFrame([(i, outlet, stock, utc(at), "balance", "Gouda", price and D(price), D(2), None)
                                   for i, outlet, stock, at, price in lines], TRANSACTIONS),
            spark.createDataFrame([(i, outlet, utc(at), D(1), n) for i, outlet, at, n in reports], REPORTS),
            stocks, products)

    return make


@pytest.fixture(scope="module")
def ledger(spark):
    def make(rows):
        return spark.createDataFrame([(i, 5, stock, utc(at), kind, quantity and D(quantity), after and D(after))
                                      for i, stock, at, kind, quantity, after in rows], STOCK_LEDGER)

    return make


def test_receipts_end_after_more_than_two_minutes_and_may_cross_midnight(shop):
    lines = [(1, 5, 10, "2025-02-10 21:59:00", 1), (2, 5, 10, "2025-02-10 22:00:50", 1),
             (3, 5, 10, "2025-02-10 22:02:50", 1),  # exactly 120 s later: the same receipt
             (4, 5, 10, "2025-02-10 22:04:51", 1), (4, 5, 10, "2025-02-10 22:04:51", 1),
             (5, 4, 10, "2025-02-10 21:59:59", 1), (6, 4, 10, "2025-02-10 22:00:10", 1)]
    reports = [(1, 5, "2025-02-10 12:00:00", 3), (1, 5, "2025-02-10 12:00:00", 3), (2, 5, "2025-02-10 20:00:00", 4)]
    rows = sequences.receipt_sessions(shop(lines, reports), CFG).collect()
    first, second = dt.date(2025, 2, 10), dt.date(2025, 2, 11)
    assert {tuple(r) for r in rows} == {(5, first, 1, 7), (5, second, 1, None), (4, first, 1, None), (4, second, 0, None)}


def test_a_return_to_an_old_price_is_a_run_of_its_own(shop):
    lines = [(1, 5, 10, "2025-02-10 10:00:00", 10), (2, 5, 10, "2025-02-11 10:00:00", 10),
             (3, 5, 10, "2025-02-11 11:00:00", 12), (4, 5, 10, "2025-02-13 10:00:00", 12),
             (5, 5, 10, "2025-02-13 10:00:00", 10),  # ids decide between lines of one second
             (6, 5, 10, "2025-02-14 10:00:00", 10), (7, 5, 10, "2025-02-14 11:00:00", None)]
    rows = sequences.price_change_log(shop(lines), CFG).orderBy("valid_from").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (t("2025-02-10 10:00:00"), t("2025-02-11 10:00:00"), D(10), 2),
        (t("2025-02-11 11:00:00"), t("2025-02-13 10:00:00"), D(12), 2),
        (t("2025-02-13 10:00:00"), t("2025-02-14 10:00:00"), D(10), 2)]


def test_lines_without_a_known_position_or_product(shop):
    at = "2025-02-10 10:00:00"
    lines = [(1, 5, 10, at, 1), (2, 5, None, at, 3), (3, 5, 77, at, 4), (3, 5, 77, at, 4), (4, 5, 20, at, 5),
             (5, 5, 30, at, None), (6, None, 77, at, None)]
    rows = quality.orphan_sale_lines(shop(lines), CFG).collect()
    assert {tuple(r) for r in rows} == {(5, "no_stock", 2, D(14)), (5, "no_product", 2, D(10)), (None, "no_stock", 1, D(0))}


def test_closing_balance_is_the_last_known_one_of_the_day(spark):
    rows = [(i, outlet, stock, utc(at), "supply", None, None, D(1), after and D(after)) for i, outlet, stock, at, after in [
        (1, 5, 10, "2025-02-24 21:59:59", 3), (2, 6, 10, "2025-02-24 21:59:59", 4),  # a tie goes to the larger id
        (3, 5, 10, "2025-02-24 22:00:00", 9),  # already the next local day
        (4, 5, 20, "2025-02-20 10:00:00", 7), (5, 5, 20, "2025-02-21 10:00:00", None), (6, 5, 30, "2025-02-21 10:00:00", None)]]
    found = quality.closing_stock_balance(spark.createDataFrame(rows, TRANSACTIONS), CFG).collect()
    assert {tuple(r) for r in found} == {(10, 6, t("2025-02-24 21:59:59"), D(4)), (20, 5, t("2025-02-20 10:00:00"), D(7))}


def test_balances_that_movements_do_not_explain(ledger):
    rows = ledger([
        (1, 10, "2025-02-10 08:00:00", "supply", 5, 5), (2, 10, "2025-02-10 09:00:00", "balance", 2, None),
        (3, 10, "2025-02-10 10:00:00", "balance", 1, 2), (4, 10, "2025-02-10 11:00:00", "supply", 1, 4),
        (5, 10, "2025-02-10 12:00:00", "Balance", 1, 3),  # an unknown type: nothing can be expected
        (6, 10, "2025-02-10 13:00:00", "write_off", 1, 5), (7, 10, "2025-02-11 08:00:00", "balance", None, None),
        (8, 10, "2025-02-12 08:00:00", "balance", 1, 1),  # an unknown quantity lies between two balances
        (9, 10, "2025-02-14 08:00:00", "inventory", -1, 3)])
    found = stock_ledger.balance_audit(rows).select("movement_id", "expected_balance", "difference").collect()
    assert {tuple(r) for r in found} == {(4, D(3), D(1)), (6, D(2), D(3)), (9, D(0), D(3))}


def test_monthly_statement_and_days_of_cover(ledger, shop):
    inputs = shop([(1, 5, 10, "2025-02-10 10:00:00", 1)])
    rows = ledger([
        (1, 10, "2025-01-10 08:00:00", "supply", 10, 10), (2, 10, "2025-01-31 21:00:00", "balance", 3, 7),
        (3, 10, "2025-01-31 22:30:00", "return", 1, 8),  # February has begun in the shops
        (4, 10, "2025-02-17 21:59:00", "balance", 2, None), (5, 10, "2025-02-17 22:00:00", "balance", 4, None),
        (6, 10, "2025-02-20 08:00:00", "inventory", -1, 5), (7, 77, "2025-02-20 08:00:00", "write_off", 1, 2)])
    report = stock_ledger.turnover_report(rows, inputs.stocks, inputs.products, CFG).collect()
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert {tuple(r) for r in report} == {
        (january, 10, 5, "Gouda", None, D(10), D(0), D(0), D(3), D(0), D(7), None),
        (february, 10, 5, "Gouda", D(7), D(0), D(1), D(-1), D(6), D(0), D(5), D(4)),
        (february, 77, None, None, None, D(0), D(0), D(0), D(0), D(1), D(2), None)}
    cover = stock_ledger.stock_cover(rows, inputs.stocks, inputs.products, CFG).collect()
    assert {tuple(r) for r in cover} == {(10, 5, "Gouda", D(5), D(4), D("8.8")), (77, None, None, D(2), D(0), None)}


def test_ageing_stock_sells_the_oldest_first(spark):
    rows = [(1, 5, 10, utc("2025-02-01 08:00"), "supply", D(10), D(10)),
            (2, 5, 10, utc("2025-02-14 08:00"), "supply", D(20), None),
            (3, 5, 10, utc("2025-02-20 08:00"), "balance", D(7), None),  # one a day
            (4, 5, 20, utc("2025-01-01 08:00"), "supply", D(5), D(5)),  # never sold
            (5, 5, 30, utc("2025-02-01 08:00"), "supply", D(4), D(10)),  # behind 6 that were there before
            (6, 5, 30, utc("2025-02-23 08:00"), "balance", D(7), None),  # the old stock and one more
            (7, 5, 40, utc("2025-02-24 23:00"), "supply", D(9), None)]  # on the next local day
    stocks = spark.createDataFrame([(10, 1, 5), (10, 1, 5), (20, None, 5)], STOCKS)
    products = spark.createDataFrame([(1, "Gouda", "кг")], PRODUCTS)
    found = stock_flow.ageing_stock(spark.createDataFrame(rows + rows[:2], STOCK_LEDGER), stocks, products, CFG)
    assert sorted(tuple(r) for r in found.drop("product_name").collect()) == [
        (10, 1, 5, 23, D(3), 3.0, 0.0), (10, 2, 5, 10, D(20), 23.0, 3.0), (20, 4, 5, 54, D(5), None, 5.0),
        (30, 5, None, 23, D(3), 3.0, 0.0)]
    assert {r.product_name for r in found.where("stock_id = 10").collect()} == {"Gouda"}


def test_product_classes(spark):
    def line(i, stock, weeks_ago, price, quantity=D(1)):
        at = utc("2025-02-24 10:00") - dt.timedelta(weeks=weeks_ago)
        return i, 5, stock, at, "balance", "Gouda", price and D(price), quantity, None

    lines = [line(i, 1, i, 40) for i in range(12)]  # 480 of 600, every week
    lines += [line(20 + i, 2, 2 * i, 15) for i in range(6)]  # begins at 80 percent, every second week
    lines += [line(30, 3, 4, 30), line(31, 4, 4, None), line(32, 5, 4, 9, D(-1))]
    lines += [line(40, 3, 12, 5000)]  # too long ago
    inputs = Inputs(spark.createDataFrame(lines + lines[:3], TRANSACTIONS), spark.createDataFrame([], REPORTS),
                    spark.createDataFrame([(i, i, 5) for i in range(1, 6)], STOCKS),
                    spark.createDataFrame([(i, "Gouda", "кг") for i in range(1, 6)], PRODUCTS))
    found = {r.product_id: (r.revenue, r.value_class, r.variation and round(r.variation, 3), r.demand_class)
             for r in assortment.product_classes(inputs, CFG).collect()}
    assert found == {1: (D(480), "A", 0.0, "X"), 2: (D(90), "B", 1.0, "Y"), 3: (D(30), "C", 3.317, "Z"),
                     4: (D(0), "C", 3.317, "Z"), 5: (D(-9), "C", None, "Z")}
