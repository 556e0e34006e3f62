"""Catalog units spelled unlike a known unit, on small invented rows."""

import datetime as dt
from decimal import Decimal as D

from tillbook.config import DEFAULT_CONFIG
from tillbook.operators import quality as qa
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCKS, TRANSACTIONS, Inputs

UTC = dt.timezone.utc


def t(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Invented catalog: exact, case and space variants, a Latin spelling, a null unit.
PRODUCTS_ROWS = [
    (1, "Gouda", "кг"), (2, "Brie", "Кг"), (3, "Feta", "кг "), (4, "Шевр мини", "Шт"),
    (5, "Honey", "kg"), (6, "Jam", None), (7, "Tea", " у п"), (8, "Nuts", "К г"),
]
STOCK_ROWS = [(10, 1, 5), (20, 2, 5), (30, 3, 5), (40, 4, 5), (50, 5, 5), (60, 6, 5), (70, 7, 5),
              (80, 8, 5), (20, 2, 5)]
# Invented movements: a resent line, a non-sale spelling, a null outlet, a line
# after the report date, a null price, an unknown stock and a null time.
LINE_ROWS = [
    (1, 5, 20, t("2025-01-10 10:00:00"), "balance", "Brie", D("100.00"), D("1.500"), D("1")),
    (1, 5, 20, t("2025-01-10 10:00:00"), "balance", "Brie", D("100.00"), D("1.500"), D("1")),
    (2, 5, 20, t("2025-01-10 11:00:00"), "Balance", "Brie", D("100.00"), D("1.000"), D("1")),
    (3, 5, 30, t("2025-01-11 10:00:00"), "balance", "Feta", D("50.00"), D("2.000"), D("1")),
    (4, None, 30, t("2025-01-11 10:00:00"), "balance", "Feta", D("50.00"), D("2.000"), D("1")),
    (5, 5, 40, t("2025-01-12 10:00:00"), "balance", "Шевр мини", D("30.00"), D("3.000"), D("1")),
    (6, 5, 50, t("2025-01-12 10:00:00"), "balance", "Honey", D("10.00"), D("1.000"), D("1")),
    (7, 5, 70, t("2025-01-12 10:00:00"), "balance", "Tea", D("5.00"), D("4.000"), D("1")),
    (8, 5, 20, t("2025-03-10 10:00:00"), "balance", "Brie", D("100.00"), D("1.000"), D("1")),
    (9, 5, 20, t("2025-01-13 10:00:00"), "balance", "Brie", None, D("1.000"), D("1")),
    (10, 5, 99, t("2025-01-13 10:00:00"), "balance", "Ghost", D("9.00"), D("1.000"), D("1")),
    (11, 5, 20, None, "balance", "Brie", D("100.00"), D("1.000"), D("1")),
    (12, 5, 10, t("2025-01-13 10:00:00"), "balance", "Gouda", D("80.00"), D("1.000"), D("1")),
    (13, 5, 80, t("2025-02-24 21:30:00"), "balance", "Nuts", D("10.00"), D("0.500"), D("1")),
]


def brute_force(cfg=DEFAULT_CONFIG):
    def fold(u):
        return "".join(u.split()).lower()

    product_of = {s: p for s, p, _ in STOCK_ROWS}
    tz = dt.timezone(dt.timedelta(hours=2))  # Europe/Chisinau in winter, all invented times are winter
    lines = {}
    for row in LINE_ROWS:
        lines.setdefault(row[0], row)
    out = []
    for pid, name, unit in PRODUCTS_ROWS:
        if unit is None or unit in cfg.known_units:
            continue
        known = next((k for k in cfg.known_units if k.lower() == fold(unit)), None)
        count, revenue, lost = 0, D("0"), 0
        for lid, outlet, stock, ts, kind, lname, price, qty, _ in lines.values():
            if (kind != cfg.sale_type or outlet is None or ts is None or product_of.get(stock) != pid
                    or ts.astimezone(tz).date() > cfg.as_of):
                continue
            count += 1
            revenue += price * qty if price is not None else 0
            after = "кг" if lname.startswith("Шевр") else unit
            lost += after != cfg.weight_unit and fold(after) == cfg.weight_unit
        out.append((pid, name, unit, known, count, revenue.quantize(D("0.01")), lost))
    return sorted(out)


def test_unit_spelling_audit_matches_brute_force(spark):
    empty = spark.createDataFrame([], REPORTS)
    inputs = Inputs(spark.createDataFrame(LINE_ROWS, TRANSACTIONS), empty,
                    spark.createDataFrame(STOCK_ROWS, STOCKS), spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS))
    got = sorted(tuple(r) for r in qa.unit_spelling_audit(inputs).collect())
    want = brute_force()
    assert got == want
    assert [(r[0], r[3], r[4], r[6]) for r in want] == [
        (2, "кг", 2, 2), (3, "кг", 1, 1), (4, "шт", 1, 0), (5, None, 1, 0), (7, "уп", 1, 0), (8, "кг", 1, 1)]
