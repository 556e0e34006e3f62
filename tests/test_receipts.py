"""Receipts are put together from their parts, whatever midnights they cross and in whatever order lines arrive."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from tillbook.operators.sequences import receipt_totals
from tillbook.sources import tables
from tillbook.streaming.receipts import LiveReceipts


def t(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_receipts_shuffle_each_line_once(spark):
    """Invented lines: receipts within a day, over one midnight and over two, each put together from its parts."""
    minute = dt.timedelta(minutes=1)
    begins = {5: [(t("2025-01-13 10:00:00"), 3), (t("2025-01-13 12:00:00"), 1), (t("2025-01-13 23:58:00"), 5),
                  (t("2025-01-14 09:00:00"), 2), (t("2025-01-14 11:00:00"), 2)],
              6: [(t("2025-01-13 23:00:00"), 1600), (t("2025-01-15 09:00:00"), 1)]}
    moments = [(outlet, begin + i * minute) for outlet, receipts in begins.items() for begin, n in receipts for i in range(n)]
    rows = [(i, outlet, 10, at, "balance", "Gouda", D("100.00"), D("1.500"), D("1")) for i, (outlet, at) in enumerate(moments)]
    lines = spark.createDataFrame(rows, tables.TRANSACTIONS)
    expected = {(outlet, begin.replace(tzinfo=None), (begin + (n - 1) * minute).replace(tzinfo=None), n, n * D("150.00000"))
                for outlet, receipts in begins.items() for begin, n in receipts}
    totals = receipt_totals(lines, len(rows))
    assert {tuple(r) for r in totals.collect()} == expected
    plan = totals._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert sum("Exchange hashpartitioning(outlet_id" in line and "_day" in line and "Reused" not in line for line in plan) == 1
    stocks, products = spark.createDataFrame([(10, 1, 5)], tables.STOCKS), spark.createDataFrame([(1, "Gouda", "кг")], tables.PRODUCTS)
    live = LiveReceipts(tempfile.mkdtemp(prefix="receipts-", dir=tables.shared_dir(spark)), stocks, products)
    for part in (1, 0, 1):  # out of order, one part twice
        live.merge(lines.where(lines.transaction_id % 2 == part))
    assert {tuple(r) for r in live.read(spark).collect()} == expected
