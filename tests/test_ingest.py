"""Incremental merges give the whole-input answer whatever the batch order,
resends and replays."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from tests.compare import key, rows_of_spark
from tillbook.config import DEFAULT_CONFIG
from tillbook.sources import loads, tables
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCKS, TRANSACTIONS, conform, shared_dir
from tillbook.streaming import ingest

UTC = dt.timezone.utc


def t(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Invented movements; some share an id (resends), some are late, some invalid.
LINES = [
    (1, 5, 10, t("2025-01-13 21:59:59"), "balance", "Gouda", D("100.00"), D("9.000"), D("1")),
    (2, 5, 10, t("2025-01-13 22:00:00"), "balance", "Gouda", D("100.00"), D("1.500"), D("1")),
    (3, 5, 20, t("2025-01-15 10:00:00"), "balance", "Шевр мини", D("50.00"), D("6.000"), D("1")),
    (4, 5, 30, t("2025-01-15 11:00:00"), "Balance", "Honey", D("25.00"), D("20.000"), D("1")),
    (5, None, 10, t("2025-01-16 10:00:00"), "balance", "Gouda", D("100.00"), D("1.000"), D("1")),
    (6, 4, 77, t("2025-01-16 10:00:00"), "balance", "Ghost", D("999.00"), D("1.000"), D("1")),
    (7, 4, 10, t("1970-01-01 00:00:05"), "balance", "Gouda", D("100.00"), D("2.000"), D("1")),
    (8, 4, 10, None, "balance", "Gouda", D("100.00"), D("2.000"), D("1")),
    (9, 4, 10, t("2025-01-16 10:00:00"), "balance", None, None, D("3.000"), D("1")),
]
BATCHES = [[0, 1, 2], [3, 4, 1], [5, 6, 7, 8, 0]]


@pytest.fixture(scope="module")
def dims(spark):
    stocks = spark.createDataFrame([(10, 1, 5), (20, 2, 5), (30, 3, 5), (10, 1, 5)], STOCKS)
    products = spark.createDataFrame([(1, "Gouda", "кг"), (2, "Шевр мини", "шт"), (3, "Honey", "шт")], PRODUCTS)
    return stocks, products


def frame(spark, idx):
    return spark.createDataFrame([LINES[i] for i in idx], TRANSACTIONS)


def test_daily_sales_merge_is_order_free_and_idempotent(spark, dims):
    stocks, products = dims
    root = tempfile.mkdtemp(prefix="daily-", dir=ingest_root(spark))
    table = ingest.DailySales(f"{root}/lines", f"{root}/daily", stocks, products, DEFAULT_CONFIG)
    for b in BATCHES + [BATCHES[1]]:
        table.merge(frame(spark, b))
    whole = ingest.daily_sales_of(
        ingest.sale_lines_of(frame(spark, range(len(LINES))), stocks, products).dropDuplicates(["transaction_id"]))
    got = sorted(rows_of_spark(table.read(spark)), key=key)
    assert got == sorted(rows_of_spark(whole.select(*ingest.DAILY_SALES_COLUMNS)), key=key)
    by_day = {(r[0], r[1]): r for r in got}
    assert by_day[(5, dt.date(2025, 1, 15))][2:] == (D("300.00"), 1, D("1.200"))
    assert (4, dt.date(1970, 1, 1)) in by_day


def test_totals_of_many_days_are_written_by_several_tasks(spark, dims):
    root = tempfile.mkdtemp(prefix="daily-", dir=ingest_root(spark))
    table = ingest.DailySales(f"{root}/lines", f"{root}/daily", *dims, DEFAULT_CONFIG)
    first = t("2025-01-01 10:00:00")
    table.merge(spark.createDataFrame([(i, 5, 10, first + dt.timedelta(days=i), *LINES[0][4:]) for i in range(40)], TRANSACTIONS))
    files = [f.rsplit("/", 1)[1] for f in spark.read.parquet(table.daily_path).inputFiles()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1


def test_clean_load_quarantines_once(spark):
    clean, bad = loads.split_transactions(frame(spark, [0, 1, 4, 6, 7, 8, 0]), dt.date(2025, 2, 24))
    reasons = dict((r.transaction_id, r.reason) for r in bad.collect())
    assert reasons == {5: "null_outlet", 7: "before_earliest_day", 8: "null_time"}
    assert sorted(r.transaction_id for r in clean.collect()) == [1, 2, 9]


def test_replayed_batches_are_set_aside_once(spark):
    root = tempfile.mkdtemp(prefix="aside-", dir=ingest_root(spark))
    clean = ingest.KeyedTable(f"{root}/clean", "transaction_id", "local_date")
    aside = ingest.quarantine_table(f"{root}/quarantine", "transaction_id")
    far = spark.createDataFrame([(70_000_008, *LINES[7][1:])], TRANSACTIONS)  # its id is in another range
    for batch in (frame(spark, [0, 4, 7]), far, frame(spark, [7, 6, 4, 0]), far):
        ingest.ingest_transactions(batch, clean, aside, dt.date(2025, 2, 24))
    assert sorted((r.transaction_id, r.reason) for r in aside.read(spark).collect()) == [
        (5, "null_outlet"), (7, "before_earliest_day"), (8, "null_time"), (70_000_008, "null_time")]
    assert [r.transaction_id for r in clean.read(spark).collect()] == [1]


def test_reconciliation_either_side_first(spark, dims):
    stocks, products = dims
    reports = spark.createDataFrame([(1, 5, t("2025-01-15 18:00:00"), D("400.00"), 4),
                                     (1, 5, t("2025-01-15 18:00:00"), D("400.00"), 4)], REPORTS)
    rec = ingest.Reconciliation(tempfile.mkdtemp(prefix="rec-", dir=ingest_root(spark)), stocks, products,
                                DEFAULT_CONFIG)
    rec.merge_lines(frame(spark, [2]))
    rec.merge_reports(reports)
    rec.merge_lines(frame(spark, [2, 1]))
    rows = {(r.outlet_id, r.local_date): r for r in rec.read(spark).collect()}
    day = rows[(5, dt.date(2025, 1, 15))]
    assert (day.reported_revenue, day.expected_revenue, day.reports, day.lines) == (D("400.00"), D("300.00"), 1, 1)
    assert day.deviation_pct == D("33.33")


def ingest_root(spark):
    return shared_dir(spark)


def test_reconciled_days_are_written_by_several_tasks(spark, dims):
    rec = ingest.Reconciliation(tempfile.mkdtemp(prefix="rec-", dir=ingest_root(spark)), *dims, DEFAULT_CONFIG)
    first = t("2025-01-01 10:00:00")
    rec.merge_reports(spark.createDataFrame([(i, 5, first + dt.timedelta(days=i), D("10.00"), 1) for i in range(40)], REPORTS))
    files = [f.rsplit("/", 1)[1] for f in spark.read.parquet(rec.target).inputFiles()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 1


def test_missing_columns_are_rejected(spark):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "x int"), TRANSACTIONS)


def test_merge_reads_only_the_days_of_the_batch(spark, dims):
    table = ingest.KeyedTable(f"{tempfile.mkdtemp(prefix='keyed-', dir=ingest_root(spark))}/lines", "transaction_id",
                              "local_date")
    day = dt.date(2025, 1, 15)
    lines = ingest.sale_lines_of(frame(spark, range(len(LINES))), *dims)
    assert len(table.merge(lines)) > 1
    assert table.merge(lines.where(lines.local_date == day)) == [day]
    assert table.read(spark).count() == lines.dropDuplicates(["transaction_id"]).count()
    stored = table.read(spark, [day])
    scan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "2025-01-15" in scan.split("PartitionFilters")[1]
    assert {r.local_date for r in stored.collect()} == {day}
    assert all(f"local_date={day}" in file for file in stored.inputFiles())  # other days are not even listed
    assert table.read(spark, [dt.date(2001, 1, 1)]) is None and table.read(spark, []) is None
    assert table.read(spark, [dt.date(2001, 1, 1), day]).count() == stored.count()


def test_compacted_copy_goes_on_where_the_table_stopped(spark):
    root = tempfile.mkdtemp(prefix="compact-", dir=ingest_root(spark))
    table = ingest.KeyedTable(f"{root}/lines", "transaction_id", "local_date")
    day = dt.date(2025, 1, 15)
    for i in range(5):
        table.merge(spark.createDataFrame([(i, day), (10 + i, day + dt.timedelta(days=i % 2))], "transaction_id long, local_date date"))
    assert len(table.read(spark).inputFiles()) > 2
    copy = table.compacted(spark, f"{root}/compacted")
    assert len(copy.read(spark).inputFiles()) == 2
    copy.merge(spark.createDataFrame([(3, day), (99, day)], "transaction_id long, local_date date"))
    assert sorted(r.transaction_id for r in copy.read(spark).collect()) == [*range(5), *range(10, 15), 99]
    assert table.read(spark).count() == 10


def test_unreadable_table_is_not_taken_for_an_empty_one(spark):
    root = tempfile.mkdtemp(prefix="broken-", dir=ingest_root(spark))
    table = ingest.KeyedTable(root, "transaction_id", "local_date")
    assert table.read(spark) is None
    with open(f"{root}/part-0.parquet", "wb") as f:  # deliberately not a Parquet file
        f.write(b"not a table" * 9)
    with pytest.raises(Exception):
        table.read(spark)


def test_load_for_an_earlier_date_leaves_nothing_of_a_later_one(spark):
    root = tempfile.mkdtemp(prefix="load-", dir=ingest_root(spark))
    raw = frame(spark, range(len(LINES)))
    found = []
    for name, load_date in (("later", dt.date(2025, 2, 24)), ("earlier", dt.date(2025, 1, 14)), ("again", dt.date(2025, 1, 14))):
        loads.load_transactions(raw, f"{root}/{name}/clean", f"{root}/{name}/quarantine", load_date)
        found.append([{r.transaction_id for r in spark.read.parquet(f"{root}/{name}/{part}").collect()}
                      for part in ("clean", "quarantine")])
    assert found[1] == found[2] and found[1][0] < found[0][0]
    assert all(not clean & bad and clean | bad == set(range(1, 10)) for clean, bad in found)
    with pytest.raises(Exception):  # a stored table is never overwritten
        loads.load_transactions(raw, f"{root}/later/clean", f"{root}/later/quarantine", dt.date(2025, 1, 14))


def test_long_backlog_takes_few_batches(spark):
    root = tempfile.mkdtemp(prefix="backlog-", dir=ingest_root(spark))
    schema = spark.range(1).schema
    seen = []
    for start in (0, 9):  # the second time, the stream goes on where it stopped
        spark.range(start, start + 9, 1, 9).write.mode("append").parquet(f"{root}/source")
        ingest.run_file_stream(spark, f"{root}/source", schema, f"{root}/progress",
                               lambda batch: seen.append([r.id for r in batch.collect()]))
    assert sorted(i for batch in seen for i in batch) == list(range(18))
    assert len(seen) <= 4


def test_merge_shuffles_each_row_once(spark, monkeypatch):
    """Copies within a batch, of a stored row and on a busy day are dropped where the rows are written."""
    monkeypatch.setattr(ingest, "_TASK_ROWS", 3)  # a day of eight rows is spread over several tasks
    table = ingest.KeyedTable(f"{tempfile.mkdtemp(prefix='once-', dir=ingest_root(spark))}/lines", "transaction_id", "local_date")
    day = dt.date(2025, 1, 15)
    rows = [(i % 8, day, f"line {i % 8}") for i in range(16)] + [(100, day + dt.timedelta(days=1), None)] * 2
    batch = spark.createDataFrame(rows, "transaction_id long, local_date date, name string")
    plans = []
    new = ingest.KeyedTable.new_rows
    monkeypatch.setattr(ingest.KeyedTable, "new_rows", lambda *args: plans.append(new(*args)) or plans[-1])
    assert sorted(table.merge(batch)) == [day, day + dt.timedelta(days=1)]
    table.merge(batch.union(spark.createDataFrame([(9, day, "line 9")], batch.schema)))
    assert sorted((r.transaction_id, r.name) for r in table.read(spark).collect()) == [
        *((i, f"line {i}") for i in range(8)), (9, "line 9"), (100, None)]
    for plan in plans:
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_tasks_of_a_merge_follow_its_rows(spark, monkeypatch):
    """More tasks than the session's usual number share many rows, stored ones included; few rows take no more."""
    table = ingest.KeyedTable(f"{tempfile.mkdtemp(prefix='tasks-', dir=ingest_root(spark))}/lines", "transaction_id", "local_date")
    first = dt.date(2025, 1, 1)
    batch = spark.createDataFrame([(i, first + dt.timedelta(days=i % 30)) for i in range(90)], "transaction_id long, local_date date")
    plans = []
    new = ingest.KeyedTable.new_rows
    monkeypatch.setattr(ingest.KeyedTable, "new_rows", lambda *args: plans.append(new(*args)) or plans[-1])
    table.merge(batch)
    monkeypatch.setattr(tables, "TASK_ROWS", 5)
    table.merge(batch)
    few, many = (plan._jdf.queryExecution().executedPlan().toString() for plan in plans)
    assert ", 36)" not in few and "hashpartitioning(local_date" in many and ", 36)" in many
    assert table.read(spark).count() == 90
