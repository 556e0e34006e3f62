"""Incremental ingestion: keyed merges, per-day refreshes and file streams.

Every batch, whether a file-stream micro-batch or a batch handed over by a
caller, goes through the same idempotent steps:

1. drop ids already stored, with an anti-join against the stored partitions
   of the batch's days (copies of a row have the same day), then append the
   new rows;
2. recompute the derived per-day tables for every day the batch holds from
   the stored rows, and replace just those day partitions.

Replaying a batch after a failure (Structured Streaming replays the last
uncommitted micro-batch) appends nothing, and step 2 recomputes the same
days again, so the result is exactly once. Stream progress (which files were
read) lives in the query's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even, sum0
from tillbook.functions.packs import apply_pack_rules
from tillbook.functions.timecols import local_date
from tillbook.operators import quality as qa
from tillbook.operators import sales as sal
from tillbook.sources import loads
from tillbook.sources.tables import spread, stored

_TASK_ROWS = 1_000_000  # of one partition that a task merges, about


@dataclass(frozen=True)
class KeyedTable:
    """A stored table holding one row per ``key``, partitioned by ``partition``.

    Rows that share a key are identical copies, so a batch is reduced to
    distinct rows before it is merged.
    """

    path: str
    key: str
    partition: str

    def read(self, spark: SparkSession, values: list | None = None) -> DataFrame | None:
        """The stored table, or only its partitions for ``values``; None if nothing is stored there yet.

        Of the other partitions, not even the files are listed, so a batch costs the
        same however long the history is.
        """
        reader, path = spark.read, self.path
        if values is not None:
            reader = reader.option("basePath", self.path)
            path = f"{self.path}/{self.partition}={{{','.join(map(str, values))}}}"
        try:
            table = reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no such folder, or no file in it
                return None
            raise
        if values is not None:
            table = table.where(F.col(self.partition).isin(values))
        return table

    def merge(self, batch: DataFrame, touched: DataFrame | None = None) -> list:
        """Append the rows of ``batch`` whose key is not stored yet; return the partition values it touches.

        The batch is read twice, first only for its partition values: that costs
        less than to store a copy of it. Where joins make it costly to read,
        ``touched`` may give the values instead; it may hold more than the batch.

        Copies share a partition. So rows are shuffled once, by partition, and meet
        their copies and the stored keys where they are written. A partition with
        very many rows is spread over several tasks by key, and the number of tasks
        follows the number of rows. Of the stored table, only the partitions that the
        batch touches are read.
        """
        sizes = ((batch if touched is None else touched).where(F.col(self.partition).isNotNull())
                 .groupBy(self.partition).count().collect())
        values = [r[0] for r in sizes]
        tasks = max((math.ceil(r[1] / _TASK_ROWS) for r in sizes), default=1)
        known = self.read(batch.sparkSession, values)
        rows = sum(r[1] for r in sizes) + (0 if known is None else known.count())
        new = self.new_rows(batch, known, tasks, rows)
        new.write.mode("append").partitionBy(self.partition).parquet(self.path)
        return values

    def new_rows(self, batch: DataFrame, known: DataFrame | None, tasks: int, size: int) -> DataFrame:
        """One row of ``batch`` for every key that is not ``known``, each partition in at most ``tasks`` tasks.

        ``size`` is the number of rows in both."""
        rows = batch.withColumn("_stored", F.lit(False))
        if known is not None:
            rows = rows.unionByName(known.select(self.key, self.partition, F.lit(True).alias("_stored")),
                                    allowMissingColumns=True)
        share = [self.partition, "_share"]
        first = F.row_number().over(Window.partitionBy(*share, self.key).orderBy(F.desc("_stored")))
        return (spread(rows.withColumn("_share", F.pmod(F.hash(self.key), F.lit(tasks))), size, *share)
                .withColumn("_first", first).where((F.col("_first") == 1) & ~F.col("_stored")).select(*batch.columns))

    def compacted(self, spark: SparkSession, path: str) -> KeyedTable:
        """A copy of the table in the new folder ``path``, with few files in each partition.

        Every batch adds a file to each partition that it touches, so late rows
        leave many small ones. Copy the table between two batches and go on with
        the copy; a copy that was cut off is left alone, and made anew elsewhere.
        """
        loads.write_new(self.read(spark), path, self.partition)
        return replace(self, path=path)


# --- clean tables -----------------------------------------------------------

_ID_RANGE = 10_000_000


def quarantine_table(path: str, key: str) -> KeyedTable:
    """Rows set aside. Parted by ranges of ids, which every row has: a batch reads only
    the ranges that it holds, however many rows broke the same rules before."""
    return KeyedTable(path, key, "id_range")


def _set_aside(bad: DataFrame, quarantine: KeyedTable) -> None:
    quarantine.merge(bad.withColumn("id_range", F.floor(F.col(quarantine.key) / _ID_RANGE)))


def ingest_transactions(batch: DataFrame, clean: KeyedTable, quarantine: KeyedTable, load_date: dt.date,
                        cfg: ReportConfig = DEFAULT_CONFIG) -> None:
    """Merge one batch of raw movements into the clean table and a ``quarantine_table``."""
    good, bad = loads.sort_out_transactions(batch, load_date, cfg)
    clean.merge(good)
    _set_aside(bad, quarantine)


def ingest_reports(batch: DataFrame, clean: KeyedTable, quarantine: KeyedTable, load_date: dt.date,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> None:
    """Merge one batch of raw reports into the clean table and a ``quarantine_table``."""
    good, bad = loads.sort_out_reports(batch, load_date, cfg)
    clean.merge(good)
    _set_aside(bad, quarantine)


def _sales_of(batch: DataFrame, cfg: ReportConfig) -> DataFrame:
    lines = sal.filter_sale_type(batch.where(F.col("outlet_id").isNotNull()
                                             & F.col("transaction_datetime").isNotNull()), cfg.sale_type)
    return lines.withColumn("local_date", local_date(F.col("transaction_datetime"), cfg.tz))


def sale_lines_of(batch: DataFrame, stocks: DataFrame, products: DataFrame,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale lines of a raw batch with their unit and local day (no date validity rule)."""
    return sale_lines_at(batch, sal.stock_products(stocks, products), cfg)


def sale_lines_at(batch: DataFrame, positions: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Like ``sale_lines_of``, for stock positions whose product's unit is known already."""
    return _sales_of(batch, cfg).join(positions, "stock_id").select(*sal.SALE_COLUMNS, "local_date")


def stored_positions(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """The unit of every stock position with a known product, worked out once for all batches.

    Spark sees the size of what is stored. So it can send few positions to the lines,
    where it would shuffle the lines to a join whose size it can't tell.
    """
    return stored(sal.stock_products(stocks, products).select("stock_id", "product_unit"), "positions")


def sale_days_of(batch: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The local days of a raw batch's sales. Those without a known product are included: that saves the joins."""
    return _sales_of(batch, cfg).select("local_date")


# --- per-day tables -----------------------------------------------------------

DAILY_SALES_COLUMNS = ["outlet_id", "local_date", "expected_revenue", "lines", "quantity_kg"]

_LINE_VALUE = ["transaction_id", "outlet_id", "local_date", "transaction_product_price", "product_qty"]
_DAILY_SALES_INPUT = [*_LINE_VALUE, "transaction_product_name", "product_unit"]


def daily_sales_of(lines: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and local day: expected revenue, line count and weight sold in the weight unit."""
    revenue = sal.line_revenue()
    packed = apply_pack_rules(lines.withColumn("revenue", revenue), cfg.pack_rules)
    is_weight = F.col("product_unit") == F.lit(cfg.weight_unit)
    return packed.groupBy("outlet_id", "local_date").agg(
        round_even(sum0("revenue"), 2).alias("expected_revenue"),
        F.count(F.lit(1)).alias("lines"),
        sum0(F.when(is_weight, F.col("product_qty"))).cast("decimal(18,3)").alias("quantity_kg"))


def replace_days(df: DataFrame, path: str) -> None:
    loads.write_replacing(df, path, "local_date")


def replace_day_totals(df: DataFrame, path: str) -> None:
    """Replace days of one row per outlet. Making the files takes the time, so all cores share them."""
    loads.write_replacing(df, path, "local_date", df.sparkSession.sparkContext.defaultParallelism)


class DailySales:
    """Per-outlet, per-day sale totals kept current by merging batches of movements.

    ``lines`` stores the sale lines by id; ``daily`` is the result table.
    """

    def __init__(self, lines_path: str, daily_path: str, stocks: DataFrame, products: DataFrame,
                 cfg: ReportConfig = DEFAULT_CONFIG):
        self.lines = KeyedTable(lines_path, "transaction_id", "local_date")
        self.daily_path = daily_path
        self.positions, self.cfg = stored_positions(stocks, products), cfg

    def merge(self, batch: DataFrame) -> None:
        spark = batch.sparkSession
        lines = sale_lines_at(batch, self.positions, self.cfg).select(*_DAILY_SALES_INPUT)
        days = self.lines.merge(lines, sale_days_of(batch, self.cfg))
        lines = self.lines.read(spark, days)
        if lines is not None:
            replace_day_totals(daily_sales_of(lines, self.cfg), self.daily_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.daily_path).select(*DAILY_SALES_COLUMNS)


class Reconciliation:
    """Daily reported against expected revenue, fed by two independent batch sources.

    Only days up to ``as_of`` are kept (and, with ``first_day``, only days
    from it on); rows outside are ignored before anything is stored.
    """

    def __init__(self, root: str, stocks: DataFrame, products: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 first_day: dt.date | None = None):
        self.lines = KeyedTable(f"{root}/sale_lines", "transaction_id", "local_date")
        self.reports = KeyedTable(f"{root}/reports", "report_id", "local_date")
        self.target = f"{root}/reconciliation"
        self.positions, self.cfg, self.first_day = stored_positions(stocks, products), cfg, first_day

    def _in_range(self, rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("local_date") <= F.lit(self.cfg.as_of))
        if self.first_day is not None:
            rows = rows.where(F.col("local_date") >= F.lit(self.first_day))
        return rows

    def merge_lines(self, batch: DataFrame) -> None:
        lines = self._in_range(sale_lines_at(batch, self.positions, self.cfg)).select(*_LINE_VALUE)
        self.refresh(batch.sparkSession, self.lines.merge(lines, self._in_range(sale_days_of(batch, self.cfg))))

    def merge_reports(self, batch: DataFrame) -> None:
        rows = self._in_range(batch.withColumn("local_date", local_date(F.col("report_datetime"), self.cfg.tz)))
        self.refresh(batch.sparkSession, self.reports.merge(rows))

    def refresh(self, spark: SparkSession, days: list[dt.date]) -> None:
        days = [d for d in days if d <= self.cfg.as_of]
        if not days:
            return
        reports = self.reports.read(spark, days)
        lines = self.lines.read(spark, days)
        if reports is None and lines is None:
            return
        day_reports = (reports.groupBy("outlet_id", "local_date")
                       .agg(sum0("report_revenue").alias("reported_exact"), F.count(F.lit(1)).alias("reports"))
                       if reports is not None else None)
        day_lines = (lines.groupBy("outlet_id", "local_date")
                     .agg(sum0(sal.line_revenue()).alias("expected_exact"), F.count(F.lit(1)).alias("lines"))
                     if lines is not None else None)
        if day_reports is None:
            day_reports = day_lines.select("outlet_id", "local_date", F.lit(None).cast("decimal(28,2)")
                                           .alias("reported_exact"), F.lit(None).cast("bigint").alias("reports")) \
                .where(F.lit(False))
        if day_lines is None:
            day_lines = day_reports.select("outlet_id", "local_date", F.lit(None).cast("decimal(35,5)")
                                           .alias("expected_exact"), F.lit(None).cast("bigint").alias("lines")) \
                .where(F.lit(False))
        replace_day_totals(qa.reconcile(day_reports, day_lines), self.target)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.target).select(
            "outlet_id", "local_date", "reported_revenue", "expected_revenue", "deviation_pct", "reports", "lines")


def current_week_totals(rec: Reconciliation, spark: SparkSession) -> DataFrame:
    """Running reported and expected revenue and customers of the week ending ``as_of``.

    Reads the stored rows of the week's seven days only (partition pruning)
    and sums them per outlet; outlets with a report or a line in the week.
    """
    cfg = rec.cfg
    days = [cfg.week_start + dt.timedelta(days=i) for i in range(cfg.window_days)]
    stored_reports, stored_lines = rec.reports.read(spark, days), rec.lines.read(spark, days)
    reports = (stored_reports.groupBy("outlet_id").agg(
        sum0("report_revenue").alias("reported_exact"), sum0("report_purchases").alias("customers"))
        if stored_reports is not None else
        spark.createDataFrame([], "outlet_id bigint, reported_exact decimal(28,2), customers bigint"))
    lines = (stored_lines.groupBy("outlet_id").agg(sum0(sal.line_revenue()).alias("expected_exact"))
             if stored_lines is not None else
             spark.createDataFrame([], "outlet_id bigint, expected_exact decimal(35,5)"))
    joined = reports.join(lines, "outlet_id", "full_outer")
    return joined.select(
        "outlet_id",
        round_even(F.coalesce("reported_exact", F.lit(0)), 2).alias("reported_revenue"),
        round_even(F.coalesce("expected_exact", F.lit(0)), 2).alias("expected_revenue"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


# --- file streams -------------------------------------------------------------

def run_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
                    handle: Callable[[DataFrame], None], files_per_batch: int = 1, name: str | None = None,
                    most_batches: int = 2) -> None:
    """Process every file present in ``source_dir`` that the checkpoint has not seen, then stop.

    Runs with the ``availableNow`` trigger in micro-batches of
    ``files_per_batch`` files. Late rows make nearly every batch touch most days
    and read what is stored for them. So a long backlog is worked off in larger
    batches, ``most_batches`` at most: otherwise the history would be read again
    for every few files. Calling it again later (a restart) resumes from the
    checkpoint and reads only new files.
    """
    present = len(spark.read.schema(schema).parquet(source_dir).inputFiles())
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max(files_per_batch, math.ceil(present / most_batches)))
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, _batch_id: handle(df))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
