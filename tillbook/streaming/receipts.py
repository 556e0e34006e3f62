"""Receipts kept current while sale lines arrive in any order.

A late line may extend a receipt or join two into one, also across midnight. Each
batch therefore rebuilds the receipts of the days it touches, and of the days
that are joined to them by an open receipt, from the stored lines. Replaying a
batch rebuilds the same days again, so the result is exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.timecols import local_date
from tillbook.operators.sequences import receipt_totals
from tillbook.streaming.ingest import KeyedTable, replace_days, sale_days_of, sale_lines_at, stored_positions

RECEIPT_COLUMNS = ["outlet_id", "started", "ended", "lines", "revenue"]
_LINE_COLUMNS = ["transaction_id", "outlet_id", "local_date", "transaction_datetime", "transaction_product_price", "product_qty"]


class LiveReceipts:
    """``lines`` stores the sale lines by id; ``target`` holds one row per receipt, by the local day it started."""

    def __init__(self, root: str, stocks: DataFrame, products: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 gap_seconds: int = 120):
        self.lines = KeyedTable(f"{root}/sale_lines", "transaction_id", "local_date")
        self.target = f"{root}/receipts"
        self.positions, self.cfg, self.gap_seconds = stored_positions(stocks, products), cfg, gap_seconds

    def merge(self, batch: DataFrame) -> None:
        lines = sale_lines_at(batch, self.positions, self.cfg).select(*_LINE_COLUMNS)
        days = self.lines.merge(lines, sale_days_of(batch, self.cfg))
        if self.lines.read(batch.sparkSession, days) is not None:
            self._rebuild(batch.sparkSession, self._joined(batch.sparkSession, set(days)))

    def _joined(self, spark: SparkSession, days: set[dt.date]) -> set[dt.date]:
        """``days`` and all further days that share a receipt with them."""
        edge = days
        while edge:
            beside = {d + dt.timedelta(days=step) for d in edge for step in (-1, 1)} - days
            ends = (self.lines.read(spark, sorted(edge | beside)).groupBy("outlet_id", "local_date")
                    .agg(F.min("transaction_datetime").alias("first"), F.max("transaction_datetime").alias("last")))
            order = Window.partitionBy("outlet_id").orderBy("local_date")
            open_ = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) <= self.gap_seconds * 1_000_000
            pairs = (ends.select("local_date", F.lag("local_date").over(order).alias("before"), open_.alias("open"))
                     .where("open").select("local_date", "before").distinct().collect())
            edge = {d for pair in pairs if pair.local_date in edge or pair.before in edge for d in pair} - days
            days = days | edge
        return days

    def _rebuild(self, spark: SparkSession, days: set[dt.date]) -> None:
        lines = self.lines.read(spark, sorted(days))
        receipts = (receipt_totals(lines, lines.count(), self.gap_seconds)
                    .select(*RECEIPT_COLUMNS, local_date(F.col("started"), self.cfg.tz).alias("local_date")))
        # A day may have lost its last receipt to the day before: an empty row makes sure that it is replaced.
        kept = spark.createDataFrame([(d,) for d in sorted(days)], "local_date date").select(
            *[F.lit(None).cast(receipts.schema[c].dataType).alias(c) for c in RECEIPT_COLUMNS], "local_date")
        replace_days(receipts.union(kept), self.target)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.target).where(F.col("outlet_id").isNotNull()).select(*RECEIPT_COLUMNS)
