"""The whole weekly job: KPIs, rankings, chart series and message per outlet.

One plan per ``as_of``: the week's sale lines are aggregated once per outlet
and product name, and that aggregate feeds both rankings and the expected
revenue; the reports are aggregated once per outlet and calendar week for all
report KPIs. The result is published to an outbox table partitioned by
``as_of``; writing replaces only the partitions being written, so a rerun of
a date leaves one row per outlet and keeps every other date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even
from tillbook.operators import kpis as kp
from tillbook.operators import sales as sal
from tillbook.operators import summary as sm
from tillbook.operators import weekdays as wd
from tillbook.sources.tables import Inputs, shared_dir

REPORT_COLUMNS = [
    "outlet_id", "as_of", "reported_revenue", "expected_revenue", "customers", "avg_receipt",
    "baseline_receipt", "revenue_deviation_pct", "receipt_deviation_pct", "top_revenue", "top_quantity",
    "series", "caption", "parse_mode",
]

OUTBOX_COLUMNS = ["outlet_id", "as_of", "caption", "parse_mode", "series"]


def week_sales(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet with a current-week sale line: expected revenue and both ranking texts."""
    prepared = sal.prepare_sales(inputs.transactions, inputs.stocks, inputs.products, cfg)
    return sm.sales_summary(sal.product_week_totals(prepared, cfg), cfg)


def ranking_text(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet with a current-week sale line: both rankings as message lines."""
    return week_sales(inputs, cfg).select("outlet_id", *sm.TEXTS)


def weekly_report(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One message row per outlet for the week ending ``cfg.as_of``."""
    sales = week_sales(inputs, cfg).withColumn("expected_revenue", round_even(F.col("expected_exact"), 2))
    kpis = kp.kpis_from(kp.report_kpis(inputs.reports, cfg), sales, sm.TEXTS)
    series = sm.series_from(wd.weekday_comparison(inputs.reports, cfg))
    return assemble_report(kpis.withColumn("as_of", F.lit(cfg.as_of)), series, ("outlet_id",), cfg)


def assemble_report(kpis: DataFrame, series: DataFrame, keys: tuple[str, ...],
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Message rows: one per row of ``kpis`` (which has ``as_of`` and the ranking texts),
    with the chart series joined on ``keys``; an outlet without them gets empty ones."""
    rows = kpis.join(series, list(keys), "left")
    rows = rows.withColumns({
        "top_revenue": F.coalesce("top_revenue", F.lit("")),
        "top_quantity": F.coalesce("top_quantity", F.lit("")),
        "series": F.coalesce("series", F.array().cast(sm.SERIES_TYPE)),
    })
    rows = rows.withColumns({
        "caption": sm.caption(rows, cfg),
        "parse_mode": F.lit(cfg.labels.parse_mode),
    })
    return rows.select(*REPORT_COLUMNS)


def summary_text(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One ready-to-send HTML caption per outlet."""
    return weekly_report(inputs, cfg).select("outlet_id", "caption")


def write_partitions(df: DataFrame, path: str, partition: str = "as_of") -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds."""
    (df.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .parquet(path))


def read_partitions(spark: SparkSession, path: str, columns: list[str], days: list[dt.date] | None = None,
                    partition: str = "as_of") -> DataFrame:
    """Read a table written by ``write_partitions``, in ``columns`` order."""
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col(partition).isin(days))
    return df.select(*columns)


def publish_outbox(report: DataFrame, path: str) -> None:
    """Write the message rows of ``report`` to the outbox at ``path``."""
    write_partitions(report.select(*OUTBOX_COLUMNS), path)


def run_weekly(inputs: Inputs, outbox: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the week ending ``cfg.as_of``, publish it and return it as published.

    The report is checkpointed to the shared folder first, so the message rows
    written to the outbox are the same rows that are returned.
    """
    shared_dir(inputs.reports.sparkSession)
    report = weekly_report(inputs, cfg).checkpoint(eager=True)
    publish_outbox(report, outbox)
    return report


def run_outbox(inputs: Inputs, outbox: str, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish each ``as_of`` of ``dates`` in turn (a date may repeat); return the outbox rows."""
    for day in dates:
        publish_outbox(weekly_report(inputs, cfg.with_as_of(day)), outbox)
    spark = inputs.reports.sparkSession
    return read_partitions(spark, outbox, OUTBOX_COLUMNS, sorted(set(dates)))
