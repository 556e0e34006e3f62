"""Z-reports: extraction, local days, periods and per-report columns.

Reports are small next to the sale lines (about one per outlet and open day),
but every plan still drops resent copies by ``report_id`` before it sums, and
derives the local day from the instant with the shops' time-zone rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even, safe_ratio
from tillbook.functions.timecols import (
    local_date,
    monday_week_number,
    weekday0,
    weekday_label,
    week_year,
    within_instants,
)


def reports_extract(reports: DataFrame, outlets: tuple[int, ...] | list[int] | None = None) -> DataFrame:
    """Every report of the chosen outlets (default all), each ``report_id`` once."""
    if outlets is not None:
        reports = reports.where(F.col("outlet_id").isin(list(outlets)))
    return reports.dropDuplicates(["report_id"])


def with_local_date(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.withColumn("local_date", local_date(F.col("report_datetime"), cfg.tz))


def prepare_reports(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, first_day=None) -> DataFrame:
    """Reports up to ``as_of`` (local days), each id once, with ``local_date``.

    ``first_day`` optionally cuts the history from below. A raw instant bound
    with a day of slack goes first, before copies are dropped, so that the scan
    skips what it can; copies are identical and pass or fail together.
    """
    rows = reports.where(within_instants(F.col("report_datetime"), first_day, cfg.as_of))
    rows = reports_extract(rows, cfg.outlets)
    rows = with_local_date(rows, cfg).where(F.col("local_date") <= F.lit(cfg.as_of))
    if first_day is not None:
        rows = rows.where(F.col("local_date") >= F.lit(first_day))
    return rows


def current_week_reports(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return prepare_reports(reports, cfg, cfg.week_start)


def previous_week(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reports of the seven local days before the current week (disjoint from it)."""
    rows = prepare_reports(reports, cfg, cfg.previous_start)
    return rows.where(F.col("local_date") <= F.lit(cfg.previous_end))


def band_history(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reports up to and including the current week's first day.

    That day is both in the history and in the current week, as in the
    weekly chart's band.
    """
    return prepare_reports(reports, cfg).where(F.col("local_date") <= F.lit(cfg.week_start))


def sort_by_time(reports: DataFrame) -> DataFrame:
    """Reports per outlet in time order, null times last, then by id."""
    return (reports_extract(reports)
            .select("outlet_id", "report_datetime", "report_id")
            .orderBy(F.col("outlet_id").asc_nulls_last(), F.col("report_datetime").asc_nulls_last(),
                     F.col("report_id").asc()))


def local_days(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each report's business day."""
    return with_local_date(reports_extract(reports), cfg).select("report_id", "local_date")


def weekday_labels(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monday-based weekday number and short label of each report's local day."""
    day = local_date(F.col("report_datetime"), cfg.tz)
    return reports_extract(reports).select(
        "report_id",
        weekday0(day).cast("int").alias("weekday"),
        weekday_label(day, cfg.weekday_labels).alias("label"),
    )


def week_keys(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar year and Monday-started week number of each report's local day."""
    day = local_date(F.col("report_datetime"), cfg.tz)
    return reports_extract(reports).select(
        "report_id", week_year(day).cast("int").alias("year"), monday_week_number(day).alias("week_number"))


def round_measures(reports: DataFrame) -> DataFrame:
    """Each report's receipt (revenue / purchases) rounded half-to-even to 0 and 2 places."""
    ratio = safe_ratio(F.col("report_revenue"), F.col("report_purchases"))
    return (reports_extract(reports).where(F.col("report_revenue").isNotNull())
            .select("report_id", round_even(ratio, 0).alias("revenue_0"), round_even(ratio, 2).alias("revenue_2")))


def revenue_labels(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole-number text of each current-week report's revenue (half-to-even)."""
    rows = current_week_reports(reports, cfg).where(F.col("report_revenue").isNotNull())
    label = F.bround(F.col("report_revenue"), 0).cast("decimal(38,0)").cast("string")
    return rows.select("report_id", "outlet_id", "local_date", label.alias("label"))
