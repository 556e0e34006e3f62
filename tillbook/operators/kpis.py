"""Weekly KPIs per outlet: reported and expected revenue, customers, receipts.

All report figures come out of one two-level aggregation: reports are summed
per outlet and calendar week (the grain of the baseline receipt), with the
current week's sums carried along as conditional sums, and those weekly rows
are then reduced per outlet. Expected revenue is the week's sale-line total.
The two sides meet in one full outer join on ``outlet_id`` of per-outlet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import pct_deviation, round_even, safe_ratio, sum0
from tillbook.functions.timecols import monday_week_number, week_year
from tillbook.operators import reports as rep
from tillbook.operators import sales as sal
from tillbook.sources.tables import Inputs


def weekly_totals_from(prepared_reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and Monday-started calendar week: revenue and purchases.

    Also carries the sums of the current week's days, so the per-outlet
    KPIs need no second pass over the reports.
    """
    current = F.col("local_date") >= F.lit(cfg.week_start)
    return (
        prepared_reports
        .withColumns({"year": week_year(F.col("local_date")).cast("int"),
                      "week_number": monday_week_number(F.col("local_date"))})
        .groupBy("outlet_id", "year", "week_number")
        .agg(
            sum0("report_revenue").cast("decimal(18,2)").alias("revenue"),
            sum0("report_purchases").cast("bigint").alias("purchases"),
            sum0(F.when(current, F.col("report_revenue"))).alias("week_revenue"),
            sum0(F.when(current, F.col("report_purchases"))).alias("week_purchases"),
        )
    )


def weekly_totals(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue and purchases per outlet and calendar week of the whole history."""
    totals = weekly_totals_from(rep.prepare_reports(reports, cfg), cfg)
    return totals.select("outlet_id", "year", "week_number", "revenue", "purchases")


def report_kpis_from(weekly: DataFrame) -> DataFrame:
    """Per outlet: the week's exact report sums and the exact baseline receipt."""
    ratio = safe_ratio(F.col("revenue"), F.col("purchases"))
    return weekly.groupBy("outlet_id").agg(
        sum0("week_revenue").alias("reported_exact"),
        sum0("week_purchases").cast("bigint").alias("customers"),
        F.avg(ratio).alias("baseline_exact"),
    )


def report_kpis(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet with a report up to ``as_of``: reported revenue, customers,
    average receipt and baseline receipt, rounded as printed."""
    k = report_kpis_from(weekly_totals_from(rep.prepare_reports(reports, cfg), cfg))
    return k.select(
        "outlet_id",
        round_even(F.col("reported_exact"), 2).alias("reported_revenue"),
        "customers",
        round_even(safe_ratio(F.col("reported_exact"), F.col("customers")), 0).alias("avg_receipt"),
        round_even(F.col("baseline_exact"), 0).alias("baseline_receipt"),
    )


def expected_revenue(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet with a sale line in the week: price x quantity summed, 2 places."""
    prepared = sal.prepare_sales(inputs.transactions, inputs.stocks, inputs.products, cfg)
    agg = prepared.groupBy("outlet_id").agg(sum0("revenue").alias("expected_exact"))
    return agg.select("outlet_id", round_even(F.col("expected_exact"), 2).alias("expected_revenue"))


def kpis_from(report_side: DataFrame, sales_side: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Join per-outlet report KPIs and expected revenue; derive the deviations.

    Further columns of ``sales_side`` named in ``also`` are passed on.
    """
    joined = report_side.join(sales_side, "outlet_id", "full_outer")
    reported = F.coalesce(F.col("reported_revenue"), F.lit(0).cast("decimal(18,2)"))
    expected = F.coalesce(F.col("expected_revenue"), F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        "outlet_id",
        reported.cast("decimal(18,2)").alias("reported_revenue"),
        expected.cast("decimal(18,2)").alias("expected_revenue"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.col("avg_receipt").cast("decimal(18,0)").alias("avg_receipt"),
        F.col("baseline_receipt").cast("decimal(18,0)").alias("baseline_receipt"),
        pct_deviation(reported, expected).alias("revenue_deviation_pct"),
        pct_deviation(F.col("avg_receipt"), F.col("baseline_receipt")).alias("receipt_deviation_pct"),
        *also,
    )


def weekly_kpis(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per outlet with a report up to ``as_of`` or a sale line in the week."""
    return kpis_from(report_kpis(inputs.reports, cfg), expected_revenue(inputs, cfg))


def outlet_ranking(kpis: DataFrame) -> DataFrame:
    """Outlets ranked by the week's reported revenue, with their share of the chain.

    Both the rank and the chain total are computed over one row per outlet,
    which stays small next to any fact table, in a single global window.
    """
    order = Window.orderBy(F.col("reported_revenue").desc(), F.col("outlet_id").asc())
    whole = Window.partitionBy()
    ranked = kpis.withColumns({"rank": F.row_number().over(order),
                               "chain_revenue": F.sum("reported_revenue").over(whole)})
    share = safe_ratio(F.col("reported_revenue") * 100, F.col("chain_revenue"))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "outlet_id", "reported_revenue", "revenue_deviation_pct",
        round_even(share, 2).alias("share_pct"),
    )
