"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``outlet_transactions``, ``reports``, ``stocks``, ``products`` as
Parquet) and returns the result DataFrame for the default configuration.

They are thin: read the inputs, call the operator, select the published
columns. Jobs that publish a table write it under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG
from tillbook.functions.timecols import local_date
from tillbook.operators import assortment as asm
from tillbook.operators import demand as dem
from tillbook.operators import kpis as kp
from tillbook.operators import level_shifts as lvl
from tillbook.operators import models as mdl
from tillbook.operators import quality as qa
from tillbook.operators import reports as rep
from tillbook.operators import sales as sal
from tillbook.operators import sequences as seqs
from tillbook.operators import sketches as sk
from tillbook.operators import stock_flow as flow
from tillbook.operators import stock_ledger as led
from tillbook.operators import weekdays as wd
from tillbook.plans import history as hist
from tillbook.plans import weekly as wk
from tillbook.sources import loads as lds
from tillbook.sources.tables import load_inputs, read_table, shared_dir

CFG = DEFAULT_CONFIG


def _inputs(spark: SparkSession, data_dir: str):
    return load_inputs(spark, data_dir)


# --- sale lines -------------------------------------------------------------

def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.sales_extract(i.transactions, i.stocks, i.products, CFG).select(
        "transaction_id", "outlet_id", "transaction_datetime", "transaction_type", "transaction_product_name",
        "transaction_product_price", "product_qty", "product_unit", "balance_after")


def join_product_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return (sal.join_product_unit(i.transactions, i.stocks, i.products, i.transactions.count())
            .select("transaction_id", "outlet_id", "stock_id", "product_id", "product_unit")
            .dropDuplicates(["transaction_id"]))


def filter_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.filter_outlet(_inputs(spark, data_dir).transactions, [5])


def filter_sale_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.filter_sale_type(_inputs(spark, data_dir).transactions, CFG.sale_type)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _inputs(spark, data_dir).transactions
    return (t.select("transaction_id", "transaction_product_price", "product_qty")
            .dropDuplicates(["transaction_id"])
            .select("transaction_id", sal.line_revenue().alias("revenue")))


def normalize_pack_units(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    lines = sal.normalize_pack_units(sal.sales_extract(i.transactions, i.stocks, i.products, CFG), CFG)
    return lines.select("transaction_id", "transaction_product_name", "transaction_product_price",
                        F.col("product_qty").cast("decimal(12,3)").alias("product_qty"), "product_unit")


def current_week(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.current_week(i.transactions, i.stocks, i.products, CFG).select(
        "transaction_id", "outlet_id", "local_date")


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.prepare_sales(i.transactions, i.stocks, i.products, CFG).select(
        "transaction_id", "outlet_id", "local_date", "transaction_product_name", "transaction_product_price",
        F.col("product_qty").cast("decimal(13,4)").alias("product_qty"), "product_unit", "revenue")


def filter_weight_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    prepared = sal.prepare_sales(i.transactions, i.stocks, i.products, CFG)
    return sal.filter_weight_unit(prepared, CFG).select(
        "transaction_id", "outlet_id", "transaction_product_name",
        F.col("product_qty").cast("decimal(12,3)").alias("product_qty"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.revenue_by_product(sal.prepare_sales(i.transactions, i.stocks, i.products, CFG))


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.quantity_by_product(sal.prepare_sales(i.transactions, i.stocks, i.products, CFG), CFG)


def rank_position(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    totals = sal.revenue_by_product(sal.prepare_sales(i.transactions, i.stocks, i.products, CFG))
    ranked = sal.rank_position(totals, "revenue")
    return ranked.select("outlet_id", "product_name", F.col("position").cast("int").alias("position"))


def top_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.top_by_revenue(i.transactions, i.stocks, i.products, CFG)


def top_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.top_by_quantity(i.transactions, i.stocks, i.products, CFG)


def chain_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return sal.chain_top_products(i.transactions, i.stocks, i.products, CFG)


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.local_times(_inputs(spark, data_dir).transactions, CFG)


# --- reports ----------------------------------------------------------------

def reports_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.reports_extract(_inputs(spark, data_dir).reports)


def prepare_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.prepare_reports(_inputs(spark, data_dir).reports, CFG).select(
        "report_id", "outlet_id", "report_datetime", "local_date", "report_revenue", "report_purchases")


def previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.previous_week(_inputs(spark, data_dir).reports, CFG).select(
        "report_id", "outlet_id", "local_date", "report_revenue", "report_purchases")


def band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.band_history(_inputs(spark, data_dir).reports, CFG).select(
        "report_id", "outlet_id", "local_date", "report_revenue")


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.sort_by_time(_inputs(spark, data_dir).reports)


def local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.local_days(_inputs(spark, data_dir).reports, CFG)


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.weekday_labels(_inputs(spark, data_dir).reports, CFG)


def week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.week_keys(_inputs(spark, data_dir).reports, CFG)


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.round_measures(_inputs(spark, data_dir).reports)


def revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.revenue_labels(_inputs(spark, data_dir).reports, CFG)


# --- KPIs -------------------------------------------------------------------

def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.weekly_kpis(_inputs(spark, data_dir), CFG)


def reported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.report_kpis(_inputs(spark, data_dir).reports, CFG).select("outlet_id", "reported_revenue")


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.report_kpis(_inputs(spark, data_dir).reports, CFG).select("outlet_id", "customers")


def avg_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.report_kpis(_inputs(spark, data_dir).reports, CFG).select("outlet_id", "avg_receipt")


def baseline_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.report_kpis(_inputs(spark, data_dir).reports, CFG).select("outlet_id", "baseline_receipt")


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.expected_revenue(_inputs(spark, data_dir), CFG)


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.weekly_totals(_inputs(spark, data_dir).reports, CFG)


def pct_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.weekly_kpis(_inputs(spark, data_dir), CFG).select(
        "outlet_id", "revenue_deviation_pct", "receipt_deviation_pct")


def outlet_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.outlet_ranking(kp.weekly_kpis(_inputs(spark, data_dir), CFG))


# --- weekdays ---------------------------------------------------------------

def weekday_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.weekday_band(_inputs(spark, data_dir).reports, CFG)


def weekday_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.weekday_band_approx(_inputs(spark, data_dir).reports, CFG)


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.weekday_revenue(_inputs(spark, data_dir).reports, CFG)


def join_band_previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.join_band_previous_week(_inputs(spark, data_dir).reports, CFG)


def weekday_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.weekday_order(_inputs(spark, data_dir).reports, CFG)


def weekday_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.weekday_comparison(_inputs(spark, data_dir).reports, CFG)


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.revenue_anomaly_days(_inputs(spark, data_dir).reports, CFG)


# --- messages ---------------------------------------------------------------

def ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.ranking_text(_inputs(spark, data_dir), CFG)


def summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wk.summary_text(_inputs(spark, data_dir), CFG)


def outbox_path(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "outbox")


def weekly_outlet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for the default ``as_of`` and publish it to the outbox."""
    return wk.run_weekly(_inputs(spark, data_dir), outbox_path(spark), CFG)


def report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three weeks, the last one twice, and return the outbox rows of those weeks."""
    last = CFG.as_of
    dates = [last - dt.timedelta(days=14), last - dt.timedelta(days=7), last, last]
    return wk.run_outbox(_inputs(spark, data_dir), outbox_path(spark), dates, CFG)


# --- data quality and audits ------------------------------------------------

def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.data_quality_summary(_inputs(spark, data_dir), CFG)


def duplicate_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_lines_audit(_inputs(spark, data_dir).transactions)


def orphan_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.orphan_sale_lines(_inputs(spark, data_dir), CFG)


def name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.name_drift(_inputs(spark, data_dir), CFG)


def unit_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog units spelled unlike a known unit, with the sale lines they keep out of the weight ranking."""
    return qa.unit_spelling_audit(_inputs(spark, data_dir), CFG)


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.missing_reports(_inputs(spark, data_dir).reports, CFG)


def stock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return qa.stock_catalog(i.stocks, i.products)


def closing_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.closing_stock_balance(_inputs(spark, data_dir).transactions, CFG)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.daily_reconciliation(_inputs(spark, data_dir), CFG)


# --- stock ledger -------------------------------------------------------------

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, os.path.join(data_dir, "stock_ledger.parquet"), "stock_ledger")


def stock_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger movements after which a position's balance is not what it should be."""
    return led.balance_audit(_ledger(spark, data_dir))


def stock_turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every stock position."""
    i = _inputs(spark, data_dir)
    return led.turnover_report(_ledger(spark, data_dir), i.stocks, i.products, CFG)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each position's stock lasts at the last week's pace of sales."""
    i = _inputs(spark, data_dir)
    return led.stock_cover(_ledger(spark, data_dir), i.stocks, i.products, CFG)


def stock_age_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivery every sale or write-off used up, first in, first out."""
    return flow.age_layers(_ledger(spark, data_dir), CFG)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every position would have sold on the days it was empty."""
    return flow.lost_sales(_ledger(spark, data_dir), _inputs(spark, data_dir), CFG)


def stock_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly write-offs and shortages of every outlet, in money."""
    return flow.loss_report(_ledger(spark, data_dir), _inputs(spark, data_dir), CFG)


def ageing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every delivery, and how much of it will get too old before it is sold."""
    i = _inputs(spark, data_dir)
    return flow.ageing_stock(_ledger(spark, data_dir), i.stocks, i.products, CFG)


# --- many dates in one run --------------------------------------------------

def history_first(reports: DataFrame) -> dt.date:
    """The first Monday from the earliest report with a valid day on; ``as_of`` if there is no report up to it."""
    day = local_date(F.col("report_datetime"), CFG.tz)
    first = reports.agg(F.min(F.when(day >= F.lit(CFG.earliest_valid_day), day))).first()[0]
    first = min(first or CFG.as_of, CFG.as_of)
    return first + dt.timedelta(days=-first.weekday() % 7)


def kpi_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly KPIs for every Monday of the history, stored one partition per as_of."""
    inputs = _inputs(spark, data_dir)
    first = history_first(inputs.reports)
    rows = hist.kpi_history(inputs, first, CFG.as_of, CFG)
    path = os.path.join(shared_dir(spark), "kpi_history")
    wk.write_partitions(rows, path)
    cols = ["as_of", "outlet_id", "reported_revenue", "expected_revenue", "customers", "avg_receipt",
            "baseline_receipt", "revenue_deviation_pct", "receipt_deviation_pct"]
    return wk.read_partitions(spark, path, cols, hist.mondays(first, CFG.as_of))


def top_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return hist.top_products_history(inputs, history_first(inputs.reports), CFG.as_of, CFG)


def band_refresh_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = _inputs(spark, data_dir).reports
    return hist.band_refresh(reports, history_first(reports), CFG.as_of, CFG)


def weekly_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly message rows of every outlet for every Monday of the history, in one run."""
    inputs = _inputs(spark, data_dir)
    return hist.weekly_report_history(inputs, history_first(inputs.reports), CFG.as_of, CFG)


# --- sequences and sketches -------------------------------------------------

def receipt_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.receipt_sessions(_inputs(spark, data_dir), CFG)


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return seqs.price_change_log(_inputs(spark, data_dir), CFG)


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.distinct_products_approx(_inputs(spark, data_dir), CFG)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.heavy_hitter_products(_inputs(spark, data_dir), CFG)


# --- assortment -------------------------------------------------------------

def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals by month, outlet and product with every subtotal."""
    return asm.sales_cube(_inputs(spark, data_dir), CFG)


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's quantity follows its price."""
    return asm.price_response(_inputs(spark, data_dir), CFG)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on sale lines that no catalog entry has, with the catalog names they resemble."""
    return asm.similar_names(_inputs(spark, data_dir), CFG)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers often buy on one receipt."""
    return asm.bought_together(_inputs(spark, data_dir), CFG)


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlet's products by their share of its revenue and by how steadily they sell."""
    return asm.product_classes(_inputs(spark, data_dir), CFG)


# --- loads ------------------------------------------------------------------

LOAD_DATE = CFG.as_of


def transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movements as of ``LOAD_DATE`` into a clean table and a quarantine table."""
    raw = _inputs(spark, data_dir).transactions
    root = os.path.join(shared_dir(spark), f"transactions-{uuid.uuid4().hex}")
    clean, quarantine = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    lds.load_transactions(raw, clean, quarantine, LOAD_DATE, CFG)
    return spark.read.parquet(clean).select(*lds.CLEAN_TRANSACTION_COLUMNS)


def reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Z-reports as of ``LOAD_DATE`` into a clean table and a quarantine table."""
    raw = _inputs(spark, data_dir).reports
    root = os.path.join(shared_dir(spark), f"reports-{uuid.uuid4().hex}")
    clean, quarantine = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    lds.load_reports(raw, clean, quarantine, LOAD_DATE, CFG)
    return spark.read.parquet(clean).select(*lds.CLEAN_REPORT_COLUMNS)


# --- learned views ------------------------------------------------------------

def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.daily_revenue_forecast(_inputs(spark, data_dir).reports, CFG)


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates on which an outlet's daily takings moved to a lasting new level."""
    return lvl.revenue_level_shifts(_inputs(spark, data_dir).reports, CFG)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quantity of every outlet and product for each of the next seven days."""
    return dem.product_demand_forecast(_inputs(spark, data_dir), CFG)


def weekly_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every outlet should order for the coming week, stored one partition per as_of."""
    rows = dem.weekly_order_list(_ledger(spark, data_dir), _inputs(spark, data_dir), CFG)
    path = os.path.join(shared_dir(spark), "order_list")
    wk.write_partitions(rows.withColumn("as_of", F.lit(CFG.as_of)), path)
    return wk.read_partitions(spark, path, rows.columns, [CFG.as_of])


def revenue_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.revenue_anomaly_model(_inputs(spark, data_dir), CFG)
