"""Data-quality and audit views of the inputs.

These jobs read whole tables. Each is one or two aggregations with partial
(map-side) combining, so a hot outlet or a much-resent id never lands whole in
one task; joins to the stock and product tables go through the planner's
size-checked broadcast or a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import pct_deviation, round_even, sum0
from tillbook.functions.timecols import local_date, weekday0, within_instants
from tillbook.operators import reports as rep
from tillbook.operators import sales as sal
from tillbook.sources.tables import Inputs


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _rules(df: DataFrame, table: str) -> DataFrame:
    """Turn one row of per-rule counts into (table_name, rule, rows) rows."""
    rules = df.columns
    long = df.unpivot([], rules, "rule", "rows")
    return long.select(F.lit(table).alias("table_name"), "rule", F.col("rows").cast("bigint").alias("rows"))


def data_quality_summary(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows breaking each input rule, per table (a zero count is still reported)."""
    t, r, s, p = inputs.transactions, inputs.reports, inputs.stocks, inputs.products
    stock_ids = s.select("stock_id").distinct().withColumn("known_stock", F.lit(True))
    typ = F.col("transaction_type")
    tx = t.join(stock_ids, "stock_id", "left").agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("repeated_id"),
        _count_if(F.col("outlet_id").isNull()).alias("null_outlet"),
        _count_if(F.col("stock_id").isNull()).alias("null_stock"),
        _count_if(F.col("transaction_datetime").isNull()).alias("null_time"),
        _count_if(typ.isNull()).alias("null_type"),
        _count_if(local_date(F.col("transaction_datetime"), cfg.tz) > F.lit(cfg.as_of)).alias("future_time"),
        _count_if(F.col("stock_id").isNotNull() & F.col("known_stock").isNull()).alias("orphan_stock"),
        _count_if((typ != F.lit(cfg.sale_type))
                  & (F.lower(F.trim(typ)) == F.lit(cfg.sale_type.lower()))).alias("type_variant"),
    )
    rp = r.agg(
        (F.count(F.lit(1)) - F.count_distinct("report_id")).alias("repeated_id"),
        _count_if(F.col("report_revenue").isNull()).alias("null_revenue"),
        _count_if(F.col("report_purchases").isNull()).alias("null_purchases"),
        _count_if(F.col("report_revenue") < 0).alias("negative_revenue"),
        _count_if(local_date(F.col("report_datetime"), cfg.tz) > F.lit(cfg.as_of)).alias("future_time"),
    )
    product_ids = p.select("product_id").distinct().withColumn("known_product", F.lit(True))
    st = s.join(product_ids, "product_id", "left").agg(
        (F.count(F.lit(1)) - F.count_distinct("stock_id")).alias("repeated_id"),
        _count_if(F.col("product_id").isNull()).alias("null_product"),
        _count_if(F.col("product_id").isNotNull() & F.col("known_product").isNull()).alias("orphan_product"),
    )
    pr = p.agg(_count_if(F.col("product_unit").isNull()).alias("null_unit"))
    return (_rules(tx, "outlet_transactions").unionByName(_rules(rp, "reports"))
            .unionByName(_rules(st, "stocks")).unionByName(_rules(pr, "products")))


def duplicate_lines_audit(transactions: DataFrame) -> DataFrame:
    """Movement ids that occur in more than one row, with their number of rows."""
    return (transactions.groupBy("transaction_id")
            .agg(F.first("outlet_id").alias("outlet_id"),
                 F.first("transaction_datetime").alias("transaction_datetime"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_sale_lines(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale lines lost to an unknown stock position or product, per outlet and reason."""
    lines = (sal.filter_sale_type(inputs.transactions, cfg.sale_type)
             .select("transaction_id", "outlet_id", "stock_id", "transaction_product_price", "product_qty")
             .dropDuplicates(["transaction_id"]))
    positions = inputs.stocks.select("stock_id", "product_id").dropDuplicates(["stock_id"]) \
        .withColumn("known_stock", F.lit(True))
    products = inputs.products.select("product_id").distinct().withColumn("known_product", F.lit(True))
    joined = lines.join(positions, "stock_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("known_stock").isNull(), F.lit("no_stock"))
              .when(F.col("known_product").isNull(), F.lit("no_product")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("outlet_id", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 sum0(sal.line_revenue()).cast("decimal(38,5)").alias("revenue")))


def name_drift(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale-line names that are null or not byte-equal to their product's catalog name."""
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg,
                              extra_columns=("product_id", "product_name"))
    line_name = F.col("transaction_product_name")
    drifting = lines.where(line_name.isNull() | (line_name != F.col("product_name")))
    return (drifting.groupBy("product_id", F.col("product_name").alias("catalog_name"),
                             line_name.alias("line_name"))
            .agg(F.count(F.lit(1)).alias("lines")))


def missing_reports(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet, the days between its first and last report day without a report.

    The calendar of each outlet is generated from its two bounds (one row
    per day of its history), then the days that have a report are removed
    with an anti-join on (outlet, day).
    """
    days = rep.prepare_reports(reports, cfg).select("outlet_id", "local_date").distinct()
    spans = days.groupBy("outlet_id").agg(F.min("local_date").alias("first"), F.max("local_date").alias("last"))
    calendar = spans.select("outlet_id", F.explode(F.sequence("first", "last")).alias("local_date"))
    return (calendar.join(days, ["outlet_id", "local_date"], "left_anti")
            .select("outlet_id", "local_date", weekday0(F.col("local_date")).cast("int").alias("weekday")))


def stock_catalog(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Every stock position with its product's name and unit, if the product exists."""
    positions = stocks.select("stock_id", "outlet_id", "product_id").dropDuplicates(["stock_id"])
    catalog = products.select("product_id", "product_name", "product_unit").withColumn("in_catalog", F.lit(True))
    return (positions.join(catalog, "product_id", "left")
            .select("stock_id", "outlet_id", "product_id", "product_name", "product_unit",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def closing_stock_balance(transactions: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stock position, the balance after its last movement up to ``as_of``.

    The last movement is the maximum of (time, id) per position: an ordinary
    aggregate with partial combining, not a sort of each position's history.
    """
    ts = F.col("transaction_datetime")
    moves = (transactions
             .where(F.col("stock_id").isNotNull() & ts.isNotNull() & F.col("balance_after").isNotNull())
             .where(within_instants(ts, None, cfg.as_of))
             .where(local_date(ts, cfg.tz) <= F.lit(cfg.as_of)))
    last = moves.groupBy("stock_id").agg(
        F.max(F.struct(ts.alias("t"), F.col("transaction_id").alias("id"), F.col("outlet_id").alias("o"),
                       F.col("balance_after").alias("b"))).alias("m"))
    return last.select("stock_id", F.col("m.o").alias("outlet_id"), F.col("m.t").alias("last_movement"),
                       F.col("m.b").alias("balance"))


def daily_lines(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and local day up to ``as_of``: exact line revenue and line count."""
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, None, cfg.as_of)
    return lines.groupBy("outlet_id", "local_date").agg(
        sum0(sal.line_revenue()).alias("expected_exact"), F.count(F.lit(1)).alias("lines"))


def daily_reports(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and local day up to ``as_of``: reported revenue and report count."""
    return rep.prepare_reports(reports, cfg).groupBy("outlet_id", "local_date").agg(
        sum0("report_revenue").alias("reported_exact"), F.count(F.lit(1)).alias("reports"))


def reconcile(day_reports: DataFrame, day_lines: DataFrame) -> DataFrame:
    """Join daily report and line totals (either side may be missing) and compare them."""
    joined = day_reports.join(day_lines, ["outlet_id", "local_date"], "full_outer")
    reported = round_even(F.coalesce("reported_exact", F.lit(0)), 2)
    expected = round_even(F.coalesce("expected_exact", F.lit(0)), 2)
    return joined.select(
        "outlet_id", "local_date", reported.alias("reported_revenue"), expected.alias("expected_revenue"),
        pct_deviation(reported, expected).alias("deviation_pct"),
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def daily_reconciliation(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and local day: reported takings against price x quantity of the day's lines."""
    return reconcile(daily_reports(inputs.reports, cfg), daily_lines(inputs, cfg))


def folded_unit(unit: Column) -> Column:
    """A unit with all white space removed and lower-cased."""
    return F.lower(F.regexp_replace(unit, r"\s+", ""))


def unit_spelling_audit(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Products whose unit is not spelled as a known unit, with their sale lines up to ``as_of``.

    ``known_unit`` is the known unit the spelling equals once spaces are
    removed and case is folded (null if none). ``weight_lines_lost`` counts
    the sale lines that, after the pack rules, carry a spelling of the weight
    unit other than the exact one, so the weight ranking leaves them out.
    Only the variant products' stock positions take part in the join, so the
    sale lines are cut to theirs before they are deduplicated.
    """
    unit = F.col("product_unit")
    match = F.lit(None).cast("string")
    for known in reversed(cfg.known_units):
        match = F.when(folded_unit(unit) == F.lit(known.lower()), F.lit(known)).otherwise(match)
    variants = (inputs.products.where(unit.isNotNull() & ~unit.isin(list(cfg.known_units)))
                .select("product_id", "product_name", "product_unit", match.alias("known_unit")))

    lines = sal.sales_extract(inputs.transactions, inputs.stocks, variants, cfg, None, cfg.as_of, ("product_id",))
    lines = sal.normalize_pack_units(lines.withColumn("revenue", sal.line_revenue()), cfg)
    lost = (unit != F.lit(cfg.weight_unit)) & (folded_unit(unit) == F.lit(cfg.weight_unit.lower()))
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        sum0("revenue").alias("revenue"),
        F.count(F.when(lost, F.lit(1))).alias("weight_lines_lost"),
    )
    joined = variants.join(per_product, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "product_unit", "known_unit",
        F.coalesce("sale_lines", F.lit(0)).cast("bigint").alias("sale_lines"),
        round_even(F.coalesce("revenue", F.lit(0)), 2).alias("revenue"),
        F.coalesce("weight_lines_lost", F.lit(0)).cast("bigint").alias("weight_lines_lost"),
    )
