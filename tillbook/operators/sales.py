"""Sale lines: extraction, the week's slice, product aggregates and rankings.

The transactions table is the large input. Every plan here filters it on the
sale type and on a raw time bound first (both reach the Parquet scan), keeps
only the columns it needs, drops resent copies by ``transaction_id`` (a hash
shuffle on a unique key, so no outlet or product skews it), and only then
groups. Stock positions and products are joined with plain equi-joins: the
planner broadcasts them only while they are under the broadcast size limit and
falls back to a sort-merge join when they grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even, sum0
from tillbook.functions.packs import apply_pack_rules
from tillbook.functions.timecols import local_date, local_time, within_instants
from tillbook.sources.tables import spread

SALE_COLUMNS = [
    "transaction_id", "outlet_id", "transaction_datetime", "transaction_type",
    "transaction_product_name", "transaction_product_price", "product_qty",
    "product_unit", "balance_after",
]


def filter_outlet(transactions: DataFrame, outlets: tuple[int, ...] | list[int] | None) -> DataFrame:
    """Rows of the chosen outlets; ``None`` keeps every non-null outlet."""
    if outlets is None:
        return transactions.where(F.col("outlet_id").isNotNull())
    return transactions.where(F.col("outlet_id").isin(list(outlets)))


def filter_sale_type(transactions: DataFrame, sale_type: str = DEFAULT_CONFIG.sale_type) -> DataFrame:
    """Rows whose type equals ``sale_type`` exactly (no trimming or case folding)."""
    return transactions.where(F.col("transaction_type") == F.lit(sale_type))


def line_revenue(price: Column | str = "transaction_product_price", qty: Column | str = "product_qty") -> Column:
    """Price x quantity as an exact decimal(25,5); null if either is null."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(qty) if isinstance(qty, str) else qty
    return (p * q).cast("decimal(25,5)")


def stock_products(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """``stock_id -> (product_id, product_unit, product_name)`` for positions whose product exists.

    Repeated stock rows are copies, so one row per ``stock_id`` is kept before
    the join and a copy never multiplies the sale lines.
    """
    positions = stocks.select("stock_id", "product_id").where(F.col("product_id").isNotNull()) \
        .dropDuplicates(["stock_id"])
    return positions.join(products.select("product_id", "product_unit", "product_name"), "product_id")


def one_per_id(lines: DataFrame, rows: int) -> DataFrame:
    """One row per ``transaction_id`` (rows sharing an id are identical copies).

    Deduplicating on the id alone lets the optimizer drop every column the
    caller does not use before the shuffle; deduplicating whole rows would
    keep them all as grouping keys. The lines are shuffled first: copies are
    rare, so looking for them before the shuffle would sort every task's whole
    share of the lines, names included, to drop next to nothing. Each task sorts its
    lines, so the number of tasks follows ``rows``, the most lines that there may be.
    """
    return spread(lines, rows, "transaction_id").dropDuplicates(["transaction_id"])


def join_product_unit(transactions: DataFrame, stocks: DataFrame, products: DataFrame, rows: int = 0) -> DataFrame:
    """Attach product and unit through the stock position; lines without either drop out.

    The positions are shuffled before the join, so that Spark sees their size and sends
    few of them to the lines as they are. With many, lines are sorted to be joined, in as many
    tasks as the positions are in; that number follows ``rows``, the most lines that there may be.
    """
    catalog = spread(stock_products(stocks, products), rows, "stock_id")
    return transactions.where(F.col("stock_id").isNotNull()).join(catalog, "stock_id")


def sales_extract(
    transactions: DataFrame,
    stocks: DataFrame,
    products: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Sale lines of ``cfg.outlets`` with their product unit, each id once.

    With ``last_day`` (and optionally ``first_day``) the lines are also cut
    to those local days, and ``local_date`` is added. The cut is applied twice:
    a raw instant bound with a day of slack that the scan can use, and the
    exact local-day bound. The transactions are counted first, which takes no more
    than the footers of Parquet files.
    """
    rows = transactions.count()
    lines = filter_sale_type(filter_outlet(transactions, cfg.outlets), cfg.sale_type)
    if last_day is not None:
        lines = lines.where(within_instants(F.col("transaction_datetime"), first_day, last_day))
    lines = join_product_unit(lines, stocks, products, rows)
    cols = [c for c in SALE_COLUMNS] + [c for c in extra_columns if c not in SALE_COLUMNS]
    lines = one_per_id(lines.select(*cols), rows)
    if last_day is not None:
        day = local_date(F.col("transaction_datetime"), cfg.tz)
        lines = lines.withColumn("local_date", day)
        bound = F.col("local_date") <= F.lit(last_day)
        if first_day is not None:
            bound = bound & (F.col("local_date") >= F.lit(first_day))
        lines = lines.where(bound)
    return lines


def current_week(transactions: DataFrame, stocks: DataFrame, products: DataFrame,
                 cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale lines of the seven local days ending ``as_of`` (calendar days)."""
    return sales_extract(transactions, stocks, products, cfg, cfg.week_start, cfg.as_of)


def normalize_pack_units(sales: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the pack rules of ``cfg`` once."""
    return apply_pack_rules(sales, cfg.pack_rules)


def prepare_sales(transactions: DataFrame, stocks: DataFrame, products: DataFrame,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The week's sale lines with local day and line revenue, pack rules applied.

    Revenue is taken from the original price and quantity before the rules.
    """
    week = current_week(transactions, stocks, products, cfg)
    week = week.withColumn("revenue", line_revenue())
    return normalize_pack_units(week, cfg)


def filter_weight_unit(sales: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose unit equals the weight unit exactly, after the pack rules."""
    return sales.where(F.col("product_unit") == F.lit(cfg.weight_unit))


def product_week_totals(prepared: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                        keys: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    """One aggregate per ``keys`` (an outlet) and exact product name for the week.

    ``revenue`` sums the lines; ``quantity`` sums the weight-unit lines and
    ``weight_lines`` counts them, so a name with no weight line can be told
    apart from one whose weights sum to 0. Lines without a name form their
    own group (``product_name`` null): they count in the expected revenue
    but never in a ranking. Both rankings and the expected revenue share this
    single partial/final aggregation.
    """
    is_weight = F.col("product_unit") == F.lit(cfg.weight_unit)
    return (
        prepared
        .groupBy(*keys, F.col("transaction_product_name").alias("product_name"))
        .agg(
            sum0("revenue").alias("revenue"),
            sum0(F.when(is_weight, F.col("product_qty"))).alias("quantity"),
            F.count(F.when(is_weight, F.lit(1))).alias("weight_lines"),
        )
    )


def revenue_by_product(prepared: DataFrame) -> DataFrame:
    """Week revenue per outlet and exact product name; null names left out."""
    return (
        prepared.where(F.col("transaction_product_name").isNotNull())
        .groupBy("outlet_id", F.col("transaction_product_name").alias("product_name"))
        .agg(sum0("revenue").cast("decimal(38,5)").alias("revenue"))
    )


def quantity_by_product(prepared: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Week quantity per outlet and name over weight-unit lines, after the pack rules."""
    return (
        filter_weight_unit(prepared, cfg)
        .where(F.col("transaction_product_name").isNotNull())
        .groupBy("outlet_id", F.col("transaction_product_name").alias("product_name"))
        .agg(sum0("product_qty").cast("decimal(38,3)").alias("quantity"))
    )


def rank_position(totals: DataFrame, metric: str, partition: tuple[str, ...] = ("outlet_id",),
                  name: str = "product_name", out: str = "position") -> DataFrame:
    """1-based position by ``metric`` descending, ties by name in code-point order.

    The window is partitioned by outlet, and it runs on per-name aggregates,
    so a busy outlet sends one row per name, not one per line.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc(), F.col(name).asc())
    return totals.withColumn(out, F.row_number().over(w))


def top_k(totals: DataFrame, metric: str, k: int, partition: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    """The first ``k`` positions per partition (planned as a per-group limit)."""
    ranked = rank_position(totals, metric, partition, out="rank")
    return ranked.where(F.col("rank") <= k)


def top_by_revenue_from(totals: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                        partition: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    named = totals.where(F.col("product_name").isNotNull())
    top = top_k(named, "revenue", cfg.top_k, partition)
    return top.select(*partition, F.col("rank").cast("int").alias("rank"), "product_name",
                      round_even(F.col("revenue"), 2).alias("revenue"))


def top_by_quantity_from(totals: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                         partition: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    weighed = totals.where((F.col("weight_lines") > 0) & F.col("product_name").isNotNull())
    top = top_k(weighed, "quantity", cfg.top_k, partition)
    return top.select(*partition, F.col("rank").cast("int").alias("rank"), "product_name",
                      round_even(F.col("quantity"), 3).alias("quantity"))


def top_by_revenue(transactions: DataFrame, stocks: DataFrame, products: DataFrame,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet, the ``top_k`` names with the most sale-line revenue in the week."""
    prepared = prepare_sales(transactions, stocks, products, cfg)
    return top_by_revenue_from(product_week_totals(prepared, cfg), cfg)


def top_by_quantity(transactions: DataFrame, stocks: DataFrame, products: DataFrame,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet, the ``top_k`` names sold by weight with the largest quantity."""
    prepared = prepare_sales(transactions, stocks, products, cfg)
    return top_by_quantity_from(product_week_totals(prepared, cfg), cfg)


def chain_top_products(transactions: DataFrame, stocks: DataFrame, products: DataFrame,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``top_k`` names by revenue over all outlets, with how many outlets sold each.

    Per-outlet totals are formed first (partial aggregation), then merged per
    name; the final ranking sees one row per name.
    """
    per_outlet = product_week_totals(prepare_sales(transactions, stocks, products, cfg), cfg)
    per_name = per_outlet.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.sum("revenue").alias("revenue"), F.count("outlet_id").alias("outlets"))
    # Each partition keeps its own best k before they are merged (a
    # take-ordered plan), so no task ever holds every name.
    best = per_name.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(cfg.top_k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_name").asc())
    ranked = best.withColumn("rank", F.row_number().over(w))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_name",
                         round_even(F.col("revenue"), 2).alias("revenue"),
                         F.col("outlets").cast("bigint").alias("outlets"))


def local_times(transactions: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wall-clock time of each movement in the shops' zone, one row per id."""
    return (transactions.where(F.col("transaction_datetime").isNotNull())
            .select("transaction_id", "transaction_datetime")
            .dropDuplicates(["transaction_id"])
            .select("transaction_id", local_time(F.col("transaction_datetime"), cfg.tz).alias("local_time")))
