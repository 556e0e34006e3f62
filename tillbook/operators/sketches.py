"""Approximate and frequency summaries for very large inputs.

Distinct counts use Spark's HyperLogLog++ aggregate, whose state per group is
a fixed-size register array merged across partitions. Heavy hitters come from
Spark's frequent-items sketch, which keeps a bounded number of counters per task
and merges them, so one pass finds them in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.operators import sales as sal
from tillbook.sources.tables import Inputs


def distinct_products_approx(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, rsd: float = 0.01) -> DataFrame:
    """Per outlet, an estimate of the distinct product names sold in the week (never below 1)."""
    week = sal.current_week(inputs.transactions, inputs.stocks, inputs.products, cfg)
    named = week.where(F.col("transaction_product_name").isNotNull())
    est = F.approx_count_distinct("transaction_product_name", rsd)
    return named.groupBy("outlet_id").agg(F.greatest(est, F.lit(1)).cast("bigint").alias("products_estimate"))


def heavy_hitter_products(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, share: float = 0.001) -> DataFrame:
    """Product names holding at least ``share`` of all named sale lines, with their line counts.

    With so many counters, an estimate is off by less than a tenth of ``share``
    of all lines; it is never too low, so no name is missed.
    """
    most, counters = int(1.2 / share) + 1, int(100 / share)
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg)
    found = lines.where(F.col("transaction_product_name").isNotNull()).agg(
        F.expr(f"approx_top_k(transaction_product_name, {most}, {counters})").alias("top"), F.count("*").alias("lines"))
    return (found.select("lines", F.inline("top")).where(F.col("count") >= share * F.col("lines"))
            .select(F.col("item").alias("product_name"), F.col("count").alias("lines_estimate")))
