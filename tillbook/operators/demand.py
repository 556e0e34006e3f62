"""What each outlet will sell of each product in the coming days, and what it should order.

Most products sell only now and then, so a product's own last weeks say little.
The forecast therefore takes the outlet's level from its last days, the
product's share in it from several months, and moves that share towards the one
that the product has in all outlets that sell it. Weekdays differ by factors
common to the chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.timecols import weekday0
from tillbook.operators import sales as sal
from tillbook.operators import stock_ledger as led
from tillbook.sources.tables import Inputs, shared_dir


def _days_of(weight_halves: int, span: Column) -> Column:
    """The sum of the weights of ``span`` days that halve every ``weight_halves`` days."""
    return (1 - F.pow(F.lit(0.5), span / weight_halves)) / (1 - 0.5 ** (1 / weight_halves))


def product_demand_forecast(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, horizon: int = 7, level_days: int = 14,
                            share_days: int = 112, pull_days: int = 10) -> DataFrame:
    """Expected quantity of every product that an outlet ever sold, for the ``horizon`` days after ``as_of``.

    Weights halve every ``level_days`` for an outlet's level and every
    ``share_days`` for a product's share; the chain's share counts as much as
    ``pull_days`` of the outlet's own.
    """
    shared_dir(inputs.products.sparkSession)
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, None, cfg.as_of, ("product_id",))
    age = F.date_diff(F.lit(cfg.as_of), F.col("local_date"))
    quantity = F.col("product_qty").cast("double")
    sums = (lines.where(F.col("product_qty").isNotNull())
            .groupBy("outlet_id", "product_id", weekday0(F.col("local_date")).alias("weekday"))
            .agg(F.sum(quantity * F.pow(F.lit(0.5), age / share_days)).alias("slow"),
                 F.sum(quantity * F.pow(F.lit(0.5), age / level_days)).alias("fast"),
                 F.min(F.when(F.col("local_date") >= F.lit(cfg.earliest_valid_day), F.col("local_date"))).alias("first_day"))
            .checkpoint())  # a few rows per outlet and product, used four times
    own = sums.groupBy("outlet_id", "product_id").agg(F.sum("slow").alias("slow"))
    span = F.coalesce(F.date_diff(F.lit(cfg.as_of), F.min("first_day")) + 1, F.lit(1))
    outlet = sums.groupBy("outlet_id").agg(
        F.sum("slow").alias("outlet_slow"), (F.sum("fast") / _days_of(level_days, span)).alias("level"),
        _days_of(share_days, span).alias("known_days"))
    both = own.join(outlet, "outlet_id")
    chain = both.groupBy("product_id").agg(F.try_divide(F.sum("slow"), F.sum("outlet_slow")).alias("chain_share"))
    share = ((F.coalesce(F.try_divide("slow", "outlet_slow"), F.lit(0.0)) * F.col("known_days")
              + F.coalesce("chain_share", F.lit(0.0)) * pull_days) / (F.col("known_days") + pull_days))
    daily = both.join(chain, "product_id").select("outlet_id", "product_id", (share * F.col("level")).alias("daily"))

    profile = {r.weekday: max(r.slow, 0.0) for r in sums.groupBy("weekday").agg(F.sum("slow").alias("slow")).collect()}
    mean = sum(profile.values()) / 7
    days = [cfg.as_of + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    future = F.array(*[F.struct(F.lit(d).alias("local_date"), F.lit(profile.get(d.weekday(), 0.0) / mean if mean else 1.0).alias("factor"))
                       for d in days])
    return daily.withColumn("day", F.explode(future)).select(
        "outlet_id", "product_id", "day.local_date",
        F.greatest(F.col("daily") * F.col("day.factor"), F.lit(0.0)).alias("forecast_quantity"))


def weekly_order_list(ledger: DataFrame, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per outlet and product, the coming week's expected sales less what its stock positions still hold."""
    expected = (product_demand_forecast(inputs, cfg).groupBy("outlet_id", "product_id")
                .agg(F.sum("forecast_quantity").alias("expected_quantity")))
    balances = led.stock_cover(ledger, inputs.stocks, inputs.products, cfg).select("stock_id", "balance")
    held = (inputs.stocks.dropDuplicates(["stock_id"]).join(balances, "stock_id").groupBy("outlet_id", "product_id")
            .agg(F.sum("balance").cast("decimal(18,3)").alias("in_stock")))
    there = F.greatest(F.coalesce(F.col("in_stock").cast("double"), F.lit(0.0)), F.lit(0.0))
    return (expected.join(held, ["outlet_id", "product_id"], "left").join(inputs.products, "product_id")
            .select("outlet_id", "product_id", "product_name", "product_unit", "expected_quantity", "in_stock",
                    F.greatest(F.col("expected_quantity") - there, F.lit(0.0)).alias("order_quantity")))
