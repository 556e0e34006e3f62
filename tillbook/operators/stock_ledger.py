"""The stockroom's ledger: audits and statements per stock position.

A few positions hold a large share of all movements. Totals are therefore summed
per position and period before any window sees them, and where every movement
needs the ones before it, a window covers one position's day, and the days are
joined up by a second window over their summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even, safe_ratio, sum0
from tillbook.functions.timecols import local_date

INCOMING = ("supply", "return", "inventory")
OUTGOING = ("balance", "write_off")


def movements(ledger: DataFrame) -> DataFrame:
    """Movements with a position and a time, each id once."""
    return (ledger.where(F.col("stock_id").isNotNull() & F.col("movement_datetime").isNotNull())
            .dropDuplicates(["movement_id"]))


def signed_quantity() -> Column:
    """What a movement adds to its position; null if its type or quantity is unknown."""
    kind, quantity = F.col("movement_type"), F.col("quantity")
    return F.when(kind.isin(*INCOMING), quantity).when(kind.isin(*OUTGOING), -quantity)


def balance_audit(ledger: DataFrame) -> DataFrame:
    """Movements whose balance differs from the last known one plus all quantities since."""
    rows = movements(ledger).withColumn("day", F.to_date("movement_datetime")).withColumn("signed", signed_quantity())
    order = Window.partitionBy("stock_id", "day").orderBy("movement_datetime", "movement_id")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    # A known balance, less what the day had moved by then, tells every later balance of the day,
    # as long as no unknown quantity comes between.
    moved = (rows.withColumn("moved", F.coalesce(F.sum("signed").over(so_far), F.lit(0)))
             .withColumn("unknown", F.count(F.when(F.col("signed").isNull(), 1)).over(so_far))
             .withColumn("known", F.when(F.col("balance_after").isNotNull(), F.struct(
                 (F.col("balance_after") - F.col("moved")).alias("base"), "unknown")))
             .withColumn("earlier", F.last("known", ignorenulls=True).over(before)))
    place = F.struct("movement_datetime", "movement_id")
    days = rows.groupBy("stock_id", "day").agg(
        F.coalesce(F.sum("signed"), F.lit(0)).alias("moved"), F.count(F.when(F.col("signed").isNull(), 1)).alias("unknown"))
    last = (moved.where(F.col("known").isNotNull()).groupBy("stock_id", "day").agg(F.max_by("known", place).alias("known")))
    past = Window.partitionBy("stock_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.join(last, ["stock_id", "day"], "left")
               .withColumn("moved_before", F.coalesce(F.sum("moved").over(past), F.lit(0)))
               .withColumn("unknown_before", F.coalesce(F.sum("unknown").over(past), F.lit(0)))
               .withColumn("from_start", F.when(F.col("known").isNotNull(), F.struct(
                   (F.col("known.base") - F.col("moved_before")).alias("base"),
                   (F.col("known.unknown") + F.col("unknown_before")).alias("unknown"))))
               .withColumn("carry", F.last("from_start", ignorenulls=True).over(past))
               .select("stock_id", "day", (F.col("carry.base") + F.col("moved_before")).alias("carry_base"),
                       (F.col("carry.unknown") - F.col("unknown_before")).alias("carry_unknown")))
    own = F.col("earlier").isNotNull()
    base = F.when(own, F.col("earlier.base")).otherwise(F.col("carry_base"))
    sure = F.when(own, F.col("earlier.unknown")).otherwise(F.col("carry_unknown")) == F.col("unknown")
    expected = F.when(sure, base + F.col("moved")).cast("decimal(18,3)")
    return (moved.join(carried, ["stock_id", "day"]).withColumn("expected_balance", expected)
            .where(F.col("balance_after") != F.col("expected_balance"))
            .select("movement_id", "stock_id", "outlet_id", "movement_datetime", "movement_type", "quantity",
                    "balance_after", "expected_balance",
                    (F.col("balance_after") - F.col("expected_balance")).cast("decimal(18,3)").alias("difference")))


def positions(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Outlet and product name of every stock position; the name is null if unknown."""
    return (stocks.dropDuplicates(["stock_id"]).join(products.select("product_id", "product_name"), "product_id", "left")
            .select("stock_id", "outlet_id", "product_name"))


def _latest_balance() -> Column:
    """The group's last known balance, ties in time going to the larger id."""
    return F.max(F.when(F.col("balance_after").isNotNull(), F.struct("movement_datetime", "movement_id", "balance_after")))


def turnover_report(ledger: DataFrame, stocks: DataFrame, products: DataFrame,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening balance, movements and closing balance of every position and month."""
    kinds = {"supplied": "supply", "returned": "return", "counted": "inventory", "sold": "balance",
             "written_off": "write_off"}
    month = F.trunc(local_date(F.col("movement_datetime"), cfg.tz), "month")
    months = movements(ledger).groupBy("stock_id", month.alias("month")).agg(
        _latest_balance()["balance_after"].alias("last_balance"),
        *[sum0(F.when(F.col("movement_type") == kind, F.col("quantity"))).cast("decimal(18,3)").alias(name)
          for name, kind in kinds.items()])
    order = Window.partitionBy("stock_id").orderBy("month")
    up_to, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    stated = (months.withColumn("closing_balance", F.last("last_balance", ignorenulls=True).over(up_to))
              .withColumn("opening_balance", F.last("last_balance", ignorenulls=True).over(before)))
    explained = (F.col("opening_balance") + F.col("supplied") + F.col("returned") + F.col("counted")
                 - F.col("sold") - F.col("written_off"))
    return stated.join(positions(stocks, products), "stock_id", "left").select(
        "month", "stock_id", "outlet_id", "product_name", "opening_balance", *kinds, "closing_balance",
        (F.col("closing_balance") - explained).cast("decimal(18,3)").alias("unexplained"))


def stock_cover(ledger: DataFrame, stocks: DataFrame, products: DataFrame,
                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many days each position's stock lasts at the pace of the week ending ``as_of``."""
    day = local_date(F.col("movement_datetime"), cfg.tz)
    in_week = (day > F.lit(cfg.as_of - dt.timedelta(days=7))) & (F.col("movement_type") == "balance")
    totals = (movements(ledger.where(day <= F.lit(cfg.as_of))).groupBy("stock_id").agg(
        _latest_balance()["balance_after"].alias("balance"),
        sum0(F.when(in_week, F.col("quantity"))).cast("decimal(18,3)").alias("sold_week"))
        .where(F.col("balance").isNotNull()))
    days_left = F.when(F.col("sold_week") > 0, round_even(safe_ratio(F.col("balance") * 7, F.col("sold_week")), 1))
    return totals.join(positions(stocks, products), "stock_id", "left").select(
        "stock_id", "outlet_id", "product_name", "balance", "sold_week", days_left.alias("days_left"))
