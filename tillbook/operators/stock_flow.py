"""Where stock comes from and what its absence costs.

- ``age_layers``: which delivery each sale or write-off used up, first in, first out;
- ``lost_sales``: what a position would have sold while it was empty;
- ``loss_report``: write-offs and shortages in money;
- ``ageing_stock``: what is left of each delivery, and how much of it will get too old.

All of them follow a position's movements in order. A few positions hold a large
share of them, so every such sequence is cut into buckets (see ``sequences``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import round_even, safe_ratio, sum0
from tillbook.functions.timecols import local_date, within_instants
from tillbook.operators import reports as rep
from tillbook.operators import sales as sal
from tillbook.operators import stock_ledger as led
from tillbook.operators.sequences import known_before, running_totals
from tillbook.sources.tables import Inputs, shared_dir, stored

_BUCKET_ROWS = 50_000  # movements of a position that one task puts in order


def _up_to(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Movements with a position and a time up to ``as_of``, each id once, with their local day."""
    rows = led.movements(ledger.where(within_instants(F.col("movement_datetime"), None, cfg.as_of)))
    return rows.withColumn("day", local_date(F.col("movement_datetime"), cfg.tz)).where(F.col("day") <= F.lit(cfg.as_of))


def _counted(ledger: DataFrame, cfg: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """Every movement with what had come and gone up to it, and each position's opening stock and totals."""
    signed = led.signed_quantity()
    rows = (_up_to(ledger, cfg).withColumn("signed", signed).where(F.col("signed").isNotNull())
            .withColumns({"came": F.when(F.col("signed") > 0, F.col("signed")),
                          "went": F.when(F.col("signed") < 0, -F.col("signed"))}))
    shared_dir(ledger.sparkSession)
    moved = running_totals(rows, ["stock_id"], "day", ["movement_datetime", "movement_id"], ["came", "went"]).select(
        "stock_id", "movement_datetime", "movement_id", "day", "balance_after", "signed", "came", "went", "total_came",
        "total_went").checkpoint()  # read twice, and too costly to put in order twice
    # The first known balance, less all that had moved by then, was there before.
    place = F.struct("movement_datetime", "movement_id",
                     (F.col("balance_after") - F.col("total_came") + F.col("total_went")).alias("before"))
    stock = moved.groupBy("stock_id").agg(
        F.greatest(F.coalesce(F.min(F.when(F.col("balance_after").isNotNull(), place))["before"], F.lit(0)), F.lit(0))
        .alias("opening"), sum0("came").alias("all_came"), sum0("went").alias("all_went"), F.count("*").alias("moves"))
    return moved, stock


def age_layers(ledger: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a delivery and a sale or write-off that share units, with the goods' age.

    A position's units are numbered in the order they come in, and again in the
    order they go out; equal numbers are the same unit. Every movement covers a
    run of numbers. Put in order, the first numbers of all runs cut the line into
    pieces, each of which lies in the latest delivery and the latest sale begun.
    """
    moved, stock = _counted(ledger, cfg)
    kind = "struct<id:bigint,day:date>"
    nobody = F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("date").alias("day"))
    who = F.struct(F.col("movement_id").alias("id"), "day")
    came, went = F.col("came").isNotNull(), F.col("went").isNotNull()

    def start(at: Column, turn: int | Column, source: Column | None, target: Column | None) -> Column:
        parts = (at.cast("decimal(38,3)").alias("at"), F.lit(turn).alias("turn"),
                 *((F.lit(None) if x is None else x).cast(kind).alias(name) for name, x in (("source", source), ("target", target))))
        return F.struct(*parts)

    # Opening stock comes first; behind the last delivery and the last sale, units belong to nobody.
    most = F.greatest(F.col("opening") + F.col("all_came"), F.col("all_went"))
    buckets = F.ceil(F.col("moves") / _BUCKET_ROWS)
    ends = stock.select("stock_id", most.alias("most"), buckets.alias("buckets"), F.explode(F.array(
        start(F.lit(0), 0, nobody, None), start(F.col("opening") + F.col("all_came"), 2, nobody, None),
        start(F.col("all_went"), 2, None, nobody))).alias("start"))
    own = moved.where(F.col("signed") != 0).join(stock, "stock_id").select(
        "stock_id", most.alias("most"), buckets.alias("buckets"),
        F.when(came, start(F.col("opening") + F.col("total_came") - F.col("came"), 1, who, None))
        .otherwise(start(F.col("total_went") - F.col("went"), 1, None, who)).alias("start"))
    starts = own.union(ends).select("stock_id", "start.*", F.coalesce(F.floor(
        F.try_divide(F.col("start.at").cast("double"), F.col("most").cast("double")) * F.col("buckets")), F.lit(0)).alias("bucket"))
    pieces = known_before(starts, ["stock_id"], "bucket", ["at", "turn"], ["at", "source", "target"])
    shared = pieces.where(F.col("at") > F.col("prev_at")).groupBy(
        "stock_id", F.col("prev_source.id").alias("in_id"), F.col("prev_target.id").alias("out_id")).agg(
        F.sum(F.col("at") - F.col("prev_at")).cast("decimal(18,3)").alias("quantity"),
        F.first(F.date_diff(F.coalesce("prev_target.day", F.lit(cfg.as_of)), F.col("prev_source.day"))).alias("age_days"))
    return shared.select("stock_id", "in_id", "out_id", "quantity", "age_days")


def _hours(micros: Column) -> Column:
    return micros / F.lit(3.6e9)


def lost_sales(ledger: DataFrame, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours for which a position was empty while its outlet was open, and what it would have sold in them.

    An outlet is open from a day's first sale line to its last. A position's pace
    is what it sold per open hour while it was not empty.
    """
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, None, cfg.as_of, ("stock_id",))
    lines = stored(lines.select(
        "transaction_id", "outlet_id", "stock_id", F.col("transaction_datetime").alias("time"), "local_date",
        F.col("product_qty").alias("quantity"), sal.line_revenue().alias("revenue")), "sale-lines")  # read three times
    shared_dir(ledger.sparkSession)
    month = F.trunc("local_date", "month")
    opened = (lines.groupBy("outlet_id", "local_date").agg(F.min("time").alias("first"), F.max("time").alias("last"))
              .withColumn("month", month).checkpoint())  # a row per outlet and day, used three times
    known = stored(_up_to(ledger, cfg).where(F.col("balance_after").isNotNull()).select(
        "stock_id", "day", F.col("movement_datetime").alias("time"), F.col("movement_id").alias("id"),
        (F.col("balance_after") <= 0).alias("empty")), "balances")  # read five times
    # The time from each movement to the next one, and from the last one on.
    moves = known.withColumns({"since": F.col("time"), "was_empty": F.col("empty")})
    spans = known_before(moves, ["stock_id"], "day", ["time", "id"], ["since", "was_empty"]).select(
        "stock_id", F.col("prev_since").alias("start"), F.col("time").alias("end"), F.col("prev_was_empty").alias("empty"))
    last = known.groupBy("stock_id").agg(F.max(F.struct("time", "id", "empty")).alias("last")).select(
        "stock_id", F.col("last.time").alias("start"), F.lit(None).cast("timestamp").alias("end"), "last.empty")
    outlets = inputs.stocks.dropDuplicates(["stock_id"]).select("stock_id", "outlet_id")
    reach = opened.groupBy("outlet_id").agg(F.min("month").alias("from"), F.max("month").alias("to"))
    gone = spans.union(last).where("empty").join(outlets, "stock_id").join(reach, "outlet_id")
    first = F.greatest(F.trunc(local_date(F.col("start"), cfg.tz), "month"), F.col("from"))
    final = F.least(F.trunc(local_date(F.col("end"), cfg.tz), "month"), F.col("to"))  # ``least`` passes over nulls
    months = gone.where(first <= final).withColumn("month", F.explode(F.sequence(first, final, F.expr("interval 1 month"))))
    begin, finish = F.greatest("start", "first"), F.least("end", "last")
    empty = (months.join(opened, ["outlet_id", "month"]).where(finish > begin)
             .groupBy("stock_id", "outlet_id", "local_date")
             .agg(F.sum(F.unix_micros(finish) - F.unix_micros(begin)).alias("micros")).checkpoint())
    # Sale lines see the last balance booked up to their own second.
    seen = known.select("stock_id", "day", "time", F.lit(0).alias("turn"), "id", "empty",
                        *[F.lit(None).cast(f"decimal({p})").alias(c) for c, p in (("quantity", "12,3"), ("revenue", "25,5"))])
    sold = lines.select("stock_id", F.col("local_date").alias("day"), "time", F.lit(1).alias("turn"),
                        F.col("transaction_id").alias("id"), F.lit(None).cast("boolean").alias("empty"), "quantity", "revenue")
    sold = known_before(seen.union(sold), ["stock_id"], "day", ["time", "turn", "id"], ["empty"]).where(
        (F.col("turn") == 1) & ~F.coalesce("prev_empty", F.lit(False)))
    sold = sold.groupBy("stock_id").agg(sum0("quantity").alias("quantity"), sum0("revenue").alias("revenue"))
    whole = opened.groupBy("outlet_id").agg(
        F.sum(F.unix_micros("last") - F.unix_micros("first")).alias("open_micros"))
    stock = (empty.groupBy("stock_id", "outlet_id").agg(F.sum("micros").alias("empty_micros")).join(whole, "outlet_id")
             .join(sold, "stock_id", "left")
             .select("stock_id", _hours(F.col("open_micros") - F.col("empty_micros")).alias("hours"), "quantity", "revenue"))
    hours = _hours(F.col("micros"))

    def lost(amount: str) -> Column:
        pace = F.greatest(F.coalesce(F.col(amount).cast("double"), F.lit(0.0)), F.lit(0.0)) / F.col("hours")
        return F.when(F.col("hours") > 1e-9, hours * pace)

    return empty.join(stock, "stock_id").select(
        "stock_id", "local_date", "outlet_id", hours.alias("empty_hours"), lost("quantity").alias("lost_quantity"),
        lost("revenue").alias("lost_revenue"))


def loss_report(ledger: DataFrame, inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Goods written off or missing at stock counts, per outlet and month, at the last selling price."""
    rows = _up_to(ledger, cfg).where(F.col("movement_type").isin("write_off", "inventory")
                                     & F.col("outlet_id").isNotNull() & F.col("quantity").isNotNull())
    day = local_date(F.col("transaction_datetime"), cfg.tz)
    lines = inputs.transactions.where(within_instants(F.col("transaction_datetime"), None, cfg.as_of))
    priced = (sal.one_per_id(sal.filter_sale_type(lines, cfg.sale_type).where(
        F.col("stock_id").isNotNull() & (F.col("transaction_product_price") > 0)), inputs.transactions.count()).withColumn("day", day)
        .where(F.col("day") <= F.lit(cfg.as_of)))
    both = priced.select(
        "stock_id", "day", F.col("transaction_datetime").alias("time"), F.lit(0).alias("turn"), F.col("transaction_id").alias("id"),
        F.col("transaction_product_price").alias("price"), F.lit(None).cast("bigint").alias("outlet_id"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("decimal(12,3)").alias("quantity")).union(rows.select(
            "stock_id", "day", "movement_datetime", F.lit(1), "movement_id", F.lit(None).cast("decimal(12,2)"), "outlet_id",
            "movement_type", "quantity"))
    found = known_before(both, ["stock_id"], "day", ["time", "turn", "id"], ["price"]).where(F.col("turn") == 1)
    value = F.col("prev_price") * F.col("quantity")
    months = found.groupBy("outlet_id", F.trunc("day", "month").alias("month")).agg(
        sum0(F.when(F.col("kind") == "write_off", value)).cast("decimal(38,5)").alias("written_off"),
        sum0(F.when(F.col("kind") == "inventory", -value)).cast("decimal(38,5)").alias("missing"),
        F.count(F.when(F.col("prev_price").isNull(), 1)).alias("unpriced"))
    takings = (rep.prepare_reports(inputs.reports, cfg).groupBy("outlet_id", F.trunc("local_date", "month").alias("month"))
               .agg(sum0("report_revenue").cast("decimal(18,2)").alias("reported_revenue")))
    revenue = F.coalesce("reported_revenue", F.lit(0)).cast("decimal(18,2)")
    share = safe_ratio((F.col("written_off") + F.col("missing")) * 100, F.when(revenue > 0, revenue))
    return months.join(takings, ["outlet_id", "month"], "left").select(
        "outlet_id", "month", "written_off", "missing", "unpriced", revenue.alias("reported_revenue"),
        round_even(share, 2).alias("loss_pct"))


def ageing_stock(ledger: DataFrame, stocks: DataFrame, products: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                 shelf_days: int = 30) -> DataFrame:
    """What is left of each delivery on ``as_of``, and how much of it will not be sold within ``shelf_days`` of arrival.

    Goods leave in the order they came, at the pace of the last seven days.
    ``days_to_sell`` says when the delivery's last unit will be sold, after all that
    came before it; it is null for positions that sold nothing. ``at_risk`` is the
    quantity to mark down or move to another outlet.
    """
    moved, stock = _counted(ledger, cfg)
    began = F.col("opening") + F.col("total_came") - F.col("came")  # units that came before this delivery
    left = (moved.where(F.col("came").isNotNull()).join(stock, "stock_id")
            .withColumn("quantity", F.least(F.col("came"), began + F.col("came") - F.col("all_went")))
            .where(F.col("quantity") > 0)
            .select("stock_id", F.col("movement_id").alias("in_id"), F.date_diff(F.lit(cfg.as_of), "day").alias("age_days"),
                    "quantity", F.greatest(began - F.col("all_went"), F.lit(0)).cast("double").alias("ahead")))
    week = cfg.as_of - dt.timedelta(days=6)
    sold = (_up_to(ledger.where(within_instants(F.col("movement_datetime"), week, cfg.as_of)), cfg)
            .where((F.col("day") >= F.lit(week)) & (F.col("movement_type") == "balance"))
            .groupBy("stock_id").agg((F.greatest(sum0("quantity"), F.lit(0)).cast("double") / 7).alias("pace")))
    pace, quantity = F.coalesce("pace", F.lit(0.0)), F.col("quantity").cast("double")
    in_time = pace * F.greatest(F.lit(shelf_days) - F.col("age_days"), F.lit(0)) - F.col("ahead")
    return (left.join(sold, "stock_id", "left").join(led.positions(stocks, products), "stock_id", "left").select(
        "stock_id", "in_id", "outlet_id", "product_name", "age_days", F.col("quantity").cast("decimal(18,3)").alias("quantity"),
        F.when(pace > 0, (F.col("ahead") + quantity) / pace).alias("days_to_sell"),
        (quantity - F.least(F.greatest(in_time, F.lit(0.0)), quantity)).alias("at_risk")))
