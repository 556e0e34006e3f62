"""Ordered sequences of sale lines: receipts by time gaps and runs of one price.

Both need, for every line, the line just before it in its sequence (an outlet,
or an outlet and product name) ordered by time. A window over the whole
sequence would put a busy outlet or product into one task. Instead the
sequence is cut into time buckets (an hour, a day): the window runs per
sequence *and* bucket, and the first line of a bucket takes its predecessor
from a second, much smaller window over per-bucket summaries (one row per
sequence and non-empty bucket). Run identities are carried the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import sum0
from tillbook.operators import reports as rep
from tillbook.operators import sales as sal
from tillbook.sources.tables import Inputs, spread


def hour_bucket(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def with_previous(df: DataFrame, keys: list[str], bucket: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value of the previous row of the
    sequence ``keys`` in ``order``, null for the sequence's first row.

    ``bucket`` must not decrease along ``order`` (a time bucket of the first
    order column).
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    marked = df.withColumn("_pos", F.row_number().over(inner))
    marked = marked.withColumns({f"prev_{v}": F.lag(v).over(inner) for v in values})
    last = (marked.groupBy(*keys, bucket)
            .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
                 .alias("_last")))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = last.select(*keys, bucket, *[F.lag(F.col("_last")[f"_v_{v}"]).over(across).alias(f"_carry_{v}")
                                         for v in values])
    joined = marked.join(carry, [*keys, bucket], "left")
    first = F.col("_pos") == 1
    joined = joined.withColumns({f"prev_{v}": F.when(first, F.col(f"_carry_{v}")).otherwise(F.col(f"prev_{v}"))
                                 for v in values})
    return joined.drop("_pos", *[f"_carry_{v}" for v in values])


def known_before(df: DataFrame, keys: list[str], bucket: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: its last non-null value in the rows before this one.

    Like ``with_previous``, but rows without a value are passed over, so events of one
    kind can be looked up from rows of another that are in the same sequence.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = df.withColumns({f"prev_{v}": F.last(v, ignorenulls=True).over(inner) for v in values})
    place = F.struct(*order)
    last = df.groupBy(*keys, bucket).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(f"_last_{v}") for v in values])
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, bucket, *[F.last(f"_last_{v}", ignorenulls=True).over(across).alias(f"_carry_{v}")
                                         for v in values])
    return (near.join(carry, [*keys, bucket])
            .withColumns({f"prev_{v}": F.coalesce(f"prev_{v}", f"_carry_{v}") for v in values})
            .drop(*[f"_carry_{v}" for v in values]))


def running_totals(df: DataFrame, keys: list[str], bucket: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``total_<v>`` for each of ``values``: its sum up to and including this row, nulls counting as 0."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    near = df.withColumns({f"total_{v}": F.coalesce(F.sum(v).over(inner), F.lit(0)) for v in values})
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    carry = sums.select(*keys, bucket, *[F.sum(f"_sum_{v}").over(across).alias(f"_carry_{v}") for v in values])
    return (near.join(carry, [*keys, bucket])
            .withColumns({f"total_{v}": F.col(f"total_{v}") + F.coalesce(f"_carry_{v}", F.lit(0)) for v in values})
            .drop(*[f"_carry_{v}" for v in values]))


def number_receipts(lines: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Add ``receipt`` to sale lines: 1, 2, ... per outlet, a new number after every gap of over ``gap_seconds``."""
    time, most = F.unix_micros("transaction_datetime"), gap_seconds * 1_000_000
    inner = Window.partitionBy("outlet_id", "_bucket").orderBy("transaction_datetime", "transaction_id")
    new = F.when(time - F.lag(time).over(inner) > most, 1).otherwise(0)
    near = (lines.withColumn("_bucket", hour_bucket(F.col("transaction_datetime"))).withColumn("_new", new)
            .withColumn("_number", F.sum("_new").over(inner.rowsBetween(Window.unboundedPreceding, 0))))
    # An hour's first line goes on with the receipt before it, or opens one.
    hours = near.groupBy("outlet_id", "_bucket").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.sum("_new").alias("new"))
    across = Window.partitionBy("outlet_id").orderBy("_bucket")
    opens = F.when(F.col("first") - F.lag("last").over(across) <= most, 0).otherwise(1)
    hours = hours.withColumn("opens", opens).select(
        "outlet_id", "_bucket", (F.sum(F.col("opens") + F.col("new")).over(across) - F.col("new")).alias("_before"))
    return (near.join(hours, ["outlet_id", "_bucket"]).withColumn("receipt", F.col("_before") + F.col("_number"))
            .drop("_bucket", "_new", "_number", "_before"))


def receipt_totals(lines: DataFrame, rows: int, gap_seconds: int = 120) -> DataFrame:
    """One row per receipt of the sale lines, about ``rows``: ``started``, ``ended``, ``lines`` and ``revenue``.

    The lines are shuffled once, by outlet and day. Only a day's first and last receipt
    may go on in another day; those are joined from their totals.
    """
    most, time, keys = gap_seconds * 1_000_000, F.unix_micros("transaction_datetime"), ["outlet_id", "_day"]
    inner = Window.partitionBy(*keys).orderBy("transaction_datetime")
    new = F.when(time - F.lag(time).over(inner) > most, 1).otherwise(0)
    dealt = spread(lines.withColumn("_day", F.floor(F.unix_seconds("transaction_datetime") / 86400)), rows, *keys)
    parts = (dealt.withColumn("_new", new)
             .withColumn("_number", F.sum("_new").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*keys, "_number")
             .agg(F.min("transaction_datetime").alias("started"), F.max("transaction_datetime").alias("ended"),
                  F.count("*").alias("lines"), sum0(sal.line_revenue()).alias("revenue"))
             .withColumn("_last", F.max("_number").over(Window.partitionBy(*keys))))
    outer = (F.col("_number") == 0) | (F.col("_number") == F.col("_last"))
    across = Window.partitionBy("outlet_id").orderBy("started")
    opens = F.when(F.unix_micros("started") - F.unix_micros(F.lag("ended").over(across)) <= most, 0).otherwise(1)
    joined = (parts.where(outer).withColumn("_opens", opens).withColumn("_receipt", F.sum("_opens").over(across))
              .groupBy("outlet_id", "_receipt")
              .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("lines").alias("lines"),
                   F.sum("revenue").alias("revenue")))
    columns = ["outlet_id", "started", "ended", "lines", F.col("revenue").cast("decimal(38,5)").alias("revenue")]
    return parts.where(~outer).select(*columns).union(joined.select(*columns))


def receipt_sessions(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, gap_seconds: int = 120) -> DataFrame:
    """Receipts per outlet and local day, cut where two lines are more than ``gap_seconds`` apart,
    next to the purchases the day's reports state."""
    lines = (sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, None, cfg.as_of)
             .select("outlet_id", "transaction_id", "transaction_datetime", "local_date")
             .withColumn("_bucket", hour_bucket(F.col("transaction_datetime"))))
    seq = with_previous(lines, ["outlet_id"], "_bucket", ["transaction_datetime", "transaction_id"],
                        ["transaction_datetime"])
    gap = F.unix_micros(F.col("transaction_datetime")) - F.unix_micros(F.col("prev_transaction_datetime"))
    starts = F.col("prev_transaction_datetime").isNull() | (gap > gap_seconds * 1_000_000)
    per_day = (seq.groupBy("outlet_id", "local_date")
               .agg(F.count(F.when(starts, F.lit(1))).alias("receipts")))
    purchases = (rep.prepare_reports(inputs.reports, cfg)
                 .groupBy("outlet_id", "local_date").agg(F.sum("report_purchases").alias("reported_purchases")))
    return (per_day.join(purchases, ["outlet_id", "local_date"], "left")
            .select("outlet_id", "local_date", F.col("receipts").cast("bigint").alias("receipts"),
                    F.col("reported_purchases").cast("bigint").alias("reported_purchases")))


def price_change_log(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of consecutive sale lines at one price, per outlet and exact product name.

    A run is named by its first line's (time, id). Inside a day bucket the
    runs that start there are found with ``lag``; one window over per-bucket
    summaries then says whether each bucket's first line starts a run (its
    price differs from the previous bucket's last price) and which run is
    still open when the bucket begins.
    """
    keys, order = ["outlet_id", "product_name"], ["transaction_datetime", "transaction_id"]
    lines = (sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg)
             .where(F.col("transaction_datetime").isNotNull() & F.col("transaction_product_name").isNotNull()
                    & F.col("transaction_product_price").isNotNull())
             .select("outlet_id", F.col("transaction_product_name").alias("product_name"), "transaction_id",
                     "transaction_datetime", F.col("transaction_product_price").alias("price"))
             .withColumn("_bucket", F.floor(F.unix_seconds(F.col("transaction_datetime")) / 86400)))
    line_key = F.struct(*[F.col(c) for c in order])
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    so_far = inner.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("price").over(inner)
    marked = lines.withColumn("_start_in", F.when(prev.isNotNull() & (prev != F.col("price")), line_key))
    marked = marked.withColumn("_run_in", F.last("_start_in", ignorenulls=True).over(so_far))

    buckets = marked.groupBy(*keys, "_bucket").agg(
        F.min(F.struct(*[F.col(c) for c in order], F.col("price"))).alias("_first"),
        F.max(F.struct(*[F.col(c) for c in order], F.col("price"))).alias("_last"),
        F.max("_start_in").alias("_last_start_in"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    first_key = F.struct(*[F.col("_first")[c].alias(c) for c in order])
    prev_last_price = F.lag(F.col("_last")["price"]).over(across)
    buckets = buckets.withColumn(
        "_opens", prev_last_price.isNull() | (prev_last_price != F.col("_first")["price"]))
    buckets = buckets.withColumns({
        "_first_key": first_key,
        "_latest": F.coalesce(F.col("_last_start_in"), F.when(F.col("_opens"), first_key)),
    })
    buckets = buckets.withColumn(
        "_carry", F.last("_latest", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)))
    stitched = marked.join(buckets.select(*keys, "_bucket", "_opens", "_first_key", "_carry"),
                           [*keys, "_bucket"])
    run = F.coalesce(F.col("_run_in"), F.when(F.col("_opens"), F.col("_first_key")), F.col("_carry"))
    return (stitched.withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.min("transaction_datetime").alias("valid_from"), F.max("transaction_datetime").alias("valid_to"),
                 F.first("price").alias("price"), F.count(F.lit(1)).alias("lines"))
            .select(*keys, "valid_from", "valid_to", "price", "lines"))
