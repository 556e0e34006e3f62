"""Learned views of daily takings: a weekday-seasonal forecast and a robust anomaly score.

Both work on the daily series of each outlet (reported revenue summed per local
day; days without a report or without any revenue value are not filled). They are plain grouped
aggregates, so they scale with the number of outlet-days, never with the
number of pairs of days.

Forecast: the next seven local days after ``as_of``, each the weighted mean of the
same weekday's daily revenue over all history, with a band of +-1.96 weighted
standard deviations. A day's weight halves every ``half_life`` days, so recent
weeks decide wherever there are any; a weekday with no history falls back to the
outlet's weighted mean day.

Anomaly model: per outlet and weekday, the median and the median absolute
deviation (MAD) of the daily revenue over all history up to ``as_of``; every
day gets a robust z-score (revenue - median) / (1.4826 x MAD). A second score
compares the day's reported revenue with the price x quantity of its sale
lines, against the outlet's median ratio, which catches days whose takings do
not match what was sold even when the takings look normal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import safe_ratio
from tillbook.functions.timecols import weekday0
from tillbook.operators import quality as qa
from tillbook.operators import reports as rep
from tillbook.sources.tables import Inputs, shared_dir

MAD_TO_SIGMA = 1.4826


def daily_revenue(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, first_day: dt.date | None = None) -> DataFrame:
    """Reported revenue per outlet and local day with a report; null if no report states any."""
    return (rep.prepare_reports(reports, cfg, first_day)
            .groupBy("outlet_id", "local_date").agg(F.sum("report_revenue").alias("revenue"))
            .withColumn("weekday", weekday0(F.col("local_date")).cast("int")))


def daily_revenue_forecast(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, half_life: int = 28,
                           horizon: int = 7) -> DataFrame:
    """Forecast of each outlet's reported revenue for the ``horizon`` days after ``as_of``.

    Every outlet with a report up to ``as_of`` gets all days; the forecast is
    null only if none of its reports states a revenue.
    """
    age = F.date_diff(F.lit(cfg.as_of), F.col("local_date"))
    days = daily_revenue(reports, cfg).withColumn("revenue", F.col("revenue").cast("double"))
    days = days.withColumn("weight", F.when(F.col("revenue").isNotNull(), F.pow(F.lit(0.5), age / half_life)))

    def mean(x: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.col("weight") * x), F.sum("weight"))  # very old days weigh nothing

    centre = days.groupBy("outlet_id", "weekday").agg(
        mean(F.col("revenue")).alias("mean"), F.count("revenue").alias("basis_days"))
    spread = days.join(centre, ["outlet_id", "weekday"]).groupBy("outlet_id", "weekday").agg(
        F.sqrt(mean(F.pow(F.col("revenue") - F.col("mean"), 2))).alias("sd"))
    by_weekday = centre.join(spread, ["outlet_id", "weekday"]).withColumn(
        "sd", F.when(F.col("basis_days") > 1, F.col("sd")))
    overall = days.groupBy("outlet_id").agg(mean(F.col("revenue")).alias("outlet_mean"))
    future = F.array(*[F.lit(cfg.as_of + dt.timedelta(days=i)) for i in range(1, horizon + 1)])
    targets = overall.select("outlet_id", "outlet_mean", F.explode(future).alias("local_date")) \
        .withColumn("weekday", weekday0(F.col("local_date")).cast("int"))
    joined = targets.join(by_weekday, ["outlet_id", "weekday"], "left")
    forecast = F.coalesce(F.col("mean"), F.col("outlet_mean"))
    half = F.lit(1.96) * F.col("sd")
    return joined.select(
        "outlet_id", "local_date", "weekday",
        forecast.alias("forecast_revenue"),
        (forecast - half).alias("lower"),
        (forecast + half).alias("upper"),
        F.coalesce("basis_days", F.lit(0)).cast("bigint").alias("basis_days"),
    )


def _median(col: str) -> F.Column:
    return F.percentile(F.col(col), F.lit(0.5))


def revenue_anomaly_model(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, threshold: float = 3.5) -> DataFrame:
    """Every outlet-day up to ``as_of`` with its robust revenue score and match score.

    A day whose reports state no revenue has a null ``reported_revenue``, takes
    no part in the medians and gets no score.
    """
    stated = daily_revenue(inputs.reports, cfg).where(F.col("revenue").isNotNull()).select(
        "outlet_id", "local_date", F.lit(True).alias("stated"))
    days = qa.daily_reconciliation(inputs, cfg).where(F.col("reports") > 0) \
        .join(stated, ["outlet_id", "local_date"], "left") \
        .withColumn("reported_revenue", F.when(F.col("stated"), F.col("reported_revenue"))) \
        .withColumn("weekday", weekday0(F.col("local_date")).cast("int")) \
        .withColumns({"revenue": F.col("reported_revenue").cast("double"),
                      "ratio": safe_ratio(F.col("reported_revenue"), F.col("expected_revenue")).cast("double")})
    shared_dir(days.sparkSession)
    days = days.checkpoint()  # few rows, used five times, that take reading all sale lines
    centre = days.groupBy("outlet_id", "weekday").agg(_median("revenue").alias("typical_revenue"))
    spread = (days.join(centre, ["outlet_id", "weekday"])
              .withColumn("dev", F.abs(F.col("revenue") - F.col("typical_revenue")))
              .groupBy("outlet_id", "weekday").agg(_median("dev").alias("mad")))
    ratio_centre = days.groupBy("outlet_id").agg(_median("ratio").alias("typical_ratio"))
    ratio_spread = (days.join(ratio_centre, "outlet_id")
                    .withColumn("rdev", F.abs(F.col("ratio") - F.col("typical_ratio")))
                    .groupBy("outlet_id").agg(_median("rdev").alias("ratio_mad")))
    scored = (days.join(centre, ["outlet_id", "weekday"]).join(spread, ["outlet_id", "weekday"])
              .join(ratio_centre, "outlet_id").join(ratio_spread, "outlet_id"))
    z = safe_ratio(F.col("revenue") - F.col("typical_revenue"), F.lit(MAD_TO_SIGMA) * F.col("mad"))
    zr = safe_ratio(F.col("ratio") - F.col("typical_ratio"), F.lit(MAD_TO_SIGMA) * F.col("ratio_mad"))
    flag = (F.when(z > threshold, F.lit("high")).when(z < -threshold, F.lit("low"))
            .when(F.abs(zr) > threshold, F.lit("mismatch")))
    return scored.select(
        "outlet_id", "local_date", "weekday", "reported_revenue", "expected_revenue",
        F.col("typical_revenue"), z.cast("double").alias("revenue_score"),
        F.col("typical_ratio"), zr.cast("double").alias("match_score"), flag.alias("flag"))
