"""Lasting changes in an outlet's daily takings.

The days of an outlet are cut into stretches so that takings stay close to each
stretch's mean, while every further stretch costs a fixed amount. The best cut is
found exactly, by dynamic programming over the outlet's days. Spark sums the
reports per day; one outlet's days, a few hundred a year, are cut in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.operators.models import daily_revenue


def best_cuts(x: np.ndarray, least_days: int = 7, strictness: float = 3.0) -> list[int]:
    """Where the stretches begin that fit ``x`` best.

    The sum of squared distances from each stretch's mean, plus
    ``strictness * ln(n) * v`` for each stretch, is as small as possible; ``v`` is
    half the mean squared step from one value to the next. Among equal sums, the
    fewest stretches win, then the earliest cuts.
    """
    n = len(x)
    if n < 2 * least_days:
        return [0]
    price = strictness * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = 1e-12 * max(squares[-1], 1e-300)  # sums closer than rounding errors are equal
    total = np.full(n + 1, np.inf)
    total[0] = 0.0
    cuts: list[list[int]] = [[]] + [[] for _ in range(n)]
    for end in range(least_days, n + 1):
        start = np.arange(end - least_days + 1)
        fit = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        found = total[start] + np.maximum(fit, 0) + price
        total[end] = found.min()
        equal = np.flatnonzero(found <= total[end] + slack)
        cuts[end] = min((cuts[i] + [int(i)] for i in equal), key=lambda c: (len(c), c))
    return cuts[n]


def revenue_level_shifts(reports: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stretches of days at one level of takings for every outlet, each with its change from the one before.

    A day's takings are compared with the outlet's mean for that weekday. Days
    without stated takings are left out.
    """
    days = (daily_revenue(reports, cfg).where(F.col("revenue").isNotNull())
            .select("outlet_id", "local_date", "weekday", F.col("revenue").cast("double").alias("revenue")))

    def stretches(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat(groups).sort_values("local_date", ignore_index=True)
        x = (own.revenue - own.groupby("weekday").revenue.transform("mean")).to_numpy()
        begins = best_cuts(x)
        ends = [*begins[1:], len(own)]
        level = np.array([own.revenue[a:b].mean() for a, b in zip(begins, ends)])
        before = np.concatenate([[0.0], level[:-1]])
        change = [100 * (b - a) / a if a else None for a, b in zip(before, level)]
        yield pd.DataFrame({
            "outlet_id": own.outlet_id[0], "first_day": own.local_date[begins].to_numpy(),
            "last_day": own.local_date[[e - 1 for e in ends]].to_numpy(), "days": np.subtract(ends, begins),
            "level": level, "change_pct": pd.Series(change, dtype="object")})

    return days.groupBy("outlet_id").applyInPandas(
        stretches, "outlet_id bigint, first_day date, last_day date, days bigint, level double, change_pct double")
