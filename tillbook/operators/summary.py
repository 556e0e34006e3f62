"""Message text: rankings folded into lines, the weekly caption and the chart series.

Text is assembled with column expressions per outlet. Each ranking holds at
most ``top_k`` rows per outlet, so collecting it into one array per outlet is
bounded; the chart series holds at most seven rows per outlet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import html_escape, plain_number, round_even, sum0

SERIES_TYPE = ("array<struct<position:int,weekday:string,current_revenue:double,"
               "previous_revenue:double,q025:double,q975:double>>")


TEXTS = ("top_revenue", "top_quantity")


def sales_summary(totals: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                  keys: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    """Exact expected revenue and both rankings as message lines, per ``keys`` (an outlet) with a sale line.

    Ranks are windows over the per-name totals, and one aggregation folds
    everything, so the sale lines are read once. A line is 'RANK NAME VALUE
    UNIT'; a ranking without a name is ''.
    """
    named = F.col("product_name").isNotNull()
    rankings = {"top_revenue": (named, "revenue", 2, cfg.labels.currency),
                "top_quantity": (named & (F.col("weight_lines") > 0), "quantity", 3, cfg.labels.weight)}
    texts = []
    for out, (ranked, value, digits, unit) in rankings.items():
        # Names out of the ranking come last and so take no rank from the others.
        order = Window.partitionBy(*keys).orderBy(F.desc(ranked), F.desc(value), F.asc("product_name"))
        totals = totals.withColumn(f"{out}_rank", F.row_number().over(order))
        line = F.concat_ws(" ", F.col(f"{out}_rank"), html_escape(F.col("product_name")),
                           round_even(F.col(value), digits), F.lit(f"{unit}\n"))
        item = F.when(ranked & (F.col(f"{out}_rank") <= cfg.top_k), F.struct(F.col(f"{out}_rank").alias("rank"), line.alias("line")))
        texts.append(F.array_join(F.transform(F.sort_array(F.collect_list(item)), lambda x: x["line"]), "").alias(out))
    return totals.groupBy(*keys).agg(sum0("revenue").alias("expected_exact"), *texts)


def caption(kpis_and_text: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """The weekly HTML caption of one outlet row (KPI columns plus both ranking texts)."""
    lab = cfg.labels

    def fill(template: str, **values: Column) -> Column:
        parts: list[Column] = []
        rest = template
        while "{" in rest:
            head, tail = rest.split("{", 1)
            key, rest = tail.split("}", 1)
            parts += [F.lit(head), values[key]]
        parts.append(F.lit(rest))
        return F.concat(*parts)

    def num(c: str) -> Column:
        return plain_number(F.col(c), lab.missing)

    return F.concat(
        F.lit(lab.title + "\n\n"),
        fill(lab.revenue, value=num("reported_revenue"), deviation=num("revenue_deviation_pct")), F.lit("\n\n"),
        fill(lab.receipt, value=num("avg_receipt"), deviation=num("receipt_deviation_pct")), F.lit("\n\n"),
        fill(lab.customers, value=num("customers")), F.lit("\n\n"),
        F.lit(lab.top_revenue + "\n"), F.coalesce(F.col("top_revenue"), F.lit("")),
        F.lit("\n" + lab.top_quantity + "\n"), F.coalesce(F.col("top_quantity"), F.lit("")),
    )


def series_from(comparison: DataFrame, keys: tuple[str, ...] = ("outlet_id",)) -> DataFrame:
    """Per ``keys`` (an outlet), its weekday comparison rows as one array ordered by position."""
    item = F.struct("position", "weekday", "current_revenue", "previous_revenue", "q025", "q975")
    return (comparison.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(item)).cast(SERIES_TYPE).alias("series")))
