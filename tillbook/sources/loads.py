"""Clean loads of the raw fact tables, with invalid rows set aside.

A load conforms the raw rows to the declared schema, adds the local day,
splits off invalid rows with the first rule they break, and keeps one row per
id. Copies of an id are identical, so they break the same rule: rows are split
first, and each is shuffled once, with its own side. Both outputs are written partitioned, the
clean table by ``local_date``, the quarantine by ``reason``. A load writes whole
new tables into new folders: nothing of an earlier load can stay behind, and
readers of the old tables are not disturbed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.timecols import local_date

CLEAN_TRANSACTION_COLUMNS = [
    "transaction_id", "outlet_id", "stock_id", "transaction_datetime", "local_date", "transaction_type",
    "transaction_product_name", "transaction_product_price", "product_qty", "balance_after",
]
CLEAN_REPORT_COLUMNS = ["report_id", "outlet_id", "report_datetime", "local_date", "report_revenue",
                        "report_purchases"]


def _first_reason(rules: list[tuple[str, F.Column]]) -> F.Column:
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def _split(tagged: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows without and with a ``reason``, copies included."""
    clean, bad = tagged.where(F.col("reason").isNull()), tagged.where(F.col("reason").isNotNull())
    return clean.select(*columns), bad.select(*columns, "reason")


def _once(sides: tuple[DataFrame, DataFrame], key: str) -> tuple[DataFrame, DataFrame]:
    """Each ``key`` once. Copies are rare, so they are looked for after the shuffle, not in every task before it."""
    clean, bad = (side.repartition(key).dropDuplicates([key]) for side in sides)
    return clean, bad


def split_transactions(raw: DataFrame, load_date: dt.date,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) movements, each id once; text is kept byte for byte."""
    return _once(sort_out_transactions(raw, load_date, cfg), "transaction_id")


def sort_out_transactions(raw: DataFrame, load_date: dt.date,
                          cfg: ReportConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Like ``split_transactions``, with all copies, for callers that drop them themselves."""
    day = F.col("local_date")
    rows = raw.withColumn("local_date", local_date(F.col("transaction_datetime"), cfg.tz))
    reason = _first_reason([
        ("null_outlet", F.col("outlet_id").isNull()),
        ("null_stock", F.col("stock_id").isNull()),
        ("null_time", F.col("transaction_datetime").isNull()),
        ("null_type", F.col("transaction_type").isNull()),
        ("before_earliest_day", day < F.lit(cfg.earliest_valid_day)),
        ("after_load_date", day > F.lit(load_date)),
    ])
    return _split(rows.withColumn("reason", reason), CLEAN_TRANSACTION_COLUMNS)


def split_reports(raw: DataFrame, load_date: dt.date,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) reports, each id once; several reports of a day are all kept."""
    return _once(sort_out_reports(raw, load_date, cfg), "report_id")


def sort_out_reports(raw: DataFrame, load_date: dt.date,
                     cfg: ReportConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Like ``split_reports``, with all copies, for callers that drop them themselves."""
    rows = raw.withColumn("local_date", local_date(F.col("report_datetime"), cfg.tz))
    reason = _first_reason([
        ("after_load_date", F.col("local_date") > F.lit(load_date)),
    ])
    return _split(rows.withColumn("reason", reason), CLEAN_REPORT_COLUMNS)


def write_replacing(df: DataFrame, path: str, partition: str, tasks: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds.

    The rows are rebalanced by the partition column first: adaptive
    execution groups each day into few files, and still splits a day that
    is much larger than the others across several tasks. With few rows in each
    partition, it would leave all files to one task; ``tasks`` deals the
    partitions to that many instead.
    """
    dealt = df.hint("rebalance", partition) if tasks is None else df.repartition(tasks, partition)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_new(df: DataFrame, path: str, partition: str) -> None:
    """Write ``df`` partitioned by ``partition`` to a folder that doesn't exist yet."""
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(path)


def load_transactions(raw: DataFrame, clean_path: str, quarantine_path: str, load_date: dt.date,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> None:
    clean, quarantine = split_transactions(raw, load_date, cfg)
    write_new(clean, clean_path, "local_date")
    write_new(quarantine, quarantine_path, "reason")


def load_reports(raw: DataFrame, clean_path: str, quarantine_path: str, load_date: dt.date,
                 cfg: ReportConfig = DEFAULT_CONFIG) -> None:
    clean, quarantine = split_reports(raw, load_date, cfg)
    write_new(clean, clean_path, "local_date")
    write_new(quarantine, quarantine_path, "reason")
