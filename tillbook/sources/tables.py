"""Input tables: declared schemas, typed reads and the shared work folder.

Every input is read with its declared column types and cast at the boundary,
so later operators can rely on exact decimals and instants whatever the
storage wrote. Only the declared columns are selected, which keeps Parquet
column pruning intact; the casts are no-ops when the stored types already
match, so filters on the raw columns still reach the scan.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("stock_id", T.LongType()),
    T.StructField("transaction_datetime", T.TimestampType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_product_name", T.StringType()),
    T.StructField("transaction_product_price", T.DecimalType(12, 2)),
    T.StructField("product_qty", T.DecimalType(12, 3)),
    T.StructField("balance_after", T.DecimalType(12, 3)),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("report_datetime", T.TimestampType()),
    T.StructField("report_revenue", T.DecimalType(18, 2)),
    T.StructField("report_purchases", T.LongType()),
])

STOCKS = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_unit", T.StringType()),
])

STOCK_LEDGER = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("stock_id", T.LongType()),
    T.StructField("movement_datetime", T.TimestampType()),
    T.StructField("movement_type", T.StringType()),
    T.StructField("quantity", T.DecimalType(12, 3)),
    T.StructField("balance_after", T.DecimalType(12, 3)),
])

SCHEMAS: dict[str, T.StructType] = {
    "outlet_transactions": TRANSACTIONS,
    "reports": REPORTS,
    "stocks": STOCKS,
    "products": PRODUCTS,
    "stock_ledger": STOCK_LEDGER,
}


def _typed(col: str, source: T.DataType, target: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(source, (T.FloatType, T.DoubleType)) and not isinstance(target, (T.FloatType, T.DoubleType)):
        # NaN means "missing" in float sources; Spark would propagate it.
        c = F.when(~F.isnan(c), c)
    if source != target:
        c = c.cast(target)
    return c.alias(col)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns of ``df`` with the declared types.

    A declared column the source lacks is an error: silently adding nulls
    would turn a wrong path into plausible zeros.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input is missing columns {missing}")
    return df.select(*[_typed(f.name, present[f.name], f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored input table (Parquet) and conform it to its schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


@dataclass(frozen=True)
class Inputs:
    """The four input tables, already conformed."""

    transactions: DataFrame
    reports: DataFrame
    stocks: DataFrame
    products: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read ``outlet_transactions``, ``reports``, ``stocks`` and ``products``
    from ``data_dir/<name>.parquet``."""

    def path(name: str) -> str:
        return os.path.join(data_dir, f"{name}.parquet")

    return Inputs(
        transactions=read_table(spark, path("outlet_transactions"), "outlet_transactions"),
        reports=read_table(spark, path("reports"), "reports"),
        stocks=read_table(spark, path("stocks"), "stocks"),
        products=read_table(spark, path("products"), "products"),
    )


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for written tables and stream state.

    It is the session's ``spark.checkpoint.dir``. Only when the session names
    none, a fresh folder is made and set as the checkpoint folder, so later
    calls in the same session share it. That only works in a local run; on a
    cluster, other machines could not see it, and the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("on a cluster, set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


TASK_ROWS = 1_000_000  # that a task can sort in memory, whatever it shares an executor with


def spread(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df``, of about ``rows`` rows, shuffled by the columns ``by`` to tasks that can each sort their share in memory.

    Spark joins small shares by itself, but never makes more of them than the session's
    ``spark.sql.shuffle.partitions``. Over that, the number of tasks follows the rows.
    """
    tasks = math.ceil(rows / TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *by) if tasks > usual else df.repartition(*by)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared one and read back, for rows that are costly to work out and used
    several times. Parquet takes a fraction of the space of a checkpoint."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
