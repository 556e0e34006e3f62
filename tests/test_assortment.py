"""Product sets of receipts when very many products sell often."""

import time

from pyspark.sql import functions as F

from tillbook.operators.assortment import bought_together
from tillbook.sources.tables import PRODUCTS, REPORTS, STOCKS, TRANSACTIONS, Inputs, conform


def test_sets_of_very_many_frequent_products_take_little_time(spark):
    """Each of the products is on four receipts, twice with the one before it and twice with the one after it."""
    products = 150_000
    number = F.floor(F.col("id") / 2)  # of the receipt, which has two lines
    product = (number + F.col("id") % 2) % products
    lines = spark.range(4 * products).select(
        F.col("id").alias("transaction_id"), F.lit(1).alias("outlet_id"), product.alias("stock_id"),
        F.timestamp_seconds(1_600_000_000 + 200 * number).alias("transaction_datetime"),
        F.lit("balance").alias("transaction_type"), F.lit("Gouda").alias("transaction_product_name"),
        F.lit(1).alias("transaction_product_price"), F.lit(1).alias("product_qty"), F.lit(1).alias("balance_after"))
    catalog = spark.range(products).select(
        F.col("id").alias("product_id"), F.col("id").alias("stock_id"), F.lit(1).alias("outlet_id"),
        F.lit("Gouda").alias("product_name"), F.lit("шт").alias("product_unit"))
    inputs = Inputs(conform(lines, TRANSACTIONS), spark.createDataFrame([], REPORTS), conform(catalog, STOCKS),
                    conform(catalog, PRODUCTS))
    begun = time.monotonic()
    found = bought_together(inputs, min_share=2 / (2 * products), max_size=2).groupBy("receipts").agg(
        F.count("*"), F.min("lift"), F.max("lift")).collect()
    assert [(r[0], r[1]) for r in found] == [(2, products)]
    assert abs(found[0][2] / (products / 4) - 1) < 1e-9 and abs(found[0][3] / (products / 4) - 1) < 1e-9
    assert time.monotonic() - begun < 60
