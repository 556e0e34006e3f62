"""How products sell: together, at which price, under which name, and in total.

- ``bought_together``: product sets that share many receipts;
- ``price_response``: how the quantity sold follows the price;
- ``similar_names``: misspelled names on sale lines and the catalog names they resemble;
- ``sales_cube``: totals by month, outlet and product at every level;
- ``product_classes``: which products earn an outlet's money, and how steadily they sell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.measures import sum0
from tillbook.operators import sales as sal
from tillbook.operators.sequences import number_receipts
from tillbook.sources.tables import Inputs, shared_dir


def _product_lines(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Sale lines up to ``as_of`` with their product."""
    return sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, None, cfg.as_of, ("product_id",))


def sales_cube(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, lines and different products for every combination of month, outlet and product, with all subtotals.

    Lines are summed once per combination; the seven levels above are made from those sums.
    """
    base = (_product_lines(inputs, cfg).groupBy(F.trunc("local_date", "month").alias("month"), "outlet_id", "product_id")
            .agg(sum0(sal.line_revenue()).alias("revenue"), F.count("*").alias("lines"))
            .withColumn("product", F.col("product_id")))
    return base.cube("month", "outlet_id", "product_id").agg(
        F.sum("revenue").cast("decimal(38,5)").alias("revenue"), F.sum("lines").alias("lines"),
        F.count_distinct("product").alias("products_sold"))


def price_response(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percent of quantity that each product gains per percent of price, over all outlets.

    Each outlet's weeks at one price are compared with that outlet's own mean, so
    large and small outlets weigh alike; products that never changed price drop out.
    """
    price, quantity = F.col("transaction_product_price"), F.col("product_qty")
    lines = _product_lines(inputs, cfg).where((price > 0) & quantity.isNotNull())
    weeks = (lines.groupBy("outlet_id", "product_id", F.trunc("local_date", "week").alias("week"))
             .agg(F.min(price).alias("price"), F.max(price).alias("highest"), F.sum(quantity).alias("quantity"))
             .where((F.col("price") == F.col("highest")) & (F.col("quantity") > 0)))
    own = Window.partitionBy("outlet_id", "product_id")
    x, y = F.log(F.col("price").cast("double")), F.log(F.col("quantity").cast("double"))
    centred = (weeks.withColumn("varies", F.min("price").over(own) < F.max("price").over(own)).where("varies")
               .select("outlet_id", "product_id", (x - F.avg(x).over(own)).alias("x"), (y - F.avg(y).over(own)).alias("y")))
    slope = centred.groupBy("product_id").agg(
        (F.sum(F.col("x") * F.col("y")) / F.sum(F.col("x") * F.col("x"))).alias("elasticity"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.count("*").alias("weeks"), F.count_distinct("outlet_id").alias("outlets"))
    rest = F.col("y") - F.col("elasticity") * F.col("x")
    left = centred.join(slope, "product_id").groupBy("product_id").agg(F.sum(rest * rest).alias("left"))
    free = F.col("weeks") - F.col("outlets") - 1
    return slope.join(left, "product_id").select(
        "product_id", "elasticity", F.when(free > 0, F.sqrt(F.try_divide("left", free * F.col("xx")))).alias("std_error"),
        "weeks", "outlets")


def _form(name: str) -> Column:
    """A name without the differences that don't count: letter case and extra spaces."""
    return F.btrim(F.regexp_replace(F.lower(name), " +", " "), F.lit(" "))


def _pieces(form: Column) -> Column:
    """The distinct runs of 3 characters of a name; a shorter name is its own only piece."""
    last = F.char_length(form) - 2
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(form, i, F.lit(3)))
    return F.array_distinct(F.when(last >= 1, runs).otherwise(F.array(form)))


def similar_names(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, min_similarity: float = 0.7) -> DataFrame:
    """Sale-line names that the catalog lacks, with every catalog name they resemble.

    Similarity is the share of pieces that two names have in common. Names that
    are similar enough must share one of their rarest pieces, so only names that
    do are compared.
    """
    lines = sal.one_per_id(sal.filter_sale_type(inputs.transactions, cfg.sale_type).where(
        F.col("transaction_product_name").isNotNull()), inputs.transactions.count())
    catalog = inputs.products.select(F.col("product_name").alias("catalog_name")).distinct()
    unknown = (lines.groupBy(F.col("transaction_product_name").alias("line_name")).agg(F.count("*").alias("lines"))
               .join(catalog, F.col("line_name") == F.col("catalog_name"), "left_anti"))
    shared_dir(inputs.products.sparkSession)
    unknown = unknown.withColumn("form", _form("line_name")).checkpoint()  # a few names instead of all sale lines
    catalog = catalog.withColumn("form", _form("catalog_name"))

    forms = unknown.select("form").union(catalog.select("form")).distinct()
    pieces = forms.select("form", F.explode(_pieces(F.col("form"))).alias("piece"))
    rare = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    sorted_pieces = (pieces.join(rare, "piece").groupBy("form")
                     .agg(F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("x"))
                     .select("form", F.col("x.piece").alias("pieces")).checkpoint())
    # Without any of these, too few pieces are left to be similar.
    size = F.size("pieces")
    first = F.slice("pieces", F.lit(1), (size - F.ceil(size * min_similarity - 1e-9) + 1).cast("int"))

    def side(names: DataFrame, prefix: str) -> DataFrame:
        own = sorted_pieces.join(names.select("form").distinct(), "form", "left_semi").withColumn("first", first)
        return own.select(F.explode("first").alias("piece"), *[F.col(c).alias(f"{prefix}_{c}") for c in ("form", "pieces", "first")])

    a, b = F.size("a_pieces"), F.size("b_pieces")
    both = F.size(F.array_intersect("a_pieces", "b_pieces"))
    near = (side(unknown, "a").join(side(catalog, "b"), "piece")
            .where((a >= b * min_similarity - 1e-9) & (b >= a * min_similarity - 1e-9))
            .where(F.col("piece") == F.array_intersect("a_first", "b_first")[0])  # compare a pair once
            .withColumn("similarity", both / (a + b - both)).where(F.col("similarity") >= min_similarity))
    return (near.select(F.col("a_form").alias("form"), "b_form", "similarity").join(unknown, "form")
            .join(catalog.withColumnRenamed("form", "b_form"), "b_form")
            .select("line_name", "catalog_name", "similarity", "lines"))


def bought_together(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, min_share: float = 0.00005,
                    max_size: int = 3) -> DataFrame:
    """Sets of 2 to ``max_size`` products that at least ``min_share`` of all receipts hold together.

    Sets grow by one product at a time. Receipts with the same products are one
    basket with a count. A basket is kept as the products chosen so far and those
    that may still follow. Products that are too rare beside the chosen ones are
    dropped by a join before the next step, so its work grows with what is left
    of the baskets, however many products sell often.
    """
    shared_dir(inputs.products.sparkSession)
    lines = number_receipts(_product_lines(inputs, cfg).select("outlet_id", "transaction_id", "transaction_datetime", "product_id"))
    receipts = (lines.groupBy("outlet_id", "receipt").agg(F.array_sort(F.collect_set("product_id")).alias("rest"))
                .groupBy("rest").agg(F.count("*").alias("receipts"))
                .withColumn("basket", F.monotonically_increasing_id()).checkpoint())
    total = receipts.agg(F.sum("receipts")).first()[0] or 0
    least = min_share * total - 1e-9

    state = receipts.select("basket", "receipts", F.array().cast("array<bigint>").alias("chosen"), "rest")
    single = found = None
    for size in range(1, max_size + 1):
        if size > 1:
            step = F.explode(F.transform("rest", lambda x, i: F.struct(
                F.concat("chosen", F.array(x)).alias("chosen"), F.slice("rest", i + 2, F.size("rest")).alias("rest"))))
            state = state.where(F.size("rest") > 1).select("basket", "receipts", step.alias("x")).select("basket", "receipts", "x.*")
        following = state.select("basket", "receipts", "chosen", F.explode("rest").alias("product"))
        counts = (following.groupBy("chosen", "product").agg(F.sum("receipts").alias("receipts"))
                  .where(F.col("receipts") >= least).checkpoint())
        sets = counts.select(F.concat("chosen", F.array("product")).alias("products"), "receipts")
        if size == 1:
            single = counts
        else:
            found = sets if found is None else found.union(sets)
        if size < max_size:
            state = (following.join(counts.select("chosen", "product"), ["chosen", "product"], "left_semi")
                     .groupBy("basket", "receipts", "chosen").agg(F.array_sort(F.collect_list("product")).alias("rest")).checkpoint())
    shares = single.select("product", (F.col("receipts") / F.lit(max(total, 1))).alias("share"))
    chance = (found.withColumn("product", F.explode("products")).join(shares, "product")
              .groupBy("products", "receipts").agg(F.product("share").alias("chance")))
    return chance.select("products", "receipts", (F.col("receipts") / F.lit(max(total, 1)) / F.col("chance")).alias("lift"))


def product_classes(inputs: Inputs, cfg: ReportConfig = DEFAULT_CONFIG, weeks: int = 12) -> DataFrame:
    """The value class (A, B, C) and demand class (X, Y, Z) of every product that an outlet sold in the last ``weeks``.

    Products are lined up by revenue, ties by id: those that begin within the first 80
    percent of the outlet's revenue are A, within 95 percent B, others C, and so are
    products without revenue. ``variation`` is the standard deviation of the weekly
    quantity over its mean, weeks without a sale counting as 0; X sells steadily (up
    to 0.5), Y less so (up to 1), Z now and then. It is null, and the class Z, if the
    quantities don't add up to more than 0.
    """
    first = cfg.as_of - dt.timedelta(days=7 * weeks - 1)
    lines = sal.sales_extract(inputs.transactions, inputs.stocks, inputs.products, cfg, first, cfg.as_of, ("product_id",))
    week = F.floor(F.date_diff(F.lit(cfg.as_of), "local_date") / 7)
    sold = (lines.groupBy("outlet_id", "product_id", week.alias("week"))
            .agg(sum0(sal.line_revenue()).alias("revenue"), sum0("product_qty").cast("decimal(18,3)").alias("quantity"))
            .groupBy("outlet_id", "product_id")
            .agg(F.sum("revenue").cast("decimal(38,5)").alias("revenue"),
                 (F.sum("quantity").cast("double") / weeks).alias("mean"),
                 (F.sum(F.col("quantity") * F.col("quantity")).cast("double") / weeks).alias("square")))
    # A window holds one row for each product of an outlet, never its sale lines.
    outlet = Window.partitionBy("outlet_id")
    line = outlet.orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    earned = F.greatest("revenue", F.lit(0))
    share = 100 * F.coalesce(F.sum(earned).over(line), F.lit(0)) / F.sum(earned).over(outlet)
    spread = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    variation = F.col("variation")
    return (sold.withColumn("share", F.when(F.col("revenue") > 0, share))
            .withColumn("variation", F.when(F.col("mean") > 0, spread / F.col("mean")))
            .select("outlet_id", "product_id", "revenue",
                    F.when(F.col("share") < 80, "A").when(F.col("share") < 95, "B").otherwise("C").alias("value_class"),
                    "variation", F.when(variation <= 0.5, "X").when(variation <= 1, "Y").otherwise("Z").alias("demand_class")))
