"""Pack rules: goods sold by the piece re-expressed by weight.

A rule matches a line whose product name starts with its prefix (case-sensitive,
untrimmed). The line then gets the rule's unit and unit price and its quantity
is multiplied by the weight of one piece. With several rules the first match
wins. Revenue is always computed before the rules run and is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import PackRule


def _matches(name: Column, rule: PackRule) -> Column:
    # startswith on a null name is null, which a CASE branch treats as false.
    return name.startswith(F.lit(rule.prefix))


def apply_pack_rules(
    df: DataFrame,
    rules: tuple[PackRule, ...],
    name: str = "transaction_product_name",
    unit: str = "product_unit",
    price: str = "transaction_product_price",
    qty: str = "product_qty",
) -> DataFrame:
    """Rewrite unit, price and quantity of the lines that match a rule.

    The quantity keeps its exact decimal product (for example 3 pieces of 0.2
    give 0.6000); callers cast when they publish it.
    """
    if not rules:
        return df
    new_unit, new_price, new_qty = F.col(unit), F.col(price), F.col(qty)
    for rule in reversed(rules):
        hit = _matches(F.col(name), rule)
        new_unit = F.when(hit, F.lit(rule.unit)).otherwise(new_unit)
        new_price = F.when(hit, F.lit(rule.price).cast("decimal(12,2)")).otherwise(new_price)
        new_qty = F.when(hit, F.col(qty) * F.lit(rule.factor)).otherwise(new_qty)
    return df.withColumns({unit: new_unit, price: new_price, qty: new_qty})
