"""Suggestions for bundles and further purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.baskets import order_baskets, together_rules
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import order_lines, products
from tillroll.workspace import run_folder


def products_bought_together(
    spark: SparkSession, base_dir: str, min_support: float = 0.002, min_confidence: float = 0.1
) -> DataFrame:
    """Products that are ordered together, as rules for bundles and order suggestions.

    One row per rule: a set of product names, one more name, how many orders hold all
    of them, their share of all orders (support), their share of the orders with the
    set (confidence), and how many times more often than by chance that is (lift).
    """
    baskets = order_baskets(order_lines(spark, base_dir), products(spark, base_dir))
    stored = write_parquet(baskets.select("names"), run_folder(spark, "baskets"))
    return together_rules(stored, min_support, min_confidence)
