"""Suggestions for single properties: products they may want, and what they order next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.recommend import most_ordered, new_product_scores
from tillroll.operators.sequences import next_order_rules
from tillroll.operators.sizing import bounded_broadcast
from tillroll.sources.tables import order_lines, products


def recommend_new_products(spark: SparkSession, base_dir: str, n: int = 10, before: dt.date | None = None) -> DataFrame:
    """For each property, the n catalog products it has never ordered but is most likely to want.

    Learns from all order lines, or from those dated before a day. A property that
    ordered no catalog product yet gets the products that most others ordered.
    """
    lines = order_lines(spark, base_dir)
    if before is not None:
        lines = lines.where(F.col("order_date") < F.lit(before))
    catalog = bounded_broadcast(products(spark, base_dir).select("product_id").distinct())
    ordered = lines.select("property_id", "product_id").distinct().join(catalog, "product_id", "left_semi")
    scored = new_product_scores(ordered, n)
    newcomers = lines.select("property_id").distinct().join(ordered.select("property_id").distinct(), "property_id", "left_anti")
    popular = newcomers.join(F.broadcast(most_ordered(ordered, n)))  # n rows
    columns = ["property_id", "rank", "product_id", "score"]
    return scored.select(columns).unionAll(popular.select(columns))


def order_sequences(spark: SparkSession, base_dir: str, min_support: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Which products properties order on the order day after a given product."""
    return next_order_rules(order_lines(spark, base_dir), products(spark, base_dir), min_support, min_confidence)


ORDER_SEQUENCES_SQL = """
WITH named AS (
    SELECT DISTINCT property_id, order_date, product_name FROM order_details JOIN products USING (product_id) WHERE order_date IS NOT NULL),
days AS (SELECT DISTINCT property_id, order_date FROM order_details WHERE order_date IS NOT NULL),
steps AS (
    SELECT *, lead(order_date) OVER (PARTITION BY property_id ORDER BY order_date) AS next_date FROM days QUALIFY next_date IS NOT NULL),
firsts AS (SELECT s.*, product_name AS first_product FROM steps s JOIN named USING (property_id, order_date)),
nexts AS (
    SELECT s.*, product_name AS next_product FROM steps s JOIN named n ON n.property_id = s.property_id AND n.order_date = s.next_date),
a AS (SELECT first_product, count(*) AS n_first FROM firsts GROUP BY 1),
b AS (SELECT next_product, count(*) AS n_next FROM nexts GROUP BY 1),
pairs AS (
    SELECT first_product, next_product, count(*) AS steps_together FROM firsts JOIN nexts USING (property_id, order_date) GROUP BY ALL),
rules AS (
    SELECT first_product, next_product, steps_together, steps_together / (SELECT count(*) FROM steps) AS support,
        steps_together / n_first AS confidence, steps_together / n_first / (n_next / (SELECT count(*) FROM steps)) AS lift
    FROM pairs JOIN a USING (first_product) JOIN b USING (next_product))
SELECT * FROM rules WHERE support >= 0.002 AND confidence >= 0.1"""
