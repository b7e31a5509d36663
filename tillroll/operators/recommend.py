"""Suggesting products that a property has never ordered."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.positions import distributed_position
from tillroll.operators.sizing import bounded_broadcast
from tillroll.workspace import shared_root

#: Tastes that the model tells apart. More of them follow chance orders rather than habits.
TASTES = 4


def new_product_scores(ordered: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """The n products most likely to be wanted by each property, of those it never ordered.

    ordered has distinct property_id and product_id. Both are described by a few
    factors (implicit alternating least squares), fitted so that their product comes
    close to 1 where a property ordered a product, and to 0 elsewhere. Returns
    property_id, product_id, score and rank.
    """
    shared_root(ordered.sparkSession)
    ordered = ordered.checkpoint()
    # The model takes ids of 32 bits only.
    numbers = {
        name: distributed_position(ordered.select(name).distinct(), [F.col(name)], name=number).checkpoint()
        for name, number in (("property_id", "property_no"), ("product_id", "product_no"))
    }
    known = ordered
    for name, table in numbers.items():
        known = known.join(bounded_broadcast(table), name)
    known = known.withColumn("rating", F.lit(1.0)).checkpoint()
    model = ALS(
        userCol="property_no", itemCol="product_no", ratingCol="rating", implicitPrefs=True, rank=TASTES, alpha=1.0, regParam=0.1, seed=seed
    ).fit(known)
    most = known.groupBy("property_no").count().agg(F.max("count")).first()[0]
    best = model.recommendForAllUsers(n + (most or 0)).select("property_no", F.inline("recommendations"))
    fresh = best.join(known.select("property_no", "product_no"), ["property_no", "product_no"], "left_anti")
    order = Window.partitionBy("property_no").orderBy(F.desc("rating"), "product_no")
    top = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    for table in numbers.values():
        top = top.join(bounded_broadcast(table), next(c for c in table.columns if c.endswith("_no")))
    return top.select("property_id", "product_id", F.col("rating").cast("double").alias("score"), "rank")


def most_ordered(ordered: DataFrame, n: int) -> DataFrame:
    """The n products that most properties ordered, with the share of properties as score."""
    total = ordered.select("property_id").distinct().count()
    counts = ordered.groupBy("product_id").agg((F.count("*") / F.lit(max(total, 1))).alias("score"))
    top = counts.orderBy(F.desc("score"), "product_id").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "product_id")))
