"""Products that are ordered together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import bounded_broadcast, dealt_evenly
from tillroll.workspace import run_folder


def order_baskets(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with the distinct names of its known products.

    Each task drops repeated names before it passes them on, so an order's basket is
    bounded by the catalog however many lines it has.
    """
    names = bounded_broadcast(
        products.where(F.col("product_name").isNotNull()).select("product_id", "product_name").distinct()
    )
    return (
        order_lines.where(F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .join(names, "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_name").alias("names"))
    )


def together_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules 'who orders these names also orders that one', with support, confidence and lift.

    FP-growth finds sets of any size. It is asked for slightly less than both
    limits, which are then applied to the exact ratios: inside, it multiplies the
    limit by the number of baskets, and rounding there could lose a rule at the limit.
    It goes through the baskets several times, and rules are made from each set and its
    subsets, so both the dealt baskets and the sets found are kept in place of made again.
    baskets are also counted and should be stored.
    """
    n = baskets.count()
    below = 1 - 1e-9
    dealt = dealt_evenly(baskets).persist(StorageLevel.DISK_ONLY)  # memory stays free for the search
    found = run_folder(baskets.sparkSession, "product_sets")
    FPGrowth(
        itemsCol="names", minSupport=min_support * below, minConfidence=min_confidence * below
    ).fit(dealt).save(found)
    dealt.unpersist()
    model = FPGrowthModel.load(found)
    together = F.round(F.col("support") * n).cast("bigint")
    return (
        model.associationRules.select(
            F.array_sort("antecedent").alias("antecedent"),
            F.element_at("consequent", 1).alias("consequent"),
            together.alias("orders_together"),
            (together / F.lit(n)).alias("support"),
            "confidence",
            "lift",
        )
        .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
    )
