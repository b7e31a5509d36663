"""Grouping properties by the category mix of their purchases.

Each property becomes a vector of the shares of its order lines per product
category, and k-means (Spark MLlib, distributed) groups similar vectors.
Category text is folded to lower case without outer spaces so that 'Linen',
'LINEN' and 'Linen ' count as one category here.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNCATEGORISED = "uncategorised"


def category_key(col: str = "product_category"):
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit(UNCATEGORISED))


def category_counts(sales: DataFrame) -> DataFrame:
    """Order lines and revenue of each property in each folded category."""
    return sales.groupBy("property_id", category_key().alias("category")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )


def category_mix(counts: DataFrame) -> DataFrame:
    """One row per property: lines, revenue and its vector of category shares.

    The shares are the mean of the lines' one-hot category vectors, for any
    number of categories.
    """
    # The encoder needs a text for every category, and one may be empty.
    marked = counts.withColumn("_label", F.concat(F.lit("="), F.col("category")))
    encoder = Pipeline(
        stages=[
            StringIndexer(inputCol="_label", outputCol="_index", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="_index", outputCol="_category", dropLast=False),
        ]
    ).fit(marked)
    return (
        encoder.transform(marked)
        .groupBy("property_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            Summarizer.mean(F.col("_category"), F.col("lines")).alias("shares"),
        )
    )


def dominant_category(counts: DataFrame) -> DataFrame:
    """Each property's most-ordered category and its share of the property's lines."""
    w = Window.partitionBy("property_id")
    ranked = counts.withColumn("_total", F.sum("lines").over(w)).withColumn(
        "_pick", F.row_number().over(w.orderBy(F.col("lines").desc(), F.col("category").asc()))
    )
    return ranked.where(F.col("_pick") == 1).select(
        "property_id",
        F.col("category").alias("dominant_category"),
        (F.col("lines") / F.col("_total")).alias("dominant_share"),
    )


def mix_segments(mix: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Assign each property a segment number by k-means over its category shares."""
    model = KMeans(k=k, seed=seed, featuresCol="shares", predictionCol="segment").fit(mix)
    return model.transform(mix).drop("shares")
