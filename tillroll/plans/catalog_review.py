"""Looking through the product catalog before its figures are relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.catalog_lines import parse_product_lines
from tillroll.operators.merge import upsert
from tillroll.operators.names import similar_names
from tillroll.operators.sizing import bounded_broadcast
from tillroll.plans.loads import MERGE_PRODUCT_CATALOG_SQL
from tillroll.sources.tables import PRODUCT_FILE_LINES, order_lines, products, read_table


def catalog_name_matches(spark: SparkSession, base_dir: str, max_edits: int = 2) -> DataFrame:
    """Product names that are probably misspellings of one another, with the order lines under each."""
    catalog = products(spark, base_dir)
    incoming, _ = parse_product_lines(read_table(spark, base_dir, PRODUCT_FILE_LINES))
    names = catalog.select("product_name").unionAll(incoming.select("product_name")).distinct()
    per_product = order_lines(spark, base_dir).groupBy("product_id").agg(F.count("*").alias("lines"))
    ids = catalog.select("product_id", "product_name").distinct()
    per_name = per_product.join(bounded_broadcast(ids), "product_id").groupBy("product_name").agg(F.sum("lines").alias("lines"))
    found = similar_names(names.withColumnRenamed("product_name", "name"), max_edits)
    for side in ("a", "b"):
        counts = per_name.select(F.col("product_name").alias(f"name_{side}"), F.col("lines").alias(f"lines_{side}"))
        found = found.join(counts, f"name_{side}", "left")
    lines = (F.coalesce(f"lines_{side}", F.lit(0).cast("long")).alias(f"lines_{side}") for side in ("a", "b"))
    return found.select("name_a", "name_b", "edits", *lines)


def catalog_change_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """How merging the incoming product file would restate revenue and transactions, per year and category.

    Nothing is stored. Order lines are added up per product and year once, for both catalogs.
    """
    before = products(spark, base_dir)
    incoming, _ = parse_product_lines(read_table(spark, base_dir, PRODUCT_FILE_LINES))
    after = upsert(before, incoming, "product_id")
    sold = order_lines(spark, base_dir).groupBy("product_id", F.year("order_date").alias("order_year")).agg(
        F.sum("quantity").alias("quantity"), F.count("order_id").alias("transactions")
    )
    catalogs = before.withColumn("merged", F.lit(False)).unionByName(after.withColumn("merged", F.lit(True)))
    # A product that a catalog lacks still has its lines, without category or price.
    sides = sold.withColumn("merged", F.explode(F.array(F.lit(False), F.lit(True))))
    priced = sides.join(bounded_broadcast(catalogs), ["product_id", "merged"], "left")
    revenue = F.col("quantity") * F.col("price")
    figures = []
    for name, merged in (("before", False), ("after", True)):
        side = F.col("merged") == F.lit(merged)
        figures += [
            F.sum(F.when(side, revenue)).cast("decimal(38,2)").alias(f"revenue_{name}"),
            F.coalesce(F.sum(F.when(side, F.col("transactions"))), F.lit(0)).cast("long").alias(f"transactions_{name}"),
        ]
    report = priced.groupBy("order_year", "product_category").agg(*figures)
    return report.select(
        "order_year", "product_category", "revenue_before", "revenue_after", "transactions_before", "transactions_after"
    )


CATALOG_CHANGE_PREVIEW_SQL = f"""
WITH merged AS ({MERGE_PRODUCT_CATALOG_SQL}),
sold AS (
    SELECT o.*, product_category, price, false AS merged FROM order_details o LEFT JOIN products USING (product_id)
    UNION ALL SELECT o.*, product_category, price, true FROM order_details o LEFT JOIN merged USING (product_id))
SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_category,
    CAST(sum(quantity * price) FILTER (NOT merged) AS DECIMAL(38,2)) AS revenue_before,
    CAST(sum(quantity * price) FILTER (merged) AS DECIMAL(38,2)) AS revenue_after,
    count(order_id) FILTER (NOT merged) AS transactions_before, count(order_id) FILTER (merged) AS transactions_after
FROM sold GROUP BY ALL"""
