"""Top products per group and related rankings.

Lines are first aggregated per (group, product name): products are grouped by
name, as a name may belong to several ids. Ranks are dense, so ties share a
rank and a top 3 may hold more than three rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import measure_aggs
from tillroll.operators.ranking import item_measures, revenue_rank, top_n, top_one
from tillroll.plans.sales import read_sales
from tillroll.plans.sqltext import SALES_CTE


def top_product_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-revenue product name per category; ties to the smallest name."""
    sales = read_sales(spark, base_dir, with_properties=False)
    pairs = sales.groupBy("product_category", "product_name").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    best = top_one(pairs, "product_category", "product_name")
    return best.select("product_category", "revenue", F.col("product_name").alias("top_product"))


TOP_PRODUCT_PER_CATEGORY_SQL = f"""
WITH {SALES_CTE},
pairs AS (SELECT product_category, product_name, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
          FROM sales GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category
                                   ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS rn
      FROM pairs)
SELECT product_category, revenue, product_name AS top_product FROM r WHERE rn = 1"""


def top_products_per_category(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Products in each category's top n revenue ranks, ties kept."""
    sales = read_sales(spark, base_dir, with_properties=False)
    return top_n(item_measures(sales, "product_category", "product_name"), "product_category", n)


def _top_sql(group_select: str, group: str, columns: str) -> str:
    return f"""
WITH {SALES_CTE},
pairs AS (SELECT {group_select}, product_name, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
                 CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(COUNT(order_id) AS BIGINT) AS transactions
          FROM sales GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY {group} ORDER BY revenue DESC NULLS LAST) AS INTEGER)
                AS rank
      FROM pairs)
SELECT {columns} FROM r WHERE rank <= 3"""


TOP_PRODUCTS_PER_CATEGORY_SQL = _top_sql(
    "product_category",
    "product_category",
    "product_category, product_name, revenue, quantity, transactions, rank",
)


def top_products_per_state(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Products in each state's top n revenue ranks, by state then revenue."""
    sales = read_sales(spark, base_dir).withColumnRenamed("property_state", "state")
    ranked = top_n(item_measures(sales, "state", "product_name", "orders"), "state", n)
    return ranked.select("state", "product_name", "revenue", "orders", "quantity", "rank").orderBy(
        F.col("state").asc_nulls_last(), F.col("revenue").desc_nulls_last()
    )


TOP_PRODUCTS_PER_STATE_SQL = _top_sql(
    "property_state AS state",
    "state",
    "state, product_name, revenue, transactions AS orders, quantity, rank",
)


def top_products_per_city(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Products in each property city's top n revenue ranks, ties kept.

    City text is exact and one city name in two states is one group.
    """
    sales = read_sales(spark, base_dir)
    ranked = top_n(item_measures(sales, "property_city", "product_name", "orders"), "property_city", n)
    return ranked.select("property_city", "product_name", "revenue", "orders", "quantity", "rank")


TOP_PRODUCTS_PER_CITY_SQL = _top_sql(
    "property_city",
    "property_city",
    "property_city, product_name, revenue, transactions AS orders, quantity, rank",
)


def top_product_list_by_state(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """One comma-separated list of each state's top-ranked product names.

    Names are listed by rank, then by name; null when no name is left.
    """
    ranked = top_products_per_state(spark, base_dir, n)
    listed = ranked.groupBy("state").agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("product_name").isNotNull(), F.struct("rank", "product_name"))
            )
        ).alias("_names")
    )
    names = F.transform(F.col("_names"), lambda x: x.getField("product_name"))
    return listed.select(
        "state",
        F.when(F.size("_names") > 0, F.array_join(names, ",")).alias("products"),
    )


TOP_PRODUCT_LIST_BY_STATE_SQL = f"""
SELECT state,
       string_agg(product_name, ',' ORDER BY rank, product_name) AS products
FROM ({TOP_PRODUCTS_PER_STATE_SQL}) t
GROUP BY state"""


def top_products_with_subtotals(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Top-ranked rows of a category and product rollup.

    Level 0 rows are (category, product) pairs, level 1 the category
    subtotals, level 2 the grand total. Each subtotal is ranked with its
    category's products, and the grand total with the null-category rows.
    """
    sales = read_sales(spark, base_dir, with_properties=False)
    rolled = sales.rollup("product_category", "product_name").agg(
        *measure_aggs(),
        (F.grouping("product_category") + F.grouping("product_name")).cast("int").alias("level"),
    )
    ranked = rolled.withColumn("rank", revenue_rank("product_category")).where(F.col("rank") <= n)
    return ranked.select(
        "product_category", "product_name", "level", "revenue", "quantity", "transactions", "rank"
    )


TOP_PRODUCTS_WITH_SUBTOTALS_SQL = f"""
WITH {SALES_CTE},
g AS (SELECT product_category, product_name,
             CAST(GROUPING(product_category) + GROUPING(product_name) AS INTEGER) AS level,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
             CAST(COUNT(order_id) AS BIGINT) AS transactions
      FROM sales GROUP BY ROLLUP (product_category, product_name) HAVING COUNT(*) > 0),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY revenue DESC NULLS LAST)
                     AS INTEGER) AS rank
      FROM g)
SELECT * FROM r WHERE rank <= 3"""


def revenue_rollup_state_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures per state and city, with state subtotals and a grand total."""
    sales = read_sales(spark, base_dir)
    rolled = sales.rollup("property_state", "property_city").agg(
        (F.grouping("property_state") + F.grouping("property_city")).cast("int").alias("level"),
        *measure_aggs(),
    )
    return rolled.select(
        "property_state", "property_city", "level", "revenue", "quantity", "transactions"
    )


REVENUE_ROLLUP_STATE_CITY_SQL = f"""
WITH {SALES_CTE}
SELECT property_state, property_city,
       CAST(GROUPING(property_state) + GROUPING(property_city) AS INTEGER) AS level,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COUNT(order_id) AS BIGINT) AS transactions
FROM sales GROUP BY ROLLUP (property_state, property_city) HAVING COUNT(*) > 0"""


def property_rank_in_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordering property ranked by revenue within its state.

    Unmatched properties have null city and state and rank together.
    """
    sales = read_sales(spark, base_dir)
    per_property = sales.groupBy("property_id", "property_city", "property_state").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )
    w = Window.partitionBy("property_state").orderBy(F.col("revenue").desc_nulls_last())
    return per_property.withColumn("rank", F.dense_rank().over(w).cast("int"))


PROPERTY_RANK_IN_STATE_SQL = f"""
WITH {SALES_CTE},
p AS (SELECT property_id, property_city, property_state, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
      FROM sales GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY property_state ORDER BY revenue DESC NULLS LAST) AS INTEGER)
          AS rank
FROM p"""
