"""Average line revenue reports.

The mean is the exact sum of non-null line revenue over its count, rounded
half away from zero to two places, computed per group with partial
aggregation; no window ever runs over order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact_mean
from tillroll.operators.averages import mean_revenue
from tillroll.operators.positions import add_position
from tillroll.operators.segment import check_segment, segment_is_bounded
from tillroll.plans.sales import dimensions_fit, read_sales
from tillroll.plans.sqltext import SALES_CTE, mean_sql


def _ranked(report: DataFrame, key: str, bounded: bool = True) -> DataFrame:
    return add_position(
        report,
        [F.col("avg_revenue").desc_nulls_last(), F.col(key).asc_nulls_last()],
        bounded=bounded,
    )


def avg_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line revenue per product category, highest first."""
    sales = read_sales(spark, base_dir, with_properties=False)
    return _ranked(mean_revenue(sales, ["product_category"]), "product_category")


def avg_revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line revenue per property state, highest first."""
    return _ranked(mean_revenue(read_sales(spark, base_dir), ["property_state"]), "property_state")


def avg_revenue_by_state_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line revenue and counted order lines per state and category pair."""
    sales = read_sales(spark, base_dir)
    report = mean_revenue(
        sales, [F.col("property_state").alias("state"), "product_category"], orders=True
    )
    return report.orderBy("state")


def segment_avg_revenue(
    spark: SparkSession, base_dir: str, segment: str = "property_state"
) -> DataFrame:
    """Mean line revenue and counted order lines per value of a chosen column.

    The first column keeps the segment's name and type.
    """
    sales = read_sales(spark, base_dir)
    check_segment(sales, segment)
    return _ranked(mean_revenue(sales, [segment], orders=True), segment, segment_is_bounded(segment) and dimensions_fit(spark, base_dir))


def _avg_sql(key_select: str, key: str, orders: bool = False) -> str:
    extra = ", CAST(COUNT(order_id) AS BIGINT) AS orders" if orders else ""
    return f"""
WITH {SALES_CTE},
g AS (SELECT {key_select}, {mean_sql('SUM(revenue)', 'COUNT(revenue)')} AS avg_revenue{extra}
      FROM sales GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY avg_revenue DESC NULLS LAST, {key} ASC NULLS LAST)
               AS INTEGER) AS position
FROM g"""


AVG_REVENUE_BY_CATEGORY_SQL = _avg_sql("product_category", "product_category")
AVG_REVENUE_BY_STATE_SQL = _avg_sql("property_state", "property_state")
SEGMENT_AVG_REVENUE_SQL = _avg_sql("property_state", "property_state", orders=True)

AVG_REVENUE_BY_STATE_CATEGORY_SQL = f"""
WITH {SALES_CTE}
SELECT property_state AS state, product_category,
       {mean_sql('SUM(revenue)', 'COUNT(revenue)')} AS avg_revenue,
       CAST(COUNT(order_id) AS BIGINT) AS orders
FROM sales GROUP BY 1, 2"""


def order_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders, revenue and average order value per property state.

    Distinct counting is planned as two aggregations, first by (state, order)
    and then by state, so no task holds a state's order ids at once.
    """
    sales = read_sales(spark, base_dir)
    grouped = sales.groupBy("property_state").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return grouped.select(
        "property_state",
        "orders",
        "revenue",
        exact_mean("revenue", "orders", "decimal(18,2)").alias("avg_order_value"),
    )


ORDER_VALUE_SUMMARY_SQL = f"""
WITH {SALES_CTE},
g AS (SELECT property_state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
      FROM sales GROUP BY 1)
SELECT property_state, orders, revenue, {mean_sql('revenue', 'orders', 'DECIMAL(18,2)')} AS avg_order_value
FROM g"""
