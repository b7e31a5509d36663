"""Year-over-year reports: revenue and counted order lines in two years.

Years are arguments (default 2015 and 2016) and name the output columns, as
y2015 and y2016. A zero or null base gives a bare '%' growth label instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import growth_label, in_years
from tillroll.operators.growth import (
    next_year_view,
    pivot_revenue,
    previous_year_series,
    year_column,
    yearly_counts,
    yearly_revenue,
)
from tillroll.operators.segment import check_segment
from tillroll.plans.sales import order_date_span, read_sales
from tillroll.plans.sqltext import SALES_CTE, growth_sql
from tillroll.sources.catalog import create_view

GROWTH_VIEW_NAME = "growth"


def growth_view(spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016) -> DataFrame:
    """Each category's yearly revenue beside its next year present.

    Registered as the temporary view 'growth' and returned read from it.
    """
    sales = read_sales(spark, base_dir, with_properties=False, years=(y0, y1))
    view = next_year_view(sales, "product_category", y0, y1)
    return create_view(view, GROWTH_VIEW_NAME)


GROWTH_VIEW_SQL = f"""
WITH {SALES_CTE},
yearly AS (SELECT product_category, year(order_date) AS yr, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
           FROM sales WHERE year(order_date) IN (2015, 2016) GROUP BY 1, 2)
SELECT DISTINCT product_category, revenue AS y2015,
       lead(revenue, 1) OVER (PARTITION BY product_category ORDER BY yr) AS y2016
FROM yearly"""


def revenue_growth_lead(
    spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """Category revenue growth read from the growth view, rows with a next year only."""
    view = growth_view(spark, base_dir, y0, y1)
    a, b = year_column(y0), year_column(y1)
    return view.where(F.col(b).isNotNull()).withColumn(
        "revenue_growth", growth_label(a, b)
    )


REVENUE_GROWTH_LEAD_SQL = f"""
SELECT *, {growth_sql('y2015', 'y2016')} AS revenue_growth
FROM ({GROWTH_VIEW_SQL}) v WHERE y2016 IS NOT NULL"""


def revenue_growth_pivot(
    spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """Category revenue in two years side by side; categories lacking a year stay."""
    return pivot_revenue(read_sales(spark, base_dir, with_properties=False), "product_category", y0, y1)


def _revenue_sql(segment: str, null_measured: bool) -> str:
    guard = "" if null_measured else f" AND {segment} IS NOT NULL"
    return f"""
WITH {SALES_CTE},
g AS (SELECT {segment},
             CAST(SUM(CASE WHEN year(order_date) = 2015{guard} THEN revenue END) AS DECIMAL(38,2)) AS y2015,
             CAST(SUM(CASE WHEN year(order_date) = 2016{guard} THEN revenue END) AS DECIMAL(38,2)) AS y2016
      FROM sales GROUP BY 1)
SELECT *, {growth_sql('y2015', 'y2016')} AS revenue_growth FROM g"""


REVENUE_GROWTH_PIVOT_SQL = _revenue_sql("product_category", True)


def order_growth_case(spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016) -> DataFrame:
    """Counted order lines per category in two years; the null category is measured."""
    return yearly_counts(
        read_sales(spark, base_dir, with_properties=False), "product_category", y0, y1,
        null_segment_counts=True,
    )


def order_growth_correlated(
    spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """As order_growth_case, but the null category matches nothing and counts 0."""
    return yearly_counts(
        read_sales(spark, base_dir, with_properties=False), "product_category", y0, y1,
        null_segment_counts=False,
    )


def _counts_sql(segment: str, null_counts: bool) -> str:
    guard = "" if null_counts else f" AND {segment} IS NOT NULL"
    return f"""
WITH {SALES_CTE},
g AS (SELECT {segment},
             CAST(COUNT(CASE WHEN year(order_date) = 2015{guard} THEN order_id END) AS BIGINT) AS y2015,
             CAST(COUNT(CASE WHEN year(order_date) = 2016{guard} THEN order_id END) AS BIGINT) AS y2016
      FROM sales GROUP BY 1)
SELECT *, {growth_sql('y2015', 'y2016')} AS order_growth FROM g"""


ORDER_GROWTH_CASE_SQL = _counts_sql("product_category", True)
ORDER_GROWTH_CORRELATED_SQL = _counts_sql("product_category", False)


def segment_order_growth(
    spark: SparkSession, base_dir: str, segment: str = "property_state", y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """Counted order lines in two years and growth per value of a chosen column."""
    sales = read_sales(spark, base_dir)
    check_segment(sales, segment)
    return yearly_counts(sales, segment, y0, y1, null_segment_counts=False)


SEGMENT_ORDER_GROWTH_SQL = _counts_sql("property_state", False)


def segment_revenue_growth(
    spark: SparkSession, base_dir: str, segment: str = "product_category", y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """Revenue in two years and growth per value of a chosen column."""
    sales = read_sales(spark, base_dir)
    check_segment(sales, segment)
    return yearly_revenue(sales, segment, y0, y1, null_segment_measured=False)


SEGMENT_REVENUE_GROWTH_SQL = _revenue_sql("product_category", False)


def product_revenue_growth(
    spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016
) -> DataFrame:
    """Revenue growth per product name; a name shared by several ids is one row."""
    return segment_revenue_growth(spark, base_dir, "product_name", y0, y1)


PRODUCT_REVENUE_GROWTH_SQL = _revenue_sql("product_name", False)


def yearly_growth_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category and year beside the previous calendar year's."""
    return previous_year_series(read_sales(spark, base_dir, with_properties=False), "product_category")


YEARLY_GROWTH_SERIES_SQL = f"""
WITH {SALES_CTE},
y AS (SELECT product_category, CAST(year(order_date) AS INTEGER) AS year,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT a.product_category, a.year, a.revenue, b.revenue AS prev_revenue
      FROM y a LEFT JOIN y b
        ON a.product_category IS NOT DISTINCT FROM b.product_category AND b.year = a.year - 1)
SELECT *, {growth_sql('prev_revenue', 'revenue')} AS revenue_growth FROM j"""


def revenue_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, quantity, transactions and rows per calendar year and month."""
    sales = read_sales(spark, base_dir, with_properties=False)
    return sales.groupBy(
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
    ).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count("order_id").alias("transactions"),
        F.count(F.lit(1)).alias("sales_rows"),
    )


REVENUE_BY_YEAR_MONTH_SQL = f"""
WITH {SALES_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COUNT(order_id) AS BIGINT) AS transactions, CAST(COUNT(*) AS BIGINT) AS sales_rows
FROM sales GROUP BY 1, 2"""


def revenue_by_state_year_pivot(
    spark: SparkSession, base_dir: str, years: list[int] | None = None
) -> DataFrame:
    """A state by year table of revenue, plus each state's total revenue.

    Without years, one column per calendar year from the first to the last
    order date is made; finding that span is one small aggregate.
    """
    sales = read_sales(spark, base_dir)
    if years is None:
        first, last = order_date_span(spark, base_dir)
        years = [] if first is None else list(range(first.year, last.year + 1))
    aggs = [
        F.sum(F.when(in_years(F.col("order_date"), y, y), F.col("revenue")))
        .cast("decimal(38,2)")
        .alias(year_column(y))
        for y in years
    ]
    aggs.append(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"))
    return sales.groupBy("property_state").agg(*aggs)


REVENUE_BY_STATE_YEAR_PIVOT_SQL = f"""
WITH {SALES_CTE}
SELECT property_state,
       {", ".join(f"CAST(SUM(CASE WHEN year(order_date) = {y} THEN revenue END) AS DECIMAL(38,2)) AS y{y}" for y in range(2014, 2018))},
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sales GROUP BY 1"""
