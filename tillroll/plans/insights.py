"""Estimates, seasonality, forecasts and property segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.approx import (
    daily_sketches,
    distinct_estimate,
    distinct_in_trailing_months,
    heavy_hitters,
    median_estimate,
)
from tillroll.operators.clusters import category_counts, category_mix, dominant_category, mix_segments
from tillroll.operators.levels import level_shifts
from tillroll.operators.sizing import bounded_broadcast
from tillroll.operators.star import sales_rows
from tillroll.operators.trends import linear_forecast, order_day_gaps, seasonal_index
from tillroll.plans.sales import order_date_span, read_sales
from tillroll.plans.sqltext import SALES_CTE, mean_sql
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import order_lines, properties, star_inputs
from tillroll.workspace import run_folder


def approx_distinct_orders_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders per property state (within a few percent)."""
    props = bounded_broadcast(properties(spark, base_dir).select("property_id", "property_state"))
    lines = order_lines(spark, base_dir).join(props, "property_id", "left")
    return distinct_estimate(lines, "property_state", "order_id")


def order_sketches(spark: SparkSession, base_dir: str, output: str) -> DataFrame:
    """Stores sketches of the orders and ordering properties of every order day and property state.

    Read them with operators.approx.distinct_in_period for any period and choice of states.
    """
    props = bounded_broadcast(properties(spark, base_dir).select("property_id", "property_state"))
    lines = order_lines(spark, base_dir).join(props, "property_id", "left")
    return write_parquet(daily_sketches(lines, "property_state", ["order_id", "property_id"]), output)


def distinct_orders_any_period(
    spark: SparkSession, base_dir: str, months: int = 12, output: str | None = None
) -> DataFrame:
    """Estimated distinct orders and ordering properties per state in the 12 months up to each month.

    Distinct counts can't be added up over months, since a property orders in many. The
    estimates come from stored sketches (see order_sketches), which output keeps for other
    periods; they are within 5 % of the exact count.
    """
    sketches = order_sketches(spark, base_dir, output or run_folder(spark, "order_sketches"))
    last = sketches.agg(F.max("order_date")).first()[0] or dt.date.today()  # without any, there are no rows
    found = distinct_in_trailing_months(sketches, "property_state", ["order_id", "property_id"], months, last)
    return found.select(
        "property_state", "month", F.col("order_id").alias("est_orders"), F.col("property_id").alias("est_properties")
    )


def approx_median_line_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median line revenue per category, with the exact count n."""
    sales = read_sales(spark, base_dir, with_properties=False)
    return median_estimate(sales, "product_category", "revenue")


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least 1% of all order lines, with their share."""
    return heavy_hitters(order_lines(spark, base_dir), "product_id", 0.01)


def seasonal_index_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonality index of each category's revenue by calendar month."""
    return seasonal_index(read_sales(spark, base_dir, with_properties=False), "product_category")


SEASONAL_INDEX_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT product_category, CAST(month(order_date) AS INTEGER) AS month,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS month_revenue
      FROM sales WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(month_revenue) OVER (PARTITION BY product_category) AS total FROM m)
SELECT product_category, month, month_revenue,
       12.0 * CAST(month_revenue AS DOUBLE) / CAST(total AS DOUBLE) AS index
FROM t WHERE total <> 0"""


def forecast_category_revenue(spark: SparkSession, base_dir: str, horizon: int = 6) -> DataFrame:
    """Six months of revenue per category projected from a least-squares trend."""
    return linear_forecast(read_sales(spark, base_dir, with_properties=False), "product_category", horizon)


FORECAST_CATEGORY_REVENUE_SQL = f"""
WITH {SALES_CTE},
span AS (SELECT date_trunc('month', MIN(order_date)) AS lo, date_trunc('month', MAX(order_date)) AS hi
         FROM sales),
months AS (SELECT CAST(m AS DATE) AS m, row_number() OVER (ORDER BY m) - 1 AS t
           FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) g(m)),
cats AS (SELECT DISTINCT product_category FROM sales WHERE product_category IS NOT NULL),
rev AS (SELECT product_category, CAST(date_trunc('month', order_date) AS DATE) AS m,
               SUM(CAST(revenue AS DOUBLE)) AS y
        FROM sales WHERE product_category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT c.product_category, months.t, COALESCE(r.y, 0) AS y
         FROM cats c CROSS JOIN months
         LEFT JOIN rev r ON r.product_category = c.product_category AND r.m = months.m),
fit AS (SELECT product_category, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
               COUNT(*) AS n FROM grid GROUP BY 1)
SELECT fit.product_category, CAST(span.hi + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       intercept + slope * (n - 1 + k) AS predicted_revenue, intercept, slope
FROM fit, span, range(1, 7) r(k)"""


def orders_per_property_day_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How regularly each property orders, to find properties that stopped.

    One row per property with a dated order line: its city and state, the
    number of distinct order days and of order lines, the first and last order
    day, the longest and the mean gap in days between consecutive order days
    (null with a single day), and the days from its last order day to the
    latest order day in the data.
    """
    gaps = order_day_gaps(order_lines(spark, base_dir))
    names = bounded_broadcast(
        properties(spark, base_dir).select("property_id", "property_city", "property_state")
    )
    return gaps.join(names, "property_id", "left").select(
        "property_id",
        "property_city",
        "property_state",
        *[c for c in gaps.columns if c != "property_id"],
    )


ORDERS_PER_PROPERTY_DAY_GAP_SQL = f"""
WITH days AS (
    SELECT property_id, order_date, COUNT(*) AS n
    FROM order_details WHERE order_date IS NOT NULL GROUP BY 1, 2),
gaps AS (
    SELECT *, order_date - LAG(order_date) OVER (PARTITION BY property_id ORDER BY order_date) AS gap
    FROM days),
pp AS (
    SELECT property_id, COUNT(*) AS order_days, SUM(n) AS order_lines,
           MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
           MAX(gap) AS longest_gap_days
    FROM gaps GROUP BY 1)
SELECT pp.property_id, i.property_city, i.property_state, order_days, order_lines,
       first_order_date, last_order_date, longest_gap_days,
       {mean_sql("(last_order_date - first_order_date)", "CASE WHEN order_days > 1 THEN order_days - 1 END")}
           AS mean_gap_days,
       (SELECT MAX(last_order_date) FROM pp) - last_order_date AS days_since_last_order
FROM pp LEFT JOIN properties i ON pp.property_id = i.property_id"""


def property_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Segments of ordering properties with a similar category mix.

    Returns one row per property that has order lines: its order lines and
    revenue, its dominant category and that category's share of its lines,
    and a segment number from k-means over the shares of all categories.
    The sales are read once, to store the counts that the rest works from.
    """
    t = star_inputs(spark, base_dir)
    counts = write_parquet(
        category_counts(sales_rows(t.order_lines, t.products)), run_folder(spark, "category_counts")
    )
    n_properties = counts.select("property_id").distinct().count()
    if n_properties == 0:
        return spark.createDataFrame([], _SEGMENT_SCHEMA)
    segmented = mix_segments(category_mix(counts), min(k, n_properties))
    names = bounded_broadcast(
        t.properties.select("property_id", "property_city", "property_state").dropDuplicates(
            ["property_id"]
        )
    )
    return (
        segmented.select("property_id", "lines", "revenue", F.col("segment").cast("int"))
        .join(dominant_category(counts), "property_id")
        .join(names, "property_id", "left")
        .select(
            "property_id",
            "property_city",
            "property_state",
            "lines",
            "revenue",
            "dominant_category",
            "dominant_share",
            "segment",
        )
    )


_SEGMENT_SCHEMA = (
    "property_id bigint, property_city string, property_state string, lines bigint, "
    "revenue decimal(38,2), dominant_category string, dominant_share double, segment int"
)


def revenue_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a category's revenue moved to a lasting new level, apart from its season."""
    first, last = order_date_span(spark, base_dir)
    sales = read_sales(spark, base_dir, with_properties=False).where("order_date is not null")
    monthly = sales.groupBy("product_category", month_start(F.col("order_date")).alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    today = dt.date.today()  # for a table without any date, whose series are empty anyway
    return level_shifts(monthly, first or today, last or today)
