"""Share-of-total reports over the sales rows.

Each function takes a SparkSession and the folder holding the tables and
returns the report as a DataFrame. Percentages are text labels ('%17.42');
where a report is sorted, a position column gives the order, with every tie
broken so the order is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import in_year, month_name, percent_label
from tillroll.operators.positions import add_position
from tillroll.operators.segment import check_segment, segment_is_bounded
from tillroll.operators.shares import (
    TOTAL_LABEL,
    group_measures,
    share_of_parent,
    share_with_total,
    share_without_total,
)
from tillroll.plans.sales import dimensions_fit, read_sales
from tillroll.plans.sqltext import SALES_CTE, percent_sql


def _shares_sql(key_select: str, group_by: str) -> str:
    return f"""
    SELECT {key_select},
           CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
           {percent_sql('SUM(revenue)', '(SELECT SUM(revenue) FROM sales)')} AS rev_percentage,
           CAST(SUM(quantity) AS BIGINT) AS quantity,
           {percent_sql('SUM(quantity)', '(SELECT SUM(quantity) FROM sales)')} AS qty_percentage,
           CAST(COUNT(order_id) AS BIGINT) AS transactions,
           {percent_sql('COUNT(order_id)', '(SELECT COUNT(order_id) FROM sales)')} AS txn_percentage
    FROM sales {group_by}"""


# --- share_by_category -------------------------------------------------------

def share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and shares per product category plus a grand-total row.

    Sorted by the revenue share as text, descending, so '%9.50' precedes
    '%45.10'; ties by category, then the total row first.
    """
    report = share_with_total(read_sales(spark, base_dir, with_properties=False), "product_category")
    return add_position(
        report,
        [
            F.col("rev_percentage").desc(),
            F.col("product_category").asc(),
            F.col("is_total").desc(),
        ],
    )


def _rollup_sql(key: str, position: str) -> str:
    return f"""
    WITH {SALES_CTE},
    g AS ({_shares_sql(f"COALESCE(CAST({key} AS VARCHAR), 'Total') AS {key}, GROUPING({key}) = 1 AS is_total",
                       f"GROUP BY ROLLUP ({key}) HAVING COUNT(*) > 0")})
    SELECT *, CAST(row_number() OVER (ORDER BY {position}) AS INTEGER) AS position FROM g"""


SHARE_BY_CATEGORY_SQL = _rollup_sql(
    "product_category",
    "rev_percentage DESC, product_category ASC, is_total DESC",
)


# --- share_by_state ----------------------------------------------------------

def share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and shares per property state plus a grand-total row.

    Sorted by revenue, largest first, nulls last; ties by state, then the
    total row first.
    """
    report = share_with_total(read_sales(spark, base_dir), "property_state")
    return add_position(report, _state_order())


def _state_order():
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("property_state").asc(),
        F.col("is_total").desc(),
    ]


SHARE_BY_STATE_SQL = _rollup_sql(
    "property_state", "revenue DESC NULLS LAST, property_state ASC, is_total DESC"
)


def share_by_state_no_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-state report without its first row, renumbered from 1.

    The first row is the grand total whenever it has the largest revenue.
    """
    report = share_by_state(spark, base_dir)
    return report.where(F.col("position") > 1).withColumn(
        "position", (F.col("position") - 1).cast("int")
    )


SHARE_BY_STATE_NO_TOTAL_SQL = f"""
SELECT * EXCLUDE (position), CAST(position - 1 AS INTEGER) AS position
FROM ({SHARE_BY_STATE_SQL}) r WHERE position > 1"""


# --- share_by_month ----------------------------------------------------------

def share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and shares per calendar month, all years pooled, in month order.

    Lines without an order date form one more row with a null month, first.
    """
    sales = read_sales(spark, base_dir, with_properties=False)
    report = share_without_total(
        sales,
        [
            F.month("order_date").cast("int").alias("idx"),
            month_name(F.col("order_date")).alias("month"),
        ],
    )
    return add_position(report, [F.col("idx").asc_nulls_first()])


_MONTH_KEYS = "CAST(month(order_date) AS INTEGER) AS idx, strftime(order_date, '%B') AS month"

SHARE_BY_MONTH_SQL = f"""
WITH {SALES_CTE},
g AS ({_shares_sql(_MONTH_KEYS, "GROUP BY 1, 2")})
SELECT *, CAST(row_number() OVER (ORDER BY idx ASC NULLS FIRST) AS INTEGER) AS position FROM g"""


def share_by_month_for_year(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """One year's monthly measures, each a share of the all-years totals.

    The year's percentages need not add to 100.
    """
    sales = read_sales(spark, base_dir, with_properties=False)
    # One grouping serves both the year's months and the all-years totals.
    grouped = group_measures(
        sales,
        [
            F.month("order_date").cast("int").alias("idx"),
            month_name(F.col("order_date")).alias("month"),
            F.coalesce(in_year(F.col("order_date"), year), F.lit(False)).alias("_in_year"),
        ],
    )
    whole = Window.partitionBy()
    report = grouped.select(
        "*",
        F.sum("revenue").over(whole).alias("_all_revenue"),
        F.sum("quantity").over(whole).alias("_all_quantity"),
        F.sum("transactions").over(whole).alias("_all_transactions"),
    ).where(F.col("_in_year")).select(
        "idx",
        "month",
        "revenue",
        percent_label("revenue", "_all_revenue").alias("rev_percentage"),
        "quantity",
        percent_label("quantity", "_all_quantity").alias("qty_percentage"),
        "transactions",
        percent_label("transactions", "_all_transactions").alias("txn_percentage"),
    )
    return add_position(report, [F.col("idx").asc_nulls_first()])


SHARE_BY_MONTH_FOR_YEAR_SQL = f"""
WITH {SALES_CTE},
g AS ({_shares_sql(_MONTH_KEYS, "WHERE year(order_date) = 2016 GROUP BY 1, 2")})
SELECT *, CAST(row_number() OVER (ORDER BY idx ASC NULLS FIRST) AS INTEGER) AS position FROM g"""


# --- transaction_share_by_category --------------------------------------------

def transaction_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted order lines per category and their share, highest count first."""
    sales = read_sales(spark, base_dir, with_properties=False)
    counts = sales.groupBy("product_category").agg(F.count("order_id").alias("transactions"))
    report = counts.withColumn(
        "_all_transactions", F.sum("transactions").over(Window.partitionBy())
    ).select(
        "product_category",
        "transactions",
        percent_label("transactions", "_all_transactions").alias("txn_percentage"),
    )
    return add_position(
        report, [F.col("transactions").desc(), F.col("product_category").asc_nulls_last()]
    )


TRANSACTION_SHARE_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE},
g AS (SELECT product_category, CAST(COUNT(order_id) AS BIGINT) AS transactions,
             {percent_sql('COUNT(order_id)', '(SELECT COUNT(order_id) FROM sales)')} AS txn_percentage
      FROM sales GROUP BY product_category)
SELECT *, CAST(row_number() OVER (ORDER BY transactions DESC, product_category ASC NULLS LAST) AS INTEGER)
       AS position
FROM g"""


# --- segment_percentage_split and share_by_city -------------------------------

def segment_percentage_split(
    spark: SparkSession, base_dir: str, segment: str = "property_state"
) -> DataFrame:
    """Shares over a segment column chosen at call time, with no total row.

    The segment value is shown as text and the null group as 'Total', one row per
    text: a value that reads 'Total' shares the row of the null group. Sorted by
    the revenue share as text, descending, then by segment.
    """
    sales = read_sales(spark, base_dir)
    check_segment(sales, segment)
    bounded = segment_is_bounded(segment) and dimensions_fit(spark, base_dir)
    report = share_without_total(
        sales,
        [F.coalesce(F.col(segment).cast("string"), F.lit(TOTAL_LABEL)).alias("segment")],
        names=("revenue_percentage", "quantity_percentage", "txn_percentage"),
        bounded=bounded,
    )
    return add_position(
        report, [F.col("revenue_percentage").desc(), F.col("segment").asc()], bounded=bounded
    )


def _split_sql(segment: str) -> str:
    return f"""
WITH {SALES_CTE},
g AS (
    SELECT COALESCE(CAST({segment} AS VARCHAR), 'Total') AS segment,
           CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
           {percent_sql('SUM(revenue)', '(SELECT SUM(revenue) FROM sales)')} AS revenue_percentage,
           CAST(SUM(quantity) AS BIGINT) AS quantity,
           {percent_sql('SUM(quantity)', '(SELECT SUM(quantity) FROM sales)')} AS quantity_percentage,
           CAST(COUNT(order_id) AS BIGINT) AS transactions,
           {percent_sql('COUNT(order_id)', '(SELECT COUNT(order_id) FROM sales)')} AS txn_percentage
    FROM sales GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY revenue_percentage DESC, segment ASC) AS INTEGER) AS position
FROM g"""


SEGMENT_PERCENTAGE_SPLIT_SQL = _split_sql("property_state")


def share_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The percentage split over property cities; a city text is one group."""
    return segment_percentage_split(spark, base_dir, segment="property_city")


SHARE_BY_CITY_SQL = _split_sql("property_city")


# --- product_penetration -----------------------------------------------------

def product_penetration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product name's share of its category's counted order lines."""
    sales = read_sales(spark, base_dir, with_properties=False)
    pairs = sales.groupBy("product_category", "product_name").agg(
        F.count("order_id").alias("_lines")
    )
    shared = share_of_parent(pairs, "product_category", "_lines", "_category_lines")
    report = shared.select(
        "product_category",
        "product_name",
        percent_label("_lines", "_category_lines").alias("order_percentage"),
    )
    return add_position(
        report,
        [
            F.col("product_category").asc_nulls_first(),
            F.col("order_percentage").desc(),
            F.col("product_name").asc_nulls_first(),
        ],
        bounded=dimensions_fit(spark, base_dir),
    )


PRODUCT_PENETRATION_SQL = f"""
WITH {SALES_CTE},
pairs AS (SELECT product_category, product_name, COUNT(order_id) AS n FROM sales GROUP BY 1, 2),
g AS (SELECT product_category, product_name,
             {percent_sql('n', 'SUM(n) OVER (PARTITION BY product_category)')} AS order_percentage
      FROM pairs)
SELECT *, CAST(row_number() OVER (ORDER BY product_category ASC NULLS FIRST, order_percentage DESC,
                                           product_name ASC NULLS FIRST) AS INTEGER) AS position
FROM g"""


# --- category_mix_by_state ----------------------------------------------------

def category_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of a state's counted order lines."""
    sales = read_sales(spark, base_dir)
    pairs = sales.groupBy("property_state", "product_category").agg(
        F.count("order_id").alias("lines")
    )
    shared = share_of_parent(pairs, "property_state", "lines", "state_lines")
    return shared.select(
        "property_state",
        "product_category",
        "lines",
        F.col("state_lines").cast("bigint").alias("state_lines"),
        percent_label("lines", "state_lines").alias("line_percentage"),
    )


CATEGORY_MIX_BY_STATE_SQL = f"""
WITH {SALES_CTE},
pairs AS (SELECT property_state, product_category, CAST(COUNT(order_id) AS BIGINT) AS lines
          FROM sales GROUP BY 1, 2)
SELECT property_state, product_category, lines,
       CAST(SUM(lines) OVER (PARTITION BY property_state) AS BIGINT) AS state_lines,
       {percent_sql('lines', 'SUM(lines) OVER (PARTITION BY property_state)')} AS line_percentage
FROM pairs"""


# --- category_revenue_by_state -------------------------------------------------

def category_revenue_by_state(
    spark: SparkSession, base_dir: str, category: str = "Furniture"
) -> DataFrame:
    """Revenue of one product category in each state, largest first.

    The category compares exactly: 'furniture' is another category.
    """
    sales = read_sales(spark, base_dir).where(F.col("product_category") == F.lit(category))
    report = sales.groupBy("property_state").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    report = report.select("property_state", F.lit(category).alias("product_category"), "revenue")
    return add_position(
        report,
        [F.col("revenue").desc_nulls_last(), F.col("property_state").asc_nulls_last()],
    )


CATEGORY_REVENUE_BY_STATE_SQL = f"""
WITH {SALES_CTE},
g AS (SELECT property_state, 'Furniture' AS product_category,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
      FROM sales WHERE product_category = 'Furniture' GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, property_state ASC NULLS LAST)
               AS INTEGER) AS position
FROM g"""


# --- sales_grand_totals -------------------------------------------------------

def sales_grand_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: total revenue, quantity, transactions and sales rows."""
    sales = read_sales(spark, base_dir, with_properties=False)
    return sales.agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count("order_id").alias("transactions"),
        F.count(F.lit(1)).alias("sales_rows"),
    )


SALES_GRAND_TOTALS_SQL = f"""
WITH {SALES_CTE}
SELECT CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COUNT(order_id) AS BIGINT) AS transactions, CAST(COUNT(*) AS BIGINT) AS sales_rows
FROM sales"""


# --- monthly_share_within_year --------------------------------------------------

def monthly_share_within_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's share of its own year's revenue, quantity and transactions."""
    sales = read_sales(spark, base_dir, with_properties=False).where(
        F.col("order_date").isNotNull()
    )
    months = group_measures(
        sales,
        [
            F.year("order_date").cast("int").alias("year"),
            F.month("order_date").cast("int").alias("month"),
        ],
    )
    for m in ("revenue", "quantity", "transactions"):
        months = share_of_parent(months, "year", m, f"_year_{m}")
    return months.select(
        "year",
        "month",
        "revenue",
        percent_label("revenue", "_year_revenue").alias("rev_percentage"),
        "quantity",
        percent_label("quantity", "_year_quantity").alias("qty_percentage"),
        "transactions",
        percent_label("transactions", "_year_transactions").alias("txn_percentage"),
    )


MONTHLY_SHARE_WITHIN_YEAR_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
             CAST(COUNT(order_id) AS BIGINT) AS transactions
      FROM sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month,
       revenue, {percent_sql('revenue', 'SUM(revenue) OVER (PARTITION BY year)')} AS rev_percentage,
       quantity, {percent_sql('quantity', 'SUM(quantity) OVER (PARTITION BY year)')} AS qty_percentage,
       transactions,
       {percent_sql('transactions', 'SUM(transactions) OVER (PARTITION BY year)')} AS txn_percentage
FROM m"""
