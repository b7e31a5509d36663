"""Tables prepared for a sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cube import sales_cube
from tillroll.plans.loads import SALES_DATABASE, replace_table
from tillroll.plans.sales import read_sales
from tillroll.plans.sqltext import SALES_CTE


def dashboard_sales_cube(
    spark: SparkSession, base_dir: str, database: str = SALES_DATABASE, table: str = "sales_cube"
) -> DataFrame:
    """Store every figure that a dashboard shows for a choice of year, month, category and state.

    A column that is pooled over all its values is null and its all_ flag true; a null
    with a false flag is a missing value. The dashboard looks one row up for each choice,
    which matters for distinct orders: they can't be added up from finer rows.
    """
    return replace_table(sales_cube(read_sales(spark, base_dir)), database, table)


DASHBOARD_SALES_CUBE_SQL = f"""
WITH {SALES_CTE},
dated AS (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
                 CAST(month(order_date) AS INTEGER) AS order_month FROM sales)
SELECT order_year, order_month, product_category, property_state,
       GROUPING(order_year) = 1 AS all_years, GROUPING(order_month) = 1 AS all_months,
       GROUPING(product_category) = 1 AS all_categories, GROUPING(property_state) = 1 AS all_states,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS quantity,
       COUNT(order_id) AS transactions, COUNT(DISTINCT order_id) AS orders
FROM dated GROUP BY CUBE (order_year, order_month, product_category, property_state)"""
