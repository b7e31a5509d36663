"""The yearly report, built from the stored sales table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.annual import year_report
from tillroll.plans.loads import write_sales_by_year
from tillroll.plans.sales import lines_or_stored
from tillroll.plans.sqltext import SALES_CTE, growth_sql, mean_sql, percent_sql

_NOT_STORED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def stored_sales(spark: SparkSession, base_dir: str, sales_dir: str | None = None) -> DataFrame:
    """The sales table partitioned by order year, stored first where sales_dir holds none.

    Without sales_dir, base_dir may hold it as sales.parquet in place of the order lines.
    """
    if sales_dir:
        try:
            return spark.read.parquet(sales_dir)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_STORED:
                raise
    else:
        rows, stored = lines_or_stored(spark, base_dir)
        if stored:
            return rows
    return write_sales_by_year(spark, base_dir, sales_dir)


def annual_sales_report(
    spark: SparkSession, base_dir: str, year: int = 2016, sales_dir: str | None = None
) -> DataFrame:
    """A year's shares, mean revenue, growth and top product per category, state and month.

    Reads the sales table stored in sales_dir, of which only the partitions of the
    year and the year before. Without sales_dir, a stored table in base_dir is read, or
    else one is stored for this run.
    """
    return year_report(stored_sales(spark, base_dir, sales_dir), year)


ANNUAL_SALES_REPORT_SQL = f"""
WITH {SALES_CTE},
dated AS (SELECT *, year(order_date) = 2016 AS now FROM sales WHERE year(order_date) IN (2015, 2016)),
seg AS (SELECT 'category' AS segment_type, product_category AS segment, * FROM dated
        UNION ALL SELECT 'state', property_state, * FROM dated
        UNION ALL SELECT 'month', monthname(order_date), * FROM dated),
names AS (SELECT segment_type, segment, product_name, row_number() OVER (
              PARTITION BY segment_type, segment
              ORDER BY SUM(revenue) DESC NULLS LAST, product_name NULLS LAST) AS place
          FROM seg WHERE now GROUP BY 1, 2, 3),
s AS (SELECT segment_type, segment,
             CAST(SUM(revenue) FILTER (now) AS DECIMAL(38,2)) AS revenue,
             CAST(SUM(quantity) FILTER (now) AS BIGINT) AS quantity,
             COUNT(order_id) FILTER (now) AS transactions,
             COUNT(revenue) FILTER (now) AS priced,
             CAST(SUM(revenue) FILTER (NOT now) AS DECIMAL(38,2)) AS prev_revenue,
             COUNT(order_id) FILTER (NOT now) AS prev_transactions
      FROM seg GROUP BY 1, 2 HAVING COUNT(*) FILTER (now) > 0),
t AS (SELECT SUM(revenue) AS revenue, SUM(quantity) AS quantity, COUNT(order_id) AS transactions
      FROM dated WHERE now)
SELECT s.segment_type, s.segment, s.revenue, {percent_sql("s.revenue", "t.revenue")} AS rev_percentage,
       s.quantity, {percent_sql("s.quantity", "t.quantity")} AS qty_percentage,
       s.transactions, {percent_sql("s.transactions", "t.transactions")} AS txn_percentage,
       {mean_sql("s.revenue", "s.priced")} AS avg_revenue,
       s.prev_revenue, {growth_sql("s.prev_revenue", "s.revenue")} AS revenue_growth,
       s.prev_transactions, {growth_sql("s.prev_transactions", "s.transactions")} AS order_growth,
       names.product_name AS top_product
FROM s CROSS JOIN t JOIN names
  ON names.segment_type = s.segment_type AND names.segment IS NOT DISTINCT FROM s.segment AND place = 1"""
