"""Monthly sales totals kept current load by load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_start, utc_date
from tillroll.operators.increments import add_changes, load_changes, totals_report
from tillroll.plans.sqltext import SALES_CTE
from tillroll.sources.tables import order_lines, products, properties
from tillroll.sources.versions import VersionedTable
from tillroll.workspace import run_folder


def _next_month(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(4)).replace(day=1)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def apply_loads(spark: SparkSession, base_dir: str, totals: VersionedTable, first: dt.date, last: dt.date) -> None:
    """Brings the UTC months of arrivals from first to last into the stored totals, in one step.

    Only the months' lines, and earlier versions of the same lines, are read in full.
    """
    lines, loaded = order_lines(spark, base_dir), F.col("loaded_at")
    load = lines.where((loaded >= F.lit(_midnight(first))) & (loaded < F.lit(_midnight(_next_month(last)))))
    earlier = lines.where(loaded < F.lit(_midnight(first)))
    changes = load_changes(load, earlier, products(spark, base_dir), properties(spark, base_dir))
    totals.store(add_changes(totals.read(), changes) if totals.steps() else changes, last.isoformat())


def incremental_sales_totals(
    spark: SparkSession, base_dir: str, output: str | None = None, most_loads: int = 12
) -> DataFrame:
    """Revenue, quantity and transactions per order month, category and state, after every load so far.

    A load is one UTC month of arrivals. A line that arrives again with other values is
    taken out of its old group and added to its new one. output keeps the totals for later
    loads; a load applied before changes nothing. A backlog is applied in steps of up to
    most_loads, which gives the same totals as one by one.
    """
    totals = VersionedTable(spark, output or run_folder(spark, "sales_totals"))
    months = order_lines(spark, base_dir).select(month_start(utc_date(F.col("loaded_at"))).alias("month")).distinct()
    done = max((step["label"] for step in totals.steps()), default="")
    loads = sorted(row["month"] for row in months.collect())  # one row per month
    waiting = [month for month in loads if month.isoformat() > done]
    for k in range(0, len(waiting), most_loads):
        step = waiting[k : k + most_loads]
        apply_loads(spark, base_dir, totals, step[0], step[-1])
    if not loads:
        nothing = order_lines(spark, base_dir)
        return totals_report(load_changes(nothing, nothing, products(spark, base_dir), properties(spark, base_dir)))
    return totals_report(totals.read())


INCREMENTAL_SALES_TOTALS_SQL = f"""
WITH newest AS (
    SELECT * FROM order_details QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
{SALES_CTE.replace("FROM order_details", "FROM newest")}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_category, property_state,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity, count(order_id) AS transactions
FROM sales GROUP BY ALL"""
