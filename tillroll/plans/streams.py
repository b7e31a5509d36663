"""Streaming jobs run over a folder of order-line files, and their results.

Each function streams the order lines of the tables folder (the
order_details file) through its job until the input is used up, then returns
the job's output table. Run again with the same output and checkpoint
folders, a job continues where it stopped; by default every call uses new
folders under the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import utc_date
from tillroll.operators.ranking import top_n
from tillroll.operators.shares import share_with_total_from_groups
from tillroll.operators.star import sales_rows
from tillroll.plans.quality import DEDUPE_ORDER_LINES_SQL, VALIDATE_ORDER_LINES_SQL
from tillroll.plans.ranking import TOP_PRODUCTS_PER_CATEGORY_SQL
from tillroll.plans.shares import SHARE_BY_CATEGORY_SQL
from tillroll.plans.sqltext import SALES_CTE
from tillroll.sources.tables import ORDER_LINES, order_lines, products, properties
from tillroll.streaming import jobs
from tillroll.streaming.silence import REPORT_SCHEMA, close_day, start_silence_reports
from tillroll.streaming.source import order_line_stream, order_table_stream
from tillroll.streaming.tables import Snapshots, UpsertLog
from tillroll.workspace import run_folder


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def new(cls, spark: SparkSession, purpose: str) -> StreamPaths:
        root = run_folder(spark, purpose)
        return cls(f"{root}/output", f"{root}/checkpoint")


def _lines(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return order_table_stream(spark, base_dir, ORDER_LINES, max_files_per_trigger)


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_build_sales(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Enrich arriving lines with product and property attributes into the sales folder."""
    paths = paths or StreamPaths.new(spark, "stream_sales")
    _run(
        jobs.start_sales_enrichment(
            _lines(spark, base_dir),
            products(spark, base_dir),
            properties(spark, base_dir),
            paths.output,
            paths.checkpoint,
            trigger,
        )
    )
    return spark.read.parquet(paths.output)


def stream_dedupe_order_lines(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Write each arriving line id once, its earliest copy."""
    paths = paths or StreamPaths.new(spark, "stream_first_copies")
    table = UpsertLog(paths.output, ["line_id"])
    _run(jobs.start_first_copies(_lines(spark, base_dir), table, paths.checkpoint, trigger))
    return jobs.first_copies(spark, table)


def stream_quarantine_bad_lines(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Route failing lines to quarantine (returned) and the rest to the clean table."""
    paths = paths or StreamPaths.new(spark, "stream_validation")
    _run(
        jobs.start_validation(
            _lines(spark, base_dir),
            products(spark, base_dir),
            properties(spark, base_dir),
            f"{paths.output}/clean",
            f"{paths.output}/quarantine",
            paths.checkpoint,
            trigger,
        )
    )
    return spark.read.parquet(f"{paths.output}/quarantine")


_SHARE_SCHEMA = (
    "product_category string, is_total boolean, revenue decimal(38,2), rev_percentage string, "
    "quantity bigint, qty_percentage string, transactions bigint, txn_percentage string"
)


def stream_share_by_category(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Keep the category share-of-total report current as lines arrive."""
    paths = paths or StreamPaths.new(spark, "stream_category_shares")
    sales = sales_rows(_lines(spark, base_dir), products(spark, base_dir))
    report = Snapshots(f"{paths.output}/report")
    _run(
        jobs.start_report_refresh(
            sales,
            ["product_category"],
            report,
            lambda groups: share_with_total_from_groups(groups, "product_category"),
            paths.checkpoint,
            trigger,
        )
    )
    return report.read(spark, _SHARE_SCHEMA)


_TOP_SCHEMA = (
    "product_category string, product_name string, revenue decimal(38,2), quantity bigint, "
    "transactions bigint, rank int"
)


def stream_top_products_per_category(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Keep each category's top three products by revenue current as lines arrive."""
    paths = paths or StreamPaths.new(spark, "stream_top_products")
    sales = sales_rows(_lines(spark, base_dir), products(spark, base_dir))
    report = Snapshots(f"{paths.output}/ranking")
    _run(
        jobs.start_report_refresh(
            sales,
            ["product_category", "product_name"],
            report,
            lambda measured: top_n(measured, "product_category", 3),
            paths.checkpoint,
            trigger,
        )
    )
    return report.read(spark, _TOP_SCHEMA).select(
        "product_category", "product_name", "revenue", "quantity", "transactions", "rank"
    )


def stream_daily_revenue_by_property(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Revenue and lines per property and order day, late lines updating their own day."""
    paths = paths or StreamPaths.new(spark, "stream_property_days")
    sales = sales_rows(_lines(spark, base_dir), products(spark, base_dir))
    totals = UpsertLog(f"{paths.output}/totals", ["property_id", "order_date"], merge_every=50)
    _run(
        jobs.start_keyed_totals(
            sales,
            ["property_id", "order_date"],
            jobs.revenue_and_lines(),
            totals,
            paths.checkpoint,
            trigger,
        )
    )
    return totals.read(
        spark, "property_id bigint, order_date date, revenue decimal(38,2), lines bigint"
    )


def stream_load_day_category_revenue(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Revenue and lines per UTC arrival day and category, each day written when it closes."""
    paths = paths or StreamPaths.new(spark, "stream_load_days")
    sales = sales_rows(_lines(spark, base_dir), products(spark, base_dir), keep_line_keys=True)
    dated = sales.withColumn("load_day", utc_date(F.col("loaded_at")))
    report = jobs.DayReport(paths.output)
    _run(jobs.start_load_days(dated, ["product_category"], jobs.revenue_and_lines(), report, paths.checkpoint, trigger))
    report.end_input(spark)
    return report.closed.read(spark, "load_day date, product_category string, revenue decimal(38,2), lines bigint")


def stream_late_line_monitor(
    spark: SparkSession,
    base_dir: str,
    paths: StreamPaths | None = None,
    trigger: dict | None = None,
    late_after_days: int = 2,
) -> DataFrame:
    """Per UTC arrival day: lines, lines over two days late, undated lines, longest delay."""
    paths = paths or StreamPaths.new(spark, "stream_late_lines")
    dated = _lines(spark, base_dir).withColumn("load_day", utc_date(F.col("loaded_at")))
    delay = F.datediff("load_day", "order_date")
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > late_after_days, True)).alias("late_lines"),
        F.count(F.when(F.col("order_date").isNull(), True)).alias("undated_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    ]
    report = jobs.DayReport(paths.output)
    _run(jobs.start_load_days(dated, [], aggs, report, paths.checkpoint, trigger))
    report.end_input(spark)
    return report.closed.read(
        spark, "load_day date, lines bigint, late_lines bigint, undated_lines bigint, max_delay_days int"
    )


def stream_monthly_revenue_watermarked(
    spark: SparkSession,
    base_dir: str,
    paths: StreamPaths | None = None,
    trigger: dict | None = None,
    lateness_days: int = 45,
) -> DataFrame:
    """Closed months of category revenue by order date; later lines are dropped."""
    paths = paths or StreamPaths.new(spark, "stream_closed_months")
    sales = sales_rows(_lines(spark, base_dir), products(spark, base_dir))
    _run(jobs.start_closed_months(sales, paths.output, paths.checkpoint, lateness_days, trigger))
    return spark.read.parquet(paths.output)


# --- reference SQL: the final content each job must reach ---------------------------

_SALES_WITH_KEYS = SALES_CTE.replace(
    "o.property_id, i.property_city, i.property_state",
    "o.property_id, i.property_city, i.property_state, o.line_id, o.loaded_at",
)

STREAM_BUILD_SALES_SQL = f"WITH {_SALES_WITH_KEYS} SELECT * FROM sales"

STREAM_DEDUPE_ORDER_LINES_SQL = DEDUPE_ORDER_LINES_SQL

STREAM_QUARANTINE_BAD_LINES_SQL = VALIDATE_ORDER_LINES_SQL

STREAM_SHARE_BY_CATEGORY_SQL = f"SELECT * EXCLUDE (position) FROM ({SHARE_BY_CATEGORY_SQL})"

STREAM_TOP_PRODUCTS_PER_CATEGORY_SQL = TOP_PRODUCTS_PER_CATEGORY_SQL

STREAM_DAILY_REVENUE_BY_PROPERTY_SQL = """
SELECT o.property_id, o.order_date, CAST(SUM(CAST(o.quantity * p.price AS DECIMAL(18,2))) AS DECIMAL(38,2))
       AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM order_details o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY 1, 2"""

STREAM_LOAD_DAY_CATEGORY_REVENUE_SQL = f"""
WITH {_SALES_WITH_KEYS}
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, product_category,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM sales GROUP BY 1, 2"""

STREAM_LATE_LINE_MONITOR_SQL = """
WITH d AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, order_date FROM order_details)
SELECT load_day, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE load_day - order_date > 2) AS BIGINT) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_lines,
       CAST(MAX(load_day - order_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1"""


def stream_silent_properties(
    spark: SparkSession, base_dir: str, paths: StreamPaths | None = None, trigger: dict | None = None
) -> DataFrame:
    """Report each property once when it misses its usual order rhythm.

    When the input is used up, its last day is closed too, and the job goes on from its checkpoint.
    """
    paths = paths or StreamPaths.new(spark, "stream_silence")
    closed = f"{paths.output}_closed_days"
    last_day = order_lines(spark, base_dir).agg(F.max(utc_date(F.col("loaded_at")))).first()[0]
    for day in (None, last_day):
        close_day(spark, closed, day)
        lines = _lines(spark, base_dir).unionByName(order_line_stream(spark, closed))
        _run(start_silence_reports(lines, f"{paths.output}/reports", paths.checkpoint, trigger))
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{paths.output}/reports")


STREAM_SILENT_PROPERTIES_SQL = """
WITH order_days AS (
    SELECT property_id, order_date, min(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS known
    FROM order_details WHERE order_date IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT property_id, known, count(*) AS n, min(order_date) AS a, max(order_date) AS b FROM order_days GROUP BY ALL),
states AS (
    SELECT property_id, known, sum(n) OVER w AS n, min(a) OVER w AS a, max(b) OVER w AS b,
        coalesce(lead(known) OVER (PARTITION BY property_id ORDER BY known) - 1,
            (SELECT max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) FROM order_details)) AS until
    FROM changes WINDOW w AS (PARTITION BY property_id ORDER BY known)),
silent AS (
    SELECT *, greatest(known, b + 3 + CAST(3 * (b - a) // (n - 1) AS INTEGER)) AS reported_on FROM states WHERE n >= 5)
SELECT property_id, b AS last_order_day, min(reported_on) AS reported_on,
    arg_min(CAST(b - a AS DOUBLE) / (n - 1), reported_on) AS usual_gap
FROM silent WHERE reported_on <= until GROUP BY property_id, b"""
