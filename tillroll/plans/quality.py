"""Data-quality jobs over the order lines.

Jobs that keep their result (the clean and quarantined lines, the
de-duplicated table) write it to a new folder under the shared checkpoint
folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import order_lines, star_inputs
from tillroll.workspace import run_folder


def validate_order_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine lines breaking a rule, with every reason; pass the rest on.

    Writes quarantine/ and clean/ under output and returns the quarantine.
    """
    t = star_inputs(spark, base_dir)
    output = output or run_folder(spark, "validated_lines")
    quarantine, clean = quality.split_valid(t.order_lines, t.products, t.properties)
    write_parquet(clean, f"{output}/clean")
    return write_parquet(quarantine, f"{output}/quarantine")


VALIDATE_ORDER_LINES_SQL = """
WITH known_p AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
known_i AS (SELECT DISTINCT property_id FROM properties WHERE property_id IS NOT NULL),
checked AS (
    SELECT DISTINCT o.line_id, o.loaded_at,
        list_filter([
            CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
            CASE WHEN o.order_date IS NULL THEN 'null_order_date' END,
            CASE WHEN o.product_id IS NULL THEN 'null_product_id' END,
            CASE WHEN o.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product' END,
            CASE WHEN i.property_id IS NULL THEN 'unknown_property' END,
            CASE WHEN o.quantity IS NULL THEN 'null_quantity' END,
            CASE WHEN o.quantity <= 0 THEN 'non_positive_quantity' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM order_details o
    LEFT JOIN known_p p ON o.product_id = p.product_id
    LEFT JOIN known_i i ON o.property_id = i.property_id)
SELECT * FROM checked WHERE len(reasons) > 0"""


def dedupe_order_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Keep each order line once: the copy that arrived first."""
    output = output or run_folder(spark, "deduplicated_lines")
    return write_parquet(quality.first_copies(order_lines(spark, base_dir)), output)


DEDUPE_ORDER_LINES_SQL = """
SELECT line_id, order_id, order_date, product_id, property_id, quantity, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) AS rn FROM order_details)
WHERE rn = 1"""


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines delivered more than once, with copy counts and arrival times."""
    return quality.repeated_lines(order_lines(spark, base_dir))


DUPLICATE_LINE_REPORT_SQL = """
SELECT line_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(*) - COUNT(DISTINCT loaded_at) AS BIGINT) AS exact_copies,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM order_details GROUP BY line_id HAVING COUNT(*) >= 2"""


def orphan_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per product or property id missing from its dimension."""
    t = star_inputs(spark, base_dir)
    return quality.orphan_lines(t.order_lines, t.products, t.properties)


ORPHAN_LINES_REPORT_SQL = """
SELECT 'product' AS kind, product_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS quantity, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date
FROM order_details
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'property', property_id, CAST(COUNT(*) AS BIGINT), CAST(SUM(quantity) AS BIGINT), MIN(order_date),
       MAX(order_date)
FROM order_details
WHERE property_id IS NOT NULL
  AND property_id NOT IN (SELECT property_id FROM properties WHERE property_id IS NOT NULL)
GROUP BY property_id"""


def category_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each folded product category with every spelling seen and the lines under each.

    Keys with more than one spelling are the ones to clean at the source; the
    line counts say which spelling is in common use.
    """
    t = star_inputs(spark, base_dir)
    return quality.category_spellings(t.order_lines, t.products)


CATEGORY_TEXT_VARIANTS_SQL = """
WITH per_product AS (SELECT product_id, COUNT(*) AS n FROM order_details GROUP BY 1),
pairs AS (SELECT DISTINCT product_id, product_category AS spelling FROM products),
s AS (
    SELECT COALESCE(lower(trim(p.spelling)), 'uncategorised') AS category_key, p.spelling,
           COUNT(p.product_id) AS products, CAST(COALESCE(SUM(pp.n), 0) AS BIGINT) AS lines
    FROM pairs p LEFT JOIN per_product pp ON p.product_id = pp.product_id
    GROUP BY 1, 2)
SELECT category_key, spelling, products, lines,
       COUNT(*) OVER (PARTITION BY category_key) AS key_spellings,
       CAST(SUM(lines) OVER (PARTITION BY category_key) AS BIGINT) AS key_lines
FROM s"""


def dimension_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys listed more than once and the rows they add to the star join."""
    t = star_inputs(spark, base_dir)
    return quality.repeated_keys(t.order_lines, t.products, t.properties)


DIMENSION_KEY_CHECK_SQL = """
WITH d AS (
    SELECT 'products' AS dimension, product_id AS key_value, COUNT(*) AS copies
    FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
    UNION ALL
    SELECT 'properties', property_id, COUNT(*) FROM properties WHERE property_id IS NOT NULL
    GROUP BY 2 HAVING COUNT(*) >= 2)
SELECT d.dimension, d.key_value, CAST(d.copies AS BIGINT) AS copies,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS affected_lines,
       CAST(COALESCE(a.n, 0) * (d.copies - 1) AS BIGINT) AS extra_rows
FROM d LEFT JOIN (
    SELECT 'products' AS dimension, product_id AS k, COUNT(*) AS n FROM order_details GROUP BY 2
    UNION ALL
    SELECT 'properties', property_id, COUNT(*) FROM order_details GROUP BY 2) a
  ON a.dimension = d.dimension AND a.k = d.key_value"""


def quantity_outlier_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose quantity is more than three deviations above the product mean."""
    return quality.quantity_outliers(order_lines(spark, base_dir))


QUANTITY_OUTLIER_LINES_SQL = """
WITH s AS (SELECT product_id, AVG(quantity) AS m, STDDEV_POP(quantity) AS sd
           FROM order_details WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT DISTINCT o.line_id, o.loaded_at, o.product_id, o.quantity, s.m AS product_mean,
       (o.quantity - s.m) / s.sd AS z
FROM order_details o JOIN s ON o.product_id = s.product_id
WHERE s.sd > 0 AND o.quantity > s.m + 3 * s.sd"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC load month: lines, late lines (over two days), longest delay, undated lines."""
    return quality.arrival_delays(order_lines(spark, base_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, order_date FROM order_details)
SELECT CAST(date_trunc('month', load_day) AS DATE) AS load_month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE load_day - order_date > 2) AS BIGINT) AS late_lines,
       CAST(MAX(load_day - order_date) AS INTEGER) AS max_delay_days,
       CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_lines
FROM d GROUP BY 1"""


def lines_per_order_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have one, two, three ... distinct lines."""
    return quality.lines_per_order(order_lines(spark, base_dir))


LINES_PER_ORDER_HISTOGRAM_SQL = """
SELECT CAST(lines AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS orders
FROM (SELECT order_id, COUNT(DISTINCT line_id) AS lines FROM order_details
      WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY 1"""
