"""Sales at the prices of their day, and what price changes did to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import in_year
from tillroll.operators.drivers import revenue_drivers
from tillroll.operators.listings import with_listing
from tillroll.operators.sizing import bounded_broadcast
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import order_lines, products
from tillroll.workspace import run_folder

PRODUCT_LISTINGS_SCHEMA = "listing_id bigint, product_id bigint, listed_on date, price decimal(12,2)"


def product_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_LISTINGS_SCHEMA).parquet(f"{base_dir}/product_listings.parquet")


def price_periods(listings: DataFrame) -> DataFrame:
    """product_id, price, starts and ends (null for the last) of every stretch of one price.

    Of several listings on a day the last entered counts; listings without a
    date or price don't, and one that repeats the price in force starts nothing.
    """
    dated = (
        listings.where("listed_on is not null and price is not null")
        .groupBy("product_id", F.col("listed_on").alias("starts"))
        .agg(F.max_by("price", "listing_id").alias("price"))
    )
    order = Window.partitionBy("product_id").orderBy("starts")
    changed = dated.withColumn("was", F.lag("price").over(order)).where("was is null or was <> price")
    return changed.select("product_id", "price", "starts", F.lead("starts").over(order).alias("ends"))


def _days(start: Column, end: Column) -> Column:
    """Days of [start, end) within the span of order dates; a null end is open."""
    last = F.least(F.date_sub(end, 1), "last_day")
    return F.greatest(F.datediff(last, F.greatest(start, "first_day")) + 1, F.lit(0)).cast("int")


def price_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and quantity of each re-listed product before and after every price change."""
    periods = price_periods(product_listings(spark, base_dir))
    lines = order_lines(spark, base_dir).where("order_date is not null")
    span = lines.agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    sold = (
        lines.groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("quantity"))
        .join(bounded_broadcast(periods), "product_id")
        .where("order_date >= starts and (ends is null or order_date < ends)")
        .groupBy("product_id", "starts")
        .agg(F.sum("quantity").alias("quantity"))
    )
    order = Window.partitionBy("product_id").orderBy("starts")
    revenue = (F.col("quantity") * F.col("price")).cast("decimal(38,2)")
    before = {name: F.lag(name).over(order) for name in ("price", "starts", "revenue", "quantity", "days")}
    measured = (
        periods.join(sold, ["product_id", "starts"], "left")
        .fillna(0, ["quantity"])
        .withColumn("revenue", revenue)
        .join(F.broadcast(span))  # one row
        .withColumn("days", F.coalesce(_days(F.col("starts"), F.col("ends")), F.lit(0)))
    )
    return measured.select(
        "product_id",
        F.col("starts").alias("changed_on"),
        before["price"].alias("old_price"),
        F.col("price").alias("new_price"),
        before["revenue"].alias("revenue_before"),
        F.col("revenue").alias("revenue_after"),
        before["quantity"].alias("quantity_before"),
        F.col("quantity").alias("quantity_after"),
        before["days"].alias("days_before"),
        F.col("days").alias("days_after"),
    ).where("old_price is not null")


PRICE_CHANGE_IMPACT_SQL = """
WITH daily AS (
    SELECT product_id, listed_on, arg_max(price, listing_id) AS price FROM product_listings
    WHERE listed_on IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
compared AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY listed_on) AS was FROM daily),
starts AS (SELECT * FROM compared WHERE was IS NULL OR was <> price),
changes AS (
    SELECT *, lag(listed_on) OVER w AS since, coalesce(lead(listed_on) OVER w, DATE '9999-01-01') AS until
    FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY listed_on)),
span AS (SELECT min(order_date) AS a, max(order_date) + 1 AS b FROM order_details)
SELECT c.product_id, c.listed_on AS changed_on, c.was AS old_price, c.price AS new_price,
    CAST(coalesce(sum(o.quantity) FILTER (o.order_date < c.listed_on), 0) * c.was AS DECIMAL(38,2)) AS revenue_before,
    CAST(coalesce(sum(o.quantity) FILTER (o.order_date >= c.listed_on), 0) * c.price AS DECIMAL(38,2)) AS revenue_after,
    CAST(coalesce(sum(o.quantity) FILTER (o.order_date < c.listed_on), 0) AS BIGINT) AS quantity_before,
    CAST(coalesce(sum(o.quantity) FILTER (o.order_date >= c.listed_on), 0) AS BIGINT) AS quantity_after,
    CAST(greatest(least(c.listed_on, any_value(b)) - greatest(c.since, any_value(a)), 0) AS INTEGER) AS days_before,
    CAST(greatest(least(c.until, any_value(b)) - greatest(c.listed_on, any_value(a)), 0) AS INTEGER) AS days_after
FROM changes c CROSS JOIN span
LEFT JOIN order_details o ON o.product_id = c.product_id AND o.order_date >= c.since AND o.order_date < c.until
WHERE c.was IS NOT NULL
GROUP BY c.product_id, c.listed_on, c.was, c.price, c.since, c.until"""


def revenue_at_listed_price(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Every order line valued at the price in force on its order day; stored under output and returned.

    Reports otherwise use today's catalog price, so a price change restates the past.
    Lines older than their product's first listing have no price and no revenue.
    """
    lines = order_lines(spark, base_dir).select(
        "line_id", "loaded_at", "order_date", "product_id", "property_id", "quantity"
    )
    revenue = (F.col("quantity") * F.col("price")).cast("decimal(23,2)")
    priced = with_listing(lines, product_listings(spark, base_dir)).withColumn("revenue", revenue)
    return write_parquet(priced, output or run_folder(spark, "priced_lines"))


PRICED_LINES_CTE = """listed AS (
    SELECT product_id, listed_on, max(listing_id) AS listing_id, arg_max(price, listing_id) AS price
    FROM product_listings WHERE listed_on IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
priced AS (
    SELECT o.line_id, o.loaded_at, o.order_date, o.product_id, o.property_id, o.quantity,
        l.listing_id, l.listed_on, l.price, CAST(o.quantity * l.price AS DECIMAL(23,2)) AS revenue
    FROM order_details o ASOF LEFT JOIN listed l ON o.product_id = l.product_id AND o.order_date >= l.listed_on)"""

REVENUE_AT_LISTED_PRICE_SQL = f"WITH {PRICED_LINES_CTE} SELECT * FROM priced"


def revenue_growth_drivers(spark: SparkSession, base_dir: str, y0: int = 2015, y1: int = 2016) -> DataFrame:
    """How much of each category's revenue change came from prices, quantities and product mix.

    Lines count at the price in force on their order day; those without a quantity or
    such a price don't count. A product listed in several categories counts in the first.
    """
    sold = (
        order_lines(spark, base_dir)
        .where(F.col("quantity").isNotNull() & (in_year(F.col("order_date"), y0) | in_year(F.col("order_date"), y1)))
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    by_year = (
        with_listing(sold, product_listings(spark, base_dir))
        .where("price is not null")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("revenue"))
    )
    categories = products(spark, base_dir).groupBy("product_id").agg(F.min("product_category").alias("product_category"))
    return revenue_drivers(by_year.join(bounded_broadcast(categories), "product_id", "left"), "product_category", y0, y1)


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH {PRICED_LINES_CTE},
categories AS (SELECT product_id, min(product_category) AS product_category FROM products GROUP BY 1),
sold AS (
    SELECT product_category, p.product_id,
        coalesce(sum(quantity) FILTER (year(order_date) = 2015), 0) AS u0, coalesce(sum(quantity) FILTER (year(order_date) = 2016), 0) AS u1,
        coalesce(sum(revenue) FILTER (year(order_date) = 2015), 0) AS r0, coalesce(sum(revenue) FILTER (year(order_date) = 2016), 0) AS r1
    FROM priced p LEFT JOIN categories USING (product_id)
    WHERE revenue IS NOT NULL AND year(order_date) IN (2015, 2016) GROUP BY ALL),
sums AS (
    SELECT product_category, CAST(sum(r0) AS DECIMAL(38,2)) AS y2015, CAST(sum(r1) AS DECIMAL(38,2)) AS y2016,
        CAST(round(coalesce(sum(r1 - u1 * CAST(r0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0), 2) AS DECIMAL(38,2)) AS price_effect,
        CAST(round(if(sum(u0) > 0, (sum(u1) - sum(u0)) * CAST(sum(r0) AS DOUBLE) / sum(u0), 0), 2) AS DECIMAL(38,2)) AS quantity_effect
    FROM sold GROUP BY 1)
SELECT *, CAST(y2016 - y2015 - price_effect - quantity_effect AS DECIMAL(38,2)) AS mix_effect FROM sums"""
