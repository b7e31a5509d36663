"""The price in force on a day, from dated price listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sizing import DEFAULT_BROADCAST_ROWS, fits

LISTING_COLUMNS = ["listing_id", "listed_on", "price"]


def listings_in_force(listings: DataFrame) -> DataFrame:
    """product_id, listing_id, listed_on, price and until, the day from which the next listing holds.

    Listings without a date or price don't count. Of a product's listings on one
    day, the one with the largest id counts. until is null for the last one.
    """
    by_day = (
        listings.where("listed_on is not null and price is not null")
        .groupBy("product_id", "listed_on")
        .agg(F.max("listing_id").alias("listing_id"), F.max_by("price", "listing_id").alias("price"))
    )
    order = Window.partitionBy("product_id").orderBy("listed_on")
    return by_day.select("product_id", *LISTING_COLUMNS, F.lead("listed_on").over(order).alias("until"))


def with_listing(rows: DataFrame, listings: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every row with the listing of its product_id in force on its order_date: listing_id, listed_on and price.

    They are null without a product or date, and before the product's first listing.
    Listings of a checked size are sent to the rows. Larger ones meet the distinct
    products and days of the rows in one sorted pass per product, which is as long as
    the calendar however often a product sells; rows then find their listing by
    product and day, so that one product's rows spread over many tasks.
    """
    periods = listings_in_force(listings).withColumnRenamed("product_id", "_listed")
    if fits(periods, max_broadcast_rows):
        held = (F.col("product_id") == F.col("_listed")) & (F.col("order_date") >= F.col("listed_on"))
        held &= F.col("until").isNull() | (F.col("order_date") < F.col("until"))
        return rows.join(F.broadcast(periods), held, "left").drop("_listed", "until")
    listing = F.struct(*LISTING_COLUMNS)
    days = rows.where("product_id is not null and order_date is not null").select(
        "product_id", F.col("order_date").alias("day"), F.lit(None).cast("struct<listing_id: bigint, listed_on: date, price: decimal(12,2)>").alias("listing")
    )
    listed = periods.select(F.col("_listed").alias("product_id"), F.col("listed_on").alias("day"), listing.alias("listing"))
    # A day's listing stands before the day's sales, since a missing one sorts last.
    order = Window.partitionBy("product_id").orderBy("day", F.col("listing").isNull())
    passed = days.distinct().unionAll(listed).select(
        F.col("product_id").alias("_listed"),
        F.col("day").alias("_day"),
        F.col("listing").isNull().alias("_sold"),
        F.last("listing", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_listing"),
    )
    same = (F.col("product_id") == F.col("_listed")) & (F.col("order_date") == F.col("_day"))
    found = rows.join(passed.where("_sold"), same, "left")
    return found.select(*rows.columns, "_listing.*")
