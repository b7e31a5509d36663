"""One year's figures for each category, state and month, beside the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, growth_label, percent_label
from tillroll.functions.dates import month_name, month_start

_SUMS = ["revenue", "quantity", "transactions", "_priced", "_rows"]


def year_report(sales: DataFrame, year: int) -> DataFrame:
    """One row per segment_type and segment that has sales rows in the year.

    sales are stored sales rows with their order_year; only the year and the one
    before are read. The rows collapse first to one per year, month, category,
    state and product, and the three kinds of segment are made from those, so the
    sales are read once and a segment with a third of them costs no more than others.
    """
    combined = (
        sales.where(F.col("order_year").isin(year - 1, year))
        .groupBy(
            "order_year",
            month_start(F.col("order_date")).alias("_month"),
            "product_category",
            "property_state",
            "product_name",
        )
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count("order_id").alias("transactions"),
            F.count("revenue").alias("_priced"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    kinds = {
        "category": F.col("product_category"),
        "state": F.col("property_state"),
        "month": month_name(F.col("_month")),
    }
    segments = F.inline(
        F.array(*[F.struct(F.lit(k).alias("segment_type"), v.alias("segment")) for k, v in kinds.items()])
    )
    this_year = F.col("order_year") == year
    per_product = (
        combined.select("order_year", "product_name", *_SUMS, segments)
        .groupBy("segment_type", "segment", "product_name")
        .agg(
            *[F.sum(F.when(this_year, F.col(c))).alias(c) for c in _SUMS],
            F.sum(F.when(~this_year, F.col("revenue"))).alias("prev_revenue"),
            F.sum(F.when(~this_year, F.col("transactions"))).alias("prev_transactions"),
        )
    )
    # The smallest of these is the highest revenue, then the first name; nulls come last.
    place = F.struct(
        F.col("revenue").isNull(), -F.col("revenue"), F.col("product_name").isNull(), F.col("product_name").alias("name")
    )
    per_segment = (
        per_product.groupBy("segment_type", "segment")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("transactions").alias("transactions"),
            F.sum("_priced").alias("_priced"),
            F.sum("_rows").alias("_rows"),
            F.sum("prev_revenue").cast("decimal(38,2)").alias("prev_revenue"),
            F.coalesce(F.sum("prev_transactions"), F.lit(0)).alias("prev_transactions"),
            F.min(F.when(F.col("_rows").isNotNull(), place)).getField("name").alias("top_product"),
        )
        .where(F.col("_rows").isNotNull())
    )
    whole_year = Window.partitionBy("segment_type")
    return per_segment.select(
        "*", *[F.sum(m).over(whole_year).alias(f"_all_{m}") for m in ("revenue", "quantity", "transactions")]
    ).select(
        "segment_type",
        "segment",
        "revenue",
        percent_label("revenue", "_all_revenue").alias("rev_percentage"),
        "quantity",
        percent_label("quantity", "_all_quantity").alias("qty_percentage"),
        "transactions",
        percent_label("transactions", "_all_transactions").alias("txn_percentage"),
        exact_mean("revenue", "_priced").alias("avg_revenue"),
        "prev_revenue",
        growth_label("prev_revenue", "revenue").alias("revenue_growth"),
        "prev_transactions",
        growth_label("prev_transactions", "transactions").alias("order_growth"),
        "top_product",
    )
