"""Seasonality and trend models over monthly revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_mean


def seasonal_index(sales: DataFrame, group: str) -> DataFrame:
    """12 x (a month's revenue, all years pooled) / the group's total revenue.

    Lines without a date or revenue are ignored; groups whose total is zero
    give no rows. The window runs over at most twelve grouped rows per group.
    """
    monthly = (
        sales.where(F.col("order_date").isNotNull() & F.col("revenue").isNotNull())
        .groupBy(group, F.month("order_date").cast("int").alias("month"))
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("month_revenue"))
    )
    total = F.sum("month_revenue").over(Window.partitionBy(group))
    with_total = monthly.withColumn("_total", total)
    return with_total.where(F.col("_total") != 0).select(
        group,
        "month",
        "month_revenue",
        (F.lit(12.0) * F.col("month_revenue").cast("double") / F.col("_total").cast("double")).alias(
            "index"
        ),
    )


def linear_forecast(sales: DataFrame, group: str, horizon: int = 6) -> DataFrame:
    """Least-squares line through each group's monthly revenue, projected ahead.

    Months run from the first to the last order month over all lines, t = 0,
    1, ...; a month with no revenue counts as 0. Because the months are a
    complete range, the sums over t have closed forms, and one row per group
    with its revenue and its revenue times month is all that the fit needs.
    Undated lines keep their group in the result but add no revenue.
    """
    # Months since 2000: small numbers keep the products below exact.
    month = (F.year("order_date") - 2000) * 12 + F.month("order_date") - 1
    monthly = sales.groupBy(group, month.alias("_m")).agg(F.sum("revenue").cast("double").alias("_y"))
    y = F.when(F.col("_m").isNotNull(), F.col("_y"))
    all_groups = Window.partitionBy()
    sums = (
        monthly.groupBy(group)
        .agg(
            F.coalesce(F.sum(y), F.lit(0.0)).alias("_sy"),
            F.coalesce(F.sum(F.col("_m") * y), F.lit(0.0)).alias("_smy"),
            F.min("_m").alias("_first"),
            F.max("_m").alias("_last"),
        )
        .withColumn("_first", F.min("_first").over(all_groups))
        .withColumn("_last", F.max("_last").over(all_groups))
        .where(F.col(group).isNotNull())
        .withColumn("_n", (F.col("_last") - F.col("_first") + 1).cast("double"))
    )
    n = F.col("_n")
    sum_t = n * (n - 1) / 2
    sum_ty = F.col("_smy") - F.col("_first") * F.col("_sy")
    denominator = n * ((n - 1) * n * (2 * n - 1) / 6) - sum_t * sum_t
    slope = F.when(denominator != 0, (n * sum_ty - sum_t * F.col("_sy")) / denominator).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("_sy") - F.col("slope") * sum_t) / n
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    return ahead.select(
        group,
        F.add_months(F.lit(dt.date(2000, 1, 1)), (F.col("_last") + F.col("_k")).cast("int")).alias("month"),
        (F.col("intercept") + F.col("slope") * (n - 1 + F.col("_k"))).alias("predicted_revenue"),
        "intercept",
        "slope",
    )


def order_day_gaps(order_lines: DataFrame) -> DataFrame:
    """Per property: its order days and the gaps in days between consecutive ones.

    Lines collapse first to one row per property and order day (a partial
    aggregate, so a property with a third of all lines sends each task's few
    days, not its lines, through the shuffle). The gap window then runs over a
    property's distinct days, which the calendar bounds. Lines without an
    order date are left out. days_since_last_order counts from the latest
    order day of any property, a scalar over the day rows that reuses their
    shuffle.
    """
    days = (
        order_lines.where(F.col("order_date").isNotNull())
        .groupBy("property_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    by_property = Window.partitionBy("property_id").orderBy("order_date")
    gaps = days.withColumn(
        "_gap", F.datediff("order_date", F.lag("order_date").over(by_property))
    )
    per_property = gaps.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.sum("_lines").alias("order_lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("_gap").alias("longest_gap_days"),
    )
    # The count is carried along so that both readers of the days need the same rows.
    latest = days.select(F.max(F.struct("order_date", "_lines"))).scalar().getField("order_date")
    return per_property.select(
        "property_id",
        "order_days",
        "order_lines",
        "first_order_date",
        "last_order_date",
        "longest_gap_days",
        exact_mean(
            "datediff(last_order_date, first_order_date)",
            "CASE WHEN order_days > 1 THEN order_days - 1 END",
        ).alias("mean_gap_days"),
        F.datediff(latest, F.col("last_order_date")).alias("days_since_last_order"),
    )
