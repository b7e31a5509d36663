"""Mean line revenue per segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import exact_mean


def mean_revenue(
    sales: DataFrame, keys: Sequence[str | Column], *, orders: bool = False
) -> DataFrame:
    """avg_revenue per group, and optionally orders (lines with an order id).

    The mean is the exact sum of non-null revenue over their count, rounded
    half away from zero to two places; null when a group has no revenue.
    Partial aggregation keeps a hot key from gathering its lines in one task.
    """
    aggs = [exact_mean("sum(revenue)", "count(revenue)").alias("avg_revenue")]
    if orders:
        aggs.append(F.count("order_id").alias("orders"))
    return sales.groupBy(*keys).agg(*aggs)
