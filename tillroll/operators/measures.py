"""The three sales measures and their grand totals.

revenue = sum of line revenue, quantity = sum of quantities (each null when
nothing is summed) and transactions = sales rows with a non-null order id,
which counts order lines, not distinct orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["revenue", "quantity", "transactions"]


def revenue_sum(col: str = "revenue") -> Column:
    return F.sum(col).cast("decimal(38,2)")


def measure_aggs(transactions: str = "transactions") -> list[Column]:
    return [
        revenue_sum().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count("order_id").alias(transactions),
    ]


def grand_totals(grouped: DataFrame, columns: list[str] | None = None) -> Column:
    """One scalar struct holding the total of each measure over grouped rows.

    Summing the per-group partial results gives the same exact totals as a
    second pass over the order lines. Spark plans it as one scalar subquery
    that reuses the grouping's shuffle, so the fact table is read once.
    """
    columns = columns or MEASURES
    return grouped.select(
        F.struct(*[F.sum(c).alias(c) for c in columns]).alias("totals")
    ).scalar()
