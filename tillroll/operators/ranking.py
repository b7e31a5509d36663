"""Top-n items per group by revenue.

Lines are aggregated to one row per (group, item) first, so ranking windows
see grouped rows, never order lines. ``dense_rank`` keeps ties, so a top 3
can hold more than three rows; no tie-break is added. Filtering on the rank
lets Spark apply a per-partition group limit before the window's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import measure_aggs


def item_measures(sales: DataFrame, group: str, item: str, transactions: str = "transactions") -> DataFrame:
    """Revenue, quantity and counted lines per (group, item) pair."""
    return sales.groupBy(group, item).agg(*measure_aggs(transactions))


def revenue_rank(group: str | Column) -> Column:
    """Dense rank of revenue, highest first, null revenue last, within the group."""
    return F.dense_rank().over(
        Window.partitionBy(group).orderBy(F.col("revenue").desc_nulls_last())
    ).cast("int")


def top_n(measured: DataFrame, group: str, n: int) -> DataFrame:
    """Rows of measured in their group's top n revenue ranks, ties kept."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    ranked = measured.withColumn("rank", revenue_rank(group))
    return ranked.where(F.col("rank") <= n)


def top_one(measured: DataFrame, group: str, item: str) -> DataFrame:
    """The single best item per group: highest revenue, ties to the smallest name.

    A null revenue loses to any value and a null name to any name.
    """
    w = Window.partitionBy(group).orderBy(
        F.col("revenue").desc_nulls_last(), F.col(item).asc_nulls_last()
    )
    return (
        measured.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
