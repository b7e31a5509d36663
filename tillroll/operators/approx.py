"""Sketch-based and single-pass estimates for very large order-line tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start

#: Sketches have 2 ** SKETCH_BITS bytes at most, for a standard error of about 0.8 %.
SKETCH_BITS = 14


def distinct_estimate(lines: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group.

    Each task keeps one fixed-size sketch per group and sketches are merged
    after the shuffle, so memory does not grow with the number of values.
    A relative standard deviation of 1% keeps errors well inside 5%.
    """
    return lines.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("est_" + value.removesuffix("_id") + "s")
    )


def daily_sketches(lines: DataFrame, group: str, values: Sequence[str]) -> DataFrame:
    """One small sketch of each column's distinct values per order day and group.

    Sketches can be merged, so once stored they answer for any period and any choice of
    groups without the lines. Lines without an order date are in none.
    """
    dated = lines.where("order_date is not null")
    return dated.groupBy("order_date", group).agg(*(F.hll_sketch_agg(value, SKETCH_BITS).alias(value) for value in values))


def distinct_in_period(sketches: DataFrame, values: Sequence[str], first: dt.date, last: dt.date, *groups: str) -> DataFrame:
    """Estimated distinct values from the first to the last day, for each of the groups or, without any, in all."""
    days = sketches.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return _estimates(_merged(days, values, *groups), values)


def distinct_in_trailing_months(
    sketches: DataFrame, group: str, values: Sequence[str], months: int, last: dt.date
) -> DataFrame:
    """Estimated distinct values in the given number of months up to each month, the last day's month being the last.

    A month has a row for every group that had lines in its period.
    """
    monthly = _merged(sketches.withColumn("month", month_start(F.col("order_date"))), values, group, "month")
    newest = F.least(F.add_months("month", months - 1), month_start(F.lit(last)))
    ends = F.explode(F.sequence("month", newest, F.expr("interval 1 month")))
    return _estimates(_merged(monthly.select(group, ends.alias("month"), *values), values, group, "month"), values)


def _merged(sketches: DataFrame, values: Sequence[str], *groups: str) -> DataFrame:
    return sketches.groupBy(*groups).agg(*(F.hll_union_agg(value).alias(value) for value in values))


def _estimates(sketches: DataFrame, values: Sequence[str]) -> DataFrame:
    return sketches.withColumns({value: F.hll_sketch_estimate(value) for value in values})


def median_estimate(sales: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group with rank error at most 1/accuracy of n.

    The result is one of the group's values; n is the exact non-null count.
    """
    return (
        sales.groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(value, 0.5, accuracy).alias("median_" + value),
        )
        .where(F.col("n") > 0)
    )


def heavy_hitters(lines: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least min_share of all rows, with their share.

    One scan: rows are counted per key with map-side partial counts, and the
    total is summed from those counts, so a key with a third of all rows costs
    no more than any other. Null keys count in the total but are not reported.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    # A plain filter on the key would move into one scan only and keep the counts from being shared.
    share = F.when(F.col(key).isNotNull(), (F.col("_rows") / total).cast("double"))
    return counts.select(key, share.alias("est_share")).where(F.col("est_share") >= min_share)
