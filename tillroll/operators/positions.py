"""Report positions: the 1-based place of each row in a report's sort order.

A report's rows are groups, not order lines. When the groups come from a
dimension attribute (category, state, city, month, product name) their number
does not grow with the fact table, and one ordered window over them is the
cheapest plan. When a caller groups by a column whose values grow with the
data (an order id, say), ``distributed_position`` numbers the rows without
gathering them into one task: a range-partitioned sort, then per-partition
offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import shared_root

_PART = "_position_part"
_SEQ = "_position_seq"
_OFFSET = "_position_offset"


def add_position(
    df: DataFrame, order: Sequence[Column], *, bounded: bool = True, name: str = "position"
) -> DataFrame:
    """Append an int column numbering rows 1, 2, ... in the given order.

    The order must be total (include tie-breaks) for the numbers to be stable.
    """
    if not bounded:
        return distributed_position(df, order, name=name)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distributed_position(df: DataFrame, order: Sequence[Column], *, name: str = "position") -> DataFrame:
    """add_position for results too large to number in a single task."""
    shared_root(df.sparkSession)
    columns = df.columns
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_SEQ))
        # Fix each row's partition and sequence number before they are reused.
        .checkpoint(eager=True)
    )
    offsets = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows")).select(
        _PART,
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    within = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .select(*columns, (F.col(_OFFSET) + within + 1).cast("int").alias(name))
    )


def text_desc(col: str) -> Column:
    """Descending by code point, as a formatted label compares as text."""
    return F.col(col).desc_nulls_last()
