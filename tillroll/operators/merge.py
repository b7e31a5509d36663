"""Upserting a file of dimension rows into a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import bounded_broadcast


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the largest order value."""
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row").getField(c).alias(c) for c in others])


def upsert(current: DataFrame, updates: DataFrame, key: str, order: str = "line_no") -> DataFrame:
    """The dimension after the update: file ids replaced or inserted, others unchanged.

    For each key in updates the row with the largest order value wins and
    replaces every current row with that key. Rows of keys not in updates are
    kept as they are, repeats included. Applying the same updates again gives
    the same table.
    """
    winners = latest_per_key(updates, key, order).select(*current.columns)
    replaced = bounded_broadcast(winners.select(key))
    kept = current.join(replaced, key, "left_anti")
    return kept.unionByName(winners)
