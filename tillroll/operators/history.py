"""A dimension with validity periods, so that any past day's rows can be read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.merge import latest_per_key
from tillroll.operators.sizing import bounded_broadcast

PERIOD = ["valid_from", "valid_to"]


def begin_history(rows: DataFrame) -> DataFrame:
    """The rows as they were before any file: in force since ever, and still."""
    return rows.withColumns({name: F.lit(None).cast("date") for name in PERIOD})


def add_version(history: DataFrame, updates: DataFrame, key: str, day: dt.date, order: str = "line_no") -> DataFrame:
    """The history after a file of updates that holds from the day on.

    Of a key's updates the one with the largest order value counts. If it equals the
    key's only row in force, nothing changes. Otherwise all rows in force of that key
    end on the day, and the new one begins. Keys without an update stay in force.
    """
    columns = [name for name in history.columns if name not in PERIOD]
    others = F.struct(*(name for name in columns if name != key))
    new = latest_per_key(updates, key, order).select(*columns)
    in_force = history.where("valid_to is null").groupBy(key).agg(F.count("*").alias("_rows"), F.first(others).alias("_held"))
    held = bounded_broadcast(in_force.withColumnRenamed(key, "_key"))
    unchanged = F.coalesce((F.col("_rows") == 1) & others.eqNullSafe(F.col("_held")), F.lit(False))
    changed = new.join(held, F.col(key) == F.col("_key"), "left").where(~unchanged).select(*columns)
    ending = bounded_broadcast(changed.select(F.col(key).alias("_ending")))
    ends = F.when(F.col("valid_to").isNull() & F.col("_ending").isNotNull(), F.lit(day)).otherwise(F.col("valid_to"))
    kept = history.join(ending, F.col(key) == F.col("_ending"), "left").select(*columns, "valid_from", ends.alias("valid_to"))
    begun = changed.select(*columns, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return kept.unionByName(begun)


def in_force_on(day: dt.date | Column) -> Column:
    """Whether a row of a history holds on the day."""
    day = day if isinstance(day, Column) else F.lit(day)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= day)
    return begun & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def rows_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The dimension as it was on the day."""
    return history.where(in_force_on(day)).drop(*PERIOD)
