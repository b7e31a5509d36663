"""Dealing groups of rows to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_groups(rows: DataFrame, group: str, row: str, weight: str, most: int) -> DataFrame:
    """The rows with columns task, block and home, so that any two rows of a group share a task.

    Small groups share tasks. A group heavier than `most` is dealt to blocks by
    the hash of `row`, and every two blocks meet in one task; its rows repeat once
    for each other block. So no task's expected weight grows with a group's size.
    Rows of one block meet in several tasks; home marks the one where they count.
    """
    weights = rows.groupBy(group).agg(F.sum(weight).alias("_weight"))
    tasks = 1 + (weights.agg(F.sum("_weight")).first()[0] or 0) * 4 // most
    dealt = rows.join(weights, group)
    none = F.lit(0).cast("long")
    shared = F.struct(none.alias("g"), F.pmod(F.xxhash64(group), F.lit(tasks)).alias("i"), none.alias("j"))
    small = dealt.where(F.col("_weight") <= most).select(
        *rows.columns, shared.alias("task"), none.alias("block"), F.lit(True).alias("home")
    )
    blocks = F.ceil(2 * F.col("_weight") / most)
    heavy = (
        dealt.where(F.col("_weight") > most)
        .withColumn("_own", F.pmod(F.xxhash64(F.lit(1), row), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .where("_own <> _other")
    )
    pair = F.struct(
        F.xxhash64(group).alias("g"), F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")
    )
    home = F.col("_other") == F.when(F.col("_own") == 0, 1).otherwise(0)
    return small.unionAll(heavy.select(*rows.columns, pair.alias("task"), F.col("_own").alias("block"), home.alias("home")))
