"""What properties order next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillroll.operators.sizing import bounded_broadcast
from tillroll.sources.files import write_parquet
from tillroll.workspace import run_folder, shared_root


PAIR = ["first_product", "next_product", "steps_together"]
#: Names of all steps that one task pairs.
SHARE_ROWS = 1_000_000
#: Names, and steps, whose matrices are multiplied at once.
BLOCK_NAMES, BLOCK_STEPS = 2_048, 4_096


def count_pairs(first: pa.Table, following: pa.Table) -> pa.Table:
    """How many steps each pair of names has together, from (step, name) rows of either side.

    The product of two 0/1 matrices, of steps and names, has the counts of all pairs.
    So the pairs of single steps, of which large order days have very many, are never rows.
    """
    steps = np.intersect1d(first.column(0).to_numpy(), following.column(0).to_numpy())
    edges = np.arange(BLOCK_STEPS, len(steps), BLOCK_STEPS)

    def blocks(table: pa.Table) -> tuple[pa.Array, list[list[np.ndarray]]]:
        """The side's names, and for each block of them where its matrix has ones, by block of steps."""
        names = table.column(1).combine_chunks().dictionary_encode()
        met = np.isin(table.column(0).to_numpy(), steps)
        row, column = np.searchsorted(steps, table.column(0).to_numpy()[met]), names.indices.to_numpy()[met]
        order = np.argsort(row, kind="stable")
        ones = np.stack([row[order], column[order]])
        parts = [ones[:, ones[1] // BLOCK_NAMES == k] for k in range(-(-len(names.dictionary) // BLOCK_NAMES))]
        return names.dictionary, [np.split(part, np.searchsorted(part[0], edges), axis=1) for part in parts]

    def matrix(ones: np.ndarray, width: int) -> np.ndarray:
        cells = np.zeros((BLOCK_STEPS, width), np.float32)
        cells[ones[0] % BLOCK_STEPS, ones[1] % BLOCK_NAMES] = 1
        return cells

    (names_a, blocks_a), (names_b, blocks_b) = blocks(first), blocks(following)
    found = [pa.table([names_a[:0], names_b[:0], pa.array([], pa.int64())], names=PAIR)]
    for k, part_a in enumerate(blocks_a):
        for m, part_b in enumerate(blocks_b):
            size = min(BLOCK_NAMES, len(names_a) - k * BLOCK_NAMES), min(BLOCK_NAMES, len(names_b) - m * BLOCK_NAMES)
            together = np.zeros(size, np.int64)
            for a, b in zip(part_a, part_b, strict=True):
                together += (matrix(a, size[0]).T @ matrix(b, size[1])).astype(np.int64)
            i, j = np.nonzero(together)
            names = names_a.take(pa.array(i + k * BLOCK_NAMES)), names_b.take(pa.array(j + m * BLOCK_NAMES))
            found.append(pa.table([*names, pa.array(together[i, j])], names=PAIR))
    return pa.concat_tables(found)


def next_order_rules(lines: DataFrame, products: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules 'a product on one order day, another on the next', with support, confidence and lift.

    A step is two consecutive order days of a property. A rule can't be more frequent
    than either of its products, so only names that are frequent enough on their own
    side are paired. Until the end, a number stands for each name: most of what tasks
    exchange are names, and numbers are shorter.
    """
    spark = lines.sparkSession
    shared_root(spark)
    day = ["property_id", "order_date"]
    lines = lines.where("order_date is not null")
    next_date = F.lead("order_date").over(Window.partitionBy("property_id").orderBy("order_date"))
    steps = lines.select(*day).distinct().withColumn("next_date", next_date)
    steps = steps.where("next_date is not null").withColumn("step", F.monotonically_increasing_id()).checkpoint()
    n = steps.count()
    numbered = products.select("product_name").distinct().withColumn("product", F.monotonically_increasing_id()).checkpoint()
    names = bounded_broadcast(products.join(numbered, "product_name").select("product_id", "product").distinct())
    named = lines.join(names, "product_id").select(*day, "product").distinct()

    # A day is the first of one step and the next of another, so its names meet both steps at once.
    as_first = steps.select(*day, F.col("step").alias("first"))
    as_next = steps.select("property_id", F.col("next_date").alias("order_date"), F.col("step").alias("next"))
    of_steps = named.join(as_first.join(as_next, day, "full"), day).select("product", "first", "next")
    of_steps = write_parquet(of_steps, run_folder(spark, "names_of_steps"))
    counts = of_steps.groupBy("product").agg(F.count("first").alias("first"), F.count("next").alias("next"))
    counts = counts.join(numbered, "product").checkpoint()

    def side(place: str) -> tuple[DataFrame, DataFrame]:
        """The names of one side of each step that are frequent there, and how many steps have each."""
        frequent = bounded_broadcast(
            counts.where(F.col(place) / F.lit(max(n, 1)) >= min_support).select(
                F.col("product").alias(f"{place}_product"),
                F.col("product_name").alias(f"{place}_name"),
                F.col(place).alias(f"{place}_steps"),
            )
        )
        found = of_steps.select(F.col(place).alias("step"), F.col("product").alias(f"{place}_product"))
        return found.where("step is not null").join(frequent, f"{place}_product").select("step", f"{place}_product"), frequent

    (first, first_counts), (following, next_counts) = side("first"), side("next")
    n_names = counts.agg(F.sum(F.greatest("first", "next"))).first()[0] or 0
    shares = 1 + n_names // SHARE_ROWS

    def dealt(rows: DataFrame) -> GroupedData:
        """The rows by share of the steps, in so many parts that few tasks get two shares."""
        rows = rows.withColumn("share", F.pmod(F.xxhash64("step"), F.lit(shares)))
        return rows.repartition(4 * shares, "share").groupBy("share")

    pairs = dealt(first).cogroup(dealt(following)).applyInArrow(
        count_pairs, "first_product long, next_product long, steps_together long"
    )
    support = F.col("steps_together") / F.lit(max(n, 1))
    confidence = F.col("steps_together") / F.col("first_steps")
    rules = (
        pairs.groupBy("first_product", "next_product")
        .agg(F.sum("steps_together").alias("steps_together"))
        .join(first_counts, "first_product")
        .join(next_counts, "next_product")
        .withColumns({"support": support, "confidence": confidence})
        .withColumn("lift", F.col("confidence") / (F.col("next_steps") / F.lit(max(n, 1))))
    )
    kept = (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
    names = F.col("first_name").alias("first_product"), F.col("next_name").alias("next_product")
    return rules.where(kept).select(*names, "steps_together", "support", "confidence", "lift")
