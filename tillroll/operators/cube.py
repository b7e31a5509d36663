"""Sales figures for every choice of year, month, category and state."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import MEASURES, measure_aggs
from tillroll.operators.sizing import TASK_ROWS, bounded_broadcast
from tillroll.workspace import shared_root

# Each column that a figure can be asked for, and the flag that says it is pooled.
POOLED_FLAGS = {
    "order_year": "all_years",
    "order_month": "all_months",
    "product_category": "all_categories",
    "property_state": "all_states",
}
TEXTS = ["product_category", "property_state"]

#: Sort orders of the four columns, each with the numbers of leading columns it answers for.
#: Together they have every choice of columns once.
SORTINGS = {
    ("order_year", "order_month", "property_state", "product_category"): (0, 1, 2, 3, 4),
    ("order_month", "property_state", "product_category"): (1, 2, 3),
    ("property_state", "product_category", "order_year"): (1, 2, 3),
    ("product_category", "order_year", "order_month"): (1, 2, 3),
    ("order_year", "property_state"): (2,),
    ("order_month", "product_category"): (2,),
}


def _counter(kept: Iterable[str]) -> str:
    """The column that counts orders at the level that keeps these columns."""
    return "_".join(["orders_by", *(c for c in POOLED_FLAGS if c in kept)])


def _first_of_each(places: DataFrame) -> DataFrame:
    """The places of each order with 1 or 0 per level: whether an order counts there or at an earlier one.

    Places that a level pools follow each other once sorted by what it keeps, so the
    first of them differs from the place before.
    """
    for columns, lengths in SORTINGS.items():
        one_order = Window.partitionBy("order_id").orderBy(*columns)
        new = F.lag(F.lit(True)).over(one_order).isNull()
        flags = {}
        for n in range(len(columns) + 1):
            if n:
                new = new | ~F.col(columns[n - 1]).eqNullSafe(F.lag(columns[n - 1]).over(one_order))
            if n in lengths:
                flags[_counter(columns[:n])] = (new & F.col("order_id").isNotNull()).cast("int")
        places = places.withColumns(flags)
    return places


def _levels() -> Column:
    """The row's place and orders at each of the sixteen levels, as an array of structs."""
    return F.array(
        *[
            F.struct(
                *[
                    F.when(F.lit(not pooled), F.col(c)).alias(c)
                    for c, pooled in zip(POOLED_FLAGS, choice)
                ],
                *[F.lit(pooled).alias(flag) for flag, pooled in zip(POOLED_FLAGS.values(), choice)],
                F.col(_counter([c for c, pooled in zip(POOLED_FLAGS, choice) if not pooled])).alias("orders"),
            )
            for choice in product([False, True], repeat=len(POOLED_FLAGS))
        ]
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Revenue, quantity, counted lines and exact distinct orders at every level.

    Measures add up, so they are summed per place and never travel with order ids. An
    order counts once in each place where it has lines, so its places must meet. Repeated
    places go first, which leaves even a very common order id few rows, then they are
    dealt out by order. There each level marks the places at which it counts the order.
    Marks add up as well, so the sixteen levels are made from few rows per place, however
    many orders there are. Numbers stand for texts while orders are dealt and sorted.
    """
    shared_root(sales.sparkSession)
    sales = sales.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    measured = sales.groupBy(*POOLED_FLAGS).agg(*measure_aggs(), F.count("*").alias("n_rows")).checkpoint()
    tasks = 1 + (measured.agg(F.sum("n_rows")).first()[0] or 0) // TASK_ROWS  # so small that each one works in memory

    ordered, numbers = sales.where("order_id is not null"), {}
    for text in TEXTS:
        known = measured.select(text).where(F.col(text).isNotNull()).distinct()
        numbers[text] = bounded_broadcast(known.withColumn(f"{text}_number", F.monotonically_increasing_id()).checkpoint())
        ordered = ordered.join(numbers[text], text, "left").drop(text).withColumnRenamed(f"{text}_number", text)
    places = ordered.select("order_id", *POOLED_FLAGS).repartition(tasks, "order_id", *POOLED_FLAGS).distinct()
    marked = _first_of_each(places.repartition(tasks, "order_id"))
    counted = marked.groupBy(*POOLED_FLAGS).agg(*[F.sum(c).alias(c) for c in marked.columns if c.startswith("orders_by")])
    for text in TEXTS:
        counted = counted.withColumnRenamed(text, f"{text}_number").join(numbers[text], f"{text}_number", "left")

    at_levels = measured.unionByName(counted, allowMissingColumns=True).select(*MEASURES, F.inline(_levels()))
    return at_levels.groupBy(*POOLED_FLAGS, *POOLED_FLAGS.values()).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
    )
