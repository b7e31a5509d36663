"""Sales totals that are corrected by what a load adds and replaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.merge import latest_per_key
from tillroll.operators.star import sales_rows

KEYS = ["order_month", "product_category", "property_state"]
_SUMS = {
    "revenue": "decimal(38,2)",
    "quantity": "bigint",
    "transactions": "bigint",
    "revenue_rows": "bigint",
    "quantity_rows": "bigint",
    "sales_rows": "bigint",
}


def load_changes(load: DataFrame, earlier: DataFrame, products: DataFrame, properties: DataFrame) -> DataFrame:
    """What a load changes in each group's totals: its lines' new versions less those they replace.

    earlier has all order lines of the loads before it. A line's version is its row with the
    latest loaded_at.
    """
    new = latest_per_key(load, "line_id", "loaded_at")
    replaced = latest_per_key(earlier.join(load.select("line_id").distinct(), "line_id", "left_semi"), "line_id", "loaded_at")
    sales = reduce(
        DataFrame.unionByName,
        (sales_rows(rows, products, properties).withColumn("sign", F.lit(sign)) for rows, sign in ((new, 1), (replaced, -1))),
    )
    sign = F.col("sign")
    sums = {
        "revenue": F.coalesce("revenue", F.lit(0)) * sign,
        "quantity": F.coalesce("quantity", F.lit(0)) * sign,
        "transactions": F.when(F.col("order_id").isNotNull(), sign).otherwise(0),
        "revenue_rows": F.when(F.col("revenue").isNotNull(), sign).otherwise(0),
        "quantity_rows": F.when(F.col("quantity").isNotNull(), sign).otherwise(0),
        "sales_rows": sign,
    }
    return sales.withColumn("order_month", month_start(F.col("order_date"))).groupBy(*KEYS).agg(
        *(F.sum(value).cast(_SUMS[name]).alias(name) for name, value in sums.items())
    )


def add_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals after the changes, without groups that have no sales rows left."""
    both = totals.unionByName(changes).groupBy(*KEYS)
    return both.agg(*(F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items())).where("sales_rows > 0")


def totals_report(totals: DataFrame) -> DataFrame:
    """The three measures per group; revenue and quantity are null where no row has any."""
    shown = (F.when(F.col(f"{name}_rows") > 0, F.col(name)).alias(name) for name in ("revenue", "quantity"))
    return totals.select(*KEYS, *shown, "transactions")
