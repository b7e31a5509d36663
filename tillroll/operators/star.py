"""The star join that every sales report starts from.

Each order line is left-joined to the product dimension by product_id and to
the property dimension by property_id. Ids come from the order line so they
survive a failed lookup, a product id listed twice gives two rows, and
revenue = quantity * price (null when either is null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast

SALES_COLUMNS = [
    "order_id",
    "order_date",
    "product_id",
    "product_name",
    "product_category",
    "quantity",
    "price",
    "revenue",
    "property_id",
    "property_city",
    "property_state",
]
LINE_KEY_COLUMNS = ["line_id", "loaded_at"]

PRODUCT_ATTRIBUTES = ["product_name", "product_category", "price"]
PROPERTY_ATTRIBUTES = ["property_city", "property_state"]


def line_revenue(quantity: Column, price: Column) -> Column:
    """Exact line revenue as decimal(18,2)."""
    return (quantity * price).cast("decimal(18,2)")


def sales_rows(
    order_lines: DataFrame,
    products: DataFrame,
    properties: DataFrame | None = None,
    *,
    keep_line_keys: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The denormalised sales rows.

    properties may be omitted by reports that use no property attribute: the
    property key is unique, so that join never changes the row count, and the
    property columns are then null. The product join always stays, since a
    re-listed product id multiplies lines.
    """
    prods = bounded_broadcast(
        products.select("product_id", *PRODUCT_ATTRIBUTES), max_broadcast_rows
    )
    joined = order_lines.join(prods, "product_id", "left")
    if properties is not None:
        props = bounded_broadcast(
            properties.select("property_id", *PROPERTY_ATTRIBUTES), max_broadcast_rows
        )
        joined = joined.join(props, "property_id", "left")
    else:
        for name in PROPERTY_ATTRIBUTES:
            joined = joined.withColumn(name, F.lit(None).cast("string"))
    joined = joined.withColumn("revenue", line_revenue(F.col("quantity"), F.col("price")))
    columns = SALES_COLUMNS + (LINE_KEY_COLUMNS if keep_line_keys else [])
    return joined.select(*columns)
