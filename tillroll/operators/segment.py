"""Segment columns chosen at call time."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Sales columns whose distinct values are bounded by a dimension or the
# calendar, not by the number of order lines.
BOUNDED_SEGMENTS = frozenset(
    {
        "product_id",
        "product_name",
        "product_category",
        "price",
        "property_id",
        "property_city",
        "property_state",
        "order_date",
    }
)


def check_segment(sales: DataFrame, segment: str) -> None:
    """Raise ValueError unless segment names a column of the sales rows."""
    if segment not in sales.columns:
        raise ValueError(
            f"unknown segment column {segment!r}; expected one of {', '.join(sales.columns)}"
        )


def segment_is_bounded(segment: str) -> bool:
    """True when grouping by the segment gives a dimension-sized result."""
    return segment in BOUNDED_SEGMENTS
