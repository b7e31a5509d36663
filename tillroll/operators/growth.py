"""Comparisons of two calendar years per segment.

Every variant reads all sales rows once and computes both years with
conditional aggregates, so a segment seen only in other years still gets a
row, and no join between the two years is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import growth_label, in_year, in_years


def year_column(year: int) -> str:
    """Column name for one year's value: y2015."""
    return f"y{year}"


def _check_years(y0: int, y1: int) -> None:
    if not y0 < y1:
        raise ValueError(f"the base year must precede the compared year: {y0} >= {y1}")


def yearly_counts(
    sales: DataFrame, segment: str, y0: int, y1: int, *, null_segment_counts: bool
) -> DataFrame:
    """Lines with an order id per segment in each year, 0 when there are none.

    With null_segment_counts false the null segment matches nothing and gets
    0 and 0, as a correlated lookup on equality would.
    """
    _check_years(y0, y1)
    seg = F.col(segment)

    def count_in(year: int):
        cond = in_year(F.col("order_date"), year)
        if not null_segment_counts:
            cond = cond & seg.isNotNull()
        return F.count(F.when(cond, F.col("order_id"))).alias(year_column(year))

    grouped = sales.groupBy(segment).agg(count_in(y0), count_in(y1))
    return grouped.withColumn(
        "order_growth", growth_label(year_column(y0), year_column(y1))
    )


def yearly_revenue(
    sales: DataFrame, segment: str, y0: int, y1: int, *, null_segment_measured: bool
) -> DataFrame:
    """Revenue per segment in each year, null when there is none.

    With null_segment_measured false the null segment gets null and null.
    """
    _check_years(y0, y1)
    seg = F.col(segment)

    def revenue_in(year: int):
        cond = in_year(F.col("order_date"), year)
        if not null_segment_measured:
            cond = cond & seg.isNotNull()
        return F.sum(F.when(cond, F.col("revenue"))).cast("decimal(38,2)").alias(year_column(year))

    grouped = sales.groupBy(segment).agg(revenue_in(y0), revenue_in(y1))
    return grouped.withColumn(
        "revenue_growth", growth_label(year_column(y0), year_column(y1))
    )


def pivot_revenue(sales: DataFrame, segment: str, y0: int, y1: int) -> DataFrame:
    """Revenue per segment with the two years pivoted into columns.

    The pivot values are given, so Spark needs no job to discover them.
    """
    _check_years(y0, y1)
    pivoted = (
        sales.withColumn("_year", F.year("order_date"))
        .groupBy(segment)
        .pivot("_year", [y0, y1])
        .agg(F.sum("revenue").cast("decimal(38,2)"))
    )
    return pivoted.select(
        segment,
        F.col(str(y0)).alias(year_column(y0)),
        F.col(str(y1)).alias(year_column(y1)),
    ).withColumn(
        "revenue_growth", growth_label(year_column(y0), year_column(y1))
    )


def next_year_view(sales: DataFrame, segment: str, y0: int, y1: int) -> DataFrame:
    """Each segment's yearly revenue beside that of its next year present.

    Only rows of the two years are read, so the pair is (y0, y1) or a single
    year with null. The window runs over at most two grouped rows per segment.
    """
    _check_years(y0, y1)
    yearly = (
        sales.where(in_years(F.col("order_date"), y0, y1))
        .where(F.year("order_date").isin(y0, y1))
        .groupBy(segment, F.year("order_date").alias("_year"))
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("_revenue"))
    )
    following = F.lead("_revenue", 1).over(Window.partitionBy(segment).orderBy("_year"))
    return yearly.select(
        segment,
        F.col("_revenue").alias(year_column(y0)),
        following.alias(year_column(y1)),
    ).distinct()


def previous_year_series(sales: DataFrame, segment: str) -> DataFrame:
    """Revenue per segment and year beside the previous calendar year's.

    prev_revenue is null when year - 1 has no row; a gap is not skipped.
    """
    yearly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(segment, F.year("order_date").alias("year"))
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    w = Window.partitionBy(segment).orderBy("year")
    prev = F.when(F.lag("year", 1).over(w) == F.col("year") - 1, F.lag("revenue", 1).over(w))
    return yearly.select(
        segment, F.col("year").cast("int").alias("year"), "revenue", prev.alias("prev_revenue")
    ).withColumn("revenue_growth", growth_label("prev_revenue", "revenue"))
