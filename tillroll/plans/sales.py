"""The sales rows that reports start from."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.sizing import fits
from tillroll.operators.star import SALES_COLUMNS, sales_rows
from tillroll.sources.tables import order_lines, products, properties, table_path

#: Name under which a folder may hold a stored sales table in place of the three base tables.
STORED_SALES = "sales"


def lines_or_stored(spark: SparkSession, base_dir: str) -> tuple[DataFrame, bool]:
    """The folder's order lines, or else its stored sales table, and whether it is the latter."""
    try:
        return order_lines(spark, base_dir), False
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            return spark.read.parquet(table_path(base_dir, STORED_SALES)), True
        except AnalysisException:
            raise missing from None


def read_sales(
    spark: SparkSession, base_dir: str, *, with_properties: bool = True, years: tuple[int, int] | None = None
) -> DataFrame:
    """Order lines with their product and property attributes.

    They are joined from the base tables, or read as they stand from a folder that
    holds, in place of the order lines, the table that write_sales_by_year stored
    as sales.parquet. years names the first and last year that the caller goes on
    to filter by, so that only their partitions of a stored table are read. With
    with_properties false, a caller needs no property attribute and saves that join.
    """
    rows, stored = lines_or_stored(spark, base_dir)
    if not stored:
        return sales_rows(rows, products(spark, base_dir), properties(spark, base_dir) if with_properties else None)
    if years:
        rows = rows.where(F.col("order_year").between(*years))
    return rows.select(*SALES_COLUMNS)


def dimensions_fit(spark: SparkSession, base_dir: str) -> bool:
    """Whether both dimensions are small enough for one task to number a report with a row per product or property.

    False for a folder that holds a stored sales table without them.
    """
    try:
        return fits(products(spark, base_dir)) and fits(properties(spark, base_dir))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def order_date_span(spark: SparkSession, base_dir: str) -> tuple[dt.date | None, dt.date | None]:
    """The first and last order date; both None without any."""
    rows, _ = lines_or_stored(spark, base_dir)
    return tuple(rows.agg(F.min("order_date"), F.max("order_date")).first())
