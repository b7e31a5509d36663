"""Readers for the order-line fact and its two dimensions.

Each table is one Parquet dataset named after the table inside a base folder.
Schemas are declared so that a file with drifted types fails at read time
instead of giving wrong numbers later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("property_city", T.StringType()),
        T.StructField("property_state", T.StringType()),
    ]
)

FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ORDER_LINES = "order_details"
PRODUCTS = "products"
PROPERTIES = "properties"
PRODUCT_FILE_LINES = "product_file_lines"
PROPERTY_FILE_LINES = "property_file_lines"

_SCHEMAS = {
    ORDER_LINES: ORDER_LINES_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    PROPERTIES: PROPERTIES_SCHEMA,
    PRODUCT_FILE_LINES: FILE_LINES_SCHEMA,
    PROPERTY_FILE_LINES: FILE_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from the base folder with its declared schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCTS)


def properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROPERTIES)


@dataclass(frozen=True)
class StarInputs:
    """The three tables of the star: order lines and both dimensions."""

    order_lines: DataFrame
    products: DataFrame
    properties: DataFrame


def star_inputs(spark: SparkSession, base_dir: str) -> StarInputs:
    return StarInputs(
        order_lines(spark, base_dir), products(spark, base_dir), properties(spark, base_dir)
    )
