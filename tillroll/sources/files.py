"""Parquet folders written by jobs, and the raw CSV catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.tables import PRODUCTS_SCHEMA, PROPERTIES_SCHEMA


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write the rows to a Parquet folder, replacing it, and read them back.

    Reading back means later steps start from stored rows, not from the
    lineage that produced them.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _csv_reader(spark: SparkSession, file_schema: T.StructType):
    return (
        spark.read.schema(file_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )


# Header names of the CSV exports, in file order.
PRODUCTS_CSV_HEADER = ["ProductID", "ProductName", "ProductCategory", "Price"]
PROPERTIES_CSV_HEADER = ["Prop ID", "PropertyCity", "PropertyState"]


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a product export (ProductID,ProductName,ProductCategory,Price).

    The header must name the declared columns and every value must fit its
    type; a file that does not is rejected rather than read with nulls.
    """
    file_schema = T.StructType(
        [T.StructField(h, f.dataType) for h, f in zip(PRODUCTS_CSV_HEADER, PRODUCTS_SCHEMA.fields)]
    )
    return _csv_reader(spark, file_schema).csv(path).toDF(*PRODUCTS_SCHEMA.names)


def read_properties_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a property export (Prop ID,PropertyCity,PropertyState), renaming its header."""
    file_schema = T.StructType(
        [
            T.StructField(h, f.dataType)
            for h, f in zip(PROPERTIES_CSV_HEADER, PROPERTIES_SCHEMA.fields)
        ]
    )
    return _csv_reader(spark, file_schema).csv(path).toDF(*PROPERTIES_SCHEMA.names)
