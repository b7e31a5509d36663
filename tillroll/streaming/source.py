"""Order lines arriving as files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import ORDER_LINES_SCHEMA


def order_line_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of order lines that appear in the folder.

    Files are taken oldest first; max_files_per_trigger bounds each
    micro-batch. The schema is declared, so no file is read to infer it.
    """
    reader = (
        spark.readStream.schema(ORDER_LINES_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("latestFirst", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def order_table_stream(
    spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the order lines of a stored table, be it one Parquet file or a folder of them."""
    path = f"{base_dir}/{table}.parquet"
    files = spark.read.schema(ORDER_LINES_SCHEMA).parquet(path).inputFiles()
    if any(name.rstrip("/").endswith(f"/{table}.parquet") for name in files):
        return order_line_stream(spark, base_dir, f"{table}.parquet", max_files_per_trigger)
    return order_line_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
