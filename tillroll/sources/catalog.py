"""Catalog operations: databases, managed tables and views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_identifier(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database unless it exists."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_check_identifier(name)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop the table if it exists, so a rebuild starts clean."""
    spark.sql(f"DROP TABLE IF EXISTS {_check_identifier(database)}.{_check_identifier(table)}")


def save_table(df: DataFrame, database: str, table: str, *, partition_by: list[str] | None = None) -> str:
    """Write the rows as a managed Parquet table, replacing any previous one."""
    name = f"{_check_identifier(database)}.{_check_identifier(table)}"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Define or replace a temporary view and return the rows read through it."""
    df.createOrReplaceTempView(_check_identifier(name))
    return df.sparkSession.table(name)
