"""Load jobs: parse catalog files, merge dimensions, build and store the sales table.

Every job writes under a folder given by the caller, or else a new folder
under the shared checkpoint folder, and returns the rows it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.catalog_lines import parse_product_lines, parse_property_lines
from tillroll.operators.merge import upsert
from tillroll.operators.star import SALES_COLUMNS, sales_rows
from tillroll.plans.sqltext import SALES_CTE
from tillroll.sources.catalog import create_database, drop_table, save_table
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import (
    PRODUCT_FILE_LINES,
    PROPERTY_FILE_LINES,
    products,
    properties,
    read_table,
    star_inputs,
)
from tillroll.workspace import run_folder

SALES_DATABASE = "tillroll"
SALES_TABLE = "sales"


# --- catalog files ---------------------------------------------------------------

def load_products_csv(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse the incoming product file; store products/ and quarantine/ under output."""
    output = output or run_folder(spark, "product_file")
    parsed, quarantine = parse_product_lines(read_table(spark, base_dir, PRODUCT_FILE_LINES))
    write_parquet(quarantine, f"{output}/quarantine")
    return write_parquet(parsed, f"{output}/products")


_PRODUCT_FIELDS = "string_split(line, ',')"

LOAD_PRODUCTS_CSV_SQL = f"""
SELECT line_no, CAST({_PRODUCT_FIELDS}[1] AS BIGINT) AS product_id, {_PRODUCT_FIELDS}[2] AS product_name,
       {_PRODUCT_FIELDS}[3] AS product_category, CAST({_PRODUCT_FIELDS}[4] AS DECIMAL(12,2)) AS price
FROM product_file_lines
WHERE line_no <> 1 AND len({_PRODUCT_FIELDS}) = 4
  AND regexp_full_match({_PRODUCT_FIELDS}[1], '[0-9]{{1,18}}')
  AND regexp_full_match({_PRODUCT_FIELDS}[4], '[0-9]+(\\.[0-9]{{1,2}})?')"""


def load_properties_csv(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse the incoming property file; store properties/ and quarantine/ under output."""
    output = output or run_folder(spark, "property_file")
    parsed, quarantine = parse_property_lines(read_table(spark, base_dir, PROPERTY_FILE_LINES))
    write_parquet(quarantine, f"{output}/quarantine")
    return write_parquet(parsed, f"{output}/properties")


_PROPERTY_FIELDS = "string_split(line, ',')"

LOAD_PROPERTIES_CSV_SQL = f"""
SELECT line_no, CAST({_PROPERTY_FIELDS}[1] AS BIGINT) AS property_id,
       nullif({_PROPERTY_FIELDS}[2], '') AS property_city, nullif({_PROPERTY_FIELDS}[3], '') AS property_state
FROM property_file_lines
WHERE line_no <> 1 AND len({_PROPERTY_FIELDS}) = 3
  AND regexp_full_match({_PROPERTY_FIELDS}[1], '[0-9]{{1,18}}')"""


def merge_product_catalog(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the valid product file lines into the product dimension.

    Invalid lines are quarantined; the merged dimension is stored under
    output/products and returned.
    """
    output = output or run_folder(spark, "product_merge")
    parsed, quarantine = parse_product_lines(read_table(spark, base_dir, PRODUCT_FILE_LINES))
    write_parquet(quarantine, f"{output}/quarantine")
    return write_parquet(upsert(products(spark, base_dir), parsed, "product_id"), f"{output}/products")


def _merge_sql(valid: str, table: str, key: str, columns: str) -> str:
    return f"""
WITH valid AS ({valid}),
winners AS (SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) AS rn FROM valid) WHERE rn = 1)
SELECT {columns} FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM winners)
UNION ALL
SELECT * FROM winners"""


MERGE_PRODUCT_CATALOG_SQL = _merge_sql(
    LOAD_PRODUCTS_CSV_SQL, "products", "product_id", "product_id, product_name, product_category, price"
)


def merge_property_catalog(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the valid property file lines into the property dimension."""
    output = output or run_folder(spark, "property_merge")
    parsed, quarantine = parse_property_lines(read_table(spark, base_dir, PROPERTY_FILE_LINES))
    write_parquet(quarantine, f"{output}/quarantine")
    return write_parquet(
        upsert(properties(spark, base_dir), parsed, "property_id"), f"{output}/properties"
    )


MERGE_PROPERTY_CATALOG_SQL = _merge_sql(
    LOAD_PROPERTIES_CSV_SQL, "properties", "property_id", "property_id, property_city, property_state"
)


# --- the sales table ---------------------------------------------------------------

def build_sales_table(
    spark: SparkSession,
    base_dir: str,
    database: str = SALES_DATABASE,
    table: str = SALES_TABLE,
) -> DataFrame:
    """Create the database if needed, drop the old sales table, write the new one.

    A rebuild replaces the table wholly, so running twice gives the same table.
    """
    t = star_inputs(spark, base_dir)
    return replace_table(sales_rows(t.order_lines, t.products, t.properties), database, table)


def replace_table(rows: DataFrame, database: str, table: str) -> DataFrame:
    """Store the rows as a table in place of the old one, creating the database if needed."""
    spark = rows.sparkSession
    create_database(spark, database, run_folder(spark, f"{database}.db"))
    drop_table(spark, database, table)
    return spark.table(save_table(rows, database, table))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_no and line of a catalog export as it stands on disk; for files that a person edits."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("k", "line"))
    return lines.select((F.col("k") + 1).cast("long").alias("line_no"), "line")


def refresh_sales_from_catalog_files(
    spark: SparkSession,
    base_dir: str,
    product_csv: str | None = None,
    property_csv: str | None = None,
    tables_dir: str | None = None,
    database: str = SALES_DATABASE,
    table: str = "refreshed_sales",
) -> DataFrame:
    """Bring both catalog files into the dimensions and rebuild the sales table from them.

    The files are plain CSV exports, or else the file lines stored in base_dir. The
    new dimensions go to tables_dir under the names that reports read, invalid lines
    with file, line number and reason to tables_dir/quarantine. tables_dir must not be
    base_dir, whose dimensions are read meanwhile. A second run changes nothing.
    """
    tables_dir = tables_dir or run_folder(spark, "catalog_refresh")
    if tables_dir.rstrip("/") == base_dir.rstrip("/"):
        raise ValueError("tables_dir must be another folder than base_dir")
    of_products = csv_lines(spark, product_csv) if product_csv else read_table(spark, base_dir, PRODUCT_FILE_LINES)
    of_properties = csv_lines(spark, property_csv) if property_csv else read_table(spark, base_dir, PROPERTY_FILE_LINES)
    new_products, bad_products = parse_product_lines(of_products)
    new_properties, bad_properties = parse_property_lines(of_properties)
    bad = bad_products.withColumn("file", F.lit("products")).unionByName(
        bad_properties.withColumn("file", F.lit("properties"))
    )
    write_parquet(bad, f"{tables_dir}/quarantine")
    merged = (
        write_parquet(upsert(old, new, key), f"{tables_dir}/{name}.parquet")
        for name, old, new, key in (
            ("products", products(spark, base_dir), new_products, "product_id"),
            ("properties", properties(spark, base_dir), new_properties, "property_id"),
        )
    )
    return replace_table(sales_rows(star_inputs(spark, base_dir).order_lines, *merged), database, table)


BUILD_SALES_TABLE_SQL = f"WITH {SALES_CTE} SELECT * FROM sales"

REFRESH_SALES_SQL = f"""
WITH products AS ({MERGE_PRODUCT_CATALOG_SQL.replace("FROM products", "FROM main.products")}),
properties AS ({MERGE_PROPERTY_CATALOG_SQL.replace("FROM properties", "FROM main.properties")}),
{SALES_CTE}
SELECT * FROM sales"""


def write_sales_by_year(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Store the sales rows in a Parquet folder partitioned by order year.

    Lines without a date go to their own partition. Writing again replaces
    every partition. Filters on order_year then read only their partitions.
    """
    t = star_inputs(spark, base_dir)
    output = output or run_folder(spark, "sales_by_year")
    sales = sales_rows(t.order_lines, t.products, t.properties).withColumn(
        "order_year", F.year("order_date").cast("int")
    )
    stored = write_parquet(sales, output, partition_by=["order_year"])
    return stored.select(*SALES_COLUMNS, F.col("order_year").cast("int"))


WRITE_SALES_BY_YEAR_SQL = (
    f"WITH {SALES_CTE} SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM sales"
)


_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def append_new_sales_lines(
    spark: SparkSession,
    base_dir: str,
    start: str | dt.datetime = "2017-01-01 00:00:00",
    end: str | dt.datetime = "2017-04-01 00:00:00",
    target: str | None = None,
) -> DataFrame:
    """Append the sales rows of lines loaded in [start, end) to the sales folder.

    The applied windows are recorded in target/windows. A window already
    applied adds nothing; one that overlaps an applied window is refused.
    Each window's rows go to their own partition, written in overwrite mode,
    so an interrupted run can simply be repeated. Returns the rows appended.
    """
    start_ts, end_ts = _utc(start), _utc(end)
    if not start_ts < end_ts:
        raise ValueError(f"empty load window: {start_ts} >= {end_ts}")
    target = target or run_folder(spark, "sales_appends")
    log_path = f"{target}/windows"
    tag = "_".join(str((t - _EPOCH) // dt.timedelta(microseconds=1)) for t in (start_ts, end_ts))
    rows_path = f"{target}/sales/load_window={tag}"

    t = star_inputs(spark, base_dir)
    selected = t.order_lines.where(
        (F.col("loaded_at") >= F.lit(start_ts)) & (F.col("loaded_at") < F.lit(end_ts))
    )
    appended = sales_rows(selected, t.products, t.properties, keep_line_keys=True)

    try:
        applied = spark.read.schema(_WINDOWS_SCHEMA).parquet(log_path)
        # Compared in Spark: collected timestamps would be in the local zone.
        same = (F.col("window_start") == F.lit(start_ts)) & (F.col("window_end") == F.lit(end_ts))
        overlapping = (
            applied.where((F.col("window_start") < F.lit(end_ts)) & (F.lit(start_ts) < F.col("window_end")))
            .select(same.alias("same"))
            .collect()
        )
    except AnalysisException:
        overlapping = []
    if any(r.same for r in overlapping):
        return spark.createDataFrame([], appended.schema)
    if overlapping:
        raise ValueError(f"load window {start_ts}..{end_ts} overlaps an applied window")

    stored = write_parquet(appended, rows_path)
    record = spark.createDataFrame(
        [(start_ts, end_ts, dt.datetime.now(dt.timezone.utc))], _WINDOWS_SCHEMA
    )
    record.write.mode("append").parquet(log_path)
    return stored


APPEND_NEW_SALES_LINES_SQL = f"""
WITH {SALES_CTE.replace("o.property_id, i.property_city, i.property_state",
                        "o.property_id, i.property_city, i.property_state, o.line_id, o.loaded_at")}
SELECT * FROM sales
WHERE loaded_at >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND loaded_at < TIMESTAMPTZ '2017-04-01 00:00:00+00'"""
