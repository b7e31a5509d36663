"""Parsing raw catalog file lines into typed dimension rows.

The incoming files are comma-separated with no quoting, one header line and
hand-edited data lines. A line is split on every comma; a line that does not
fit the schema is quarantined with its number and the first reason found,
never silently repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of each incoming file, as written in the file.
PRODUCT_FILE_HEADER = "ProductID,ProductName,ProductCategory,Price"
PROPERTY_FILE_HEADER = "Prop ID,PropertyCity,PropertyState"

# \z is the very end; $ would also match before a final line break.
ID_PATTERN = r"^[0-9]{1,18}\z"
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
NEGATIVE_PRICE_PATTERN = r"^-[0-9]+(\.[0-9]{1,2})?\z"


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def _reason(line: Column, header: str, n_fields: int, checks: list[tuple[Column, str]]) -> Column:
    fields = F.split(line, ",", -1)
    reason = (
        F.when(line == "", F.lit("empty_line"))
        .when(line == header, F.lit("repeated_header"))
        .when(F.size(fields) != n_fields, F.lit("wrong_field_count"))
    )
    for failed, name in checks:
        reason = reason.when(failed, F.lit(name))
    return reason


def parse_product_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, quarantine) from (line_no, line) rows of a product file.

    Line 1 is the header and gives no row. Valid lines have four fields, an
    id of 1 to 18 digits and a price of digits with up to two decimals; names
    and categories are kept as written.
    """
    body = lines.where(F.col("line_no") != 1)
    fields = F.split(F.col("line"), ",", -1)
    pid, price = _field(fields, 1), _field(fields, 4)
    price_value = price.try_cast("decimal(12,2)")
    reason = _reason(
        F.col("line"),
        PRODUCT_FILE_HEADER,
        4,
        [
            (~pid.rlike(ID_PATTERN), "bad_id"),
            (price.rlike(NEGATIVE_PRICE_PATTERN), "negative_price"),
            (~price.rlike(PRICE_PATTERN) | price_value.isNull(), "bad_price"),
        ],
    )
    checked = body.withColumn("reason", reason)
    parsed = checked.where(F.col("reason").isNull()).select(
        "line_no",
        pid.cast("bigint").alias("product_id"),
        _field(fields, 2).alias("product_name"),
        _field(fields, 3).alias("product_category"),
        price_value.alias("price"),
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return parsed, quarantine


def parse_property_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(properties, quarantine) from (line_no, line) rows of a property file.

    The header 'Prop ID,PropertyCity,PropertyState' becomes property_id,
    property_city, property_state. Valid lines have three fields and a
    numeric id; an empty city or state becomes null.
    """
    body = lines.where(F.col("line_no") != 1)
    fields = F.split(F.col("line"), ",", -1)
    pid = _field(fields, 1)
    reason = _reason(F.col("line"), PROPERTY_FILE_HEADER, 3, [(~pid.rlike(ID_PATTERN), "bad_id")])
    checked = body.withColumn("reason", reason)
    parsed = checked.where(F.col("reason").isNull()).select(
        "line_no",
        pid.cast("bigint").alias("property_id"),
        F.nullif(_field(fields, 2), F.lit("")).alias("property_city"),
        F.nullif(_field(fields, 3), F.lit("")).alias("property_state"),
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return parsed, quarantine
