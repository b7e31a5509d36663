"""Data-quality operators for order lines: rules, copies, orphans and outliers.

Lookups against the dimensions use their distinct keys, broadcast after a
size check. Per-product statistics are computed once, written to the shared
checkpoint folder, and broadcast back to the lines, so the hot product's lines
are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import month_start, utc_date
from tillroll.operators.sizing import bounded_broadcast, dealt_evenly, materialize_bounded
from tillroll.sources.tables import ORDER_LINES_SCHEMA

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

# Validation rules, in the order their names are reported.
RULES = [
    "null_order_id",
    "null_order_date",
    "null_product_id",
    "unknown_product",
    "unknown_property",
    "null_quantity",
    "non_positive_quantity",
]


def _known_keys(dimension: DataFrame, key: str, flag: str) -> DataFrame:
    keys = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    return bounded_broadcast(keys.withColumn(flag, F.lit(True)))


def with_reasons(lines: DataFrame, products: DataFrame, properties: DataFrame) -> DataFrame:
    """Add reasons: the names of the rules each line breaks, in rule order."""
    checked = lines.join(_known_keys(products, "product_id", "_known_product"), "product_id", "left")
    checked = checked.join(
        _known_keys(properties, "property_id", "_known_property"), "property_id", "left"
    )
    broken: dict[str, Column] = {
        "null_order_id": F.col("order_id").isNull(),
        "null_order_date": F.col("order_date").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_known_product").isNull(),
        "unknown_property": F.col("_known_property").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
    }
    reasons = F.array_compact(F.array(*[F.when(broken[r], F.lit(r)) for r in RULES]))
    return checked.select(*lines.columns, reasons.alias("reasons"))


def split_valid(
    lines: DataFrame, products: DataFrame, properties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): failing lines with reasons, and passing lines unchanged.

    Exact copies of a failing line give one quarantine row.
    """
    checked = with_reasons(lines, products, properties)
    failing = checked.where(F.size("reasons") > 0)
    quarantine = failing.select("line_id", "loaded_at", "reasons").dropDuplicates(
        ["line_id", "loaded_at"]
    )
    clean = checked.where(F.size("reasons") == 0).select(*lines.columns)
    return quarantine, clean


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per line_id: the copy with the earliest loaded_at.

    Copies with equal line_id and loaded_at are identical, so the kept row is
    determined. Line ids repeat only through copies, so groups stay small.
    """
    # One aggregate per column keeps to hash aggregation; one over a struct would sort all lines.
    others = [c for c in lines.columns if c != "line_id"]
    firsts = lines.groupBy("line_id").agg(*(F.min_by(c, "loaded_at").alias(f"first_{c}") for c in others))
    return firsts.select(*(F.col(c if c == "line_id" else f"first_{c}").alias(c) for c in lines.columns))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line ids delivered on two or more rows, with copy counts and arrival times."""
    arrivals = dealt_evenly(lines.select("line_id", "loaded_at"), "line_id")
    per_load = arrivals.groupBy("line_id", "loaded_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_line = per_load.groupBy("line_id").agg(
        F.sum("_rows").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_line.where(F.col("copies") >= 2).select(
        "line_id",
        "copies",
        (F.col("copies") - F.col("_loads")).alias("exact_copies"),
        "first_loaded_at",
        "last_loaded_at",
    )


def orphan_lines(lines: DataFrame, products: DataFrame, properties: DataFrame) -> DataFrame:
    """Per id on no dimension row: lines, quantity and order-date range.

    One pass looks both ids of a line up; only lines that miss one are grouped.
    """
    checked = lines.join(_known_keys(products, "product_id", "_known_product"), "product_id", "left").join(
        _known_keys(properties, "property_id", "_known_property"), "property_id", "left"
    )
    missing = {
        kind: F.col(f"{kind}_id").isNotNull() & F.col(f"_known_{kind}").isNull() for kind in ("product", "property")
    }
    found = F.array(
        *[
            F.when(missed, F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("missing_id")))
            for kind, missed in missing.items()
        ]
    )
    orphans = checked.where(missing["product"] | missing["property"]).select(
        "quantity", "order_date", F.inline(F.array_compact(found))
    )
    return orphans.groupBy("kind", "missing_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def repeated_keys(lines: DataFrame, products: DataFrame, properties: DataFrame) -> DataFrame:
    """Dimension keys on two or more rows and the extra rows they add to a join.

    Lines are counted under both their ids in one pass, and combined per id in each
    task, so what is shuffled and joined has the size of the dimensions.
    """
    places = [("products", "product_id"), ("properties", "property_id")]
    both = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key_value")) for name, key in places])
    used = lines.select(F.inline(both)).groupBy("dimension", "key_value").agg(F.count(F.lit(1)).alias("_lines"))
    ids = products.select(F.lit("products").alias("dimension"), F.col("product_id").alias("key_value")).unionAll(
        properties.select(F.lit("properties"), "property_id")
    )
    repeated = (
        ids.where(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    counted = repeated.join(used, ["dimension", "key_value"], "left").select(
        "dimension", "key_value", "copies", F.coalesce("_lines", F.lit(0)).alias("affected_lines")
    )
    return counted.withColumn("extra_rows", F.col("affected_lines") * (F.col("copies") - 1))


def quantity_outliers(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Lines whose quantity exceeds the product's mean by more than sigmas deviations.

    Statistics use every row with a product id (copies included) and the
    population standard deviation; products with zero spread flag nothing.
    """
    stats = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.avg("quantity").alias("product_mean"),
            F.stddev_pop("quantity").alias("_std"),
        )
        .where(F.col("_std") > 0)
    )
    stats, _ = materialize_bounded(stats)
    flagged = lines.join(stats, "product_id").where(
        F.col("quantity") > F.col("product_mean") + F.lit(sigmas) * F.col("_std")
    )
    return flagged.select(
        "line_id",
        "loaded_at",
        "product_id",
        "quantity",
        "product_mean",
        ((F.col("quantity") - F.col("product_mean")) / F.col("_std")).alias("z"),
    ).dropDuplicates(["line_id", "loaded_at"])


def arrival_delays(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per UTC load month: lines, late lines, the longest delay and undated lines."""
    load_day = utc_date(F.col("loaded_at"))
    delay = F.datediff(load_day, F.col("order_date"))
    return lines.groupBy(month_start(load_day).alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > late_after_days, True)).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("order_date").isNull(), True)).alias("undated_lines"),
    )


def lines_per_order(lines: DataFrame) -> DataFrame:
    """How many orders have each number of distinct lines."""
    placed = lines.where(F.col("order_id").isNotNull()).select("order_id", "line_id")
    # Dealt by both, so that even a very common order id is spread over the tasks.
    once = dealt_evenly(placed, "order_id", "line_id").distinct()
    per_order = once.groupBy("order_id").agg(F.count("line_id").alias("lines"))
    return per_order.groupBy(F.col("lines").cast("bigint").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def category_spellings(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every spelling of each folded product category, with its products and lines.

    A category folds to lower case without outer spaces ('Linen', 'LINEN ' and
    'linen' share the key 'linen'; no category is 'uncategorised'). Each row
    is one spelling under a key: its distinct products, the order lines of
    those products, and the key's number of spellings and lines. Order lines
    are counted per product first, with partial aggregation, so only one row
    per product meets the product dimension; every window after that runs over
    a key's few spellings.
    """
    per_product = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    pairs = products.select("product_id", F.col("product_category").alias("spelling")).distinct()
    key = F.coalesce(F.lower(F.trim(F.col("spelling"))), F.lit("uncategorised"))
    spellings = (
        pairs.join(per_product, "product_id", "left")
        .groupBy(key.alias("category_key"), "spelling")
        .agg(
            F.count("product_id").alias("products"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
    per_key = Window.partitionBy("category_key")
    return spellings.select(
        "category_key",
        "spelling",
        "products",
        "lines",
        F.count(F.lit(1)).over(per_key).alias("key_spellings"),
        F.sum("lines").over(per_key).cast("bigint").alias("key_lines"),
    )
