"""Load jobs: repeatable runs, windows applied once, partition pruning, CSV files."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import time
from decimal import Decimal

import pytest
from duck import as_bag, run_sql
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll.operators.catalog_lines import parse_product_lines, parse_property_lines
from tillroll.operators.merge import upsert
from tillroll.operators.quality import first_copies
from tillroll.functions.exact import growth_label
from tillroll.plans import annual, averages, growth, loads, prices, quality, ranking, shares
from tillroll.sources.files import read_products_csv, read_properties_csv
from tillroll.sources.tables import FILE_LINES_SCHEMA, read_table


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_append_windows_once_and_whole(spark, small_dir, scratch):
    target = os.path.join(scratch, "appends")
    first = loads.append_new_sales_lines(spark, small_dir, "2014-01-01 00:00:00", "2016-01-01 00:00:00", target)
    again = loads.append_new_sales_lines(spark, small_dir, "2014-01-01 00:00:00", "2016-01-01 00:00:00", target)
    second = loads.append_new_sales_lines(spark, small_dir, "2016-01-01 00:00:00", "2030-01-01 00:00:00", target)
    assert again.count() == 0
    assert first.count() > 0 and second.count() > 0
    stored = spark.read.parquet(f"{target}/sales").drop("load_window")
    full = run_sql(
        small_dir, loads.APPEND_NEW_SALES_LINES_SQL.split("WHERE loaded_at")[0]
    )[1]
    assert as_bag(stored.collect()) == as_bag(full)
    with pytest.raises(ValueError):
        loads.append_new_sales_lines(spark, small_dir, "2015-06-01 00:00:00", "2016-06-01 00:00:00", target)


def test_merges_are_repeatable(spark, small_dir, scratch):
    once = loads.merge_product_catalog(spark, small_dir, os.path.join(scratch, "merge1"))
    # Merging the same file into the merged table changes nothing.
    parsed, _ = parse_product_lines(read_table(spark, small_dir, "product_file_lines"))
    twice = upsert(once, parsed, "product_id")
    assert as_bag(twice.collect()) == as_bag(once.collect())
    props = loads.merge_property_catalog(spark, small_dir, os.path.join(scratch, "merge2"))
    assert props.count() == props.select("property_id").distinct().count()


def test_sales_table_rebuild_replaces(spark, small_dir):
    first = loads.build_sales_table(spark, small_dir).count()
    second = loads.build_sales_table(spark, small_dir).count()
    assert first == second == spark.table("tillroll.sales").count()


def test_year_partitions_are_pruned(spark, small_dir, scratch):
    out = os.path.join(scratch, "by_year")
    stored = loads.write_sales_by_year(spark, small_dir, out)
    years = {r.order_year for r in stored.select("order_year").distinct().collect()}
    assert None in years and 2015 in years
    plan = _plan(stored.where(F.col("order_year") == 2015))
    assert "PartitionFilters: [isnotnull(order_year" in plan
    rows = stored.count()
    loads.write_sales_by_year(spark, small_dir, out)
    assert spark.read.parquet(out).count() == rows


@pytest.fixture(scope="module")
def stored_dir(spark, small_dir, scratch):
    """A folder that holds the stored sales table and nothing else."""
    folder = os.path.join(scratch, "stored_only")
    loads.write_sales_by_year(spark, small_dir, f"{folder}/sales.parquet")
    return folder


@pytest.mark.parametrize(
    "report",
    [
        shares.share_by_category,
        shares.share_by_month_for_year,
        annual.annual_sales_report,
        averages.avg_revenue_by_state_category,
        growth.revenue_growth_lead,
        growth.order_growth_case,
        growth.revenue_by_state_year_pivot,
        ranking.top_products_per_state,
    ],
)
def test_reports_from_the_stored_table(spark, small_dir, stored_dir, report):
    assert as_bag(report(spark, stored_dir).collect()) == as_bag(report(spark, small_dir).collect())


def test_year_reports_read_their_partitions_only(spark, stored_dir):
    plan = _plan(growth.growth_view(spark, stored_dir))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
    assert "(order_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_folder_without_tables_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException, match="order_details"):
        shares.share_by_category(spark, f"{scratch}/nothing_here")


def test_dedupe_is_idempotent(spark, small_dir, scratch):
    once = quality.dedupe_order_lines(spark, small_dir, os.path.join(scratch, "dedupe1"))
    assert as_bag(first_copies(once).collect()) == as_bag(once.collect())
    assert once.count() == once.select("line_id").distinct().count()


def test_catalog_lines_quarantine_reasons(spark):
    # Made-up catalog lines covering each way a line can be malformed.
    lines = spark.createDataFrame(
        [
            (1, "ProductID,ProductName,ProductCategory,Price"),
            (2, "10,Bath Mat,Linen,12.5"),
            (3, ""),
            (4, "11,Towel, large,Linen,9"),
            (5, "12,Robe,Linen"),
            (6, "x1,Robe,Linen,30"),
            (7, "13,Robe,Linen,-4"),
            (8, "14,Robe,Linen,4.555"),
            (9, "ProductID,ProductName,ProductCategory,Price"),
            (10, "10,Bath Mat,Linen,13"),
        ],
        FILE_LINES_SCHEMA,
    )
    parsed, quarantine = parse_product_lines(lines)
    assert [(r.line_no, r.product_id, r.price) for r in parsed.orderBy("line_no").collect()] == [
        (2, 10, Decimal("12.50")),
        (10, 10, Decimal("13.00")),
    ]
    assert {r.line_no: r.reason for r in quarantine.collect()} == {
        3: "empty_line",
        4: "wrong_field_count",
        5: "wrong_field_count",
        6: "bad_id",
        7: "negative_price",
        8: "bad_price",
        9: "repeated_header",
    }
    props = spark.createDataFrame(
        [(1, "Prop ID,PropertyCity,PropertyState"), (2, "7,,Ohio"), (3, "8,Dayton"), (4, "a,B,C")],
        FILE_LINES_SCHEMA,
    )
    parsed, quarantine = parse_property_lines(props)
    assert [tuple(r) for r in parsed.collect()] == [(2, 7, None, "Ohio")]
    assert quarantine.count() == 2


def test_csv_exports_read_with_declared_schema(spark, scratch):
    # Made-up export files in the two CSV layouts.
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "products.csv"), "w") as f:
        f.write("ProductID,ProductName,ProductCategory,Price\n1,Large Towel,Housekeeping,9\n2,Pillowcase,Housekeeping,15\n")
    with open(os.path.join(folder, "properties.csv"), "w") as f:
        f.write("Prop ID,PropertyCity,PropertyState\n1,New York,New York\n2,Cincinnati,Ohio\n")
    prods = read_products_csv(spark, os.path.join(folder, "products.csv"))
    props = read_properties_csv(spark, os.path.join(folder, "properties.csv"))
    assert prods.columns == ["product_id", "product_name", "product_category", "price"]
    assert [tuple(r) for r in prods.orderBy("product_id").collect()][0] == (
        1,
        "Large Towel",
        "Housekeeping",
        Decimal("9.00"),
    )
    assert props.columns == ["property_id", "property_city", "property_state"]
    assert props.count() == 2


def test_window_bounds_are_utc(spark, small_dir, scratch):
    start = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2016, 2, 1, tzinfo=dt.timezone.utc)
    rows = loads.append_new_sales_lines(spark, small_dir, start, end, os.path.join(scratch, "utc"))
    stamps = [r.loaded_at for r in rows.select("loaded_at").collect()]
    assert stamps and all(start.replace(tzinfo=None) <= s < end.replace(tzinfo=None) for s in stamps)


def test_windows_in_another_time_zone_apply_once(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        target = os.path.join(scratch, "zones")
        first = loads.append_new_sales_lines(spark, small_dir, "2016-01-01T00:00:00+02:00", "2016-02-01", target)
        assert first.count() > 0
        assert loads.append_new_sales_lines(spark, small_dir, "2015-12-31T22:00:00", "2016-02-01", target).count() == 0
        loads.append_new_sales_lines(spark, small_dir, "2016-03-01T00:00:00", "2016-03-01T00:00:00.5", target)
        loads.append_new_sales_lines(spark, small_dir, "2016-03-01T00:00:00.5", "2016-03-01T00:00:00.9", target)
        assert len([f for f in os.listdir(f"{target}/sales") if f.startswith("load_window=")]) == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_prices_end_with_the_line(spark):
    # A made-up line whose carriage return belongs to its last field.
    lines = spark.createDataFrame([(1, "header"), (2, "7,Towel,Linen,30\r"), (3, "8,Soap,Care,2.5")], FILE_LINES_SCHEMA)
    parsed, quarantine = parse_product_lines(lines)
    assert [r.product_id for r in parsed.collect()] == [8]
    assert [r.line_no for r in quarantine.collect()] == [2]


def test_growth_of_any_size(spark):
    row = spark.range(1).select(F.lit(Decimal("0.01")).alias("a"), F.lit(Decimal("10000000000000.00")).alias("b"))
    assert row.select(growth_label("a", "b")).first()[0] == "%99999999999999900.00"


def test_refresh_and_price_changes_match_sql(spark, small_dir):
    for job, sql in (
        (loads.refresh_sales_from_catalog_files, loads.REFRESH_SALES_SQL),
        (prices.price_change_impact, prices.PRICE_CHANGE_IMPACT_SQL),
    ):
        got = job(spark, small_dir)
        names, want = run_sql(small_dir, sql)
        assert got.columns == list(names) and as_bag(got.collect()) == as_bag(want)


def test_refresh_from_csv_files_alone(spark, small_dir, scratch):
    # Made-up exports with their own headers.
    for name, text in (("p", "ProductID,ProductName,ProductCategory,Price\r\n1,Mat,Linen,2.50\r\nbad\r\n"), ("q", "Prop ID,PropertyCity,PropertyState\n5,Rome,\n")):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write(text)
    out = f"{scratch}/refreshed"
    loads.refresh_sales_from_catalog_files(spark, small_dir, f"{scratch}/p.csv", f"{scratch}/q.csv", out)
    assert spark.read.parquet(f"{out}/products.parquet").where("product_name = 'Mat'").count() == 1
    assert [(r.file, r.line_no) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("products", 3)]
