"""Reports whose expected rows were worked out by hand from a few made-up order lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from test_edge_rows import LINES, _write_tables

from tillroll.operators.quality import arrival_delays, lines_per_order, quantity_outliers, repeated_keys
from tillroll.plans import annual, dashboard, growth, quality, ranking, shares
from tillroll.sources.tables import ORDER_LINES_SCHEMA


@pytest.fixture(scope="module")
def edge_dir(spark, scratch):
    return _write_tables(spark, f"{scratch}/by_hand", LINES)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def _lines(spark, rows):
    """Order lines from (line_id, order_id, product_id, quantity, order day, load day), days in March 2016."""
    day = lambda d: d and dt.date(2016, 3, d)
    return spark.createDataFrame(
        [(i, o, day(od), p, 1, q, dt.datetime(2016, 3, ld, 12)) for i, o, p, q, od, ld in rows], ORDER_LINES_SCHEMA
    )


def test_failing_lines_and_their_missing_ids(spark, edge_dir):
    assert {(r.line_id, *r.reasons) for r in quality.validate_order_lines(spark, edge_dir).collect()} == {
        (8, "unknown_property"),
        (9, "null_order_id"),
        (12, "unknown_product"),
    }
    assert _rows(quality.orphan_lines_report(spark, edge_dir), "kind", "missing_id", "lines", "quantity") == {
        ("product", 99, 1, 3),
        ("property", 99, 1, 2),
    }


def test_a_repeated_product_id_adds_rows(spark):
    lines = _lines(spark, [(1, 1, 7, 1, 1, 2), (2, 1, 7, 1, 1, 2), (3, 2, 8, 1, 1, 2)])
    products = spark.createDataFrame([(7,), (7,), (7,), (8,), (9,), (9,)], "product_id bigint")
    properties = spark.createDataFrame([(1,), (1,), (2,)], "property_id bigint")
    # Two lines meet three rows each: six rows instead of two.
    assert _rows(repeated_keys(lines, products, properties), "*") == {
        ("products", 7, 3, 2, 4),
        ("products", 9, 2, 0, 0),
        ("properties", 1, 2, 3, 3),
    }


def test_an_unusual_quantity(spark):
    # Ten lines of 1 and one of 12: mean 2, variance (10 * 1 + 100) / 11 = 10, z = 10 / sqrt(10).
    lines = _lines(spark, [(i, i, 7, 1, 1, 2) for i in range(10)] + [(10, 10, 7, 12, 1, 2), (11, 11, 8, 500, 1, 2)])
    (row,) = quantity_outliers(lines).collect()
    assert (row.line_id, row.product_mean) == (10, 2.0) and row.z == pytest.approx(10**0.5)


def test_late_lines_and_lines_per_order(spark):
    lines = _lines(
        spark,
        [(1, 1, 7, 1, 1, 3), (2, 1, 7, 1, 1, 4), (2, 1, 7, 1, 1, 9), (3, 2, 7, 1, None, 9), (4, None, 7, 1, 9, 9)],
    )
    assert _rows(arrival_delays(lines), "*") == {(dt.date(2016, 3, 1), 5, 2, 8, 1)}
    assert _rows(lines_per_order(lines), "*") == {(2, 1), (1, 1)}


def test_growth_needs_the_year_right_before(spark, edge_dir):
    got = _rows(growth.yearly_growth_series(spark, edge_dir), "product_category", "year", "prev_revenue", "revenue_growth")
    assert {r for r in got if r[0] in ("Decor", "Tools")} == {
        ("Decor", 2015, None, "%"),
        ("Decor", 2016, D(54), "%-24.07"),
        ("Tools", 2015, None, "%"),
        ("Tools", 2017, None, "%"),
    }


def test_rollups(spark, edge_dir):
    by_city = ranking.revenue_rollup_state_city(spark, edge_dir)
    assert _rows(by_city, "property_state", "property_city", "level", "revenue", "transactions") == {
        ("North", "Alder", 0, D(91), 4),
        ("North", "Birch", 0, D(40), 3),
        ("North", None, 1, D(131), 7),
        ("South", "Cedar", 0, D(116), 3),
        ("South", None, 1, D(116), 3),
        (None, None, 0, D(4), 1),
        (None, None, 1, D(4), 1),
        (None, None, 2, D(251), 11),
    }
    ranked = _rows(ranking.top_products_with_subtotals(spark, edge_dir), "product_category", "product_name", "level", "rank")
    assert {r for r in ranked if r[0] == "Decor"} == {
        ("Decor", None, 1, 1),
        ("Decor", "Rug", 0, 2),
        ("Decor", "Lamp", 0, 2),
        ("Decor", "Vase", 0, 3),
    }


def test_top_products_as_lists(spark, edge_dir):
    assert _rows(ranking.top_product_list_by_state(spark, edge_dir), "*") == {
        ("North", "Drill,Lamp,Rug,Frame"),
        ("South", "Drill,Vase,Clock"),
        (None, "Soap"),
    }


def test_months_of_one_year(spark, edge_dir):
    got = shares.share_by_month_for_year(spark, edge_dir)
    assert _rows(got, "month", "revenue", "rev_percentage", "qty_percentage", "txn_percentage", "position") == {
        ("January", D(40), "%15.94", "%9.52", "%9.09", 1),
        ("February", D(1), "%0.40", "%4.76", "%9.09", 2),
        ("March", D(6), "%2.39", "%19.05", "%18.18", 3),
    }


def test_split_by_state_and_by_order(spark, edge_dir):
    by_state = shares.segment_percentage_split(spark, edge_dir)
    assert _rows(by_state, "segment", "revenue", "revenue_percentage", "position") == {
        ("North", D(131), "%52.19", 1),
        ("South", D(116), "%46.22", 2),
        ("Total", D(4), "%1.59", 3),
    }
    by_order = shares.segment_percentage_split(spark, edge_dir, segment="order_id")
    rows = [(r.segment, r.revenue_percentage) for r in sorted(by_order.collect(), key=lambda r: r.position)]
    assert rows[:3] == [("3", "%5.58"), ("6", "%39.84"), ("5", "%19.92")] and rows[-1] == ("10", "%")


def test_annual_report_reads_the_stored_table(spark, edge_dir, scratch):
    stored = f"{scratch}/stored_sales"
    first = annual.annual_sales_report(spark, edge_dir, sales_dir=stored)
    columns = ["segment_type", "segment", "revenue", "rev_percentage", "avg_revenue", "prev_revenue", "revenue_growth",
               "prev_transactions", "order_growth", "top_product"]
    got = _rows(first, *columns)
    assert {r for r in got if r[0] != "month"} == {
        ("category", "Decor", D(41), "%87.23", D("20.5"), D(54), "%-24.07", 3, "%-33.33", "Rug"),
        ("category", "Bath", D(6), "%12.77", D(3), None, "%", 0, "%", "Soap"),
        ("category", "Promo", D(0), "%0.00", D(0), D(0), "%", 1, "%0.00", "Sample"),
        ("state", "North", D(41), "%87.23", D("13.67"), D(90), "%-54.44", 4, "%-25.00", "Rug"),
        ("state", "South", D(2), "%4.26", D(2), D(14), "%-85.71", 2, "%-100.00", "Soap"),
        ("state", None, D(4), "%8.51", D(4), None, "%", 0, "%", "Soap"),
    }
    # With the table in place, the base tables aren't read again.
    again = annual.annual_sales_report(spark, f"{scratch}/no_such_folder", sales_dir=stored)
    assert _rows(again, *columns) == got
    files = [f for f in again.inputFiles()]
    assert files and all("stored_sales/order_year=" in f for f in files)
    assert _rows(annual.annual_sales_report(spark, edge_dir, 2030, stored), "*") == set()


def test_cube_counts_an_order_once_wherever_it_has_lines(spark, edge_dir):
    cube = dashboard.dashboard_sales_cube(spark, edge_dir, table="cube_by_hand")
    pooled = cube.where("all_years and all_months and all_categories")
    assert _rows(pooled, "all_states", "property_state", "revenue", "transactions", "orders") == {
        (True, None, D(251), 11, 10),
        (False, "North", D(131), 7, 7),
        (False, "South", D(116), 3, 2),
        (False, None, D(4), 1, 1),
    }
    assert spark.table("tillroll.cube_by_hand").count() == cube.count()
