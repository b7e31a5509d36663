"""Physical plans: no Python in batch reports, one pruned scan of the order lines."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll.operators.sizing import fits
from tillroll.plans import averages, growth, insights, quality, ranking, shares

REPORTS = [
    shares.share_by_category,
    shares.share_by_state,
    shares.share_by_month,
    shares.share_by_month_for_year,
    shares.transaction_share_by_category,
    shares.segment_percentage_split,
    shares.product_penetration,
    averages.avg_revenue_by_category,
    averages.avg_revenue_by_state,
    averages.avg_revenue_by_state_category,
    averages.segment_avg_revenue,
    growth.revenue_growth_lead,
    growth.revenue_growth_pivot,
    growth.order_growth_case,
    growth.order_growth_correlated,
    growth.segment_order_growth,
    growth.segment_revenue_growth,
    ranking.top_product_per_category,
    ranking.top_products_per_category,
    ranking.top_products_per_state,
    ranking.top_products_with_subtotals,
    quality.duplicate_line_report,
    quality.orphan_lines_report,
    insights.approx_heavy_hitter_products,
    insights.orders_per_property_day_gap,
    quality.category_text_variants,
]


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _fact_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "order_details" in line]


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_in_batch_reports(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("fn", REPORTS[:21], ids=[f.__name__ for f in REPORTS[:21]])
def test_order_lines_read_once_and_pruned(spark, small_dir, fn):
    scans = _fact_scans(_plan(fn(spark, small_dir)))
    assert len(scans) == 1
    read_schema = scans[0].split("ReadSchema:")[1]
    assert "loaded_at" not in read_schema and "line_id" not in read_schema


def test_year_filters_reach_the_scan(spark, small_dir):
    scans = _fact_scans(_plan(growth.growth_view(spark, small_dir)))
    assert "GreaterThanOrEqual(order_date,2015-01-01)" in scans[0]
    assert "LessThan(order_date,2017-01-01)" in scans[0]


def test_dimensions_are_broadcast(spark, small_dir):
    plan = _plan(shares.share_by_state(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_gap_and_spelling_reports_read_only_their_columns(spark, small_dir):
    for scan in _fact_scans(_plan(insights.orders_per_property_day_gap(spark, small_dir))):
        fields = scan.split("ReadSchema: struct<")[1].split(">")[0]
        assert set(fields.split(",")) <= {"order_date:date", "property_id:bigint"}
    scans = _fact_scans(_plan(quality.category_text_variants(spark, small_dir)))
    assert len(scans) == 1
    assert "ReadSchema: struct<product_id:bigint>" in scans[0]


@pytest.mark.parametrize("fn", [insights.approx_heavy_hitter_products, insights.orders_per_property_day_gap])
def test_totals_reuse_the_grouped_rows(spark, small_dir, fn):
    df = fn(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in _plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "fn", [insights.forecast_category_revenue, quality.orphan_lines_report, quality.dimension_key_check]
)
def test_these_read_the_lines_once_too(spark, small_dir, fn):
    assert len(_fact_scans(_plan(fn(spark, small_dir)))) == 1


def test_a_dimension_that_grows_is_checked_again(spark, scratch):
    path = f"{scratch}/growing_dimension"
    spark.range(5).write.parquet(path)
    assert fits(spark.read.parquet(path), max_rows=8)
    spark.range(5).write.mode("append").parquet(path)
    assert not fits(spark.read.parquet(path), max_rows=8)
