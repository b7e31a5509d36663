"""Estimates and models checked against exact or brute-force answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators.approx import daily_sketches, distinct_in_period
from tillroll.operators.clusters import category_counts, category_mix, mix_segments
from tillroll.operators.star import sales_rows
from tillroll.plans import insights
from tillroll.sources.tables import order_lines, products, properties, star_inputs


def test_distinct_orders_within_five_percent(spark, medium_dir):
    est = {r.property_state: r.est_orders for r in insights.approx_distinct_orders_by_state(spark, medium_dir).collect()}
    exact_rows = (
        order_lines(spark, medium_dir)
        .join(properties(spark, medium_dir), "property_id", "left")
        .groupBy("property_state")
        .agg(F.countDistinct("order_id").alias("n"))
        .collect()
    )
    exact = {r.property_state: r.n for r in exact_rows}
    assert est.keys() == exact.keys()
    for state, n in exact.items():
        assert (est[state] == 0) if n == 0 else abs(est[state] - n) <= 0.05 * n


def _close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_stored_sketches_answer_for_any_period(spark, medium_dir, scratch):
    output = f"{scratch}/order_sketches"
    got = insights.distinct_orders_any_period(spark, medium_dir, output=output).collect()
    lines = order_lines(spark, medium_dir).join(properties(spark, medium_dir), "property_id", "left")
    rows = lines.where("order_date is not null").select("property_state", "order_date", "order_id", "property_id").toPandas()
    rows["month"] = [day.year * 12 + day.month - 1 for day in rows["order_date"]]
    rows["property_state"] = rows["property_state"].fillna("none")

    expected = {}
    for end in range(rows["month"].min(), rows["month"].max() + 1):
        period = rows[(rows["month"] > end - 12) & (rows["month"] <= end)]
        for state, part in period.groupby("property_state"):
            expected[state, dt.date(end // 12, end % 12 + 1, 1)] = part["order_id"].nunique(), part["property_id"].nunique()
    found = {(r.property_state or "none", r.month): (r.est_orders, r.est_properties) for r in got}
    assert len(found) == len(got) and found.keys() == expected.keys()
    assert all(_close(*pair) for key in expected for pair in zip(found[key], expected[key], strict=True))

    first, last = dt.date(2015, 11, 17), dt.date(2016, 2, 3)
    whole = distinct_in_period(spark.read.parquet(output), ["order_id"], first, last).first()[0]
    within = rows[(rows["order_date"] >= first) & (rows["order_date"] <= last)]
    assert _close(whole, within["order_id"].nunique())


def test_sketches_of_odd_rows(spark):
    day = dt.date(2016, 1, 31)
    rows = [("A", day, 1), ("A", day, 1), ("A", day, None), ("A", None, 2), (None, day, 3), ("B", day, None)]
    sketches = daily_sketches(spark.createDataFrame(rows, "state string, order_date date, order_id long"), "state", ["order_id"])
    assert {r.state: r.order_id for r in distinct_in_period(sketches, ["order_id"], day, day, "state").collect()} == {
        "A": 1, "B": 0, None: 1,
    }
    before = day - dt.timedelta(1)
    assert distinct_in_period(sketches, ["order_id"], before, before, "state").count() == 0


def test_median_rank_error_is_bounded(spark, medium_dir):
    got = insights.approx_median_line_revenue_by_category(spark, medium_dir).collect()
    t = star_inputs(spark, medium_dir)
    sales = sales_rows(t.order_lines, t.products).where(F.col("revenue").isNotNull())
    values: dict = {}
    for r in sales.select("product_category", "revenue").collect():
        values.setdefault(r.product_category, []).append(r.revenue)
    assert {r.product_category for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.product_category])
        n = len(ordered)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.median_revenue]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_thresholds(spark, medium_dir):
    got = {r.product_id: r.est_share for r in insights.approx_heavy_hitter_products(spark, medium_dir).collect()}
    lines = order_lines(spark, medium_dir)
    total = lines.count()
    shares = {r.product_id: r["count"] / total for r in lines.groupBy("product_id").count().collect() if r.product_id is not None}
    assert all(pid in got for pid, s in shares.items() if s >= 0.01)
    assert all(shares[pid] >= 0.005 and abs(est - shares[pid]) <= 0.05 * shares[pid] for pid, est in got.items())


def test_forecast_matches_least_squares(spark, small_dir):
    got = insights.forecast_category_revenue(spark, small_dir).collect()
    t = star_inputs(spark, small_dir)
    sales = sales_rows(t.order_lines, t.products).where(F.col("order_date").isNotNull())
    monthly = sales.groupBy(
        "product_category", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("m")
    ).agg(F.sum("revenue").cast("double").alias("y")).collect()
    first = min(r.m for r in monthly)
    months = max(r.m for r in monthly) - first + 1
    series: dict = {}
    for r in monthly:
        if r.product_category is not None:
            series.setdefault(r.product_category, np.zeros(months))[r.m - first] += r.y or 0.0
    for r in got:
        y = series[r.product_category]
        slope, intercept = np.polyfit(np.arange(months), y, 1)
        assert abs(r.slope - slope) <= 1e-6 * max(1.0, abs(slope))
        assert abs(r.intercept - intercept) <= 1e-6 * max(1.0, abs(intercept))
    assert len(got) == 6 * len(series)


def test_seasonal_index_sums_to_twelve(spark, small_dir):
    rows = insights.seasonal_index_by_category(spark, small_dir).collect()
    by_category: dict = {}
    for r in rows:
        by_category.setdefault(r.product_category, []).append(r["index"])
    for indexes in by_category.values():
        if len(indexes) == 12:
            assert abs(sum(indexes) - 12.0) < 1e-9


def test_property_segments_cover_ordering_properties(spark, small_dir):
    seg = insights.property_segments(spark, small_dir, k=4)
    rows = seg.collect()
    ordering = order_lines(spark, small_dir).select("property_id").distinct().count()
    assert len(rows) == ordering == len({r.property_id for r in rows})
    assert {r.segment for r in rows} <= set(range(4))
    assert all(0 < r.dominant_share <= 1 for r in rows)
    assert sum(r.lines for r in rows) == order_lines(spark, small_dir).join(
        products(spark, small_dir), "product_id", "left"
    ).count()


def test_segments_of_many_categories(spark):
    # 1,500 categories; the two halves of the properties share none.
    sales = spark.range(6000).selectExpr(
        "id % 10 AS property_id",
        "concat('c', id % 10 div 5, '-', id % 750) AS product_category",
        "CAST(1 AS DECIMAL(18,2)) AS revenue",
    )
    rows = mix_segments(category_mix(category_counts(sales)), k=2).collect()
    assert len(rows) == 10 and sum(r.lines for r in rows) == 6000
    sides = [{r.segment for r in rows if r.property_id // 5 == side} for side in (0, 1)]
    assert all(sides)
