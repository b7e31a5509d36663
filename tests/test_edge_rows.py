"""Reports on a dozen hand-made order lines that hit every edge case.

The products, properties and order lines below are made up for the test:
ties for first place, a repeated order id, a leap day, an unknown product and
property, a null order id, zero revenue and a third year after a gap.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import exact_mean, percent_label
from tillroll.plans import averages, growth, ranking, shares
from tillroll.sources.tables import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA, PROPERTIES_SCHEMA

PRODUCTS = [
    (1, "Lamp", "Decor", Decimal("10")),
    (2, "Rug", "Decor", Decimal("20")),
    (3, "Vase", "Decor", Decimal("5")),
    (4, "Clock", "Decor", Decimal("4")),
    (5, "Frame", "Decor", Decimal("1")),
    (6, "Drill", "Tools", Decimal("50")),
    (7, "Soap", "Bath", Decimal("2")),
    (8, "Sample", "Promo", Decimal("0")),
]
PROPERTIES = [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "South")]
LINES = [
    (1, dt.date(2015, 1, 10), 1, 1, 4),
    (2, dt.date(2016, 1, 15), 2, 2, 2),
    (3, dt.date(2015, 2, 1), 3, 3, 2),
    (3, dt.date(2015, 2, 1), 4, 3, 1),
    (4, dt.date(2016, 2, 29), 5, 1, 1),
    (5, dt.date(2015, 12, 31), 6, 1, 1),
    (6, dt.date(2017, 1, 1), 6, 3, 2),
    (7, dt.date(2016, 3, 5), 7, 99, 2),
    (None, dt.date(2016, 3, 6), 7, 3, 1),
    (8, dt.date(2015, 3, 7), 8, 2, 1),
    (9, dt.date(2016, 3, 8), 8, 2, 1),
    (10, dt.date(2015, 4, 1), 99, 1, 3),
]


def _write_tables(spark, folder, lines):
    rows = [
        (i + 1, order, day, product, prop, qty, dt.datetime.combine(day, dt.time(9)) + dt.timedelta(days=1))
        for i, (order, day, product, prop, qty) in enumerate(lines)
    ]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/order_details.parquet"
    )
    spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/products.parquet"
    )
    spark.createDataFrame(PROPERTIES, PROPERTIES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/properties.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def edge_dir(spark, scratch):
    return _write_tables(spark, f"{scratch}/edge", LINES)


@pytest.fixture(scope="module")
def empty_dir(spark, scratch):
    return _write_tables(spark, f"{scratch}/empty", [])


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()]


def test_category_shares_in_text_order(spark, edge_dir):
    report = shares.share_by_category(spark, edge_dir)
    assert _rows(
        report,
        "product_category",
        "is_total",
        "revenue",
        "rev_percentage",
        "quantity",
        "qty_percentage",
        "transactions",
        "txn_percentage",
    ) == [
        ("Tools", False, Decimal("150.00"), "%59.76", 3, "%14.29", 2, "%18.18"),
        ("Decor", False, Decimal("95.00"), "%37.85", 10, "%47.62", 5, "%45.45"),
        ("Bath", False, Decimal("6.00"), "%2.39", 3, "%14.29", 1, "%9.09"),
        ("Total", True, Decimal("251.00"), "%100.00", 21, "%100.00", 11, "%100.00"),
        ("Promo", False, Decimal("0.00"), "%0.00", 2, "%9.52", 2, "%18.18"),
        ("Total", False, None, "%", 3, "%14.29", 1, "%9.09"),
    ]


def test_state_shares_largest_first(spark, edge_dir):
    report = shares.share_by_state(spark, edge_dir)
    assert _rows(report, "property_state", "is_total", "revenue", "rev_percentage") == [
        ("Total", True, Decimal("251.00"), "%100.00"),
        ("North", False, Decimal("131.00"), "%52.19"),
        ("South", False, Decimal("116.00"), "%46.22"),
        ("Total", False, Decimal("4.00"), "%1.59"),
    ]
    no_total = shares.share_by_state_no_total(spark, edge_dir)
    assert _rows(no_total, "property_state", "position") == [
        ("North", 1),
        ("South", 2),
        ("Total", 3),
    ]


def test_months_pool_all_years(spark, edge_dir):
    report = shares.share_by_month(spark, edge_dir)
    assert _rows(report, "idx", "month", "revenue") == [
        (1, "January", Decimal("180.00")),
        (2, "February", Decimal("15.00")),
        (3, "March", Decimal("6.00")),
        (4, "April", None),
        (12, "December", Decimal("50.00")),
    ]


def test_means_per_category(spark, edge_dir):
    report = averages.avg_revenue_by_category(spark, edge_dir)
    assert _rows(report, "product_category", "avg_revenue") == [
        ("Tools", Decimal("75.00")),
        ("Decor", Decimal("19.00")),
        ("Bath", Decimal("3.00")),
        ("Promo", Decimal("0.00")),
        (None, None),
    ]


def test_revenue_growth_variants(spark, edge_dir):
    pivot = {
        r.product_category: (r.y2015, r.y2016, r.revenue_growth)
        for r in growth.revenue_growth_pivot(spark, edge_dir).collect()
    }
    assert pivot == {
        "Bath": (None, Decimal("6.00"), "%"),
        "Decor": (Decimal("54.00"), Decimal("41.00"), "%-24.07"),
        "Promo": (Decimal("0.00"), Decimal("0.00"), "%"),
        "Tools": (Decimal("50.00"), None, "%"),
        None: (None, None, "%"),
    }
    lead = {r.product_category: r.revenue_growth for r in growth.revenue_growth_lead(spark, edge_dir).collect()}
    assert lead == {"Decor": "%-24.07", "Promo": "%"}
    # The procedure form: the null segment matches nothing.
    proc = {r.product_category: (r.y2015, r.y2016) for r in growth.segment_revenue_growth(spark, edge_dir).collect()}
    assert proc[None] == (None, None)
    assert proc["Decor"] == (Decimal("54.00"), Decimal("41.00"))


def test_order_growth_case_and_correlated(spark, edge_dir):
    case = {r.product_category: (r.y2015, r.y2016, r.order_growth) for r in growth.order_growth_case(spark, edge_dir).collect()}
    assert case == {
        "Bath": (0, 1, "%"),
        "Decor": (3, 2, "%-33.33"),
        "Promo": (1, 1, "%0.00"),
        "Tools": (1, 0, "%-100.00"),
        None: (1, 0, "%-100.00"),
    }
    correlated = {
        r.product_category: (r.y2015, r.y2016, r.order_growth)
        for r in growth.order_growth_correlated(spark, edge_dir).collect()
    }
    assert correlated[None] == (0, 0, "%")
    assert {k: v for k, v in correlated.items() if k is not None} == {
        k: v for k, v in case.items() if k is not None
    }


def test_top_products_keep_ties(spark, edge_dir):
    best = {r.product_category: (r.top_product, r.revenue) for r in ranking.top_product_per_category(spark, edge_dir).collect()}
    assert best["Decor"] == ("Lamp", Decimal("40.00"))
    top = ranking.top_products_per_category(spark, edge_dir).where(F.col("product_category") == "Decor")
    assert sorted((r.product_name, r.rank) for r in top.collect()) == [
        ("Clock", 3),
        ("Lamp", 1),
        ("Rug", 1),
        ("Vase", 2),
    ]


def test_penetration(spark, edge_dir):
    report = shares.product_penetration(spark, edge_dir).collect()
    decor = {r.product_name: r.order_percentage for r in report if r.product_category == "Decor"}
    assert decor == {n: "%20.00" for n in ["Lamp", "Rug", "Vase", "Clock", "Frame"]}
    assert all(r.order_percentage == "%100.00" for r in report if r.product_category != "Decor")


def test_empty_input(spark, empty_dir):
    assert shares.share_by_category(spark, empty_dir).count() == 0
    totals = shares.sales_grand_totals(spark, empty_dir).collect()
    assert [tuple(totals[0])] == [(None, None, 0, 0)]
    assert ranking.top_products_per_category(spark, empty_dir).count() == 0


def _decimal(value):
    return None if value is None else Decimal(value)


@pytest.mark.parametrize(
    "numerator,denominator,label",
    [
        (1, 800, "%0.13"),
        (-1, 800, "%-0.13"),
        (201, 20000, "%1.01"),
        (1234499999, 10000000000, "%12.34"),
        (-1, 1000000, "%0.00"),
        (0, 5, "%0.00"),
        (1, 0, "%"),
        (None, 3, "%"),
        (Decimal("2.50"), Decimal("0.03"), "%8333.33"),
    ],
)
def test_percent_label_rounding(spark, numerator, denominator, label):
    df = spark.createDataFrame(
        [(_decimal(numerator), _decimal(denominator))], "n decimal(20,2), d decimal(20,2)"
    )
    assert df.select(percent_label("n", "d")).first()[0] == label


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0)],
        "s decimal(20,2), n long",
    )
    got = [r[0] for r in df.select(exact_mean("s", "n")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), None]


def test_order_day_gaps_by_brute_force(spark):
    # Made-up order lines: a property ordering on one day only, repeated lines
    # on the same day, a line without a date, and uneven gaps with a leap day.
    from tillroll.operators.trends import order_day_gaps

    loaded = dt.datetime(2017, 1, 1)
    raw = [
        (1, 1, dt.date(2016, 2, 28), 1, 10, 1, loaded),
        (2, 1, dt.date(2016, 2, 28), 1, 10, 1, loaded),
        (3, 2, dt.date(2016, 3, 1), 1, 10, 1, loaded),
        (4, 3, dt.date(2016, 3, 9), 1, 10, 1, loaded),
        (5, 4, None, 1, 10, 1, loaded),
        (6, 5, dt.date(2016, 3, 2), 1, 20, 1, loaded),
        (7, 6, None, 1, 30, 1, loaded),
    ]
    got = {r.property_id: r for r in order_day_gaps(spark.createDataFrame(raw, ORDER_LINES_SCHEMA)).collect()}

    dated = [(r[4], r[2]) for r in raw if r[2] is not None]
    latest = max(d for _, d in dated)
    assert set(got) == {p for p, _ in dated}
    for prop in got:
        days = sorted({d for p, d in dated if p == prop})
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        row = got[prop]
        assert row.order_days == len(days)
        assert row.order_lines == sum(1 for p, _ in dated if p == prop)
        assert (row.first_order_date, row.last_order_date) == (days[0], days[-1])
        assert row.longest_gap_days == (max(gaps) if gaps else None)
        expected_mean = (
            (Decimal(sum(gaps)) / len(gaps)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if gaps else None
        )
        assert row.mean_gap_days == expected_mean
        assert row.days_since_last_order == (latest - days[-1]).days


def test_category_spellings_by_brute_force(spark):
    # Made-up catalog: one category in three spellings, a null category, a
    # product id listed under two spellings, and a product nobody ordered.
    from tillroll.operators.quality import category_spellings

    catalog = [
        (1, "Lamp", "Decor", Decimal("10")),
        (2, "Rug", "decor ", Decimal("20")),
        (3, "Vase", "DECOR", Decimal("5")),
        (4, "Soap", None, Decimal("2")),
        (5, "Towel", "Linen", Decimal("3")),
        (5, "Towel", "Decor", Decimal("3")),
        (6, "Sheet", "Linen", Decimal("4")),
    ]
    loaded = dt.datetime(2017, 1, 1)
    ordered = [1, 1, 2, 4, 5, 5, 5, 99]
    lines = [
        (i, i, dt.date(2016, 1, 1), product, 1, 1, loaded) for i, product in enumerate(ordered)
    ]
    got = {
        (r.category_key, r.spelling): r
        for r in category_spellings(
            spark.createDataFrame(lines, ORDER_LINES_SCHEMA),
            spark.createDataFrame(catalog, PRODUCTS_SCHEMA),
        ).collect()
    }

    pairs = {(pid, cat) for pid, _, cat, _ in catalog}

    def key(cat):
        return "uncategorised" if cat is None else cat.strip(" ").lower()

    expected = {}
    for pid, cat in pairs:
        row = expected.setdefault((key(cat), cat), [0, 0])
        row[0] += 1
        row[1] += ordered.count(pid)
    assert set(got) == set(expected)
    for (k, spelling), (products, count) in expected.items():
        row = got[(k, spelling)]
        same_key = [v for (kk, _), v in expected.items() if kk == k]
        assert (row.products, row.lines) == (products, count)
        assert row.key_spellings == len(same_key)
        assert row.key_lines == sum(v[1] for v in same_key)
