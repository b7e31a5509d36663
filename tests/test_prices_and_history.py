"""Prices of the day, revenue drivers and catalog versions, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from duck import as_bag

from tillroll.operators.drivers import revenue_drivers
from tillroll.operators.listings import with_listing
from tillroll.plans.history import CatalogHistory, catalog_history
from tillroll.plans.loads import merge_product_catalog
from tillroll.sources.tables import PRODUCTS_SCHEMA

DAY = dt.date(2016, 1, 1)
LISTINGS = "listing_id bigint, product_id bigint, listed_on date, price decimal(12,2)"


def day(n: int | None) -> dt.date | None:
    return None if n is None else DAY + dt.timedelta(n)


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_listing_in_force_equals_a_search(spark, most_sent):
    rng = random.Random(4)
    pick = lambda n, top: rng.choice([None, *range(n)]) if rng.random() < 0.2 else rng.randrange(top)
    listings = [(k, rng.randrange(4), day(pick(3, 30)), None if rng.random() < 0.1 else Decimal(rng.randrange(9))) for k in range(60)]
    lines = [(k, pick(6, 6), day(pick(40, 40))) for k in range(300)] * 2
    got = with_listing(
        spark.createDataFrame(lines, "line_id long, product_id long, order_date date"),
        spark.createDataFrame(listings, LISTINGS),
        max_broadcast_rows=most_sent,
    )
    want = []
    for line, product, on in lines:
        held = [(l[2], l[0], l[3]) for l in listings if on and l[2] and l[3] is not None and l[1] == product and l[2] <= on]
        since, listing, price = max(held, default=(None, None, None))
        want.append((line, product, on, listing, since, price))
    assert got.columns == ["line_id", "product_id", "order_date", "listing_id", "listed_on", "price"]
    assert as_bag(got.collect()) == as_bag(want)


def test_drivers_add_up_and_match_fractions(spark):
    rng = random.Random(8)
    sold = [
        (rng.choice(["a", "b", None]) if product > 3 else "thirds", product, year, rng.choice([-3, 0, 1, 3, 7, 600]), Decimal(rng.randrange(-500, 90_000)) / 100)
        for product in range(60) for year in (2014, 2015, 2016) if rng.random() < 0.8
    ]
    group = {product: segment for segment, product, *_ in sold}
    sold = [(group[row[1]], *row[1:]) for row in sold]
    got = revenue_drivers(spark.createDataFrame(sold, "seg string, product_id long, year int, units long, revenue decimal(38,2)"), "seg", 2015, 2016)
    figures = defaultdict(lambda: defaultdict(lambda: [0, Fraction(0), 0, Fraction(0)]))
    for segment, product, year, units, revenue in sold:
        if year > 2014:
            row = figures[segment][product]
            row[2 * (year - 2015)], row[2 * (year - 2015) + 1] = units, Fraction(revenue)
    rounded = lambda x: Fraction((abs(x) * 100 + Fraction(1, 2)).__floor__(), 100) * (1 if x >= 0 else -1)
    for row in got.collect():
        products = figures.pop(row.seg).values()
        u0, r0, u1, r1 = map(sum, zip(*products, strict=True))
        price = rounded(sum((b - v * a / Fraction(u) for u, a, v, b in products if u > 0 and v > 0), Fraction(0)))
        quantity = rounded((u1 - u0) * r0 / u0) if u0 > 0 else 0
        assert (row.y2015, row.y2016, row.price_effect, row.quantity_effect) == (r0, r1, price, quantity)
        assert row.price_effect + row.quantity_effect + row.mix_effect == row.y2016 - row.y2015
    assert not figures


def _file(spark, *lines):
    rows = list(enumerate(["ProductID,ProductName,ProductCategory,Price", *lines], 1))
    return spark.createDataFrame(rows, "line_no long, line string")


@pytest.fixture
def history(spark, tmp_path_factory):
    catalog = [(1, "cup", "bar", Decimal("2.00")), (2, "mat", None, Decimal("5.00")), (2, "mat", None, Decimal("6.00")), (3, "pen", "desk", None)]
    kept = CatalogHistory(spark, str(tmp_path_factory.mktemp("catalog")))
    kept.begin(spark.createDataFrame(catalog, PRODUCTS_SCHEMA))
    return kept


def _names(rows):
    return sorted((r.product_id, str(r.price)) for r in rows.collect())


def test_any_days_catalog_can_be_read(spark, history):
    first = _file(spark, "1,cup,bar,2", "2,mat,,6", "4,jar,bar,1", "4,jar,bar,1.5", "broken")
    second = _file(spark, "1,cup,bar,3.00", "4,jar,bar,1.50")
    history.load(first, day(10))
    history.load(second, day(20))
    before = _names(history.read())
    history.load(first, day(10))
    history.load(second, day(20))
    assert _names(history.read()) == before and len(before) == 7
    assert _names(history.catalog_on(day(9))) == [(1, "2.00"), (2, "5.00"), (2, "6.00"), (3, "None")]
    assert _names(history.catalog_on(day(10))) == [(1, "2.00"), (2, "6.00"), (3, "None"), (4, "1.50")]
    assert _names(history.catalog_on(day(99))) == [(1, "3.00"), (2, "6.00"), (3, "None"), (4, "1.50")]
    assert [r.line for r in spark.read.parquet(f"{history.path}/quarantine/*").collect()] == ["broken"]
    with pytest.raises(ValueError, match="can't follow"):
        history.load(_file(spark, "1,cup,bar,9"), day(15))


def test_newest_catalog_equals_the_merged_one(spark, small_dir):
    newest = catalog_history(spark, small_dir).where("valid_to is null").drop("valid_from", "valid_to")
    assert as_bag(newest.collect()) == as_bag(merge_product_catalog(spark, small_dir).collect())
