"""Suggestions, name matches, level shifts and stored totals on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from duck import as_bag
from pyspark.sql import functions as F

from tillroll.operators import levels
from tillroll.operators.names import similar_names
from tillroll.plans import shares, suggestions, totals
from tillroll.plans.insights import revenue_level_shifts
from tillroll.sources.tables import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA, PROPERTIES_SCHEMA


def _tables(spark, folder, lines, products, properties=((1, "A", "B"),)):
    for name, rows, schema in (
        ("order_details", lines, ORDER_LINES_SCHEMA),
        ("products", products, PRODUCTS_SCHEMA),
        ("properties", list(properties), PROPERTIES_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_suggestions_stay_in_the_range_of_a_propertys_group(spark, tmp_path):
    rng = random.Random(2)
    # Two groups of properties and of products; odd properties order odd products.
    lines = [
        (k, k, dt.date(2016, 1, 1), 2 * rng.randrange(30) + prop % 2, 10_000_000_000 + prop, 1, dt.datetime(2016, 1, 2))
        for k, prop in enumerate(p for p in range(40) for _ in range(25))
    ]
    lines += [(9999, 1, dt.date(2016, 1, 1), 777, 5, 1, dt.datetime(2016, 1, 2))]  # knows no catalog product
    catalog = [(k, f"p{k}", None, Decimal(1)) for k in range(60)] + [(3, "again", None, None), (500, "never ordered", None, None)]
    got = suggestions.recommend_new_products(spark, _tables(spark, tmp_path, lines, catalog), n=5).collect()
    ordered = {(row[4], row[3]) for row in lines}
    assert sorted((r.property_id, r.rank) for r in got) == sorted(itertools.product({row[4] for row in lines}, range(1, 6)))
    assert not {(r.property_id, r.product_id) for r in got} & ordered and len({(r.property_id, r.product_id) for r in got}) == len(got)
    scores = {(r.property_id, r.rank): r.score for r in got}
    assert all(score <= scores.get((prop, rank - 1), np.inf) for (prop, rank), score in scores.items())
    assert np.mean([r.product_id % 2 == r.property_id % 2 for r in got if r.property_id > 5]) > 0.9


def test_suggestions_meet_later_orders(spark, medium_dir):
    day = dt.date(2017, 1, 1)
    lines = spark.read.parquet(f"{medium_dir}/order_details.parquet")
    later = {tuple(r) for r in lines.where(F.col("order_date") >= F.lit(day)).select("property_id", "product_id").distinct().collect()}
    known = {tuple(r) for r in lines.where(F.col("order_date") < F.lit(day)).select("property_id", "product_id").distinct().collect()}
    catalog = {r[0] for r in spark.read.parquet(f"{medium_dir}/products.parquet").select("product_id").collect()}
    buyers = {}
    for prop, product in known:
        if product in catalog:
            buyers.setdefault(product, set()).add(prop)
    popular = sorted(buyers, key=lambda product: -len(buyers[product]))
    plain = sum(
        (prop, product) in later
        for prop in {p for p, _ in known}
        for product in itertools.islice((x for x in popular if prop not in buyers[x]), 10)
    )
    got = suggestions.recommend_new_products(spark, medium_dir, before=day).collect()
    assert sum((r.property_id, r.product_id) in later for r in got) >= 0.9 * plain > 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_names_equal_a_comparison_of_all(spark, most):
    rng = random.Random(most)
    names = {"", "a", "ab", "Ab ", "ba", "1", "pack of 12", "pack of 50", "Pack  of 12", "pack of 12", "Élan", "élan ", "1 a2", "12 a"}
    for _ in range(60):
        name = "".join(rng.choices("abcé 1", k=rng.randrange(1, 12)))
        at = rng.randrange(len(name) + 1)
        names |= {name, name[:at] + rng.choice("abX ") + name[at + rng.randrange(3) :]}
    fold = lambda name: re.sub(r"\s+", " ", name.lower()).strip(" ")
    digits = lambda name: re.sub("[^0-9]", "", name)
    want = {
        (a, b, n) for a, b in itertools.combinations(sorted(names), 2)
        if digits(a) == digits(b) and (n := edits(fold(a), fold(b))) <= most
    }
    got = similar_names(spark.createDataFrame([(n,) for n in names], "name string"), most)
    assert {tuple(r) for r in got.collect()} == want


def test_levels_equal_every_split():
    rng = np.random.default_rng(3)

    def splits(n):
        for k in range(n // levels.LEAST_MONTHS):
            for cuts in itertools.combinations(range(1, n), k):
                if min(np.diff([0, *cuts, n])) >= levels.LEAST_MONTHS:
                    yield list(cuts)

    for n in (1, 5, 6, 9, 13):
        for shift in (0, 5, 40):
            values = rng.normal(100, 6, n) + shift * (np.arange(n) >= n // 2)
            price = levels.SHIFT_PRICE * np.log(n) * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0)
            cost = lambda cuts: sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + price * len(cuts)
            assert levels.cheapest_levels(values) == min(splits(n), key=lambda cuts: (round(cost(cuts), 6), len(cuts)), default=[])
    assert levels.cheapest_levels(np.full(12, 7.0)) == []


def test_a_planted_shift_is_found(spark, tmp_path):
    days = [dt.date(2014 + k // 12, k % 12 + 1, 10) for k in range(48)]
    season = [1, 1, 1, 2, 2, 3, 3, 2, 2, 1, 1, 1]
    lines = [
        (k, k, day, product, 1, season[day.month - 1] * (30 if product == 1 and k >= 24 else 10) + k % 2, dt.datetime(2018, 1, 1))
        for k, day in enumerate(days) for product in (1, 2)
    ]
    catalog = [(1, "a", "moved", Decimal(2)), (2, "b", "steady", Decimal(2)), (3, "c", "unsold", Decimal(2))]
    got = revenue_level_shifts(spark, _tables(spark, tmp_path, lines, catalog)).collect()
    assert [(r.product_category, r.month) for r in got] == [("moved", dt.date(2016, 1, 1))]
    assert got[0].level_after > 2 * got[0].level_before


def test_totals_equal_a_rebuild_after_every_load(spark, tmp_path):
    rng = random.Random(1)
    pick = lambda *values: rng.choice(values)
    lines = [
        (rng.randrange(25), pick(1, None), pick(dt.date(2016, 1, 5), dt.date(2016, 2, 5), None), pick(1, 2, 9, None), pick(1, 2), pick(3, -1, None), dt.datetime(2016, month, 1 + k, 12))
        for month in (1, 2, 3, 5) for k in range(12)
    ]
    catalog = [(1, "a", "x", Decimal("1.50")), (1, "a", "y", Decimal(2)), (2, "b", None, None)]
    for loads in (1, 3, 4):
        months = (1, 2, 3, 5)[:loads]
        folder = _tables(spark, tmp_path / str(loads), [r for r in lines if r[-1].month in months], catalog, [(1, "A", "B"), (2, "C", None)])
        _, expected = run_sql_over_folders(folder)
        for _ in range(2):  # the second run finds every load applied
            got = totals.incremental_sales_totals(spark, folder, output=f"{tmp_path}/kept", most_loads=1)
            assert as_bag(got.collect()) == as_bag(expected)
    assert len(list((tmp_path / "kept" / "versions").iterdir())) == 4


def run_sql_over_folders(folder):
    """The reference SQL over tables that Spark wrote as folders."""
    import duckdb

    con = duckdb.connect()
    for name in ("order_details", "products", "properties"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return None, con.execute(totals.INCREMENTAL_SALES_TOTALS_SQL).fetchall()


def test_a_value_that_reads_total_joins_the_null_group(spark, tmp_path):
    lines = [(k, k, dt.date(2016, 1, 1), 1, prop, 1, dt.datetime(2016, 1, 2)) for k, prop in enumerate((1, 2, 3))]
    folder = _tables(spark, tmp_path, lines, [(1, "a", "x", Decimal(1))], [(1, "A", "Total"), (2, "A", None), (3, "A", "B")])
    got = shares.segment_percentage_split(spark, folder).collect()
    assert {(r.segment, r.transactions) for r in got} == {("Total", 2), ("B", 1)}
