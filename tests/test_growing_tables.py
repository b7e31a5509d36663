"""Jobs whose tasks stay small while the tables grow; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.fpm import FPGrowth

from tillroll.operators import baskets, cube, quality, sequences, sizing
from tillroll.sources.tables import ORDER_LINES_SCHEMA


@pytest.mark.parametrize("report", [quality.repeated_lines, quality.lines_per_order])
def test_lines_are_dealt_before_they_are_grouped(spark, report):
    lines = spark.createDataFrame([(1, 1, dt.date(2016, 1, 1), 1, 1, 1, dt.datetime(2016, 1, 1))], ORDER_LINES_SCHEMA)
    plan = report(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_tasks_are_bounded_in_rows(spark):
    dealt = sizing.dealt_evenly(spark.range(1000), "id", most=100)
    assert dealt.rdd.getNumPartitions() == 11 and max(map(len, dealt.rdd.glom().collect())) < 150


def test_baskets_are_searched_in_bounded_tasks(spark, monkeypatch):
    seen, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(baskets, "dealt_evenly", partial(sizing.dealt_evenly, most=2))
    rows = spark.createDataFrame([(["Lamp", "Rug"],)] * 9, "names array<string>").coalesce(1)
    assert {r.orders_together for r in baskets.together_rules(rows, 0.5, 0.5).collect()} == {9}
    assert seen == [5]


def test_each_level_marks_an_order_once_in_each_of_its_places(spark):
    columns = list(cube.POOLED_FLAGS)
    levels = {cube._counter(columns[:n]) for columns, lengths in cube.SORTINGS.items() for n in lengths}
    assert len(levels) == 16 == sum(map(len, cube.SORTINGS.values()))
    rng = np.random.default_rng(1)
    texts = [None, "", "A", "B"]
    places = {(int(o), int(y) or None, int(m) or None, texts[c], texts[s]) for o, y, m, c, s in rng.integers(0, 4, (150, 5))}
    places |= {(None, 1, 1, "A", "B"), (None, 2, 1, "A", "B")}
    types = "order_id long, order_year int, order_month int, product_category string, property_state string"
    marked = cube._first_of_each(spark.createDataFrame(list(places), types)).collect()
    for n in range(5):
        for kept in combinations(range(4), n):
            level = cube._counter([columns[k] for k in kept])
            got = Counter()
            for row in marked:
                got[tuple(row[columns[k]] for k in kept)] += row[level]
            orders = {(p[0], tuple(p[1 + k] for k in kept)) for p in places if p[0] is not None}
            assert +got == Counter(place for _, place in orders)


def test_pairs_of_names_are_counted_over_all_blocks(monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_NAMES", 3)
    monkeypatch.setattr(sequences, "BLOCK_STEPS", 4)
    rng = np.random.default_rng(2)
    sides = [sorted({(int(s), f"name {k}") for s, k in rng.integers(0, (30, 8), (60, 2))}) for _ in range(2)]
    tables = [pa.table({"step": [s for s, _ in side], "name": [n for _, n in side]}) for side in sides]
    expected = Counter((a, b) for (s, a), (t, b) in product(*sides) if s == t)
    got = sequences.count_pairs(*tables).to_pylist()
    assert {(r["first_product"], r["next_product"]): r["steps_together"] for r in got} == expected
    assert len(got) == len(expected)
    assert sequences.count_pairs(tables[0].slice(0, 0), tables[1]).num_rows == 0
