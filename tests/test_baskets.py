"""Rules over a few made-up orders, against counting every subset."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.baskets import order_baskets, together_rules
from tillroll.sources.tables import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA

PRODUCTS = [(1, "Lamp"), (2, "Rug"), (3, "Vase"), (3, "Tall vase"), (4, "Clock"), (5, "Rug"), (6, "Épée")]
# Product ids per order; 99 is unknown, the last but one order holds nothing else.
ORDERS = [[1, 2, 3], [1, 2], [1, 2, 2, 5], [3, 4], [1, 3, 4, 6], [2, 5], [6, 1], [1, 2, 3, 4], [99], [4, 99]]


@pytest.fixture(scope="module")
def baskets(spark):
    day = dt.date(2016, 1, 1)
    lines = [(1, n, day, p, 1, 1, None) for n, order in enumerate(ORDERS) for p in order]
    lines += [(1, None, day, 1, 1, 1, None), (1, None, day, 4, 1, 1, None), (1, 0, day, None, 1, 1, None)]
    products = spark.createDataFrame([(i, name, None, None) for i, name in PRODUCTS], PRODUCTS_SCHEMA)
    return order_baskets(spark.createDataFrame(lines, ORDER_LINES_SCHEMA), products)


@pytest.mark.parametrize("support,confidence", [(0.1, 0.1), (2 / 9, 0.5), (3 / 9, 0.75)])
def test_rules_equal_counting_every_subset(baskets, support, confidence):
    sets = [{name for p in order for i, name in PRODUCTS if i == p} for order in ORDERS]
    sets = [s for s in sets if s]
    holding = lambda names: sum(set(names) <= s for s in sets)
    n, names = len(sets), sorted(set().union(*sets))
    expected = {}
    for size in range(1, len(names)):
        for left in combinations(names, size):
            for right in set(names) - set(left):
                both = holding([*left, right])
                if both and both / n >= support and both / holding(left) >= confidence:
                    sure = both / holding(left)
                    expected[left, right] = (both, both / n, sure, sure / (holding([right]) / n))
    rows = together_rules(baskets, support, confidence).collect()
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for rule, figures in expected.items():
        assert got[rule] == pytest.approx(figures)


def test_no_orders_give_no_rules(baskets):
    assert together_rules(baskets.limit(0), 0.1, 0.1).collect() == []


def test_lines_are_shuffled_once(spark):
    lines, products = spark.createDataFrame([], ORDER_LINES_SCHEMA), spark.createDataFrame([], PRODUCTS_SCHEMA)
    plan = order_baskets(lines, products)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_baskets_are_dealt_once_and_sets_are_searched_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def read(names):
        reads.add(1)
        return names

    rows = spark.createDataFrame([(["Lamp", "Rug"],)] * 9, "names array<string>")
    rules = together_rules(rows.select(read.asNondeterministic()("names").alias("names")), 0.5, 0.5)
    assert {r.orders_together for r in rules.collect()} == {9} == {reads.value}
    assert "aggregateByKey" not in rules._jdf.queryExecution().toRdd().toDebugString()
