"""What properties order next, on a few order lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from tillroll.operators.sequences import next_order_rules
from tillroll.sources.tables import ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA

# An id listed under two names, a name listed under two ids, an id listed twice, and missing values.
PRODUCTS = [(1, "Lamp"), (2, "Rug"), (3, "Vase"), (3, "Lamp"), (4, "Rug"), (5, "Clock"), (5, "Clock"), (6, None), (None, "Sofa")]
# Property, day of the month and product id; 99 is unknown.
LINES = [
    (1, 1, 1), (1, 1, 1), (1, 1, 3), (1, 2, 2), (1, 2, 4), (1, 5, 99), (1, 7, 5), (1, 7, 6), (1, None, 1),
    (2, 1, 3), (2, 3, 2), (2, 3, None), (2, 4, 5), (3, 1, 5), (None, 1, 1), (None, 2, 2),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = [(k, k, day and dt.date(2016, 1, day), item, place, 1, None) for k, (place, day, item) in enumerate(LINES)]
    products = [(k, name, None, None) for k, name in PRODUCTS]
    return spark.createDataFrame(lines, ORDER_LINES_SCHEMA), spark.createDataFrame(products, PRODUCTS_SCHEMA)


@pytest.mark.parametrize("support,confidence", [(0, 0), (0.2, 0.5), (0.3, 0.1)])
def test_rules_equal_going_through_each_step(tables, support, confidence):
    names = lambda place, day: {
        name for p, d, item in LINES for k, name in PRODUCTS if (p, d) == (place, day) and None not in (p, k, name) and k == item
    }
    days = {place: sorted({d for p, d, _ in LINES if p == place and d}) for place, _, _ in LINES}
    steps = [(names(place, a), names(place, b)) for place in days for a, b in pairwise(days[place])]
    n = len(steps)
    first, following = Counter(a for s, _ in steps for a in s), Counter(b for _, s in steps for b in s)
    together = Counter(pair for s in steps for pair in product(*s))
    expected = {
        (a, b): (k, k / n, k / first[a], k / first[a] / (following[b] / n))
        for (a, b), k in together.items()
        if k / n >= support and k / first[a] >= confidence
    }
    rows = next_order_rules(*tables, support, confidence).collect()
    got = {(r.first_product, r.next_product): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys() and got
    for rule, figures in expected.items():
        assert got[rule] == pytest.approx(figures)


def test_no_lines_give_no_rules(tables):
    lines, products = tables
    assert next_order_rules(lines.limit(0), products, 0.1, 0.1).collect() == []


def test_tasks_exchange_numbers_in_place_of_names(tables):
    plan = next_order_rules(*tables, 0.1, 0.1)._jdf.queryExecution().executedPlan().toString()
    (pairs,) = re.findall(r"FlatMapCoGroupsInArrow .*\[(first_product#.*?)\]", plan)
    assert all(column.endswith("L") for column in pairs.split(", "))  # 64-bit numbers


def test_no_task_gets_more_shares_when_rows_are_short(tables):
    plan = next_order_rules(*tables, 0.1, 0.1)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(share#\d+L, 4\), (\w+)", plan)
    assert dealt == ["REPARTITION_BY_NUM"] * 2  # these parts are never put together
