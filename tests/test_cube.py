"""The sales cube on a few sales rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from itertools import product

import pytest

from tillroll.operators.cube import POOLED_FLAGS, sales_cube

TYPES = "order_id long, order_date date, product_category string, property_state string, revenue decimal(18,2), quantity int"
JAN, FEB, NEXT = dt.date(2016, 1, 31), dt.date(2016, 2, 1), dt.date(2017, 1, 5)
# Copies, an order in several places, places known from lines without order id only, and missing values.
SALES = [
    (1, JAN, "Rugs", "Ohio", Decimal("2.50"), 1), (1, JAN, "Rugs", "Ohio", Decimal("2.50"), 1),
    (1, JAN, "Lamps", "Ohio", Decimal("1.00"), 2), (1, FEB, "Rugs", "Utah", None, None), (1, NEXT, "Rugs", "Ohio", Decimal("4.00"), 3),
    (2, JAN, "Rugs", "Ohio", Decimal("0.25"), 1), (2, None, "Rugs", None, Decimal("1.25"), 1), (2, None, None, None, None, 5),
    (3, FEB, None, "Utah", None, None), (3, FEB, "", "Utah", Decimal("9.99"), 1),
    (None, FEB, "Vases", "Iowa", Decimal("7.00"), 7), (None, JAN, "Rugs", "Ohio", Decimal("3.00"), 1), (None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def cube(spark):
    return sales_cube(spark.createDataFrame(SALES, TYPES))


def test_each_level_equals_going_through_the_rows(cube):
    expected = {}
    for pooled in product([False, True], repeat=4):
        for row in SALES:
            day = row[1]
            place = (day and day.year, day and day.month, row[2], row[3])
            key = (*(None if p else value for p, value in zip(pooled, place)), *pooled)
            expected.setdefault(key, []).append(row)
    total = lambda values: sum(known) if (known := [v for v in values if v is not None]) else None
    figures = {
        key: (total(r[4] for r in rows), total(r[5] for r in rows), sum(r[0] is not None for r in rows), len({r[0] for r in rows} - {None}))
        for key, rows in expected.items()
    }
    rows = cube.collect()
    got = {tuple(r[c] for c in [*POOLED_FLAGS, *POOLED_FLAGS.values()]): (r.revenue, r.quantity, r.transactions, r.orders) for r in rows}
    assert len(got) == len(rows) and got == figures


def test_no_sales_give_no_figures(spark):
    assert sales_cube(spark.createDataFrame([], TYPES)).collect() == []


def test_neither_measures_nor_texts_travel_with_order_ids(cube):
    plan = cube._jdf.queryExecution().executedPlan().toString()
    per_order = re.findall(r"HashAggregate\(keys=\[(order_id#.*?)\], functions=\[(.*?)\]", plan)
    assert per_order
    for keys, functions in per_order:
        assert functions == "" and len(re.findall(r"(?:product_category|property_state)#\d+L", keys)) == 2  # 64-bit numbers
