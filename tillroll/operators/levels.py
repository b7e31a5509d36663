"""Months in which a series moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a level lasts at least, and the price of a shift in units of the month-to-month noise.
LEAST_MONTHS, SHIFT_PRICE = 3, 3.0
SHIFTS_SCHEMA = "product_category string, month date, level_before double, level_after double"


def without_season(values: np.ndarray, calendar_months: np.ndarray) -> np.ndarray:
    """The values divided by their calendar month's share of the total, 1 being an average month."""
    by_month = np.bincount(calendar_months, weights=values, minlength=13)
    total = values.sum()
    index = 12 * by_month[calendar_months] / total if total else np.zeros(len(values))
    return np.where(index > 0, values / np.where(index > 0, index, 1), 0.0)


def cheapest_levels(values: np.ndarray) -> list[int]:
    """Where new levels begin in the cheapest split of the series.

    A split costs the squared distances to its levels' means and a price per shift. Of
    equally cheap ones, the one with fewest shifts counts. Every end is combined with
    every beginning of its last level, so the split is the best there is.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return []
    price = SHIFT_PRICE * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)]  # cost, shifts and start of the last level, per end
    slack = 1e-9 * max(squares[-1], 1e-300)  # costs this close are equal but for rounding
    for end in range(1, n + 1):
        found = (np.inf, 0, 0)
        for start in range(end - LEAST_MONTHS + 1):
            cost, shifts, _ = best[start]
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            option = (cost + spread + (price if start else 0.0), shifts + 1, start)
            if option[0] < found[0] - slack or (option[0] <= found[0] + slack and option[1] < found[1]):
                found = option
        best.append(found)
    shifts, at = [], best[n][2]
    while at:
        shifts.append(at)
        at = best[at][2]
    return shifts[::-1]


def level_shifts(monthly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Shifts per product_category, from its revenue per month (the month's first day).

    Months without revenue count as 0. A category is one short series, whatever its number of order lines.
    """
    months = pd.date_range(first.replace(day=1), last, freq="MS").date

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        revenue = dict(zip(rows["month"], rows["revenue"], strict=True))
        values = np.array([revenue.get(month, 0.0) for month in months])
        adjusted = without_season(values, np.array([month.month for month in months]))
        starts = cheapest_levels(adjusted)
        means = [part.mean() for part in np.split(adjusted, starts)]
        found = [(rows["product_category"].iloc[0], months[at], *means[k : k + 2]) for k, at in enumerate(starts)]
        return pd.DataFrame(found, columns=["product_category", "month", "level_before", "level_after"])

    series = monthly.where("product_category is not null").select("product_category", "month", F.col("revenue").cast("double").alias("revenue"))
    return series.groupBy("product_category").applyInPandas(find, SHIFTS_SCHEMA)
