"""Share-of-total reports: each group's measures as a share of the grand total.

Grouping runs with map-side partial aggregation, so a hot key (one product
holding a third of the lines) is combined inside each task before the shuffle.

Grand totals come from the grouped rows, never from a second pass over the
order lines. For groups from a dimension attribute (category, state, month)
the few grouped rows meet in one partition, where a window reads the totals
and the same partition numbers the report's rows. For a segment whose values
grow with the data, the totals are instead a scalar subquery over the grouped
rows that reuses the grouping's shuffle, and no partition ever holds all
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import percent_label
from tillroll.operators.measures import MEASURES, grand_totals, measure_aggs

TOTAL_LABEL = "Total"
DEFAULT_NAMES = ("rev_percentage", "qty_percentage", "txn_percentage")


def group_measures(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Revenue, quantity and transactions per group; null keys form groups."""
    return sales.groupBy(*keys).agg(*measure_aggs())


def _with_labels(rows: DataFrame, totals: dict[str, Column], names: Sequence[str]) -> DataFrame:
    """Add one percent label per measure right after that measure's column.

    Each total is computed once into a column of its own; the label refers to
    it several times, and a total written inline would be evaluated each time.
    """
    keys = [c for c in rows.columns if c not in MEASURES]
    with_totals = rows.select("*", *[totals[m].alias(f"_total_{m}") for m in MEASURES])
    labelled = []
    for measure, name in zip(MEASURES, names):
        labelled += [measure, percent_label(measure, f"_total_{measure}").alias(name)]
    return with_totals.select(*keys, *labelled)


def _window_totals(rows: DataFrame, only: Column | None = None) -> dict[str, Column]:
    """Totals over all rows of a small result, read through one window."""
    whole = Window.partitionBy()
    if only is None:
        return {m: F.sum(m).over(whole) for m in MEASURES}
    return {m: F.max(F.when(only, F.col(m))).over(whole) for m in MEASURES}


def _subquery_totals(grouped: DataFrame) -> dict[str, Column]:
    totals = grand_totals(grouped)
    return {m: totals.getField(m) for m in MEASURES}


def share_with_total(sales: DataFrame, key: str) -> DataFrame:
    """Per-value shares plus a grand-total row flagged by is_total.

    The key is shown as text with the null group labelled 'Total', the same
    label as the grand-total row; is_total tells them apart. The rollup's
    own total row supplies the denominators. An empty input gives no rows.
    """
    rolled = sales.rollup(key).agg(
        *measure_aggs(), (F.grouping(key) == 1).alias("is_total")
    )
    return _finish_with_total(rolled, key)


def share_with_total_from_groups(groups: DataFrame, key: str) -> DataFrame:
    """share_with_total over rows already holding the measures per key value."""
    grand = groups.agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("_groups"),
    ).where(F.col("_groups") > 0)
    rows = groups.select(key, *MEASURES, F.lit(False).alias("is_total")).unionByName(
        grand.select(
            F.lit(None).cast(groups.schema[key].dataType).alias(key),
            *MEASURES,
            F.lit(True).alias("is_total"),
        )
    )
    return _finish_with_total(rows, key)


def _finish_with_total(rows: DataFrame, key: str) -> DataFrame:
    totals = _window_totals(rows, only=F.col("is_total"))
    labelled = rows.withColumn(key, F.coalesce(F.col(key).cast("string"), F.lit(TOTAL_LABEL)))
    shared = _with_labels(labelled, totals, DEFAULT_NAMES)
    return shared.select(key, "is_total", *[c for c in shared.columns if c not in (key, "is_total")])


def share_without_total(
    sales: DataFrame,
    keys: Sequence[str | Column],
    names: Sequence[str] = DEFAULT_NAMES,
    *,
    bounded: bool = True,
) -> DataFrame:
    """Per-group shares of the grand totals, with no total row.

    bounded says the number of groups does not grow with the order lines.
    """
    grouped = group_measures(sales, keys)
    totals = _window_totals(grouped) if bounded else _subquery_totals(grouped)
    return _with_labels(grouped, totals, names)


def share_of_parent(
    counts: DataFrame, parent: str, measure: str, parent_measure: str
) -> DataFrame:
    """Add the parent group's total of a measure to each child row.

    Runs over grouped child rows (one per parent and child value), so each
    window partition holds one parent's children, not its order lines.
    """
    return counts.withColumn(parent_measure, F.sum(measure).over(Window.partitionBy(parent)))
