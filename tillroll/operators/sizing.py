"""Broadcast a join side only after proving it is small.

A broadcast copies the whole side to every executor, so it is only safe for a
side whose size does not grow with the fact table. ``bounded_broadcast``
counts the rows first and hints a broadcast only under the bound. Above it,
the join is left to Spark's sort-merge join, where adaptive execution splits
skewed keys. The verdict is remembered per application, plan and input files,
so a dimension read by many reports is counted once, and again when it changes.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import shared_root

# About 100 MB for dimension rows of a few hundred bytes.
DEFAULT_BROADCAST_ROWS = 250_000

# Rows that one task groups: some tens of MB for rows of a few numbers.
TASK_ROWS = 250_000

_verdicts: dict[tuple, bool] = {}
_lock = threading.Lock()


def fits(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when the side has at most max_rows rows (counted once per plan and input files)."""
    key = (side.sparkSession.sparkContext.applicationId, side.semanticHash(), tuple(sorted(side.inputFiles())), max_rows)
    with _lock:
        known = _verdicts.get(key)
    if known is None:
        known = side.limit(max_rows + 1).count() <= max_rows
        with _lock:
            _verdicts[key] = known
    return known


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The side with a broadcast hint when it has at most max_rows rows."""
    return F.broadcast(side) if fits(side, max_rows) else side


def dealt_evenly(rows: DataFrame, *keys: str, most: int = TASK_ROWS) -> DataFrame:
    """The rows dealt by keys, or in turn without any, to tasks of about `most` rows each.

    Grouping by the keys then needs no further shuffle, and the memory of a task doesn't
    grow with the table. It suits keys of which most are rare: without it, every task that
    reads the table keeps a group for nearly each of its rows before it passes them on.
    """
    return rows.repartition(1 + rows.count() // most, *keys)


def materialize_bounded(
    side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Checkpoint a derived side once, then report whether it may be broadcast.

    Used for small tables computed from the fact (per-product statistics, for
    example): writing them once to the shared checkpoint folder means the fact
    is scanned once to build them, and the size check reads the written rows.
    """
    shared_root(side.sparkSession)
    saved = side.checkpoint(eager=True)
    small = saved.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(saved) if small else saved), small
