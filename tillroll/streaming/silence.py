"""Properties that stop ordering, reported while order lines stream in.

Each property keeps its order days in the state store, with a timer for the day on
which it will have been silent for too long. The timer runs on the lines' arrival
times, so it fires although the property itself sends nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.sources.tables import ORDER_LINES_SCHEMA

#: Order days from which a property has a usual rhythm.
LEAST_DAYS = 5
#: A silence is longer than so many usual gaps, and the days that a line may take to arrive.
GAPS, ARRIVAL_DAYS = 3, 2
#: How far lines may arrive out of order.
DISORDER = dt.timedelta(hours=1)

REPORT_SCHEMA = "property_id long, last_order_day date, reported_on date, usual_gap double"
_STATE_SCHEMA = "order_days binary, since int, reported int"
_EPOCH = dt.date(1970, 1, 1)
_DAY_MS = 86_400_000


def silent_from(order_days: np.ndarray) -> int | None:
    """The first day on which the rhythm of these order days (distinct, ascending) is missed."""
    if len(order_days) < LEAST_DAYS:
        return None
    span = int(order_days[-1] - order_days[0])
    return int(order_days[-1]) + ARRIVAL_DAYS + GAPS * span // (len(order_days) - 1) + 1


def _watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Brings one property up to date; days are counted from 1970.

    since is the day on which the latest known order day arrived, reported the last
    order day of the latest report.
    """
    held = state.getOption or (b"", 0, None)
    order_days, since, reported = np.frombuffer(held[0], np.int32), held[1], held[2]
    found = []

    def report_until(end: int | None) -> None:
        """Reports a silence that begins before the end day, with what was known by then."""
        nonlocal reported
        first = silent_from(order_days)
        if first is None or reported == order_days[-1] or (end is not None and max(first, since) >= end):
            return
        reported = int(order_days[-1])
        gap = (reported - int(order_days[0])) / (len(order_days) - 1)
        days = (_EPOCH + dt.timedelta(day) for day in (reported, max(first, since)))
        found.append((key[0], *days, gap))

    if state.hasTimedOut:
        report_until(None)
    else:
        seen = [frame[["load_day", "order_day"]].dropna().drop_duplicates() for frame in frames]
        if key[0] is None or pd.isna(key[0]):
            return
        arrived = pd.concat(seen).astype("int32")
        for day, rows in arrived.groupby("load_day"):
            report_until(int(day))
            known = np.union1d(order_days, rows["order_day"].to_numpy(np.int32))
            if len(known) > len(order_days):
                order_days, since = known, max(since, int(day))
    state.update((order_days.astype(np.int32).tobytes(), since, reported))
    first = silent_from(order_days)
    if first is not None and reported != order_days[-1]:
        end_of_day = (max(first, since) + 1) * _DAY_MS - 2
        state.setTimeoutTimestamp(max(end_of_day, state.getCurrentWatermarkMs() + 1))
    if found:
        yield pd.DataFrame(found, columns=["property_id", "last_order_day", "reported_on", "usual_gap"])


def start_silence_reports(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one row per property and last order day once the property misses its usual rhythm.

    On every day, what was loaded by its end counts. A property with at least
    LEAST_DAYS order days is silent when more than GAPS of its mean gaps and
    ARRIVAL_DAYS have passed since the last one. Later lines neither withdraw a report
    nor repeat it. Lines are expected in loaded_at order, give or take DISORDER. A day
    closes when lines of the next one arrive, or with close_day.
    """
    watched = (
        lines.where("order_date is not null or property_id is null")
        .withWatermark("loaded_at", f"{int(DISORDER.total_seconds())} seconds")
        .select(
            "property_id",
            "loaded_at",
            F.floor(F.unix_micros("loaded_at") / (_DAY_MS * 1000)).cast("int").alias("load_day"),
            F.unix_date("order_date").alias("order_day"),
        )
    )
    reports = watched.groupBy("property_id").applyInPandasWithState(
        _watch, REPORT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = reports.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(output)


def close_day(spark: SparkSession, folder: str, day: dt.date | None) -> None:
    """Writes a line without a property to a folder that the stream also reads: the day is over.

    Without a day, only makes the folder. Lines of later days still count afterwards.
    """
    rows = []
    if day is not None:
        midnight = dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc)
        rows = [(None, None, None, None, None, None, midnight + DISORDER - dt.timedelta(milliseconds=1))]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
