"""Tables that micro-batches write to: merged logs, old versions, repeated batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.streaming.tables import Snapshots, UpsertLog


@pytest.fixture()
def folder(scratch, request):
    path = os.path.join(scratch, "stream-tables", request.node.name)
    os.makedirs(path)
    return path


def _batch(spark, batch_id):
    """Keys batch_id to batch_id + 3, one of them null, with the batch that wrote them."""
    keys = F.when(F.col("id") % 5 != 4, F.col("id"))
    return spark.range(batch_id, batch_id + 4, 1, 1).select(keys.alias("key"), F.lit(batch_id).alias("value"))


def _expected(batches):
    return {key if key % 5 != 4 else None: batch_id for batch_id in range(batches) for key in range(batch_id, batch_id + 4)}


def _folders(path):
    return sorted(int(name.split("=")[1]) for name in os.listdir(path) if "=" in name)


def _read(spark, log):
    rows = log.read(spark).collect()
    found = {r.key: r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_merged_log_keeps_the_newest_rows(spark, folder):
    log = UpsertLog(f"{folder}/log", ["key"], merge_every=3)
    for batch_id in range(10):
        log.write(_batch(spark, batch_id), batch_id)
        assert _read(spark, log) == _expected(batch_id + 1)
    assert _folders(log.path) == [6, 7, 8, 9]
    assert _folders(f"{log.path}-merged") == [5, 8]


def test_batch_with_a_merge_can_be_repeated_after_a_restart(spark, folder):
    for batch_id in range(6):
        UpsertLog(f"{folder}/log", ["key"], merge_every=3).write(_batch(spark, batch_id), batch_id)
    again = UpsertLog(f"{folder}/log", ["key"], merge_every=3)
    for batch_id in range(5, 9):
        again.write(_batch(spark, batch_id), batch_id)
        assert _read(spark, again) == _expected(batch_id + 1)
    # What earlier runs wrote isn't this one's to remove.
    assert _folders(again.path) == list(range(9))


def test_old_versions_go_and_unfinished_ones_are_not_read(spark, folder):
    table = Snapshots(f"{folder}/table", keep=2)
    assert table.newest(spark) is None and table.read(spark, "key long").count() == 0
    for batch_id in range(5):
        table.write(_batch(spark, batch_id), batch_id)
        assert {r.value for r in table.read(spark).collect()} == {batch_id}
    assert _folders(table.path) == [3, 4]
    os.makedirs(f"{table.path}/version=5/_temporary")
    assert table.newest(spark) == 4


def test_an_empty_version_replaces_the_one_before(spark, folder):
    table = Snapshots(f"{folder}/table")
    table.write(_batch(spark, 0), 0)
    table.write(_batch(spark, 1).where("value > 1"), 1)
    assert table.read(spark).columns == ["key", "value"] and table.read(spark).count() == 0
