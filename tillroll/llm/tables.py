"""Intermediate tables, written to the cluster's shared folder and read back."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.workspace import run_folder

#: Folders that the running job wrote, by their names, which are unique.
_made: ContextVar[dict[str, str]] = ContextVar("made", default={})


def stored(rows: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """The same rows, read from a new Parquet folder, so that a lost executor costs no recomputation."""
    path = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    _made.get()[path.rsplit("/", 1)[1]] = path
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove(spark: SparkSession, name: str) -> None:
    """Removes a folder that this job wrote; any other name is left alone."""
    path = _made.get().pop(name, None)
    if path:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(table: DataFrame) -> None:
    """Removes a table that stored() returned to this job and that nothing reads any more."""
    for name in {file.rsplit("/", 2)[1] for file in table.inputFiles()}:
        _remove(table.sparkSession, name)


def stored_alone(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The rows that make() returns, stored, without the tables stored on the way to them."""
    outer, inner = _made.get(), {}
    token = _made.set(inner)
    try:
        result = stored(make(), purpose)
        *steps, last = inner
        outer[last] = inner[last]
        for name in steps:
            _remove(result.sparkSession, name)
    finally:
        _made.reset(token)
    return result
