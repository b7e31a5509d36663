"""Tables that micro-batches write to, safe against re-run batches.

After a failure Structured Streaming re-runs the last batch with the same id,
so every write here is keyed by the batch id and replaces that batch's folder:
a repeated batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
VERSION = "version"


def _located(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that a path lies in, and the path as that takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


class BatchFolders:
    """Subfolders named by batch ids, each written whole by its batch.

    Only folders that this object made are ever removed; those of earlier runs stay.
    """

    def __init__(self, path: str, column: str):
        self.path, self.column = path.rstrip("/"), column
        self._made: set[int] = set()

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{self.column}={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        files, place = _located(rows.sparkSession, self.folder(batch_id))
        if not files.exists(place):
            self._made.add(batch_id)
        rows.write.mode("overwrite").parquet(self.folder(batch_id))

    def newest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest batch id, or the newest before another, whose folder Spark has marked as complete."""
        files, place = _located(spark, self.path)
        if not files.exists(place):
            return None
        names = [entry.getPath().getName().split("=") for entry in files.listStatus(place)]
        ids = sorted((int(name[1]) for name in names if name[0] == self.column), reverse=True)
        for batch_id in ids:
            if (before is None or batch_id < before) and files.exists(_located(spark, f"{self.folder(batch_id)}/_SUCCESS")[1]):
                return batch_id
        return None

    def remove(self, spark: SparkSession, before: int) -> None:
        """Removes the folders that this object made for earlier batches."""
        for batch_id in [made for made in self._made if made < before]:
            files, place = _located(spark, self.folder(batch_id))
            files.delete(place, True)
            self._made.remove(batch_id)


class UpsertLog:
    """A keyed table kept as a log of upserts and read as the newest row per key.

    Each batch writes the rows whose keys changed into its own partition.
    Reading keeps, for every key, the row of the highest batch id. Null key
    values form keys of their own.

    With merge_every, the newest rows are put together after every so many batches, and
    reading takes them and the later batches only. What one merge replaces is removed at
    the next, so a reader has that long to finish, and a repeated batch finds all it needs.
    """

    def __init__(self, path: str, keys: Sequence[str], merge_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge_every = merge_every
        self._batches = BatchFolders(self.path, BATCH)
        self._merged = BatchFolders(f"{self.path}-merged", VERSION)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._batches.write(rows, batch_id)
        if self.merge_every and (batch_id + 1) % self.merge_every == 0:
            self._merge(rows.sparkSession, batch_id)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows that earlier batches wrote; None before the first."""
        if self._batches.newest(spark, before=batch_id) is None:
            return None
        return self._since(spark, self._merged.newest(spark, before=batch_id)).where(F.col(BATCH) < batch_id)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        last = self._merged.newest(spark, before=batch_id)
        self._merged.write(self.newest(self._since(spark, last)), batch_id)
        if last is not None:
            self._batches.remove(spark, last + 1)
            self._merged.remove(spark, last)

    def _since(self, spark: SparkSession, merged: int | None) -> DataFrame:
        """The rows of a merge, if any, and of all later batches."""
        log = spark.read.parquet(self.path)
        if merged is None:
            return log
        rows = spark.read.parquet(self._merged.folder(merged)).withColumn(BATCH, F.lit(merged))
        return log.where(F.col(BATCH) > merged).unionByName(rows)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        try:
            log = self._since(spark, self._merged.newest(spark))
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        return self.newest(log)

    def newest(self, log: DataFrame) -> DataFrame:
        """The newest of the given rows of the log for every key."""
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        newest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
        )
        return newest.select(*self.keys, *[F.col("_row").getField(c).alias(c) for c in values])


class Snapshots:
    """A table rewritten whole after each batch; readers see the newest complete version.

    The last `keep` versions of a run stay, so a reader has that many batches to finish.
    """

    def __init__(self, path: str, keep: int = 10):
        self.path = path.rstrip("/")
        self.keep = keep
        self._versions = BatchFolders(self.path, VERSION)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._versions.write(rows, batch_id)
        self._versions.remove(rows.sparkSession, batch_id - self.keep + 1)

    def newest(self, spark: SparkSession) -> int | None:
        """The batch id of the newest version; None before the first."""
        return self._versions.newest(spark)

    def read(self, spark: SparkSession, schema: str | T.StructType | None = None) -> DataFrame:
        """The newest version; without one, no rows of the given schema."""
        newest = self.newest(spark)
        if newest is not None:
            return spark.read.parquet(self._versions.folder(newest))
        if schema is None:
            raise ValueError(f"no version in {self.path}")
        return spark.createDataFrame([], schema)
