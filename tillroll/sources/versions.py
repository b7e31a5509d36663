"""Stored tables that a job replaces step by step, each step once."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import write_parquet

_LOG_SCHEMA = "step int, label string, folder string"


class VersionedTable:
    """A table whose versions go to folders of their own, with a log that names them in order.

    A version counts once the log names it. So readers never see half a version, and a
    step that failed can simply be repeated. Older versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def steps(self) -> list[Row]:
        """The log, oldest step first; it has one row per step."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/log").orderBy("step").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def read(self) -> DataFrame:
        """The newest version."""
        steps = self.steps()
        if not steps:
            raise ValueError(f"no table in {self.path}")
        return self.spark.read.parquet(f"{self.path}/{steps[-1]['folder']}")

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Makes the rows the newest version, known by the label."""
        step = len(self.steps())
        folder = f"versions/{step}-{uuid.uuid4().hex[:12]}"
        stored = write_parquet(rows, f"{self.path}/{folder}")
        entry = self.spark.createDataFrame([(step, label, folder)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return stored
