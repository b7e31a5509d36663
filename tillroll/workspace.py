"""Where jobs keep the tables, checkpoints and stream state they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor can read it after another one
is lost. When the session does not name one, the session's warehouse folder is
used instead and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_PACKAGE = "tillroll"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, made known to Spark."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_" + _PACKAGE + "_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, unique across runs and sessions."""
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/{_PACKAGE}/{app}/{purpose}-{uuid.uuid4().hex[:12]}"
