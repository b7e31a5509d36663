"""Structured Streaming jobs over arriving order lines.

Every job checkpoints its progress, so a stopped job started again with the
same checkpoint continues after the last committed batch: no input line is
lost or counted twice. Sinks are either Spark's file sink (exactly-once
appends) or batch-keyed writes from foreachBatch (see streaming.tables).

The trigger defaults to processing whatever input is available and stopping,
which suits scheduled runs; pass {"processingTime": "1 minute"} to keep a job
running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import quality
from tillroll.operators.measures import measure_aggs
from tillroll.operators.quality import ORDER_LINE_COLUMNS, with_reasons
from tillroll.operators.sizing import DEFAULT_BROADCAST_ROWS
from tillroll.operators.star import sales_rows
from tillroll.streaming.tables import Snapshots, UpsertLog

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


# --- enrichment ---------------------------------------------------------------------

def start_sales_enrichment(
    lines: DataFrame,
    products: DataFrame,
    properties: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every arriving line, joined to both dimensions, to a Parquet folder.

    The dimensions are static and joined by broadcast after a size check.
    """
    enriched = sales_rows(lines, products, properties, keep_line_keys=True)
    return _start(enriched.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, output)


# --- first copies --------------------------------------------------------------------

def start_first_copies(
    lines: DataFrame, output: UpsertLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each line id's earliest copy, across batches and restarts; read with first_copies.

    The output itself keeps the seen ids, so no task holds them in memory. A batch looks
    up only its own ids there, and writes a line if its id is new, or, marked as a
    replacement, if it is an earlier copy than the stored one. So the order in which
    files are taken doesn't matter. A batch run again after a failure looks at the
    batches before it and replaces its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts, earlier = quality.first_copies(batch.select(*ORDER_LINE_COLUMNS)), output.before(batch.sparkSession, batch_id)
        if earlier is None:
            output.write(firsts.withColumn("replaces", F.lit(False)), batch_id)
            return
        firsts = firsts.persist()
        try:
            ids, same = firsts.select(F.col("line_id").alias("_id")), F.col("line_id").eqNullSafe(F.col("_id"))
            if firsts.count() <= DEFAULT_BROADCAST_ROWS:
                ids = F.broadcast(ids)
            seen = earlier.join(ids, same).groupBy("_id").agg(F.min("loaded_at").alias("_seen"))
            brought = firsts.join(seen, same, "left").where("_seen is null or loaded_at < _seen")
            output.write(brought.select(*ORDER_LINE_COLUMNS, F.col("_seen").isNotNull().alias("replaces")), batch_id)
        finally:
            firsts.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def first_copies(spark: SparkSession, written: UpsertLog) -> DataFrame:
    """The order lines that start_first_copies has written: one row per line id.

    Only ids with a replacement, which are few, are compared across batches.
    """
    log = spark.read.parquet(written.path)
    replaced = log.where("replaces").select("line_id").distinct()
    settled = log.join(replaced, "line_id", "left_anti").select(*ORDER_LINE_COLUMNS)
    return settled.unionAll(written.newest(log.join(replaced, "line_id", "left_semi")).select(*ORDER_LINE_COLUMNS))


# --- validation ----------------------------------------------------------------------

def start_validation(
    lines: DataFrame,
    products: DataFrame,
    properties: DataFrame,
    clean_output: str,
    quarantine_output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Route failing lines, with reasons, to quarantine and the rest to clean.

    The clean table receives every passing row unchanged. Exact copies of a
    failing line share line_id and loaded_at and are quarantined once, however
    late they arrive; the state store holds the keys of failing lines only.
    """
    checked = with_reasons(lines, products, properties)
    clean = checked.where(F.size("reasons") == 0).select(*ORDER_LINE_COLUMNS)
    quarantine = (
        checked.where(F.size("reasons") > 0)
        .select("line_id", "loaded_at", "reasons")
        .dropDuplicates(["line_id", "loaded_at"])
    )
    return [
        _start(clean.writeStream.format("parquet"), f"{checkpoint}/clean", trigger, clean_output),
        _start(
            quarantine.writeStream.format("parquet"),
            f"{checkpoint}/quarantine",
            trigger,
            quarantine_output,
        ),
    ]


# --- running totals ------------------------------------------------------------------

def start_keyed_totals(
    rows: DataFrame,
    keys: Sequence[Column | str],
    aggs: Sequence[Column],
    totals: UpsertLog,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain aggregates per key in the state store and upsert changed keys.

    Each micro-batch emits only the keys it changed, with their new totals.
    """
    writer = rows.groupBy(*keys).agg(*aggs).writeStream.outputMode("update").foreachBatch(totals.write)
    return _start(writer, checkpoint, trigger)


def sales_measure_aggs() -> list[Column]:
    return measure_aggs()


def revenue_and_lines() -> list[Column]:
    return [
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    ]


def start_report_refresh(
    rows: DataFrame,
    keys: Sequence[str],
    report: Snapshots,
    build_report: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep totals per key in the state store and rewrite a report from them after each batch.

    For keys from a dimension: every batch gets the totals of all of them.
    """
    totals = rows.groupBy(*keys).agg(*sales_measure_aggs())

    def refresh(batch: DataFrame, batch_id: int) -> None:
        report.write(build_report(batch), batch_id)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(refresh), checkpoint, trigger)


# --- load days and order months -------------------------------------------------------

class DayReport:
    """Totals per load day, in two tables: all days so far, and those that are closed.

    A day closes when a line of a later one arrives, or when the input ends. An
    older line that still arrives corrects its day.
    """

    def __init__(self, path: str):
        self.days = Snapshots(f"{path}/all_days")
        self.closed = Snapshots(f"{path}/closed_days")

    def write(self, totals: DataFrame, batch_id: int) -> None:
        self.days.write(totals, batch_id)
        stored = self.days.read(totals.sparkSession, totals.schema)
        newest = stored.agg(F.max("load_day")).first()[0]
        self.closed.write(stored.where(F.col("load_day") < F.lit(newest)), batch_id)

    def end_input(self, spark: SparkSession) -> None:
        """Close the days still open. More input may follow and is counted as before."""
        last = self.days.newest(spark)
        if last is not None:
            self.closed.write(self.days.read(spark), last)


def start_load_days(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    report: DayReport,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep totals per load_day (and keys) and write each day when it closes.

    The state holds one row per day and key, so no line is too late.
    """
    totals = rows.groupBy("load_day", *keys).agg(*aggs)
    return _start(totals.writeStream.outputMode("complete").foreachBatch(report.write), checkpoint, trigger)


def start_closed_months(
    sales: DataFrame,
    output: str,
    checkpoint: str,
    lateness_days: int = 45,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each (order month, category) revenue once its month is closed.

    No line up to lateness_days behind the newest order date is dropped: a month
    closes when an order month begins that many days after its end. Lines for a
    closed month are dropped.
    Months still open when the input ends are written when later input closes
    them.
    """
    dated = sales.where(F.col("order_date").isNotNull()).withColumn(
        "month_start", F.trunc("order_date", "month").cast("timestamp")
    )
    monthly = (
        dated.withWatermark("month_start", f"{lateness_days + 31} days")
        .groupBy("month_start", "product_category")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            F.to_date("month_start").alias("month"), "product_category", "revenue", "lines"
        )
    )
    return _start(monthly.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, output)
