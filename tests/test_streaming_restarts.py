"""Streaming jobs stopped and restarted between arrivals reach the batch answer.

The order lines are split by loaded_at into three files that land one at a
time; after each landing the job runs until the input is used up and stops,
then starts again from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from duck import as_bag, run_sql
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_n
from tillroll.operators.shares import share_with_total_from_groups
from tillroll.operators.star import sales_rows
from tillroll.plans import quality, ranking, shares, streams
from tillroll.sources.tables import ORDER_LINES_SCHEMA, products, properties
from tillroll.streaming import jobs
from tillroll.streaming.silence import close_day, start_silence_reports
from tillroll.streaming.source import order_line_stream
from tillroll.streaming.tables import Snapshots, UpsertLog

CHUNKS = 3


def _chunks(small_dir):
    table = pq.read_table(os.path.join(small_dir, "order_details.parquet"))
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending")]))
    size = -(-table.num_rows // CHUNKS)
    return [table.slice(i * size, size) for i in range(CHUNKS)]


def _run_in_stages(folder, small_dir, start):
    """Land the chunks one by one; after each, start the job and let it finish."""
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i, chunk in enumerate(_chunks(small_dir)):
        pq.write_table(chunk, os.path.join(landing, f"lines-{i:03d}.parquet"))
        started = start(landing)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()


@pytest.fixture()
def folder(scratch, request):
    path = os.path.join(scratch, "restarts", request.node.name.translate({91: "-", 93: None}))
    os.makedirs(path)
    return path


def _stream(spark, landing):
    return order_line_stream(spark, landing, "*.parquet", max_files_per_trigger=1)


def test_enrichment_resumes(spark, small_dir, folder):
    out, ck = f"{folder}/out", f"{folder}/ck"
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_sales_enrichment(
            _stream(spark, landing), products(spark, small_dir), properties(spark, small_dir), out, ck
        ),
    )
    got = spark.read.parquet(out)
    _, expected = run_sql(small_dir, streams.STREAM_BUILD_SALES_SQL)
    assert as_bag(got.collect()) == as_bag(expected)


def test_first_copies_across_restarts(spark, small_dir, folder):
    out, ck = f"{folder}/out", f"{folder}/ck"
    _run_in_stages(
        folder, small_dir, lambda landing: jobs.start_first_copies(_stream(spark, landing), UpsertLog(out, ["line_id"]), ck)
    )
    got = jobs.first_copies(spark, UpsertLog(out, ["line_id"]))
    _, expected = run_sql(small_dir, quality.DEDUPE_ORDER_LINES_SQL)
    assert as_bag(got.collect()) == as_bag(expected)


def test_quarantine_and_clean_resume(spark, small_dir, folder):
    ck = f"{folder}/ck"
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_validation(
            _stream(spark, landing),
            products(spark, small_dir),
            properties(spark, small_dir),
            f"{folder}/clean",
            f"{folder}/quarantine",
            ck,
        ),
    )
    _, expected = run_sql(small_dir, quality.VALIDATE_ORDER_LINES_SQL)
    assert as_bag(spark.read.parquet(f"{folder}/quarantine").collect()) == as_bag(expected)
    failing = {(r.line_id, r.loaded_at) for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    clean = spark.read.parquet(f"{folder}/clean").collect()
    total = spark.read.parquet(os.path.join(small_dir, "order_details.parquet"))
    assert not any((r.line_id, r.loaded_at) in failing for r in clean)
    passing = total.count() - total.join(
        spark.read.parquet(f"{folder}/quarantine").select("line_id", "loaded_at"),
        ["line_id", "loaded_at"],
        "left_semi",
    ).count()
    assert len(clean) == passing


def test_running_share_report_resumes(spark, small_dir, folder):
    report = Snapshots(f"{folder}/report")
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_report_refresh(
            sales_rows(_stream(spark, landing), products(spark, small_dir)),
            ["product_category"],
            report,
            lambda groups: share_with_total_from_groups(groups, "product_category"),
            f"{folder}/ck",
        ),
    )
    expected = shares.share_by_category(spark, small_dir).drop("position")
    assert as_bag(report.read(spark).collect()) == as_bag(expected.collect())


def test_running_ranking_resumes(spark, small_dir, folder):
    report = Snapshots(f"{folder}/ranking")
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_report_refresh(
            sales_rows(_stream(spark, landing), products(spark, small_dir)),
            ["product_category", "product_name"],
            report,
            lambda measured: top_n(measured, "product_category", 3),
            f"{folder}/ck",
        ),
    )
    expected = ranking.top_products_per_category(spark, small_dir)
    got = report.read(spark).select(*expected.columns)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_keyed_totals_resume(spark, small_dir, folder):
    totals = UpsertLog(f"{folder}/totals", ["property_id", "order_date"])
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_keyed_totals(
            sales_rows(_stream(spark, landing), products(spark, small_dir)),
            ["property_id", "order_date"],
            jobs.revenue_and_lines(),
            totals,
            f"{folder}/ck",
        ),
    )
    _, expected = run_sql(small_dir, streams.STREAM_DAILY_REVENUE_BY_PROPERTY_SQL)
    assert as_bag(totals.read(spark).collect()) == as_bag(expected)


def test_closed_months_are_written_once(spark, small_dir, folder):
    out = f"{folder}/out"
    _run_in_stages(
        folder,
        small_dir,
        lambda landing: jobs.start_closed_months(
            sales_rows(_stream(spark, landing), products(spark, small_dir)), out, f"{folder}/ck"
        ),
    )
    months = spark.read.parquet(out)
    keys = [(r.month, r.product_category) for r in months.collect()]
    assert len(keys) == len(set(keys))
    assert months.count() > 0


def _line(line_id, loaded, order_date=dt.date(2016, 12, 30), quantity=1, order_id=1):
    """A made-up order line."""
    return (line_id, order_id, order_date, 1, 1, quantity, loaded)


def _land(landing, number, rows, written=None):
    """Writes a file that is a second younger than the one before, or of the given age."""
    os.makedirs(landing, exist_ok=True)
    names = ORDER_LINES_SCHEMA.names
    table = pa.table({n: [r[k] for r in rows] for k, n in enumerate(names)})
    kinds = {"quantity": pa.int32(), "loaded_at": pa.timestamp("us", "UTC")}
    table = pa.table({n: table[n].cast(kinds.get(n, table[n].type)) for n in names})
    path = os.path.join(landing, f"lines-{number:03d}.parquet")
    pq.write_table(table, path)
    # Streams take files in the order of these times; files written at once may share one.
    seconds = 1_500_000_000 + (number if written is None else written)
    os.utime(path, (seconds, seconds))


def _at(day, hour=0):
    return dt.datetime(2017, 1, day, hour, tzinfo=dt.timezone.utc)


def test_first_copies_are_earliest_and_a_repeated_batch_adds_nothing(spark, folder):
    landing, table = f"{folder}/landing", UpsertLog(f"{folder}/firsts", ["line_id"])
    run = lambda: jobs.start_first_copies(_stream(spark, landing), table, f"{folder}/ck").awaitTermination()
    _land(landing, 0, [_line(1, _at(1, 5), quantity=50), _line(1, _at(1, 3), quantity=30)])
    run()
    _land(landing, 1, [_line(1, _at(1, 6), quantity=60), _line(2, _at(1, 7), quantity=70)])
    run()
    # The second batch ran but its end was not recorded, as when a job dies.
    for name in ("1", ".1.crc"):
        os.remove(f"{folder}/ck/commits/{name}")
    run()
    got = spark.read.parquet(table.path).collect()
    assert sorted((r.line_id, r.quantity) for r in got) == [(1, 30), (2, 70)]
    # An earlier copy that arrives last takes the place of the stored one.
    _land(landing, 2, [_line(1, _at(1, 1), quantity=10), _line(2, _at(1, 7), quantity=70), _line(3, _at(1, 9), quantity=90)])
    run()
    got = jobs.first_copies(spark, table).collect()
    assert sorted((r.line_id, r.quantity, r.loaded_at.hour) for r in got) == [(1, 10, 1), (2, 70, 7), (3, 90, 9)]


def test_first_copies_with_files_of_one_time(spark, folder):
    landing, table = f"{folder}/landing", UpsertLog(f"{folder}/firsts", ["line_id"])
    for number, day in enumerate((9, 1, 5)):
        _land(landing, number, [_line(1, _at(day), quantity=day)], written=0)
    jobs.start_first_copies(_stream(spark, landing), table, f"{folder}/ck").awaitTermination()
    assert [r.quantity for r in jobs.first_copies(spark, table).collect()] == [1]


def test_first_copies_hold_no_seen_lines_in_memory(spark, folder):
    landing, table = f"{folder}/landing", UpsertLog(f"{folder}/firsts", ["line_id"])
    for number, day in enumerate((5, 5, 1, 9)):
        _land(landing, number, [_line(1, _at(day), quantity=day), _line(10 + number, _at(day)), _line(None, _at(3))])
        query = jobs.start_first_copies(_stream(spark, landing), table, f"{folder}/ck")
        query.awaitTermination()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    log = spark.read.parquet(table.path).where("line_id = 1").collect()
    assert sorted((r.quantity, r.replaces) for r in log) == [(1, True), (5, False)]
    assert sorted(r.line_id or 0 for r in jobs.first_copies(spark, table).collect()) == [0, 1, 10, 11, 12, 13]


def test_late_bad_lines_are_quarantined(spark, small_dir, folder):
    landing = f"{folder}/landing"
    for number, day in enumerate((20, 1, 10)):
        _land(landing, number, [_line(number, _at(day), order_id=None)] * 2)
    for query in jobs.start_validation(
        _stream(spark, landing), products(spark, small_dir), properties(spark, small_dir),
        f"{folder}/clean", f"{folder}/bad", f"{folder}/ck",
    ):
        query.awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(f"{folder}/bad").collect()) == [0, 1, 2]


def test_days_close_and_are_corrected(spark, folder):
    landing, report = f"{folder}/landing", jobs.DayReport(f"{folder}/days")
    closed = lambda: sorted((r.load_day.day, r.lines) for r in report.closed.read(spark).collect())

    def run():
        days = _stream(spark, landing).withColumn("load_day", F.to_date("loaded_at"))
        jobs.start_load_days(days, [], [F.count("*").alias("lines")], report, f"{folder}/ck").awaitTermination()

    _land(landing, 0, [_line(1, _at(1)), _line(2, _at(2))])
    run()
    assert closed() == [(1, 1)]
    _land(landing, 1, [_line(3, _at(1)), _line(4, _at(9))])
    run()
    assert closed() == [(1, 2), (2, 1)]
    report.end_input(spark)
    assert closed() == [(1, 2), (2, 1), (9, 1)]


def test_silence_reports_resume(spark, small_dir, folder):
    closed = f"{folder}/closed"

    def start(landing):
        lines = _stream(spark, landing).unionByName(order_line_stream(spark, closed))
        return start_silence_reports(lines, f"{folder}/out", f"{folder}/ck")

    close_day(spark, closed, None)
    _run_in_stages(folder, small_dir, start)
    table = pq.read_table(os.path.join(small_dir, "order_details.parquet"))
    close_day(spark, closed, pc.max(table["loaded_at"]).as_py().date())
    start(f"{folder}/landing").awaitTermination()
    _, expected = run_sql(small_dir, streams.STREAM_SILENT_PROPERTIES_SQL)
    assert expected and as_bag(spark.read.parquet(f"{folder}/out").collect()) == as_bag(expected)


def test_a_silent_property_is_reported_once_by_others_lines(spark, folder):
    landing = f"{folder}/landing"
    lines = lambda property_id, days: [(k, 1, _at(k).date(), 1, property_id, 1, _at(k, 12)) for k in days]

    def reports():
        start_silence_reports(_stream(spark, landing), f"{folder}/out", f"{folder}/ck").awaitTermination()
        return [(r.property_id, r.last_order_day.day, r.reported_on.day, r.usual_gap) for r in spark.read.parquet(f"{folder}/out").collect()]

    _land(landing, 0, lines(1, range(1, 6)) + lines(2, range(1, 11)))
    assert reports() == []
    _land(landing, 1, lines(2, range(11, 14)))
    assert reports() == [(1, 5, 11, 1.0)]
    _land(landing, 2, lines(2, range(14, 20)))
    assert reports() == [(1, 5, 11, 1.0)]


def test_months_keep_lines_within_the_lateness(spark, small_dir, folder):
    landing = f"{folder}/landing"
    days = ((3, 1), (1, 31), (9, 1), (9, 2), (1, 5), (9, 3))
    dates = [dt.date(2016, month, day) for month, day in days]
    for number, day in enumerate(dates):
        _land(landing, number, [_line(number, _at(1 + number), order_date=day)])
    sales = sales_rows(_stream(spark, landing), products(spark, small_dir))
    jobs.start_closed_months(sales, f"{folder}/out", f"{folder}/ck").awaitTermination()
    got = sorted((r.month.month, r.lines) for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [(1, 1), (3, 1)]


@pytest.mark.parametrize(
    "job",
    [streams.stream_dedupe_order_lines, streams.stream_share_by_category, streams.stream_late_line_monitor],
)
def test_a_folder_of_files_reads_like_one_file(spark, small_dir, folder, job):
    for name in ("products", "properties"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    os.makedirs(f"{folder}/order_details.parquet")
    for k, chunk in enumerate(_chunks(small_dir)):
        pq.write_table(chunk, f"{folder}/order_details.parquet/part-{k}.parquet")
    want = job(spark, small_dir).collect()
    assert want and as_bag(job(spark, folder).collect()) == as_bag(want)
