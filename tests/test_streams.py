"""Stream jobs: final results equal their batch definitions, and restarts neither lose nor repeat rows."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskflow.plans.current import DEDUPE_TRIPS_SQL
from riskflow.streaming import jobs
from riskflow.streaming.feeds import feed, run_to_completion
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_over

CASES = [
    ("stream_daily_trip_counts", jobs.stream_daily_trip_counts, jobs.STREAM_DAILY_TRIP_COUNTS_SQL),
    ("stream_trip_upsert", jobs.stream_trip_upsert, DEDUPE_TRIPS_SQL),
    ("stream_enrich_trips", jobs.stream_enrich_trips, jobs.STREAM_ENRICH_TRIPS_SQL),
    ("stream_incident_trip_join", jobs.stream_incident_trip_join, jobs.STREAM_INCIDENT_TRIP_JOIN_SQL),
    ("stream_severity_totals", jobs.stream_severity_totals, jobs.STREAM_SEVERITY_TOTALS_SQL),
    ("stream_severe_incident_alerts", jobs.stream_severe_incident_alerts, jobs.STREAM_SEVERE_INCIDENT_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())


@pytest.fixture(scope="module")
def parted_dir(spark):
    """The small tables, each stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="parted-")
    for table in ("trips", "drivers", "vehicles", "incidents", "landing_csv"):
        spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{table}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


PARTED = [
    "stream_daily_trip_counts",
    "stream_enrich_trips",
    "stream_incident_trip_join",
    "stream_severe_incident_alerts",
    "stream_severity_totals",
    "stream_trip_upsert",
]


@pytest.mark.parametrize("name", PARTED)
def test_stream_reads_tables_stored_as_folders(spark, parted_dir, name):
    job, sql = {n: (job, sql) for n, job, sql in CASES}[name]
    assert_same_rows(job(spark, parted_dir), duck_over(os.path.join(data_root(), "sf0.001")).execute(sql).fetchall())


def _split_feed(spark, src_dir, table, parts):
    """Lay the rows of a table out as several arrival files in a fresh folder, oldest first."""
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    order = "received_at" if "received_at" in rows.columns else "reported_at"
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    staging = os.path.join(tempfile.mkdtemp(prefix="feed-stage-"), "parts")
    ranked.write.partitionBy("_part").parquet(staging)
    return folder, staging, rows.columns


def test_trip_upsert_survives_restarts(spark, sf_dir, duck):
    folder, staging, cols = _split_feed(spark, sf_dir, "trips", 3)
    target = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "trips_current")
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    for part in (1, 2, 3):
        # each part arrives as a new file, then the job is started again from its checkpoint
        spark.read.parquet(os.path.join(staging, f"_part={part}")).select(*cols).coalesce(1).write.parquet(
            os.path.join(folder, f"trips_{part}.parquet")
        )
        stream = spark.readStream.schema(spark.read.parquet(os.path.join(sf_dir, "trips.parquet")).schema).option(
            "pathGlobFilter", "*.parquet"
        ).option("recursiveFileLookup", "true").parquet(folder)
        writer = stream.writeStream.foreachBatch(lambda b, i: jobs.upsert_batch(b, i, target, "trip_id", "received_at"))
        run_to_completion(writer, checkpoint)
    result = jobs.current_rows(spark, target, "trip_id", "received_at").select(*cols)
    assert_same_rows(result, duck.execute(DEDUPE_TRIPS_SQL).fetchall())


def _feed_in_parts(spark, sf_dir, table, parts, part_expr=None):
    """Write a table as `parts` arrival files in a fresh folder (oldest first) for a multi-batch stream."""
    rows = spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet"))
    if part_expr is None:
        order = "received_at" if "received_at" in rows.columns else "reported_at"
        part_expr = F.ntile(parts).over(Window.orderBy(order))
    ranked = rows.withColumn("_part", part_expr).cache()
    folder = tempfile.mkdtemp(prefix="feed-")
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"{table}_{part:02d}.parquet")
        )
    return folder


def _stream(spark, folder, table):
    from riskflow.streaming.feeds import table_schema

    return (
        spark.readStream.schema(table_schema(table))
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )


def test_daily_counts_over_many_batches(spark, sf_dir, duck):
    folder = _feed_in_parts(spark, sf_dir, "trips", 5)
    out = tempfile.mkdtemp(prefix="daily-")
    daily, late = jobs.daily_trip_counts_stream(_stream(spark, folder, "trips"))
    run_to_completion(daily.writeStream.format("parquet").option("path", f"{out}/daily"), f"{out}/ck-daily")
    run_to_completion(late.writeStream.format("parquet").option("path", f"{out}/late"), f"{out}/ck-late")
    assert_same_rows(spark.read.parquet(f"{out}/daily"), duck.execute(jobs.STREAM_DAILY_TRIP_COUNTS_SQL).fetchall())
    late_rows = spark.read.parquet(f"{out}/late").count()
    on_time = duck.execute(f"SELECT sum(trips) FROM ({jobs.STREAM_DAILY_TRIP_COUNTS_SQL})").fetchall()[0][0]
    assert late_rows + on_time == duck.execute("SELECT count(*) FROM trips").fetchall()[0][0]


def test_severity_totals_over_many_batches(spark, sf_dir, duck):
    folder = _feed_in_parts(spark, sf_dir, "incidents", 4)
    out = tempfile.mkdtemp(prefix="severity-")
    for attempt in range(2):
        # the second start finds nothing new: totals must not change
        writer = _stream(spark, folder, "incidents").writeStream.foreachBatch(
            lambda b, i: jobs.apply_severity_batch(b, i, out)
        )
        run_to_completion(writer, f"{out}/ck")
        totals = jobs.newest_totals(spark.read.parquet(f"{out}/totals"))
        assert_same_rows(totals, duck.execute(jobs.STREAM_SEVERITY_TOTALS_SQL).fetchall())


def test_severity_batch_rerun_is_not_double_counted(spark, sf_dir, duck):
    out = tempfile.mkdtemp(prefix="severity-rerun-")
    incidents = spark.read.parquet(os.path.join(sf_dir, "incidents.parquet"))
    jobs.apply_severity_batch(incidents, 0, out)
    jobs.apply_severity_batch(incidents, 0, out)
    totals = jobs.newest_totals(spark.read.parquet(f"{out}/totals"))
    assert_same_rows(totals, duck.execute(jobs.STREAM_SEVERITY_TOTALS_SQL).fetchall())


@pytest.mark.parametrize("written", [0, 1])
def test_batches_stopped_while_writing_lose_nothing(spark, sf_dir, duck, monkeypatch, written):
    """The second of three batches stops before its first or second table is written, and is run again."""
    folder = _feed_in_parts(spark, sf_dir, "incidents", 3)
    parts = [spark.read.parquet(f"{folder}/incidents_{i:02d}.parquet") for i in (1, 2, 3)]
    out, write, left = tempfile.mkdtemp(prefix="stopped-"), jobs.write_batch, [written]

    def stop(df, batch_id, path):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        write(df, batch_id, path)

    jobs.apply_severity_batch(parts[0], 0, out)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, "write_batch", stop)
        jobs.apply_severity_batch(parts[1], 1, out)
    jobs.apply_severity_batch(parts[1], 1, out)
    jobs.apply_severity_batch(parts[2], 2, out)
    totals = jobs.newest_totals(spark.read.parquet(f"{out}/totals"))
    assert_same_rows(totals, duck.execute(jobs.STREAM_SEVERITY_TOTALS_SQL).fetchall())
    kept = jobs.current_rows(spark, f"{out}/incidents_received", "incident_id", "reported_at")
    assert kept.count() == spark.read.parquet(f"{sf_dir}/incidents.parquet").select("incident_id").distinct().count()


def test_alerts_over_many_batches_and_a_repeated_one(spark, sf_dir, duck):
    trips = spark.read.parquet(os.path.join(sf_dir, "trips.parquet"))
    incidents = spark.read.parquet(os.path.join(sf_dir, "incidents.parquet"))
    parts = incidents.withColumn("_part", F.ntile(4).over(Window.orderBy("reported_at", "incident_id"))).cache()
    out = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    for batch in (1, 2, 2, 3, 3, 4):
        jobs.raise_alerts(parts.where(F.col("_part") == batch).drop("_part"), batch, trips, out)
    assert_same_rows(spark.read.parquet(out).drop("batch_id"), duck.execute(jobs.STREAM_SEVERE_INCIDENT_ALERTS_SQL).fetchall())
