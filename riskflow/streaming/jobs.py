"""Stream jobs. Each runs to completion over what has arrived and can be restarted at any time.

Exactly-once comes from Spark's checkpointed offsets plus sinks that either
commit atomically (the file sink) or are idempotent per micro-batch
(`foreachBatch` writers that replace the batch's own partition or merge by key).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskflow.functions.expressions import MICROS_PER_DAY, strict_date
from riskflow.operators.current import latest_per_key
from riskflow.schemas import DRIVER_COLUMNS, SOURCES, VEHICLE_COLUMNS
from riskflow.session import checkpoint_dir
from riskflow.sources.landing import file_metrics, parse_source
from riskflow.sources.tables import read_table
from riskflow.streaming.feeds import feed, job_dirs, run_to_completion

LATE_AFTER_DAYS = 7
MS_PER_DAY = 86_400_000


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


# --- daily trip counts with a lateness cut-off --------------------------------------------

DAILY_SCHEMA = "trip_date date, trips bigint, speed_violations bigint"
DAILY_STATE = "trips bigint, speed_violations bigint, deadline_ms bigint"


def _daily_counts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep one day's running counts; emit them once the watermark passes the day's deadline."""
    if state.hasTimedOut:
        trips, speeding, _ = state.get
        state.remove()
        yield pd.DataFrame({"trip_date": [key[0]], "trips": [trips], "speed_violations": [speeding]})
        return
    trips, speeding, deadline = state.get if state.exists else (0, 0, None)
    for pdf in batches:
        trips += len(pdf)
        speeding += int(pdf["speed_violation"].eq(True).sum())
        deadline = int(pdf["deadline_ms"].iloc[0])
    state.update((trips, speeding, deadline))
    state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))
    return
    yield


def on_time(received_at: str = "received_at", day: str = "d") -> F.Column:
    """The trip day is valid and the row arrived within seven days after its end (24:00 UTC)."""
    deadline = (F.unix_date(F.col(day)).cast("bigint") + 1 + LATE_AFTER_DAYS) * MICROS_PER_DAY
    return F.col(day).isNotNull() & (F.unix_micros(F.col(received_at)) <= deadline)


def daily_trip_counts_stream(trips: DataFrame, jitter: str = "1 hour") -> tuple[DataFrame, DataFrame]:
    """(daily counts, late rows) streams from a trip feed.

    A day's counts are final once the arrival watermark passes the end of its
    acceptance period, so each day is emitted exactly once, in append mode.
    State per day is two counters and is dropped when the day is emitted.
    `jitter` is how far arrivals may be out of order across micro-batches.
    """
    # the watermark follows every arrival, late ones included, so days close on time
    dated = trips.withWatermark("received_at", jitter).withColumn("d", strict_date("trip_date"))
    counted = (
        dated.where(on_time())
        .withColumn("deadline_ms", (F.unix_date("d").cast("bigint") + 1 + LATE_AFTER_DAYS) * MS_PER_DAY)
        .select(F.col("d").alias("trip_date"), "speed_violation", "deadline_ms", "received_at")
    )
    daily = counted.groupBy("trip_date").applyInPandasWithState(
        _daily_counts, DAILY_SCHEMA, DAILY_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    late = trips.withColumn("d", strict_date("trip_date")).where(~on_time()).drop("d")
    return daily, late


def stream_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time trip and speeding counts from the trip feed; late rows set aside in their own table."""
    out, ck = job_dirs(spark, "daily_trip_counts", data_dir)
    daily, late = daily_trip_counts_stream(feed(spark, data_dir, "trips"))
    run_to_completion(daily.writeStream.format("parquet").option("path", os.path.join(out, "daily")), os.path.join(ck, "daily"))
    run_to_completion(late.writeStream.format("parquet").option("path", os.path.join(out, "late")), os.path.join(ck, "late"))
    return spark.read.parquet(os.path.join(out, "daily"))


# --- current-state trip table -------------------------------------------------------------

def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows as a partition of their own; the batch, run again, replaces only that."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_before(spark: SparkSession, batch_id: int, path: str) -> DataFrame | None:
    """What earlier micro-batches have written, or None."""
    stored = _try_read(spark, path)
    return None if stored is None else stored.where(F.col("batch_id") < batch_id)


def newer_rows(batch: DataFrame, batch_id: int, path: str, key: str, order_col: str) -> DataFrame:
    """The batch's latest row per key where it is newer than the stored one, which comes along as `_old`.

    Only the stored rows of keys in the batch are reduced to their latest.
    """
    latest = latest_per_key(batch, key, order_col)
    stored = read_before(batch.sparkSession, batch_id, path)
    if stored is None:
        return latest.withColumn("_old", F.lit(None).cast(latest.schema))
    keys = latest.select(F.col(key).alias("_key"))
    held = stored.select(*latest.columns).join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    old = latest_per_key(held, key, order_col).select(F.struct(*latest.columns).alias("_old"))
    both = latest.join(old, F.col(key).eqNullSafe(F.col(f"_old.{key}")), "left")
    return both.where(F.col("_old").isNull() | (F.col(order_col) > F.col(f"_old.{order_col}")))


def upsert_batch(batch: DataFrame, batch_id: int, path: str, key: str, order_col: str) -> None:
    """Append the rows of a micro-batch that are newer than the stored ones; a stop loses nothing."""
    write_batch(newer_rows(batch, batch_id, path, key, order_col).drop("_old"), batch_id, path)


def current_rows(spark: SparkSession, path: str, key: str, order_col: str) -> DataFrame:
    """The latest row per key of a table kept by `upsert_batch`."""
    return latest_per_key(spark.read.parquet(path).drop("batch_id"), key, order_col)


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current-state trip table up to date from the trip feed, exactly once across restarts."""
    out, ck = job_dirs(spark, "trip_upsert", data_dir)
    target = os.path.join(out, "trips_received")
    writer = feed(spark, data_dir, "trips").writeStream.foreachBatch(lambda b, i: upsert_batch(b, i, target, "trip_id", "received_at"))
    run_to_completion(writer, ck)
    return current_rows(spark, target, "trip_id", "received_at")


# --- enrichment with current dimensions ---------------------------------------------------


def enrich_trips_stream(trips: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Stream-static left joins of trip rows to driver and vehicle attributes (NULL keys match nothing)."""
    d = drivers.select(F.col("driver_id").alias("_d"), *DRIVER_COLUMNS)
    v = vehicles.select(F.col("vehicle_id").alias("_v"), *VEHICLE_COLUMNS)
    t = trips.select(
        "trip_id", "driver_id", "vehicle_id", "trip_date", "time_of_day", "distance_km", "duration_min",
        "route_risk_rating", "speed_violation", "received_at",
    )
    joined = t.join(d, t["driver_id"] == d["_d"], "left").join(v, F.col("vehicle_id") == v["_v"], "left")
    return joined.select(*t.columns[:9], *DRIVER_COLUMNS, *VEHICLE_COLUMNS, "received_at")


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip feed enriched on arrival with the current drivers and vehicles, appended per micro-batch."""
    out, ck = job_dirs(spark, "enrich_trips", data_dir)
    enriched = enrich_trips_stream(
        feed(spark, data_dir, "trips"), read_table(spark, data_dir, "drivers"), read_table(spark, data_dir, "vehicles")
    )
    run_to_completion(enriched.writeStream.format("parquet").option("path", out), ck)
    return spark.read.parquet(out)


# --- incidents matched to trips ------------------------------------------------------------

MATCH_WINDOW = "30 days"


def incident_trip_join_stream(incidents: DataFrame, trips: DataFrame, jitter: str = "1 hour") -> DataFrame:
    """Stream-stream inner join of incident reports and trip records of the same trip within 30 days.

    Both sides carry a watermark, and the time-range condition lets Spark drop
    buffered rows once no partner can arrive within the window, which bounds state.
    """
    i = incidents.select("incident_id", F.col("trip_id").alias("i_trip"), "reported_at", "severity", "damage_cost_usd")
    t = trips.select(F.col("trip_id").alias("t_trip"), "received_at", "driver_id", "vehicle_id")
    i = i.withWatermark("reported_at", jitter)
    t = t.withWatermark("received_at", jitter)
    cond = (
        (F.col("i_trip") == F.col("t_trip"))
        & (F.col("received_at") >= F.col("reported_at") - F.expr(f"INTERVAL {MATCH_WINDOW}"))
        & (F.col("received_at") <= F.col("reported_at") + F.expr(f"INTERVAL {MATCH_WINDOW}"))
    )
    return i.join(t, cond, "inner").select(
        "incident_id", F.col("i_trip").alias("trip_id"), "reported_at", "received_at", "driver_id", "vehicle_id",
        "severity", "damage_cost_usd",
    )


def stream_incident_trip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports matched to trip records of the same trip arriving within 30 days of each other."""
    out, ck = job_dirs(spark, "incident_trip_join", data_dir)
    joined = incident_trip_join_stream(feed(spark, data_dir, "incidents"), feed(spark, data_dir, "trips"))
    run_to_completion(joined.writeStream.format("parquet").option("path", out), ck)
    return spark.read.parquet(out)


# --- running totals per severity, amendments replacing earlier reports --------------------


def apply_severity_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch to the per-severity totals.

    An amended incident's earlier row is subtracted and its new one added. Every batch writes its
    own totals and incidents and reads only those of batches before it, so one that was stopped at
    any point gives the same result when it runs again.
    """
    totals_path, incidents_path = os.path.join(root, "totals"), os.path.join(root, "incidents_received")
    checkpoint_dir(batch.sparkSession)
    new = newer_rows(batch, batch_id, incidents_path, "incident_id", "reported_at").checkpoint()
    damage = lambda c: F.coalesce(F.col(c), F.lit(0.0)).alias("damage")
    changes = new.select("severity", F.lit(1).cast("bigint").alias("n"), damage("damage_cost_usd"))
    replaced = new.where("_old is not null").select("_old.severity", F.lit(-1).cast("bigint").alias("n"), (-damage("_old.damage_cost_usd")).alias("damage"))
    changes = changes.union(replaced)
    before = newest_totals(read_before(batch.sparkSession, batch_id, totals_path))
    if before is not None:
        changes = changes.union(before.select("severity", "incidents", "total_damage"))
    totals = changes.groupBy("severity").agg(F.sum("n").alias("incidents"), F.sum("damage").alias("total_damage")).where("incidents != 0")
    write_batch(totals.coalesce(1), batch_id, totals_path)
    write_batch(new.drop("_old"), batch_id, incidents_path)


def newest_totals(totals: DataFrame | None) -> DataFrame | None:
    """The totals of the newest batch; each batch has one row per severity."""
    if totals is None:
        return None
    return totals.where(F.col("batch_id") == F.lit(totals.agg(F.max("batch_id")).first()[0])).drop("batch_id")


def stream_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running incident count and damage per severity, amendments replacing earlier reports."""
    out, ck = job_dirs(spark, "severity_totals", data_dir)
    writer = feed(spark, data_dir, "incidents").writeStream.foreachBatch(lambda b, i: apply_severity_batch(b, i, out))
    run_to_completion(writer, ck)
    return newest_totals(spark.read.parquet(os.path.join(out, "totals")))


# --- alerts on severe incidents -------------------------------------------------------------


def raise_alerts(batch: DataFrame, batch_id: int, trips: DataFrame, root: str) -> None:
    """Append one alert for each incident whose first severe report is in this micro-batch.

    An incident that an earlier batch raised is left out, and a batch that is run again
    replaces its own alerts, so restarts neither lose nor repeat any.
    """
    severe = batch.where("severity = 'High' or injury_reported")
    first = severe.groupBy("incident_id").agg(F.min_by(F.struct("trip_id", "incident_type", "severity", "injury_reported"), "reported_at").alias("_report"), F.min("reported_at").alias("alerted_at"))
    raised = _try_read(batch.sparkSession, root)
    if raised is not None:
        first = first.join(raised.where(F.col("batch_id") < batch_id).select("incident_id"), "incident_id", "left_anti")
    new = first.select("incident_id", "alerted_at", "_report.*")
    # only the trips concerned are reduced to their current row
    concerned = trips.join(new.select("trip_id"), "trip_id", "left_semi")
    current = latest_per_key(concerned, "trip_id", "received_at").select("trip_id", "driver_id", "vehicle_id")
    alerts = new.join(current, "trip_id", "left").select(*new.columns, "driver_id", "vehicle_id", F.lit(batch_id).cast("bigint").alias("batch_id"))
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root)


def stream_severe_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per incident, as soon as a report rates it high or names an injury."""
    out, ck = job_dirs(spark, "severe_incident_alerts", data_dir)
    trips = read_table(spark, data_dir, "trips")
    writer = feed(spark, data_dir, "incidents").writeStream.foreachBatch(lambda b, i: raise_alerts(b, i, trips, out))
    run_to_completion(writer, ck)
    return spark.read.parquet(out).drop("batch_id")


# --- landing files ingested exactly once ---------------------------------------------------


def ingest_landing_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Stage the files of one micro-batch and log them; a re-run batch replaces its own output."""
    batch = batch.checkpoint()
    for source in SOURCES:
        staged = parse_source(batch, source).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            os.path.join(root, "staged", source)
        )
    log = file_metrics(batch, SOURCES).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        os.path.join(root, "ingestion_log")
    )


def stream_landing_ingest(spark: SparkSession, data_dir: str, source: str = "trips") -> DataFrame:
    """Newly landed files staged into typed per-source tables, each file exactly once; returns `source`."""
    out, ck = job_dirs(spark, "landing_ingest", data_dir)
    writer = feed(spark, data_dir, "landing_csv").writeStream.foreachBatch(lambda b, i: ingest_landing_batch(b, i, out))
    run_to_completion(writer, ck)
    return spark.read.parquet(os.path.join(out, "staged", source)).drop("batch_id")


_VALID_DAY = (
    "CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END"
)

STREAM_DAILY_TRIP_COUNTS_SQL = f"""
WITH t AS (SELECT *, {_VALID_DAY} AS d FROM trips)
SELECT d AS trip_date, count(*) AS trips, count(*) FILTER (WHERE speed_violation) AS speed_violations
FROM t WHERE d IS NOT NULL AND epoch_us(received_at) <= (CAST(d - DATE '1970-01-01' AS BIGINT) + 8) * 86400000000
GROUP BY d
"""

STREAM_ENRICH_TRIPS_SQL = """
SELECT t.trip_id, t.driver_id, t.vehicle_id, t.trip_date, t.time_of_day, t.distance_km, t.duration_min,
       t.route_risk_rating, t.speed_violation, d.driver_age, d.experience_years, d.fatigue_score, d.license_class,
       d.region, v.vehicle_age, v.maintenance_score, v.cargo_weight_compliance, v.vehicle_type, v.mileage, t.received_at
FROM trips t LEFT JOIN drivers d ON t.driver_id = d.driver_id LEFT JOIN vehicles v ON t.vehicle_id = v.vehicle_id
"""

STREAM_INCIDENT_TRIP_JOIN_SQL = """
SELECT i.incident_id, i.trip_id, i.reported_at, t.received_at, t.driver_id, t.vehicle_id, i.severity, i.damage_cost_usd
FROM incidents i JOIN trips t ON i.trip_id = t.trip_id
 AND t.received_at BETWEEN i.reported_at - INTERVAL 30 DAY AND i.reported_at + INTERVAL 30 DAY
"""

STREAM_SEVERITY_TOTALS_SQL = """
SELECT severity, count(*) AS incidents, coalesce(sum(damage_cost_usd), 0) AS total_damage
FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) AS rn FROM incidents)
WHERE rn = 1 GROUP BY severity
"""

STREAM_SEVERE_INCIDENT_ALERTS_SQL = """
WITH severe AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at) AS rn FROM incidents WHERE severity = 'High' OR injury_reported
), t AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM trips)
SELECT s.incident_id, s.reported_at AS alerted_at, s.trip_id, s.incident_type, s.severity, s.injury_reported, t.driver_id, t.vehicle_id
FROM severe s LEFT JOIN t ON s.trip_id = t.trip_id AND t.rn = 1 WHERE s.rn = 1
"""
