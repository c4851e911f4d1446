"""Current-state tables and arrival monitoring over the trip, environment and incident feeds."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.expressions import MICROS_PER_DAY, days_after_date, strict_date
from riskflow.operators.current import latest_per_key
from riskflow.session import output_dir
from riskflow.sources.tables import read_sources, read_table

LATE_AFTER_DAYS = 7


def dedupe_trips_of(trips: DataFrame) -> DataFrame:
    return latest_per_key(trips, "trip_id", "received_at")


def current_incidents_of(incidents: DataFrame) -> DataFrame:
    return latest_per_key(incidents, "incident_id", "reported_at")


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per trip: the latest delivery wins and exact repeats collapse."""
    return dedupe_trips_of(read_table(spark, data_dir, "trips"))


def upsert_table(spark: SparkSession, updates: DataFrame, path: str, key: str, order_col: str) -> DataFrame:
    """Merge `updates` into the Parquet table at `path` (created when absent) and return its current rows.

    Only rows newer than what the table holds for their key are appended, so a small batch
    writes little, a repeated one nothing, and a crash leaves the stored rows as they were.
    The files thus keep earlier rows too; the current ones are the latest per key.
    """
    fresh = latest_per_key(updates, key, order_col)
    try:
        known = spark.read.parquet(path).select(F.col(key).alias("_key"), F.col(order_col).alias("_at"))
        fresh = fresh.join(known, F.col(key).eqNullSafe(F.col("_key")) & (F.col(order_col) <= F.col("_at")), "left_anti")
    except AnalysisException:
        pass  # no table yet
    fresh.write.mode("append").parquet(path)
    return latest_per_key(spark.read.parquet(path), key, order_col)


def current_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of a current-state table fed from the tables in `data_dir` (one per input folder)."""
    feed = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark), "current", feed, name)


def upsert_trips(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00+00:00") -> DataFrame:
    """Keep a current-state trip table: start from the rows received before `cutoff`, then merge the later ones.

    Merging a batch again, or batches in another order, changes nothing.
    """
    path = current_table_path(spark, data_dir, "trips")
    trips, early = read_table(spark, data_dir, "trips"), F.col("received_at") < F.lit(cutoff).cast("timestamp")
    dedupe_trips_of(trips.where(early)).write.mode("overwrite").parquet(path)
    return upsert_table(spark, trips.where(~early), path, "trip_id", "received_at")


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incident reports and amendments into the current-state incident table."""
    path = current_table_path(spark, data_dir, "incidents")
    return upsert_table(spark, read_table(spark, data_dir, "incidents"), path, "incident_id", "reported_at")


CONDITION_COLUMNS = ["weather_condition", "road_type", "visibility_score", "road_condition"]


def reconcile_environment(trips: DataFrame, environment: DataFrame) -> DataFrame:
    """Per trip_id with an issue: missing, orphan, conflict or repeated, with its environment row count.

    Environment rows are collapsed per trip first (row count and distinct
    condition tuples, NULL equal to NULL), then full-outer joined to the
    distinct trip ids.
    """
    env = environment.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("env_rows"),
        F.count_distinct(F.struct(*CONDITION_COLUMNS)).alias("variants"),
    )
    ids = trips.select("trip_id").distinct().withColumn("_known", F.lit(True))
    j = env.join(ids, env["trip_id"] == ids["trip_id"], "full_outer")
    trip_id = F.coalesce(ids["trip_id"], env["trip_id"])
    issue = (
        F.when(env["env_rows"].isNull(), F.lit("missing"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
        .when((F.col("env_rows") > 1) & (F.col("variants") > 1), F.lit("conflict"))
        .when(F.col("env_rows") > 1, F.lit("repeated"))
    )
    return (
        j.select(trip_id.alias("trip_id"), issue.alias("issue"), F.coalesce(F.col("env_rows"), F.lit(0)).alias("env_rows"))
        .where(F.col("issue").isNotNull())
    )


def environment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with no reading, readings for unknown trips, and repeated or conflicting readings."""
    t = read_sources(spark, data_dir, ("trips", "environment"))
    return reconcile_environment(t["trips"], t["environment"])


def _late(arrival: str, day: str) -> F.Column:
    # later than 24:00 UTC of the day plus seven days
    limit = (F.unix_date(F.col(day)).cast("bigint") + 1 + LATE_AFTER_DAYS) * MICROS_PER_DAY
    return F.unix_micros(F.col(arrival)) > limit


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip month: rows, rows arriving over seven days after the trip day, and the longest delay."""
    trips = read_table(spark, data_dir, "trips").withColumn("d", strict_date("trip_date")).where(F.col("d").isNotNull())
    return (
        trips.groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_late("received_at", "d")).alias("late_rows"),
            F.max(days_after_date("received_at", "d")).alias("max_delay_days"),
        )
        .orderBy("year", "month")
    )


def incident_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident type: how long after the trip day current incidents were reported."""
    t = read_sources(spark, data_dir, ("trips", "incidents"))
    trips = dedupe_trips_of(t["trips"]).select("trip_id", strict_date("trip_date").alias("d")).where(F.col("d").isNotNull())
    inc = current_incidents_of(t["incidents"]).select("trip_id", "incident_type", "reported_at")
    lag = inc.join(trips, "trip_id").withColumn("lag_days", days_after_date("reported_at", "d"))
    return lag.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 30).alias("reported_after_30d"),
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streamed source: rows, newest arrival, rows with an event day, and late rows.

    The event day of environment and incident rows is the least valid trip date
    of their trip, taken from one pre-aggregated (trip_id → day) table.
    """
    t = read_sources(spark, data_dir, ("trips", "environment", "incidents"))
    trips = t["trips"].withColumn("d", strict_date("trip_date"))
    trip_day = trips.where(F.col("d").isNotNull()).groupBy("trip_id").agg(F.min("d").alias("d"))

    def summary(df: DataFrame, source: str, arrival: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(arrival).alias("newest"),
            F.count(F.col("d")).alias("dated_rows"),
            F.count_if(F.col("d").isNotNull() & _late(arrival, "d")).alias("late_rows"),
        ).select(F.lit(source).alias("source"), "rows", "newest", "dated_rows", "late_rows")

    env = t["environment"].select("trip_id", "received_at").join(trip_day, "trip_id", "left")
    inc = t["incidents"].select("trip_id", "reported_at").join(trip_day, "trip_id", "left")
    return (
        summary(trips, "trips", "received_at")
        .unionByName(summary(env, "environment", "received_at"))
        .unionByName(summary(inc, "incidents", "reported_at"))
    )


_VALID_DAY = (
    "CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END"
)

DEDUPE_TRIPS_SQL = """
SELECT trip_id, driver_id, vehicle_id, trip_date, time_of_day, distance_km, duration_min, route_risk_rating,
       speed_violation, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM trips) WHERE rn = 1
"""

CURRENT_INCIDENTS_SQL = """
SELECT incident_id, trip_id, incident_type, severity, injury_reported, damage_cost_usd, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) AS rn FROM incidents) WHERE rn = 1
"""

ENVIRONMENT_RECONCILIATION_SQL = """
WITH env AS (
  SELECT trip_id, sum(n) AS env_rows, count(*) AS variants
  FROM (SELECT trip_id, weather_condition, road_type, visibility_score, road_condition, count(*) AS n
        FROM environment GROUP BY ALL)
  GROUP BY trip_id
), ids AS (SELECT DISTINCT trip_id FROM trips)
SELECT coalesce(ids.trip_id, env.trip_id) AS trip_id,
       CASE WHEN env.env_rows IS NULL THEN 'missing' WHEN ids.trip_id IS NULL THEN 'orphan'
            WHEN env.env_rows > 1 AND env.variants > 1 THEN 'conflict' ELSE 'repeated' END AS issue,
       coalesce(env.env_rows, 0) AS env_rows
FROM env FULL OUTER JOIN ids ON env.trip_id = ids.trip_id
WHERE env.env_rows IS NULL OR ids.trip_id IS NULL OR env.env_rows > 1
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH t AS (SELECT *, {_VALID_DAY} AS d FROM trips), v AS (
  SELECT *, CAST(d - DATE '1970-01-01' AS BIGINT) AS days FROM t WHERE d IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) > (days + 8) * 86400000000) AS late_rows,
       max((epoch_us(received_at) - days * 86400000000) / 86400000000.0) AS max_delay_days
FROM v GROUP BY year(d), month(d)
"""

INCIDENT_REPORT_LAG_SQL = f"""
WITH cur_t AS (
  SELECT trip_id, d FROM (SELECT trip_id, {_VALID_DAY} AS d, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn
                           FROM trips) WHERE rn = 1 AND d IS NOT NULL
), cur_i AS ({CURRENT_INCIDENTS_SQL}),
lag AS (
  SELECT i.incident_type,
         (epoch_us(i.reported_at) - CAST(t.d - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 AS lag_days
  FROM cur_i i JOIN cur_t t ON i.trip_id = t.trip_id
)
SELECT incident_type, count(*) AS incidents, avg(lag_days) AS avg_lag_days, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS reported_after_30d
FROM lag GROUP BY incident_type
"""

SOURCE_FRESHNESS_SQL = f"""
WITH t AS (SELECT *, {_VALID_DAY} AS d FROM trips),
day AS (SELECT trip_id, min(d) AS d FROM t WHERE d IS NOT NULL GROUP BY trip_id),
e AS (SELECT e.received_at AS arrival, day.d FROM environment e LEFT JOIN day ON e.trip_id = day.trip_id),
i AS (SELECT i.reported_at AS arrival, day.d FROM incidents i LEFT JOIN day ON i.trip_id = day.trip_id),
all_rows AS (
  SELECT 'trips' AS source, received_at AS arrival, d FROM t
  UNION ALL SELECT 'environment', arrival, d FROM e
  UNION ALL SELECT 'incidents', arrival, d FROM i
)
SELECT source, count(*) AS rows, max(arrival) AS newest, count(d) AS dated_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND epoch_us(arrival) > (CAST(d - DATE '1970-01-01' AS BIGINT) + 8) * 86400000000) AS late_rows
FROM all_rows GROUP BY source
"""
