"""What was on record when: versions of a trip, growth of incident counts, and one settled row per trip."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions.expressions import MICROS_PER_DAY, strict_date
from riskflow.plans.current import CURRENT_INCIDENTS_SQL, DEDUPE_TRIPS_SQL, current_incidents_of, dedupe_trips_of
from riskflow.schemas import DRIVER_COLUMNS, ENVIRONMENT_COLUMNS, TRIP_COLUMNS, VEHICLE_COLUMNS
from riskflow.session import output_dir
from riskflow.sources.tables import read_sources, read_table

TRIP_LEVEL_TABLE = "trip_level"


def trip_versions(trips: DataFrame) -> DataFrame:
    """Each trip's deliveries that changed something, with the time over which they held.

    A delivery counts as a version if any column but its arrival time differs from the delivery
    just before it, so copies and unchanged redeliveries make none. `changed` names the columns.
    """
    values = [c for c in TRIP_COLUMNS if c != "trip_id"]
    by_arrival = Window.partitionBy("trip_id").orderBy("received_at")
    before = trips.withColumn("_before", F.lag(F.struct(*values)).over(by_arrival))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = before.withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return versions.select(
        "trip_id",
        F.row_number().over(by_arrival).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
        "changed",
        *values,
    )


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was on record for every trip at any moment, and what each correction changed."""
    return trip_versions(read_table(spark, data_dir, "trips"))


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / MICROS_PER_DAY).cast("int"))


def incident_growth(trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents and damage of each trip month as they stood at the end of that month and each later one.

    Of an incident's reports, the last one in each calendar month holds from then until the month
    of its next report. These spans are counted per trip month first; only the counts are spread
    over the months they last.
    """
    dated = dedupe_trips_of(trips).select("trip_id", _month_number(strict_date("trip_date")).alias("trip_month"))
    monthly = incidents.withColumn("reported", _month_number(_utc_day(F.col("reported_at")))).groupBy("incident_id", "reported").agg(
        F.max_by(F.struct("trip_id", "damage_cost_usd"), "reported_at").alias("last")
    )
    following = F.lead("reported").over(Window.partitionBy("incident_id").orderBy("reported"))
    spans = monthly.select("reported", following.alias("next"), "last.*").join(dated.where("trip_month is not null"), "trip_id")
    newest = incidents.agg(_month_number(_utc_day(F.max("reported_at")))).scalar()
    counted = (
        spans.select(
            "trip_month",
            F.greatest(F.lit(0), F.col("reported") - F.col("trip_month")).alias("start"),
            F.when(F.col("next").isNotNull(), F.greatest(F.lit(0), F.col("next") - F.col("trip_month"))).alias("stop"),
            "damage_cost_usd",
        )
        .where("stop is null or start < stop")
        .groupBy("trip_month", "start", "stop")
        .agg(F.count("*").alias("incidents"), F.coalesce(F.sum("damage_cost_usd"), F.lit(0.0)).alias("damage"))
    )
    holds = (F.col("age") >= F.col("start")) & (F.col("stop").isNull() | (F.col("age") < F.col("stop")))
    grown = (
        counted.withColumn("last_age", F.greatest(F.lit(0), newest - F.col("trip_month")))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("last_age"))))
        .groupBy("trip_month", "age")
        .agg(F.sum(F.when(holds, F.col("incidents")).otherwise(0)).alias("incidents"), F.sum(F.when(holds, F.col("damage")).otherwise(0.0)).alias("damage"))
    )
    final = F.first("incidents").over(Window.partitionBy("trip_month").orderBy(F.desc("age")))
    return grown.select(
        F.floor(F.col("trip_month") / 12).cast("int").alias("year"),
        (F.col("trip_month") % 12 + 1).cast("int").alias("month"),
        F.col("age").cast("int"),
        "incidents",
        "damage",
        F.try_divide(F.col("incidents").cast("double"), final.cast("double")).alias("share"),
    )


def incident_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each trip month's incidents and damage grew with late reports and amendments."""
    return incident_growth(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "incidents"))


def _agreed(columns: list[str]) -> list[Column]:
    """Per group, each column's only non-NULL value; NULL where values differ."""
    return [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns]


def one_row_per_trip(tables: dict[str, DataFrame]) -> DataFrame:
    """The current row of every trip with its settled context and its incidents summed.

    Every side is reduced to one row per key before it is joined, so no join multiplies rows.
    Where the rows of one driver, vehicle or latest reading contradict each other, the value is NULL.
    """
    drivers = tables["drivers"].groupBy("driver_id").agg(*_agreed(DRIVER_COLUMNS))
    vehicles = tables["vehicles"].groupBy("vehicle_id").agg(*_agreed(VEHICLE_COLUMNS))
    readings = tables["environment"].where("trip_id is not null").groupBy("trip_id", "received_at").agg(*_agreed(ENVIRONMENT_COLUMNS))
    conditions = readings.groupBy("trip_id").agg(F.max_by(F.struct(*ENVIRONMENT_COLUMNS), "received_at").alias("_last")).select("trip_id", "_last.*")
    reported = current_incidents_of(tables["incidents"]).where("incident_type is not null and trip_id is not null")
    rank = F.array_position(F.array(F.lit("High"), F.lit("Medium"), F.lit("Low")), F.col("severity"))
    incidents = reported.groupBy("trip_id").agg(
        F.count("*").alias("incidents"),
        F.count_if("injury_reported").alias("injuries"),
        F.min_by("severity", F.when(rank > 0, rank)).alias("worst_severity"),
        F.coalesce(F.sum("damage_cost_usd"), F.lit(0.0)).alias("total_damage"),
    )
    trips = dedupe_trips_of(tables["trips"]).select(*TRIP_COLUMNS).withColumn("trip_date", strict_date("trip_date"))
    joined = trips.join(conditions, "trip_id", "left").join(incidents, "trip_id", "left").join(drivers, "driver_id", "left").join(vehicles, "vehicle_id", "left")
    return joined.select(
        *TRIP_COLUMNS, *DRIVER_COLUMNS, *VEHICLE_COLUMNS, *ENVIRONMENT_COLUMNS,
        F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.coalesce("injuries", F.lit(0)).alias("injuries"),
        "worst_severity",
        F.coalesce("total_damage", F.lit(0.0)).alias("total_damage"),
    )


def trip_level_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the one-row-per-trip view, in which trips, incidents and damage add up, and return it."""
    path = os.path.join(output_dir(spark), TRIP_LEVEL_TABLE)
    one_row_per_trip(read_sources(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_TRIP_DAY = "CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END"

_VALUES = ", ".join(c for c in TRIP_COLUMNS if c != "trip_id")

# One delivery per trip and arrival time; those that equal the delivery before them are dropped.
TRIP_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trips),
n AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at) AS i FROM d),
v AS (
  SELECT b.*, CASE WHEN a.trip_id IS NULL THEN [] ELSE list_filter([
    {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in TRIP_COLUMNS if c != "trip_id")}
  ], lambda x: x IS NOT NULL) END AS changed
  FROM n b LEFT JOIN n a ON a.trip_id = b.trip_id AND a.i = b.i - 1
)
SELECT trip_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       changed, {_VALUES}
FROM v WHERE i = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY trip_id ORDER BY received_at)
"""

# Replays the incident table at the end of every calendar month.
INCIDENT_DEVELOPMENT_SQL = f"""
WITH t AS (SELECT trip_id, year(d) * 12 + month(d) - 1 AS tm FROM (SELECT trip_id, {_TRIP_DAY} AS d FROM ({DEDUPE_TRIPS_SQL})) WHERE d IS NOT NULL),
i AS (SELECT DISTINCT *, year(reported_at) * 12 + month(reported_at) - 1 AS rm FROM incidents),
newest AS (SELECT max(rm) AS m FROM i),
months AS (SELECT unnest(generate_series((SELECT min(tm) FROM t), (SELECT greatest(max(tm), (SELECT m FROM newest)) FROM t))) AS m),
standing AS (
  SELECT months.m, i.incident_id, arg_max(struct_pack(trip := i.trip_id, damage := i.damage_cost_usd), i.reported_at) AS last
  FROM months JOIN i ON i.rm <= months.m GROUP BY months.m, i.incident_id
),
held AS (
  SELECT t.tm, s.m - t.tm AS age, count(*) AS incidents, coalesce(sum(s.last.damage), 0) AS damage
  FROM standing s JOIN t ON s.last.trip = t.trip_id
  WHERE s.m >= t.tm AND s.m <= greatest(t.tm, (SELECT m FROM newest)) GROUP BY ALL
),
grid AS (SELECT tm, unnest(generate_series(0, greatest(0, (SELECT m FROM newest) - tm))) AS age FROM (SELECT DISTINCT tm FROM held)),
filled AS (SELECT grid.tm, grid.age, coalesce(incidents, 0) AS incidents, coalesce(damage, 0.0) AS damage FROM grid LEFT JOIN held USING (tm, age))
SELECT CAST(tm // 12 AS INTEGER) AS year, CAST(tm % 12 + 1 AS INTEGER) AS month, CAST(age AS INTEGER) AS age, incidents, damage,
       incidents / nullif(last_value(incidents) OVER (PARTITION BY tm ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share
FROM filled
"""


def _only(columns: list[str]) -> str:
    return ", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in columns)


TRIP_LEVEL_TABLE_SQL = f"""
WITH d AS (SELECT driver_id, {_only(DRIVER_COLUMNS)} FROM drivers GROUP BY driver_id),
v AS (SELECT vehicle_id, {_only(VEHICLE_COLUMNS)} FROM vehicles GROUP BY vehicle_id),
e AS (
  SELECT trip_id, {_only(ENVIRONMENT_COLUMNS)}
  FROM (SELECT *, rank() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS r FROM environment) WHERE r = 1 GROUP BY trip_id
),
i AS (
  SELECT trip_id, count(*) AS incidents, count(*) FILTER (WHERE injury_reported) AS injuries,
         CASE WHEN bool_or(severity = 'High') THEN 'High' WHEN bool_or(severity = 'Medium') THEN 'Medium'
              WHEN bool_or(severity = 'Low') THEN 'Low' END AS worst_severity,
         coalesce(sum(damage_cost_usd), 0) AS total_damage
  FROM ({CURRENT_INCIDENTS_SQL}) WHERE incident_type IS NOT NULL GROUP BY trip_id
)
SELECT t.trip_id, t.driver_id, t.vehicle_id, {_TRIP_DAY} AS trip_date, {", ".join("t." + c for c in TRIP_COLUMNS[4:])},
       {", ".join(DRIVER_COLUMNS + VEHICLE_COLUMNS + ENVIRONMENT_COLUMNS)},
       coalesce(incidents, 0) AS incidents, coalesce(injuries, 0) AS injuries, worst_severity, coalesce(total_damage, 0) AS total_damage
FROM ({DEDUPE_TRIPS_SQL}) t LEFT JOIN d ON t.driver_id = d.driver_id LEFT JOIN v ON t.vehicle_id = v.vehicle_id
LEFT JOIN e ON t.trip_id = e.trip_id LEFT JOIN i ON t.trip_id = i.trip_id
"""
