"""The analytical table: every trip joined to its context, labelled, scored and dated.

Most reports read these rows. Building them is one lazy plan (scans, four left
joins, one projection), so each report prunes the columns it does not need.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.enrich import join_sources, with_date_parts, with_outcome
from riskflow.operators.scoring import TRIP_RISK_FEATURES, score
from riskflow.schemas import ANALYTICAL_COLUMNS, ANALYTICAL_SCHEMA, JOINED_COLUMNS, LABEL_COLUMN, RISK_COLUMNS
from riskflow.session import output_dir
from riskflow.sources.tables import read_sources

ANALYTICAL_TABLE = "fleet_risk_analytical"
FEATURE_TABLE = "risk_factor_summary"


def analytical_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The 42 analytical columns from the five source tables (fan-out and repeats kept)."""
    df = join_sources(tables["trips"], tables["drivers"], tables["vehicles"], tables["environment"], tables["incidents"])
    return with_scores(with_date_parts(df))


def with_scores(dated: DataFrame) -> DataFrame:
    """The analytical columns from the joined and dated ones: incident label and risk scores are added."""
    return score(with_outcome(dated), TRIP_RISK_FEATURES).select(*ANALYTICAL_COLUMNS)


def analytical_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytical_rows(read_sources(spark, data_dir))


def feature_matrix(analytical: DataFrame) -> DataFrame:
    """The twelve risk scores and the label of every analytical row (no aggregation)."""
    return analytical.select(*RISK_COLUMNS, LABEL_COLUMN)


def write_partitioned(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write Parquet under year=YYYY/month=MM.

    The month folder is zero-padded. Rows without a date land in the default
    partition. `dynamic=True` replaces only the months present in `df`; otherwise
    the whole table is replaced. Rows are rebalanced by month: adaptive execution
    merges small months and splits busy ones, so a month's folder holds files in
    proportion to its size rather than one file per task. Label and scores follow
    from the other columns, so they are left out of that shuffle and derived after it.
    """
    out = with_scores(df.select(*JOINED_COLUMNS, "year", "month").hint("rebalance", "year", "month"))
    (
        out.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_partitioned`, restoring column order and types; it may be empty."""
    return spark.read.schema(ANALYTICAL_SCHEMA).parquet(path).select(*ANALYTICAL_COLUMNS)


def store_analytical_table(analytical: DataFrame, root: str) -> str:
    """Replace the stored analytical table and the feature matrix beside it; return the table path."""
    table_path = os.path.join(root, ANALYTICAL_TABLE)
    write_partitioned(analytical, table_path)
    spark = analytical.sparkSession
    stored = read_partitioned(spark, table_path)
    feature_matrix(stored).write.mode("overwrite").parquet(os.path.join(root, FEATURE_TABLE))
    return table_path


def build_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical table from the source tables, store it, and return the stored rows."""
    root = output_dir(spark)
    path = store_analytical_table(analytical_frame(spark, data_dir), root)
    return read_partitioned(spark, path)


def rebuild_months(spark: SparkSession, data_dir: str, months=((2023, 1), (2024, 2))) -> DataFrame:
    """Recompute the analytical rows of the chosen (year, month) pairs and replace only those partitions.

    Other months, and the default partition of dateless rows, keep their files.
    The table is built in full first when it is not stored yet.
    """
    root = os.path.join(output_dir(spark), "months", hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12])
    path = os.path.join(root, ANALYTICAL_TABLE)
    if not _table_exists(spark, path):
        store_analytical_table(analytical_frame(spark, data_dir), root)
    wanted = None
    for y, m in months:
        c = (F.col("year") == int(y)) & (F.col("month") == int(m))
        wanted = c if wanted is None else wanted | c
    fresh = analytical_frame(spark, data_dir).where(wanted)
    write_partitioned(fresh, path, dynamic=True)
    held = {(r["year"], r["month"]) for r in fresh.select("year", "month").distinct().collect()}
    none = fresh.drop("year", "month").where("false")
    for year, month in sorted({(int(y), int(m)) for y, m in months} - held):
        # a dynamic overwrite never touches a month without rows, so it is replaced by an empty one
        none.write.mode("overwrite").parquet(os.path.join(path, f"year={year}", f"month={month:02d}"))
    return read_partitioned(spark, path).where(wanted)


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def risk_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature matrix of the analytical rows and return it."""
    path = os.path.join(output_dir(spark), FEATURE_TABLE)
    feature_matrix(analytical_frame(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def join_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 enriched trip columns, before labelling and scoring."""
    t = read_sources(spark, data_dir)
    return join_sources(t["trips"], t["drivers"], t["vehicles"], t["environment"], t["incidents"])


def trip_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched trip row with its twelve risk scores."""
    return analytical_frame(spark, data_dir).select("trip_id", *RISK_COLUMNS)


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytical rows per year and month; dateless rows are not counted."""
    return (
        analytical_frame(spark, data_dir)
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year", "month")
    )


# DuckDB statement of the analytical rows over the five source tables, used as a
# CTE by the reference SQL of the reports.
ANALYTICAL_CTE = """
joined AS (
  SELECT t.trip_id, t.driver_id, t.vehicle_id, t.trip_date, t.time_of_day, t.distance_km,
         t.duration_min, t.route_risk_rating, t.speed_violation,
         d.driver_age, d.experience_years, d.fatigue_score, d.license_class, d.region,
         v.vehicle_age, v.maintenance_score, v.cargo_weight_compliance, v.vehicle_type, v.mileage,
         e.weather_condition, e.road_type, e.visibility_score, e.road_condition,
         i.incident_type, i.severity, i.injury_reported, i.damage_cost_usd
  FROM trips t
  LEFT JOIN drivers d ON t.driver_id = d.driver_id
  LEFT JOIN vehicles v ON t.vehicle_id = v.vehicle_id
  LEFT JOIN environment e ON t.trip_id = e.trip_id
  LEFT JOIN incidents i ON t.trip_id = i.trip_id
),
analytical AS (
  SELECT trip_id, driver_id, vehicle_id,
         CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END AS trip_date,
         time_of_day, distance_km, duration_min, route_risk_rating, speed_violation,
         driver_age, experience_years, fatigue_score, license_class, region,
         vehicle_age, maintenance_score, cargo_weight_compliance, vehicle_type, mileage,
         weather_condition, road_type, visibility_score, road_condition,
         incident_type, severity, injury_reported, damage_cost_usd,
         CAST(incident_type IS NOT NULL AS INTEGER) AS had_incident,
         CAST(CASE WHEN driver_age < 25 THEN 8 WHEN driver_age > 55 THEN 6 ELSE 3 END AS INTEGER) AS risk_driver_age,
         round_even(10 - CAST(CASE WHEN experience_years < 0 THEN 0 WHEN experience_years > 10 THEN 10
                                   ELSE experience_years END AS DOUBLE), 2) AS risk_experience,
         CAST(fatigue_score AS DOUBLE) AS risk_fatigue,
         round_even(CASE WHEN CAST(vehicle_age AS DOUBLE) / 20 * 10 < 0 THEN 0.0
                         WHEN CAST(vehicle_age AS DOUBLE) / 20 * 10 > 10 THEN 10.0
                         ELSE CAST(vehicle_age AS DOUBLE) / 20 * 10 END, 2) AS risk_vehicle_age,
         round_even(10 - maintenance_score, 2) AS risk_maintenance,
         CAST(CASE WHEN cargo_weight_compliance IS NULL OR cargo_weight_compliance THEN 0 ELSE 8 END AS INTEGER) AS risk_cargo,
         CAST(CASE weather_condition WHEN 'Clear' THEN 1 WHEN 'Windy' THEN 3 WHEN 'Rainy' THEN 6
              WHEN 'Foggy' THEN 7 WHEN 'Snowy' THEN 8 WHEN 'Stormy' THEN 10 ELSE 5 END AS DOUBLE) AS risk_weather,
         CAST(CASE road_type WHEN 'Highway' THEN 4 WHEN 'Urban' THEN 5 WHEN 'Rural' THEN 6
              WHEN 'Coastal' THEN 7 WHEN 'Mountain' THEN 9 ELSE 5 END AS DOUBLE) AS risk_road_type,
         round_even(10 - visibility_score, 2) AS risk_visibility,
         CAST(CASE WHEN speed_violation IS NULL OR speed_violation THEN 9 ELSE 1 END AS INTEGER) AS risk_speed,
         CAST(route_risk_rating AS DOUBLE) AS risk_route,
         CAST(CASE time_of_day WHEN 'Morning' THEN 3 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 6
              WHEN 'Night' THEN 9 ELSE 5 END AS DOUBLE) AS risk_time_of_day
  FROM joined
),
analytical_dated AS (
  SELECT *, CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month
  FROM analytical
)
"""


def with_analytical(select_sql: str) -> str:
    """Reference SQL: `select_sql` over the CTE `analytical_dated`."""
    return "WITH " + ANALYTICAL_CTE.strip() + "\n" + select_sql


BUILD_ANALYTICAL_TABLE_SQL = with_analytical("SELECT " + ", ".join(ANALYTICAL_COLUMNS) + " FROM analytical_dated")

PARTITION_COUNTS_SQL = with_analytical(
    "SELECT year, month, count(*) AS row_count FROM analytical_dated WHERE year IS NOT NULL GROUP BY year, month"
)

RISK_FACTOR_SUMMARY_SQL = with_analytical(
    "SELECT " + ", ".join(RISK_COLUMNS + [LABEL_COLUMN]) + " FROM analytical_dated"
)

JOIN_SOURCES_SQL = "WITH " + ANALYTICAL_CTE.strip() + "\nSELECT * FROM joined"

TRIP_RISK_SCORES_SQL = with_analytical("SELECT trip_id, " + ", ".join(RISK_COLUMNS) + " FROM analytical_dated")

REBUILD_MONTHS_SQL = with_analytical(
    "SELECT " + ", ".join(ANALYTICAL_COLUMNS) + " FROM analytical_dated"
    " WHERE (year = 2023 AND month = 1) OR (year = 2024 AND month = 2)"
)
