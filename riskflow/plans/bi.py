"""Extracts for BI dashboards: summaries, incident detail, KPIs and CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions import round_half_even
from riskflow.plans.analysis import risk_correlations_of
from riskflow.plans.analytical import analytical_frame, read_partitioned, store_analytical_table, with_analytical
from riskflow.schemas import ANALYTICAL_COLUMNS, LABEL_COLUMN
from riskflow.session import output_dir

INCIDENT_DETAIL_COLUMNS = [
    "trip_id", "trip_date", "time_of_day", "distance_km", "duration_min", "driver_age",
    "experience_years", "fatigue_score", "vehicle_age", "maintenance_score", "weather_condition",
    "road_type", "visibility_score", "speed_violation", "incident_type", "severity",
    "injury_reported", "damage_cost_usd", "year", "month",
]


def _rate_pct(incidents: str, trips: str) -> F.Column:
    # one division of whole numbers, so that a tie such as 14.375 stays a tie
    return round_half_even(F.try_divide(F.col(incidents) * 100.0, F.col(trips).cast("double")), 2)


def weather_summary_of(analytical: DataFrame) -> DataFrame:
    """Per weather: trips, incidents, mean damage (2 decimals, 0 when none) and rate in percent."""
    g = (
        analytical.where(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(
            F.count("trip_id").alias("total_trips"),
            F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("total_incidents"),
            F.avg("damage_cost_usd").alias("avg_damage_cost"),
        )
    )
    return g.select(
        "weather_condition",
        "total_trips",
        "total_incidents",
        F.coalesce(round_half_even("avg_damage_cost", 2), F.lit(0.0)).alias("avg_damage_cost"),
        _rate_pct("total_incidents", "total_trips").alias("incident_rate_pct"),
    ).orderBy(F.desc("incident_rate_pct"), F.asc("weather_condition"))


def time_road_summary_of(analytical: DataFrame) -> DataFrame:
    """Per observed time of day and road type: trips, incidents and rate in percent."""
    g = (
        analytical.where(F.col("time_of_day").isNotNull() & F.col("road_type").isNotNull())
        .groupBy("time_of_day", "road_type")
        .agg(
            F.count("trip_id").alias("total_trips"),
            F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("total_incidents"),
        )
    )
    return g.withColumn("incident_rate_pct", _rate_pct("total_incidents", "total_trips")).orderBy(
        F.desc("incident_rate_pct"), F.asc("time_of_day"), F.asc("road_type")
    )


def incident_detail_of(analytical: DataFrame) -> DataFrame:
    """Every incident row, repeats included, with twenty descriptive columns."""
    return analytical.where(F.col(LABEL_COLUMN) == 1).select(*INCIDENT_DETAIL_COLUMNS)


KPI_ROWS = (
    ("Total Trips", "number"),
    ("Total Incidents", "number"),
    ("Overall Incident Rate", "percent"),
    ("Total Damage Cost (USD)", "currency"),
    ("Avg Damage Cost (USD)", "currency"),
    ("Injury Reported", "number"),
    ("High Severity Incidents", "number"),
    ("Speed Violation Rate", "percent"),
)


def kpi_summary_of(analytical: DataFrame) -> DataFrame:
    """Eight headline KPIs as (position, metric, value, format), computed in one aggregate."""
    inc = F.col(LABEL_COLUMN) == 1
    damage = F.when(inc, F.col("damage_cost_usd"))
    agg = analytical.agg(
        F.count(F.lit(1)).cast("double").alias("k1"),
        F.count_if(inc).cast("double").alias("k2"),
        round_half_even(F.try_divide(F.count_if(inc) * 100.0, F.count(F.lit(1)).cast("double")), 2).alias("k3"),
        round_half_even(F.coalesce(F.sum(damage), F.lit(0.0)), 0).alias("k4"),
        round_half_even(F.avg(damage), 0).alias("k5"),
        F.count_if(inc & F.col("injury_reported")).cast("double").alias("k6"),
        F.count_if(inc & (F.col("severity") == "High")).cast("double").alias("k7"),
        round_half_even(F.try_divide(F.count_if("speed_violation") * 100.0, F.count("speed_violation").cast("double")), 2).alias("k8"),
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(metric).alias("metric"),
            F.col(f"k{i + 1}").alias("value"),
            F.lit(fmt).alias("format"),
        )
        for i, (metric, fmt) in enumerate(KPI_ROWS)
    ]
    return agg.select(F.inline(F.array(*rows))).orderBy("position")


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather condition: trips, incidents, average damage and incident rate, highest rate first."""
    return weather_summary_of(analytical_frame(spark, data_dir))


def time_road_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time of day and road type: trips, incidents and incident rate in percent."""
    return time_road_summary_of(analytical_frame(spark, data_dir))


def incident_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row of the analytical table with twenty descriptive columns."""
    return incident_detail_of(analytical_frame(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight headline safety KPIs as (position, metric, value, format) rows."""
    return kpi_summary_of(analytical_frame(spark, data_dir))


# CSV export. Quotes double inside quoted fields; whitespace is kept as is; NULL is
# an empty field and an empty string a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write `df` as CSV with a header and return the number of data rows written.

    The count is observed during the write itself, so the data is computed once.
    `single_file` gathers a small extract into one file.
    """
    obs = Observation("csv_rows")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def query_to_csv(spark: SparkSession, query: str, path: str, single_file: bool = False) -> int:
    """Run a SQL query over the session's tables and views, write it as CSV with a header, return the rows."""
    return write_csv(spark.sql(query), path, single_file)


def export_analytical_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full analytical table as CSV and return the rows read back with their types."""
    analytical = analytical_frame(spark, data_dir)
    path = os.path.join(output_dir(spark), "exports", "fleet_risk_analytical")
    rows = write_csv(analytical, path)
    print(f"fleet_risk_analytical: {rows} rows written to {path}")
    return read_csv(spark, path, analytical.schema).select(*ANALYTICAL_COLUMNS)


EXTRACTS = ("fleet_risk_analytical", "risk_correlations", "weather_summary", "time_road_summary", "incident_detail", "kpi_summary")


def export_extracts(analytical: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write the six BI extracts of the stored analytical rows; return (extract, rows written)."""
    extracts = [
        ("fleet_risk_analytical", analytical, False),
        ("risk_correlations", risk_correlations_of(analytical), True),
        ("weather_summary", weather_summary_of(analytical), True),
        ("time_road_summary", time_road_summary_of(analytical), True),
        ("incident_detail", incident_detail_of(analytical), False),
        ("kpi_summary", kpi_summary_of(analytical), True),
    ]
    return [(name, write_csv(df, os.path.join(folder, name), single_file)) for name, df, single_file in extracts]


def export_bi_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the analytical table, write the six extracts from it, and report rows per extract."""
    root = output_dir(spark)
    stored = read_partitioned(spark, store_analytical_table(analytical_frame(spark, data_dir), root))
    counts = export_extracts(stored, os.path.join(root, "exports"))
    return spark.createDataFrame(counts, "extract string, rows bigint")


WEATHER_SUMMARY_SQL = with_analytical(
    """SELECT weather_condition, count(trip_id) AS total_trips, sum(had_incident) AS total_incidents,
       coalesce(round_even(avg(damage_cost_usd), 2), 0) AS avg_damage_cost,
       round_even(sum(had_incident) * 100.0::DOUBLE / count(trip_id), 2) AS incident_rate_pct
FROM analytical_dated WHERE weather_condition IS NOT NULL GROUP BY weather_condition
ORDER BY incident_rate_pct DESC, weather_condition"""
)

TIME_ROAD_SUMMARY_SQL = with_analytical(
    """SELECT time_of_day, road_type, count(trip_id) AS total_trips, sum(had_incident) AS total_incidents,
       round_even(sum(had_incident) * 100.0::DOUBLE / count(trip_id), 2) AS incident_rate_pct
FROM analytical_dated WHERE time_of_day IS NOT NULL AND road_type IS NOT NULL GROUP BY time_of_day, road_type
ORDER BY incident_rate_pct DESC, time_of_day, road_type"""
)

INCIDENT_DETAIL_SQL = with_analytical(
    "SELECT " + ", ".join(INCIDENT_DETAIL_COLUMNS) + " FROM analytical_dated WHERE had_incident = 1"
)

KPI_SUMMARY_SQL = with_analytical(
    """, k AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE had_incident = 1) AS inc,
         sum(damage_cost_usd) FILTER (WHERE had_incident = 1) AS dmg,
         avg(damage_cost_usd) FILTER (WHERE had_incident = 1) AS avg_dmg,
         count(*) FILTER (WHERE had_incident = 1 AND injury_reported) AS inj,
         count(*) FILTER (WHERE had_incident = 1 AND severity = 'High') AS high,
         count(*) FILTER (WHERE speed_violation) * 100.0::DOUBLE / nullif(count(speed_violation), 0) AS speed
  FROM analytical_dated
)
SELECT * FROM (
  SELECT 1 AS position, 'Total Trips' AS metric, CAST(n AS DOUBLE) AS value, 'number' AS format FROM k
  UNION ALL SELECT 2, 'Total Incidents', CAST(inc AS DOUBLE), 'number' FROM k
  UNION ALL SELECT 3, 'Overall Incident Rate', round_even(inc * 100.0::DOUBLE / nullif(n, 0), 2), 'percent' FROM k
  UNION ALL SELECT 4, 'Total Damage Cost (USD)', round_even(coalesce(dmg, 0), 0), 'currency' FROM k
  UNION ALL SELECT 5, 'Avg Damage Cost (USD)', round_even(avg_dmg, 0), 'currency' FROM k
  UNION ALL SELECT 6, 'Injury Reported', CAST(inj AS DOUBLE), 'number' FROM k
  UNION ALL SELECT 7, 'High Severity Incidents', CAST(high AS DOUBLE), 'number' FROM k
  UNION ALL SELECT 8, 'Speed Violation Rate', round_even(speed, 2), 'percent' FROM k
) ORDER BY position"""
)
