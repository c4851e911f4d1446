"""Incident rates by driver, vehicle, region, segment, month and factor band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import round_half_even
from riskflow.operators.correlation import feature_correlations
from riskflow.operators.rates import rate_by
from riskflow.plans.analytical import analytical_frame, with_analytical
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS



def _inc():
    return F.col(LABEL_COLUMN) == 1


def _incident_damage_and_injuries() -> list:
    return [
        F.coalesce(F.sum(F.when(_inc(), F.col("damage_cost_usd"))), F.lit(0.0)).alias("total_damage"),
        F.count_if(_inc() & F.col("injury_reported")).alias("injuries"),
    ]


def driver_risk_profile_of(analytical: DataFrame) -> DataFrame:
    """Per driver: rows, distinct trips, incident rows and rate, speeding rate, distance and damage."""
    return (
        analytical.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("trip_id").alias("trips"),
            F.count_if(_inc()).alias("incidents"),
            F.avg(F.col("speed_violation").cast("double")).alias("speeding_rate"),
            F.avg("distance_km").alias("avg_distance_km"),
            F.coalesce(F.sum(F.when(_inc(), F.col("damage_cost_usd"))), F.lit(0.0)).alias("total_damage"),
        )
        .select(
            "driver_id", "rows", "trips", "incidents",
            (F.col("incidents") / F.col("rows")).alias("incident_rate"),
            "speeding_rate", "avg_distance_km", "total_damage",
        )
    )


def driver_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver safety profile over the analytical rows."""
    return driver_risk_profile_of(analytical_frame(spark, data_dir))


def vehicle_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: rows, incidents and their rate, mean maintenance risk, overloaded rows and incident damage."""
    return (
        analytical_frame(spark, data_dir)
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(_inc()).alias("incidents"),
            F.avg("risk_maintenance").alias("avg_risk_maintenance"),
            F.count_if(F.col("risk_cargo") == 8).alias("noncompliant_rows"),
            F.coalesce(F.sum(F.when(_inc(), F.col("damage_cost_usd"))), F.lit(0.0)).alias("total_damage"),
        )
        .select(
            "vehicle_id", "rows", "incidents", (F.col("incidents") / F.col("rows")).alias("incident_rate"),
            "avg_risk_maintenance", "noncompliant_rows", "total_damage",
        )
    )


def region_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rate, damage and injuries per driver region; no region is a group of its own."""
    rates = rate_by(analytical_frame(spark, data_dir), ["region"], keep_null_keys=True, extra=_incident_damage_and_injuries())
    return rates.select(
        "region", "rows", "incidents", (F.col("incident_rate") * 100.0).alias("incident_rate_pct"), "total_damage", "injuries"
    )


SEGMENT_COLUMNS = ("license_class", "vehicle_type", "road_condition")


def segment_incident_rates(spark: SparkSession, data_dir: str, segment: str = "vehicle_type") -> DataFrame:
    """Incident rate per exact value of a segment column (license class, vehicle type or road condition)."""
    if segment not in SEGMENT_COLUMNS:
        raise ValueError(f"segment must be one of {SEGMENT_COLUMNS}, got {segment!r}")
    rates = rate_by(analytical_frame(spark, data_dir), [segment])
    return rates.select(
        F.col(segment).alias("segment_value"),
        "rows",
        "incidents",
        round_half_even(F.col("incidents") * 100.0 / F.col("rows"), 2).alias("incident_rate_pct"),
    )


def monthly_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows, incidents, rate, damage and injuries, with the change in rate from the month before."""
    monthly = rate_by(
        analytical_frame(spark, data_dir).where(F.col("year").isNotNull()),
        ["year", "month"],
        extra=_incident_damage_and_injuries(),
    ).withColumn("incident_rate_pct", F.col("incident_rate") * 100.0)
    # one row per month: an unpartitioned window over aggregated rows only
    idx = F.col("year") * 12 + F.col("month")
    w = Window.orderBy(idx)
    prev_idx, prev_rate = F.lag(idx).over(w), F.lag("incident_rate_pct").over(w)
    return monthly.select(
        "year", "month", "rows", "incidents", "incident_rate_pct", "total_damage", "injuries",
        F.when(prev_idx == idx - 1, F.col("incident_rate_pct") - prev_rate).alias("rate_change"),
    )


def damage_by_type_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts and damage per (type, severity), per type, and in total.

    Incident rows are first reduced to one row per (type, severity); the rollup
    then runs over those few rows instead of replicating every incident row.
    """
    base = (
        analytical_frame(spark, data_dir)
        .where(_inc())
        .groupBy("incident_type", "severity")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("damage_cost_usd").alias("dmg"),
            F.count("damage_cost_usd").alias("dmg_n"),
        )
    )
    rolled = base.rollup("incident_type", "severity").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("incidents"),
        F.sum("dmg").alias("dmg"),
        F.sum("dmg_n").alias("dmg_n"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"),
        "incident_type",
        "severity",
        F.col("incidents").cast("bigint"),
        F.coalesce(F.col("dmg"), F.lit(0.0)).alias("total_damage"),
        F.try_divide(F.col("dmg"), F.col("dmg_n").cast("double")).alias("avg_damage"),
    )


def incident_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rates for every subset of weather, road type and time of day, NULL a value of its own.

    The rows are first reduced to one row per observed combination, and the cube
    expands only those.
    """
    dims = ["weather_condition", "road_type", "time_of_day"]
    base = analytical_frame(spark, data_dir).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("k")
    )
    cube = base.cube(*dims).agg(F.grouping_id().alias("grouping_id"), F.sum("n").alias("rows"), F.sum("k").alias("incidents"))
    return cube.select(
        F.col("grouping_id").cast("int"),
        *dims,
        F.col("rows").cast("bigint"),
        F.col("incidents").cast("bigint"),
        (F.col("incidents") / F.col("rows")).alias("incident_rate"),
    )


def factor_bands(analytical: DataFrame, *keep: str) -> DataFrame:
    """One row per analytical row and risk score: the `keep` columns, `risk_column` and `band` (0–10, or NULL)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("risk_column"),
                F.when(F.col(c) < 0, 0).when(F.col(c) > 10, 10).otherwise(F.floor(F.col(c))).cast("int").alias("band"),
            )
            for c in RISK_COLUMNS
        ]
    )
    return analytical.select(*keep, F.inline(pairs))


def factor_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rate by integer band (0–10, NULL its own band) of each risk score.

    Each row contributes one (factor, band) pair per factor; partial aggregation
    right after the expansion keeps at most 12 × 12 groups per task.
    """
    bands = factor_bands(analytical_frame(spark, data_dir), LABEL_COLUMN)
    return rate_by(bands, ["risk_column", "band"], keep_null_keys=True).select(
        "risk_column", "band", "rows", "incidents", "incident_rate"
    )


def factor_weights(analytical: DataFrame) -> dict[str, float]:
    """|r| of each risk score with the label; factors with an undefined correlation are left out.

    Twelve numbers from one aggregate reach the driver.
    """
    rows = feature_correlations(analytical, RISK_COLUMNS, LABEL_COLUMN).collect()
    return {r["risk_column"]: r["correlation"] for r in rows if r["correlation"] is not None}


def composite_of(analytical: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted mean of the row's present risk scores, weighted by factor correlation."""
    num, den = F.lit(0.0), F.lit(0.0)
    for c, w in weights.items():
        num = num + F.coalesce(F.col(c).cast("double") * w, F.lit(0.0))
        den = den + F.when(F.col(c).isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    return analytical.select("trip_id", LABEL_COLUMN, F.when(den > 0, num / den).alias("composite"))


def composite_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analytical row scored with one correlation-weighted composite risk."""
    analytical = analytical_frame(spark, data_dir)
    return composite_of(analytical, factor_weights(analytical))


def top_risky_trips(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k trips with the highest composite risk (a trip's highest over its rows), ties by trip_id."""
    scored = composite_risk_score(spark, data_dir)
    per_trip = scored.groupBy("trip_id").agg(F.max("composite").alias("score"), F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("incidents"))
    best = [F.desc("score"), F.asc("trip_id")]
    top = per_trip.where(F.col("score").isNotNull()).orderBy(*best).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*best)).cast("int").alias("rank"), "trip_id", "score", "incidents")


def top_risky_drivers(spark: SparkSession, data_dir: str, k: int = 20, min_rows: int = 30) -> DataFrame:
    """The k drivers with the highest incident rate among drivers with at least `min_rows` rows."""
    prof = driver_risk_profile_of(analytical_frame(spark, data_dir)).where(F.col("rows") >= min_rows)
    worst = [F.desc("incident_rate"), F.desc("rows"), F.asc("driver_id")]
    return prof.orderBy(*worst).limit(k).select(
        F.row_number().over(Window.orderBy(*worst)).cast("int").alias("rank"),
        "driver_id", "rows", "incidents", "incident_rate",
    )


def driver_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-driver incident rate shrunk toward the fleet rate with a beta prior fitted by moments."""
    per_driver = (
        analytical_frame(spark, data_dir)
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("k"))
        .withColumn("raw", F.col("k") / F.col("n"))
    )
    stats = per_driver.agg(F.avg("raw").alias("m"), F.var_pop("raw").alias("v")).collect()[0]
    m, v = stats["m"], stats["v"]
    if m is not None and v is not None and 0 < v < m * (1 - m):
        c = m * (1 - m) / v - 1
        alpha, beta = m * c, (1 - m) * c
        shrunk = (F.col("k") + alpha) / (F.col("n") + alpha + beta)
        a, b = F.lit(alpha), F.lit(beta)
    else:
        shrunk, a, b = F.lit(m).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("double")
    return per_driver.select("driver_id", "n", "k", "raw", a.alias("alpha"), b.alias("beta"), shrunk.alias("shrunk"))


def incident_rate_per_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: incidents per 1,000 km and per 100 hours, each trip's exposure counted once."""
    df = analytical_frame(spark, data_dir).where(F.col("driver_id").isNotNull())
    per_trip = df.groupBy("driver_id", "trip_id").agg(
        F.max("distance_km").alias("km"),
        F.max("duration_min").alias("minutes"),
        F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("k"),
    )
    km = F.when(F.col("km").between(0, 2000), F.col("km")).otherwise(F.lit(0.0))
    hours = F.when(F.col("minutes").between(1, 1440), F.col("minutes").cast("double")).otherwise(F.lit(0.0)) / 60.0
    per_driver = per_trip.groupBy("driver_id").agg(
        F.sum(km).alias("km"), F.sum(hours).alias("hours"), F.sum("k").cast("bigint").alias("incidents")
    )
    return per_driver.select(
        "driver_id", "km", "hours", "incidents",
        F.when(F.col("km") != 0, F.col("incidents") * 1000.0 / F.col("km")).alias("per_1000_km"),
        F.when(F.col("hours") != 0, F.col("incidents") * 100.0 / F.col("hours")).alias("per_100_hours"),
    )


DRIVER_RISK_PROFILE_SQL = with_analytical(
    """SELECT driver_id, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE had_incident = 1) AS incidents,
       count(*) FILTER (WHERE had_incident = 1) / count(*) AS incident_rate,
       avg(CAST(speed_violation AS DOUBLE)) AS speeding_rate, avg(distance_km) AS avg_distance_km,
       coalesce(sum(damage_cost_usd) FILTER (WHERE had_incident = 1), 0) AS total_damage
FROM analytical_dated WHERE driver_id IS NOT NULL GROUP BY driver_id"""
)

REGION_INCIDENT_RATES_SQL = with_analytical(
    """SELECT region, count(*) AS rows, sum(had_incident) AS incidents,
       100.0 * sum(had_incident) / count(*) AS incident_rate_pct,
       coalesce(sum(damage_cost_usd) FILTER (WHERE had_incident = 1), 0) AS total_damage,
       count(*) FILTER (WHERE had_incident = 1 AND injury_reported) AS injuries
FROM analytical_dated GROUP BY region"""
)

SEGMENT_INCIDENT_RATES_SQL = with_analytical(
    """SELECT vehicle_type AS segment_value, count(*) AS rows, sum(had_incident) AS incidents,
       round_even(100.0 * sum(had_incident) / count(*), 2) AS incident_rate_pct
FROM analytical_dated WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""
)

MONTHLY_INCIDENT_TREND_SQL = with_analytical(
    """, m AS (
  SELECT year, month, count(*) AS rows, sum(had_incident) AS incidents,
         100.0 * sum(had_incident) / count(*) AS incident_rate_pct,
         coalesce(sum(damage_cost_usd) FILTER (WHERE had_incident = 1), 0) AS total_damage,
         count(*) FILTER (WHERE had_incident = 1 AND injury_reported) AS injuries
  FROM analytical_dated WHERE year IS NOT NULL GROUP BY year, month
)
SELECT a.year, a.month, a.rows, a.incidents, a.incident_rate_pct, a.total_damage, a.injuries,
       a.incident_rate_pct - b.incident_rate_pct AS rate_change
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1"""
)

DAMAGE_BY_TYPE_SEVERITY_ROLLUP_SQL = with_analytical(
    """SELECT CAST(CASE grouping(incident_type, severity) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       incident_type, severity, count(*) AS incidents, coalesce(sum(damage_cost_usd), 0) AS total_damage,
       avg(damage_cost_usd) AS avg_damage
FROM analytical_dated WHERE had_incident = 1 GROUP BY ROLLUP (incident_type, severity)"""
)

INCIDENT_RATE_CUBE_SQL = with_analytical(
    """SELECT CAST(grouping(weather_condition, road_type, time_of_day) AS INTEGER) AS grouping_id,
       weather_condition, road_type, time_of_day, count(*) AS rows, sum(had_incident) AS incidents,
       sum(had_incident) / count(*) AS incident_rate
FROM analytical_dated GROUP BY CUBE (weather_condition, road_type, time_of_day)"""
)

FACTOR_BAND_RATES_SQL = with_analytical(
    ", bands AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS risk_column, CAST(CASE WHEN {c} < 0 THEN 0 WHEN {c} > 10 THEN 10 ELSE floor({c}) END AS INTEGER)"
        f" AS band, had_incident FROM analytical_dated"
        for c in RISK_COLUMNS
    )
    + ")\nSELECT risk_column, band, count(*) AS rows, sum(had_incident) AS incidents,"
    " sum(had_incident) / count(*) AS incident_rate FROM bands GROUP BY risk_column, band"
)

INCIDENT_RATE_PER_EXPOSURE_SQL = with_analytical(
    """, per_trip AS (
  SELECT driver_id, trip_id, max(distance_km) AS km, max(duration_min) AS minutes, sum(had_incident) AS k
  FROM analytical_dated WHERE driver_id IS NOT NULL GROUP BY driver_id, trip_id
), per_driver AS (
  SELECT driver_id,
         sum(CASE WHEN km BETWEEN 0 AND 2000 THEN km ELSE 0 END) AS km,
         sum(CASE WHEN minutes BETWEEN 1 AND 1440 THEN CAST(minutes AS DOUBLE) ELSE 0 END / 60.0) AS hours,
         sum(k) AS incidents
  FROM per_trip GROUP BY driver_id
)
SELECT driver_id, km, hours, incidents,
       CASE WHEN km <> 0 THEN incidents * 1000.0 / km END AS per_1000_km,
       CASE WHEN hours <> 0 THEN incidents * 100.0 / hours END AS per_100_hours
FROM per_driver"""
)


VEHICLE_RISK_PROFILE_SQL = with_analytical(
    """SELECT vehicle_id, count(*) AS rows,
       count(*) FILTER (WHERE had_incident = 1) AS incidents,
       count(*) FILTER (WHERE had_incident = 1) / count(*) AS incident_rate,
       avg(risk_maintenance) AS avg_risk_maintenance,
       count(*) FILTER (WHERE risk_cargo = 8) AS noncompliant_rows,
       coalesce(sum(damage_cost_usd) FILTER (WHERE had_incident = 1), 0) AS total_damage
FROM analytical_dated WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id"""
)

TOP_RISKY_DRIVERS_SQL = with_analytical(
    """SELECT CAST(row_number() OVER (ORDER BY incident_rate DESC, rows DESC, driver_id) AS INTEGER) AS rank,
       driver_id, rows, incidents, incident_rate
FROM (SELECT driver_id, count(*) AS rows, count(*) FILTER (WHERE had_incident = 1) AS incidents,
             count(*) FILTER (WHERE had_incident = 1) / count(*) AS incident_rate
      FROM analytical_dated WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) >= 30)
ORDER BY incident_rate DESC, rows DESC, driver_id LIMIT 20"""
)

DRIVER_RATE_SHRINKAGE_SQL = with_analytical(
    """, d AS (
  SELECT driver_id, count(*) AS n, sum(had_incident) AS k, sum(had_incident) / count(*) AS raw
  FROM analytical_dated WHERE driver_id IS NOT NULL GROUP BY driver_id
), m AS (SELECT avg(raw) AS m, var_pop(raw) AS v FROM d),
p AS (
  SELECT m, v, CASE WHEN v > 0 AND v < m * (1 - m) THEN m * (m * (1 - m) / v - 1) END AS alpha,
         CASE WHEN v > 0 AND v < m * (1 - m) THEN (1 - m) * (m * (1 - m) / v - 1) END AS beta FROM m
)
SELECT driver_id, n, k, raw, alpha, beta,
       CASE WHEN alpha IS NOT NULL THEN (k + alpha) / (n + alpha + beta) ELSE m END AS shrunk
FROM d, p"""
)



def _abs_corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2"
        f" AND min(CASE WHEN {both} THEN {x} END) < max(CASE WHEN {both} THEN {x} END)"
        f" AND min(CASE WHEN {both} THEN {y} END) < max(CASE WHEN {both} THEN {y} END)"
        f" THEN abs(corr({y}, {x})) END"
    )


_WEIGHTS = ",\n".join(f"  {_abs_corr_sql(c, LABEL_COLUMN)} AS w_{c}" for c in RISK_COLUMNS)
_NUM = " + ".join(f"coalesce(w_{c} * {c}, 0)" for c in RISK_COLUMNS)
_DEN = " + ".join(f"CASE WHEN {c} IS NOT NULL AND w_{c} IS NOT NULL THEN w_{c} ELSE 0 END" for c in RISK_COLUMNS)

COMPOSITE_RISK_SCORE_SQL = with_analytical(
    f""", w AS (SELECT\n{_WEIGHTS}\nFROM analytical_dated)
SELECT trip_id, had_incident, CASE WHEN ({_DEN}) > 0 THEN ({_NUM}) / ({_DEN}) END AS composite
FROM analytical_dated, w"""
)

TOP_RISKY_TRIPS_SQL = with_analytical(
    f""", w AS (SELECT\n{_WEIGHTS}\nFROM analytical_dated),
scored AS (
  SELECT trip_id, had_incident, CASE WHEN ({_DEN}) > 0 THEN ({_NUM}) / ({_DEN}) END AS composite
  FROM analytical_dated, w
), per_trip AS (
  SELECT trip_id, max(composite) AS score, CAST(sum(had_incident) AS BIGINT) AS incidents FROM scored GROUP BY trip_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, trip_id) AS INTEGER) AS rank, trip_id, score, incidents
FROM per_trip WHERE score IS NOT NULL ORDER BY score DESC, trip_id LIMIT 100"""
)

RISK_SCORE_BACKTEST_SQL = with_analytical(
    f""", w AS (SELECT\n{_WEIGHTS}\nFROM analytical_dated WHERE trip_date < DATE '2024-01-01'),
scored AS (
  SELECT had_incident, round_even(CASE WHEN ({_DEN}) > 0 THEN ({_NUM}) / ({_DEN}) END, 6) AS composite
  FROM analytical_dated, w WHERE trip_date >= DATE '2024-01-01'
), placed AS (
  SELECT had_incident, 10 * (rank() OVER (ORDER BY composite DESC) - 1) // count(*) OVER () + 1 AS decile
  FROM scored WHERE composite IS NOT NULL
), deciles AS (SELECT CAST(decile AS INTEGER) AS decile, count(*) AS rows, sum(had_incident) AS incidents FROM placed GROUP BY decile)
SELECT decile, rows, incidents, incidents / rows AS incident_rate,
       (incidents / rows) / nullif(sum(incidents) OVER () / sum(rows) OVER (), 0) AS lift,
       sum(incidents) OVER (ORDER BY decile) / nullif(sum(incidents) OVER (), 0) AS captured
FROM deciles"""
)
