"""Data-quality jobs over the five source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import strict_date
from riskflow.operators.quality import (
    duplicate_check,
    duplicate_key_groups,
    head_null_counts,
    null_checks,
    null_profile_of,
    orphan_count_check,
    orphan_keys,
    range_checks,
    range_violation_rows,
    summarize_checks,
    table_checks,
)
from riskflow.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RANGE_RULES, SOURCES, table_columns
from riskflow.session import output_dir
from riskflow.sources.tables import read_sources

VALIDATION_REPORT = "validation_report"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report_of(tables: dict[str, DataFrame], prefix: str = "stg_") -> DataFrame:
    """All checks as (check, status, detail): nulls, duplicate keys, value ranges, foreign keys.

    Null checks scan every row. Each table's range rules share one aggregate.
    """
    parts = [
        table_checks(tables[t], f"{prefix}{t}", [(c, lo, hi) for tt, c, lo, hi in RANGE_RULES if tt == t]) for t in SOURCES
    ]
    parts += [duplicate_check(tables[t], f"{prefix}{t}", k) for t, k in PRIMARY_KEYS.items()]
    parts += [
        orphan_count_check(tables[c], f"{prefix}{c}", cc, tables[p], f"{prefix}{p}", pc) for c, cc, p, pc in FOREIGN_KEYS
    ]
    return _union(parts)


def store_validation_report(report: DataFrame, root: str) -> DataFrame:
    """Replace the stored report (a few dozen rows, written as one file) and return it read back."""
    path = os.path.join(root, VALIDATION_REPORT)
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


class ValidationFailed(RuntimeError):
    """Raised by `check_report` when failed checks must stop the run."""


def check_report(report: DataFrame, fail_fast: bool) -> DataFrame:
    """Return the report; with `fail_fast`, raise when any check failed (one small aggregate)."""
    if fail_fast:
        failed = report.where(F.col("status") == "FAIL").select("check").collect()
        if failed:
            raise ValidationFailed("failed checks: " + "; ".join(r["check"] for r in failed))
    return report


def validate_sources(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    """Run every data-quality check over the source tables and store the report.

    Failed checks are reported, not fatal, unless `fail_fast` is set.
    """
    report = store_validation_report(validation_report_of(read_sources(spark, data_dir)), output_dir(spark))
    return check_report(report, fail_fast)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, passed and failed checks, and whether it is safe to proceed."""
    return summarize_checks(validation_report_of(read_sources(spark, data_dir)))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each source table."""
    tables = read_sources(spark, data_dir)
    return _union([tables[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in SOURCES])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every column of every source table, over all rows."""
    tables = read_sources(spark, data_dir)
    return _union([null_profile_of(tables[t], t) for t in SOURCES])


def null_check_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """NULL counts over each table's first `n` rows in full-row order."""
    tables = read_sources(spark, data_dir)
    return _union([head_null_counts(tables[t], t, n) for t in SOURCES])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key value occurring more than once, with copies and distinct full rows."""
    tables = read_sources(spark, data_dir)
    return _union([duplicate_key_groups(tables[t], t, k) for t, k in PRIMARY_KEYS.items()])


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each out-of-range value with its row key, for correction."""
    tables = read_sources(spark, data_dir)
    parts = []
    for t in SOURCES:
        rules = [(c, lo, hi) for tt, c, lo, hi in RANGE_RULES if tt == t]
        if rules:
            parts.append(range_violation_rows(tables[t], t, table_columns(t)[0], rules))
    return _union(parts)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values with no parent row (NULL as one value) and how many child rows carry each."""
    tables = read_sources(spark, data_dir)
    parts = [
        orphan_keys(tables[c], cc, tables[p], pc).select(
            F.lit(f"{c}.{cc} → {p}").alias("link"), F.col("key_value").cast("bigint"), "child_rows"
        )
        for c, cc, p, pc in FOREIGN_KEYS
    ]
    return _union(parts)


QUARANTINE_REASONS = ("driver_orphan", "vehicle_orphan", "bad_date", "distance_range", "duration_range", "route_range")


def flag_invalid_trips(trips: DataFrame, drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """All trip columns plus `reasons`: the rules each row breaks, in fixed order.

    Key existence comes from left joins to the distinct dimension keys (small,
    so the planner broadcasts them when their size allows).
    """
    dk = drivers.select(F.col("driver_id").alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    vk = vehicles.select(F.col("vehicle_id").alias("_vk")).where(F.col("_vk").isNotNull()).distinct()
    df = trips.join(dk, trips["driver_id"] == dk["_dk"], "left").join(vk, F.col("vehicle_id") == vk["_vk"], "left")
    rules = [
        F.col("_dk").isNull(),
        F.col("_vk").isNull(),
        strict_date("trip_date").isNull(),
        (F.col("distance_km") < 0) | (F.col("distance_km") > 2000),
        (F.col("duration_min") < 1) | (F.col("duration_min") > 1440),
        (F.col("route_risk_rating") < 0) | (F.col("route_risk_rating") > 10),
    ]
    reasons = F.filter(
        F.array(*[F.when(rule, F.lit(name)) for rule, name in zip(rules, QUARANTINE_REASONS)]), lambda x: x.isNotNull()
    )
    return df.select(*[trips[c] for c in trips.columns], reasons.alias("reasons"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into clean rows and a quarantine with reasons, in one write.

    The split is stored as one table partitioned by `status` (clean / quarantine),
    so the trips are read and checked once; clean and quarantined rows together
    are exactly the input. Returns the quarantined rows.
    """
    t = read_sources(spark, data_dir, ("trips", "drivers", "vehicles"))
    flagged = flag_invalid_trips(t["trips"], t["drivers"], t["vehicles"]).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    path = os.path.join(output_dir(spark), "trips_checked")
    flagged.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    return stored.where(F.col("status") == "quarantine").drop("status")


def clean_trips(spark: SparkSession) -> DataFrame:
    """The clean rows stored by `quarantine_invalid_rows`, without reasons."""
    stored = spark.read.parquet(os.path.join(output_dir(spark), "trips_checked"))
    return stored.where(F.col("status") == "clean").drop("status", "reasons")


def _valid_date_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SOURCES)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows,"
    f" 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM {t}"
    for t in SOURCES
    for c in table_columns(t)
)

NULL_CHECK_SAMPLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS sampled, count(*) FILTER (WHERE {c} IS NULL) AS nulls"
    f" FROM (SELECT * FROM {t} ORDER BY {', '.join(x + ' ASC NULLS FIRST' for x in table_columns(t))} LIMIT 1000)"
    for t in SOURCES
    for c in table_columns(t)
)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, sum(n) AS copies, count(*) AS distinct_rows"
    f" FROM (SELECT *, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) GROUP BY {k} HAVING sum(n) > 1"
    for t, k in PRIMARY_KEYS.items()
)

RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {table_columns(t)[0]} AS row_key, CAST({c} AS DOUBLE) AS value,"
    f" {float(lo)} AS lo, {float(hi)} AS hi FROM {t} WHERE {c} < {lo} OR {c} > {hi}"
    for t, c, lo, hi in RANGE_RULES
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc} → {p}' AS link, {cc} AS key_value, count(*) AS child_rows FROM {c}"
    f" WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in FOREIGN_KEYS
)

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (
  SELECT t.*, list_filter([
    CASE WHEN t.driver_id IS NULL OR t.driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) THEN 'driver_orphan' END,
    CASE WHEN t.vehicle_id IS NULL OR t.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) THEN 'vehicle_orphan' END,
    CASE WHEN {_valid_date_sql('t.trip_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN t.distance_km < 0 OR t.distance_km > 2000 THEN 'distance_range' END,
    CASE WHEN t.duration_min < 1 OR t.duration_min > 1440 THEN 'duration_range' END,
    CASE WHEN t.route_risk_rating < 0 OR t.route_risk_rating > 10 THEN 'route_range' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM trips t
) WHERE len(reasons) > 0
"""


def _validation_sql(prefix: str = "stg_") -> str:
    parts = []
    for t in SOURCES:
        cols = table_columns(t)
        total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(f"SELECT '{prefix}{t}: no nulls' AS check, 'PASS' AS status, '' AS detail FROM {t} HAVING {total} = 0")
        for c in cols:
            parts.append(
                f"SELECT '{prefix}{t}.{c}: null values', 'FAIL', CAST(count(*) FILTER (WHERE {c} IS NULL) AS VARCHAR) || ' nulls found'"
                f" FROM {t} HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
            )
    for t, k in PRIMARY_KEYS.items():
        d = f"count(*) - count(DISTINCT {k})"
        parts.append(
            f"SELECT '{prefix}{t}: duplicate {k}s', CASE WHEN {d} = 0 THEN 'PASS' ELSE 'FAIL' END,"
            f" CASE WHEN {d} = 0 THEN '' ELSE CAST({d} AS VARCHAR) || ' duplicates' END FROM {t}"
        )
    for t, c, lo, hi in RANGE_RULES:
        n = f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi})"
        label = f"[{int(lo) if float(lo).is_integer() else lo}, {int(hi) if float(hi).is_integer() else hi}]"
        parts.append(
            f"SELECT '{prefix}{t}.{c}: range {label}', CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END,"
            f" CASE WHEN {n} = 0 THEN '' ELSE format('{{:,}}', {n}) || ' rows (' || printf('%.1f', 100.0 * {n} / count(*)) || '%)' END"
            f" FROM {t}"
        )
    for c, cc, p, pc in FOREIGN_KEYS:
        n = f"count(*) FILTER (WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
        parts.append(
            f"SELECT '{prefix}{c}.{cc} → {prefix}{p}', CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END,"
            f" CASE WHEN {n} = 0 THEN '' ELSE format('{{:,}}', {n}) || ' orphan rows' END FROM {c}"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL of the validation report over the five source tables, and of its summary.
VALIDATE_SOURCES_SQL = _validation_sql()
VALIDATION_SUMMARY_SQL = (
    "SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'PASS') AS passed,"
    " count(*) FILTER (WHERE status = 'FAIL') AS failed, count(*) FILTER (WHERE status = 'FAIL') = 0 AS safe_to_proceed"
    f" FROM ({VALIDATE_SOURCES_SQL})"
)
