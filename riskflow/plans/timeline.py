"""Per-driver behaviour over time: trailing windows, incident clusters, repeats and streaks.

Windows never run over a driver's raw rows. Rows are first reduced to one row
per driver and day, so a window partition holds at most one row per calendar
day even for an account that drives a large share of all trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import strict_date
from riskflow.plans.analytical import analytical_frame, with_analytical
from riskflow.plans.current import dedupe_trips_of
from riskflow.schemas import LABEL_COLUMN
from riskflow.sources.tables import read_table

WINDOW_DAYS = 90


def _trailing(days: int):
    return (
        Window.partitionBy("driver_id")
        .orderBy(F.unix_date(F.col("trip_date")).cast("bigint"))
        .rangeBetween(-(days - 1), 0)
    )


def rolling_driver_incident_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's incident rate over the trailing 90 days, on every day the driver has rows."""
    daily = (
        analytical_frame(spark, data_dir)
        .where(F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull())
        .groupBy("driver_id", "trip_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("k"))
    )
    w = _trailing(WINDOW_DAYS)
    return daily.select(
        "driver_id",
        "trip_date",
        F.sum("n").over(w).cast("bigint").alias("window_rows"),
        F.sum("k").over(w).cast("bigint").alias("window_incidents"),
    ).withColumn("window_rate", F.col("window_incidents") / F.col("window_rows"))


def high_severity_watchlist(spark: SparkSession, data_dir: str, min_peak: int = 2) -> DataFrame:
    """Drivers with `min_peak`+ high-severity incident rows within some 90-day span.

    The 90-day count peaks on a day with such a row, so only those days are
    evaluated; the earliest day reaching the peak is reported.
    """
    daily = (
        analytical_frame(spark, data_dir)
        .where((F.col(LABEL_COLUMN) == 1) & (F.col("severity") == "High"))
        .where(F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull())
        .groupBy("driver_id", "trip_date")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    windowed = daily.withColumn("in_window", F.sum("c").over(_trailing(WINDOW_DAYS)))
    best = windowed.groupBy("driver_id").agg(
        F.max(F.struct(F.col("in_window"), (-F.unix_date("trip_date")).alias("neg_day"), F.col("trip_date"))).alias("b")
    )
    return best.select(
        "driver_id", F.col("b.in_window").cast("bigint").alias("peak"), F.col("b.trip_date").alias("peak_end")
    ).where(F.col("peak") >= min_peak)


def repeat_incident_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with incidents on two or more distinct trips and the days between first and latest."""
    per_trip = (
        analytical_frame(spark, data_dir)
        .where((F.col(LABEL_COLUMN) == 1) & F.col("driver_id").isNotNull())
        .groupBy("driver_id", "trip_id")
        .agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    )
    return (
        per_trip.groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("incident_trips"), F.min("first").alias("first_date"), F.max("last").alias("last_date"))
        .where(F.col("incident_trips") >= 2)
        .withColumn("span_days", F.datediff("last_date", "first_date").cast("int"))
    )


# Longest speeding streaks. A driver's trips form one ordered sequence; a streak
# is a maximal run of speeding trips. Trips are hash-partitioned on (driver,
# day), so one driver's days spread over many tasks while each driver-day stays
# whole and contiguous in the driver's order. Each task summarizes its
# driver-day segments (edge runs and best inner run); the segments of a driver,
# at most one per day and batch, are then folded in order. No task ever holds
# all of a driver's trips.

SEGMENT_SCHEMA = (
    "driver_id bigint, seg_date date, seg_trip bigint, n bigint, speeding bigint, "
    "prefix bigint, prefix_start bigint, suffix bigint, suffix_start bigint, best bigint, best_start bigint"
)


def _segment_summaries(batches):
    """Summarize each driver's stretch of a sorted batch: runs at its edges and its best inner run."""
    cols = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.sort_values(["driver_id", "d", "trip_id"], kind="mergesort").reset_index(drop=True)
        flag = pdf["speed_violation"].eq(True).to_numpy()
        driver = pdf["driver_id"].to_numpy()
        seg = pdf.groupby(["driver_id", "d"], sort=False).ngroup().to_numpy()
        same_driver = np.r_[False, seg[1:] == seg[:-1]]
        starts = flag & ~(np.r_[False, flag[:-1]] & same_driver)
        run_id = np.where(flag, np.cumsum(starts), 0)
        runs = pd.DataFrame({"seg": seg[flag], "run": run_id[flag], "trip_id": pdf["trip_id"].to_numpy()[flag]})
        run_stats = runs.groupby("run", sort=True).agg(seg=("seg", "first"), length=("trip_id", "size"), start=("trip_id", "first"))
        # best run per segment: longest, earliest on ties (runs are numbered in order)
        best = run_stats.sort_values(["seg", "length", "run"], ascending=[True, False, True]).groupby("seg").first()
        # segments are numbered 0.. in sorted order, so counts come from bincount
        first_idx = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
        last_idx = np.r_[first_idx[1:] - 1, len(seg) - 1]
        out = pd.DataFrame(
            {
                "driver_id": driver[first_idx],
                "seg_date": pdf["d"].to_numpy()[first_idx],
                "seg_trip": pdf["trip_id"].to_numpy()[first_idx],
                "n": np.bincount(seg),
                "speeding": np.bincount(seg, weights=flag).astype("int64"),
            }
        )
        first_run = np.where(flag[first_idx], run_id[first_idx], -1)
        last_run = np.where(flag[last_idx], run_id[last_idx], -1)
        length = run_stats["length"].to_dict()
        start = run_stats["start"].to_dict()
        out["prefix"] = [length.get(r, 0) for r in first_run]
        # a start is 0 where there is no run: a missing value would turn all ids into floats
        out["prefix_start"] = [start.get(r, 0) for r in first_run]
        out["suffix"] = [length.get(r, 0) for r in last_run]
        out["suffix_start"] = [start.get(r, 0) for r in last_run]
        seg_ids = seg[first_idx]
        out["best"] = [int(best["length"].get(sv, 0)) for sv in seg_ids]
        out["best_start"] = [int(best["start"].get(sv, 0)) for sv in seg_ids]
        yield out[cols]


STREAK_SCHEMA = "driver_id bigint, longest bigint, streak_start bigint, speeding_trips bigint"


def _fold_segments(batches):
    """Fold each driver's ordered segments into its longest streak.

    Input is sorted by (driver, segment order); a driver's segments may continue
    into the next Arrow batch, so the fold state carries across batches.
    """
    out = []
    cur = None
    best = best_start = open_run = open_start = speeding = 0

    def emit():
        out.append((cur, best, best_start, speeding))

    for pdf in batches:
        for seg in pdf.itertuples(index=False):
            if seg.driver_id != cur:
                if cur is not None:
                    emit()
                cur, best, best_start, open_run, open_start, speeding = seg.driver_id, 0, 0, 0, 0, 0
            speeding += seg.speeding
            # a run still open from earlier segments continues through this segment's prefix
            if open_run and seg.prefix:
                if open_run + seg.prefix > best:
                    best, best_start = open_run + seg.prefix, open_start
            if seg.best > best:
                best, best_start = seg.best, seg.best_start
            if seg.prefix == seg.n:
                open_start = open_start if open_run else seg.prefix_start
                open_run += seg.n
            else:
                open_run, open_start = seg.suffix, seg.suffix_start
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=["driver_id", "longest", "streak_start", "speeding_trips"])
            out = []
    if cur is not None:
        emit()
    if out:
        yield pd.DataFrame(out, columns=["driver_id", "longest", "streak_start", "speeding_trips"])


def longest_streaks(trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per driver: longest run of consecutive speeding trips (by date, then trip_id) and where it starts."""
    spark = trips.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seq = trips.select("driver_id", F.col("trip_date").alias("d"), "trip_id", "speed_violation")
    by_day = seq.repartition(n, "driver_id", "d").sortWithinPartitions("driver_id", "d", "trip_id")
    segments = by_day.mapInPandas(_segment_summaries, SEGMENT_SCHEMA)
    # a driver's segments number at most one per day and batch, so they can meet in one task
    ordered = segments.repartition(n, "driver_id").sortWithinPartitions("driver_id", "seg_date", "seg_trip")
    return ordered.mapInPandas(_fold_segments, STREAK_SCHEMA).where(F.col("speeding_trips") > 0)


def speeding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's longest run of consecutive speeding trips over the current trips, for coaching."""
    trips = dedupe_trips_of(read_table(spark, data_dir, "trips"))
    dated = trips.withColumn("trip_date", strict_date("trip_date")).where(
        F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull()
    )
    return longest_streaks(dated)


ROLLING_DRIVER_INCIDENT_RATE_SQL = with_analytical(
    """, daily AS (
  SELECT driver_id, trip_date, count(*) AS n, sum(had_incident) AS k FROM analytical_dated
  WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL GROUP BY driver_id, trip_date
)
SELECT a.driver_id, a.trip_date, sum(b.n) AS window_rows, sum(b.k) AS window_incidents, sum(b.k) / sum(b.n) AS window_rate
FROM daily a JOIN daily b ON a.driver_id = b.driver_id AND b.trip_date BETWEEN a.trip_date - 89 AND a.trip_date
GROUP BY a.driver_id, a.trip_date"""
)

HIGH_SEVERITY_WATCHLIST_SQL = with_analytical(
    """, daily AS (
  SELECT driver_id, trip_date, count(*) AS c FROM analytical_dated
  WHERE had_incident = 1 AND severity = 'High' AND driver_id IS NOT NULL AND trip_date IS NOT NULL
  GROUP BY driver_id, trip_date
), win AS (
  SELECT a.driver_id, a.trip_date, sum(b.c) AS cnt FROM daily a JOIN daily b
  ON a.driver_id = b.driver_id AND b.trip_date BETWEEN a.trip_date - 89 AND a.trip_date
  GROUP BY a.driver_id, a.trip_date
)
SELECT driver_id, max(cnt) AS peak, min(trip_date) FILTER (WHERE cnt = peak_all) AS peak_end
FROM (SELECT *, max(cnt) OVER (PARTITION BY driver_id) AS peak_all FROM win)
GROUP BY driver_id HAVING max(cnt) >= 2"""
)

REPEAT_INCIDENT_DRIVERS_SQL = with_analytical(
    """SELECT driver_id, count(DISTINCT trip_id) AS incident_trips, min(trip_date) AS first_date, max(trip_date) AS last_date,
       CAST(max(trip_date) - min(trip_date) AS INTEGER) AS span_days
FROM analytical_dated WHERE had_incident = 1 AND driver_id IS NOT NULL
GROUP BY driver_id HAVING count(DISTINCT trip_id) >= 2"""
)

SPEEDING_STREAKS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) AS rn FROM trips) WHERE rn = 1
), dated AS (
  SELECT driver_id, trip_id, CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) AS d, coalesce(speed_violation, false) AS s
  FROM cur WHERE driver_id IS NOT NULL AND regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), valid AS (SELECT * FROM dated WHERE d IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY d, trip_id) AS rn,
         row_number() OVER (PARTITION BY driver_id, s ORDER BY d, trip_id) AS rs
  FROM valid
), runs AS (
  SELECT driver_id, count(*) AS len, min(rn) AS first_rn, arg_min(trip_id, rn) AS start
  FROM o WHERE s GROUP BY driver_id, rn - rs
), best AS (
  SELECT driver_id, len, start, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, first_rn) AS pick FROM runs
)
SELECT b.driver_id, b.len AS longest, b.start AS streak_start, t.speeding_trips
FROM best b JOIN (SELECT driver_id, count(*) FILTER (WHERE s) AS speeding_trips FROM valid GROUP BY driver_id) t
ON b.driver_id = t.driver_id WHERE b.pick = 1
"""
