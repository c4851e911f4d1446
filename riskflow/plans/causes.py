"""When and why incidents happen: time to the first one, shifts of the rate, and the effect of speeding itself."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.operators.scoring import TRIP_RISK_FEATURES, score
from riskflow.plans.history import TRIP_LEVEL_TABLE_SQL, one_row_per_trip
from riskflow.schemas import RISK_COLUMNS
from riskflow.sources.tables import read_sources


def incident_free_share(trips: DataFrame) -> DataFrame:
    """Per age score of drivers, the share still without an incident after so many days (Kaplan-Meier estimate).

    A driver who never had one counts as at risk up to the last trip, then no longer: neither as
    safe for ever nor as if absent. Windows run over one row per band and day.
    """
    drivers = (
        trips.where("driver_id is not null and trip_date is not null")
        .groupBy("driver_id")
        .agg(F.min("trip_date").alias("start"), F.max("trip_date").alias("last"), F.min(F.when(F.col("incidents") > 0, F.col("trip_date"))).alias("first"), F.max("driver_age").alias("driver_age"))
        .withColumn("days", F.datediff(F.coalesce("first", "last"), "start"))
    )
    age = [f for f in TRIP_RISK_FEATURES if f.name == "risk_driver_age"]
    daily = score(drivers, age).groupBy("risk_driver_age", "days").agg(F.count("*").alias("ending"), F.count("first").alias("first_incidents"))
    day = Window.partitionBy("risk_driver_age")
    at_risk = daily.withColumn("at_risk", F.sum("ending").over(day.orderBy(F.desc("days")))).where("first_incidents > 0")
    left = F.product(1 - F.col("first_incidents") / F.col("at_risk")).over(day.orderBy("days"))
    return at_risk.select("risk_driver_age", "days", "at_risk", "first_incidents", left.alias("incident_free"))


def time_to_first_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long drivers stay free of incidents, by age band."""
    return incident_free_share(one_row_per_trip(read_sources(spark, data_dir)))


def effect_of_speeding(trips: DataFrame, split: float = 5.0) -> DataFrame:
    """Per road type, the incident rate of speeding trips against that of trips alike in the ten other risk factors.

    Trips are alike when they agree on which factors are missing, below `split` or at least that.
    All trips of one kind are summed up in one row, so no trip is paired with another.
    """
    others = [c for c in RISK_COLUMNS if c not in ("risk_speed", "risk_road_type")]
    scored = score(trips.where("road_type is not null and speed_violation is not null"))
    kind = F.concat(*[F.coalesce((F.col(c) >= split).cast("int").cast("string"), F.lit("-")) for c in others])
    fast, slow = F.col("speed_violation"), ~F.col("speed_violation")
    hit = F.col("incidents") > 0
    sums = [F.sum(F.when(side, F.col(c))).alias(f"{name}_{c}") for name, side in (("fast", fast), ("slow", slow)) for c in others]
    kinds = scored.groupBy("road_type", kind.alias("kind")).agg(
        F.count_if(fast).alias("fast"), F.count_if(slow).alias("slow"), F.count_if(fast & hit).alias("fast_hit"), F.count_if(slow & hit).alias("slow_hit"), *sums
    )
    matched = F.when(F.col("slow") > 0, F.col("fast"))
    per_trip = lambda value: F.try_divide(value, F.sum(matched))
    # a factor is present in all trips of a kind or in none
    present = lambda c: F.when(F.col(f"slow_{c}").isNotNull() & F.col(f"fast_{c}").isNotNull(), matched)
    gaps = []
    for c in others:
        own = F.sum(F.when(present(c).isNotNull(), F.col(f"fast_{c}")))
        peers = F.sum(present(c) * F.col(f"slow_{c}") / F.col("slow"))
        gaps.append(F.abs(F.try_divide(own, F.sum(present(c))) - F.try_divide(peers, F.sum(present(c)))))
    return (
        kinds.groupBy("road_type")
        .agg(
            F.sum("fast").alias("speeding_trips"),
            F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
            per_trip(F.sum(F.when(F.col("slow") > 0, F.col("fast_hit")))).alias("speeding_rate"),
            per_trip(F.sum(matched * F.col("slow_hit") / F.col("slow"))).alias("peer_rate"),
            F.greatest(*gaps).alias("imbalance"),
        )
        .where("speeding_trips > 0")
        .select("road_type", "speeding_trips", "matched", "speeding_rate", "peer_rate", (F.col("speeding_rate") - F.col("peer_rate")).alias("effect"), F.when(F.col("matched") > 0, F.col("imbalance")).alias("imbalance"))
    )


def speeding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much speeding itself raises incidents, per road type."""
    return effect_of_speeding(one_row_per_trip(read_sources(spark, data_dir)))


def cheapest_segments(trips: np.ndarray, hits: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series of days into the segments of least cost: (first day, day after the last).

    A segment costs -2 log likelihood of its incidents at one rate, and `penalty` if it isn't the
    first. The best cut of every rest of the series is found from its end, so each needs one pass
    over the possible ends of its first segment. Equal costs go to fewer segments, then earlier cuts.
    """
    days = len(trips)
    total, hit = np.append(0, np.cumsum(trips)), np.append(0, np.cumsum(hits))
    cost, parts, cut = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days] = -penalty
    for day in range(days - 1, -1, -1):
        n, k = total[day + 1 :] - total[day], hit[day + 1 :] - hit[day]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = -2 * (np.where(k > 0, k * np.log(k / n), 0) + np.where(k < n, (n - k) * np.log((n - k) / n), 0))
        every = own + cost[day + 1 :] + penalty
        least = np.flatnonzero(every <= every.min() + 1e-9 * max(1.0, abs(every.min())))
        best = least[np.argmin(parts[day + 1 :][least])]
        cost[day], parts[day], cut[day] = every[best], parts[day + 1 + best] + 1, day + 1 + best
    found, day = [], 0
    while day < days:
        found.append((day, int(cut[day])))
        day = int(cut[day])
    return found


SEGMENTS = "scope string, region string, start_date date, end_date date, trips long, incident_trips long, incident_rate double"


def rate_segments(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    """The segments of one series with a row per day."""
    series = series.sort_values("trip_date")
    trips, hits = series["trips"].to_numpy(), series["incident_trips"].to_numpy()
    dates: list[dt.date] = series["trip_date"].tolist()
    rows = []
    for first, end in cheapest_segments(trips, hits, 3 * np.log(len(dates))):
        n, k = int(trips[first:end].sum()), int(hits[first:end].sum())
        rows.append((series["scope"].iloc[0], series["region"].iloc[0], dates[first], dates[end - 1], n, k, k / n))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])


def rate_shifts(trips: DataFrame) -> DataFrame:
    """Stretches of days with one incident rate, for the fleet and each region (no region is one too).

    Trips are first summed by day, so a series has one row per day, whatever the size of the fleet.
    """
    daily = trips.where("trip_date is not null").groupBy("region", "trip_date").agg(F.count("*").alias("trips"), F.count_if(F.col("incidents") > 0).alias("incident_trips"))
    fleet = daily.groupBy("trip_date").agg(F.sum("trips").alias("trips"), F.sum("incident_trips").alias("incident_trips"))
    series = daily.withColumn("scope", F.lit("region")).unionByName(fleet.withColumns({"scope": F.lit("fleet"), "region": F.lit(None).cast("string")}))
    return series.groupBy("scope", "region").applyInPandas(rate_segments, SEGMENTS)


def incident_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which the incident rate of the fleet or a region shifted to a new level."""
    return rate_shifts(one_row_per_trip(read_sources(spark, data_dir)))


TIME_TO_FIRST_INCIDENT_SQL = f"""
WITH t AS ({TRIP_LEVEL_TABLE_SQL}),
d AS (
  SELECT driver_id, CASE WHEN max(driver_age) < 25 THEN 8 WHEN max(driver_age) > 55 THEN 6 ELSE 3 END AS band,
         min(trip_date) FILTER (WHERE incidents > 0) AS first, coalesce(first, max(trip_date)) - min(trip_date) AS days
  FROM t WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL GROUP BY driver_id
),
r AS (
  SELECT a.band, a.days, count(*) AS at_risk, count(*) FILTER (WHERE d.days = a.days AND d.first IS NOT NULL) AS first_incidents
  FROM (SELECT DISTINCT band, days FROM d WHERE first IS NOT NULL) a JOIN d ON d.band = a.band AND d.days >= a.days GROUP BY a.band, a.days
)
SELECT CAST(band AS INTEGER) AS risk_driver_age, CAST(days AS INTEGER) AS days, at_risk, first_incidents,
       product(1 - first_incidents / at_risk) OVER (PARTITION BY band ORDER BY days) AS incident_free
FROM r
"""
