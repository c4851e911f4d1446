"""Left enrichment joins and the columns derived right after them.

Join strategy is left to the planner on purpose: a side whose estimated size is
under `spark.sql.autoBroadcastJoinThreshold` is broadcast, anything larger is
sort-merge joined, and adaptive execution re-plans at run time (switching to a
broadcast when the shuffled side turns out small, and splitting skewed
partitions such as a depot account holding a large share of all trips).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions import strict_date
from riskflow.schemas import (
    DRIVER_COLUMNS,
    ENVIRONMENT_COLUMNS,
    INCIDENT_COLUMNS,
    JOINED_COLUMNS,
    VEHICLE_COLUMNS,
)


def left_enrich(
    fact: DataFrame,
    side: DataFrame,
    key: str,
    columns: Sequence[str],
    side_key: str | None = None,
    null_safe: bool = False,
    suffix: str = "_y",
) -> DataFrame:
    """Left-join `columns` of `side` onto every `fact` row by `key`.

    A key repeated k times in `side` yields k rows (fan-out is kept). By default a
    NULL key matches nothing; `null_safe=True` matches NULL to NULL instead. Side
    columns whose names clash with fact columns get `suffix`.
    """
    side_key = side_key or key
    renamed = {c: (c + suffix if c in fact.columns else c) for c in columns}
    join_key = "__join_key"
    right = side.select(F.col(side_key).alias(join_key), *[F.col(c).alias(renamed[c]) for c in columns])
    cond = fact[key].eqNullSafe(right[join_key]) if null_safe else fact[key] == right[join_key]
    return fact.join(right, cond, "left").drop(join_key)


def join_sources(
    trips: DataFrame,
    drivers: DataFrame,
    vehicles: DataFrame,
    environment: DataFrame,
    incidents: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Every trip row enriched with its conditions, incidents, driver and vehicle.

    Left joins on different keys of the trip row commute, so the two trip_id joins
    run first and share one shuffle of the trips by trip_id; the dimension joins
    follow on the enriched rows.
    """
    df = trips.select(*JOINED_COLUMNS[:9])
    df = left_enrich(df, environment, "trip_id", ENVIRONMENT_COLUMNS, null_safe=null_safe)
    df = left_enrich(df, incidents, "trip_id", INCIDENT_COLUMNS, null_safe=null_safe)
    df = left_enrich(df, drivers, "driver_id", DRIVER_COLUMNS, null_safe=null_safe)
    df = left_enrich(df, vehicles, "vehicle_id", VEHICLE_COLUMNS, null_safe=null_safe)
    return df.select(*JOINED_COLUMNS)


def with_outcome(df: DataFrame, source: str = "incident_type", name: str = "had_incident") -> DataFrame:
    """1 when `source` is present, else 0 (a matched incident without a type counts 0)."""
    return df.withColumn(name, F.col(source).isNotNull().cast("int"))


def with_date_parts(df: DataFrame, column: str = "trip_date") -> DataFrame:
    """Replace the date text by a parsed date and add `year` and `month` (NULL without a date)."""
    return (
        df.withColumn(column, strict_date(column))
        .withColumn("year", F.year(column).cast("int"))
        .withColumn("month", F.month(column).cast("int"))
    )
