"""Speeding streaks stay exact when a driver's trips are cut into many small ordered segments."""

import pandas as pd
from pyspark.sql import functions as F

from riskflow.functions import strict_date
from riskflow.plans.current import dedupe_trips_of
from riskflow.plans.timeline import SPEEDING_STREAKS_SQL, longest_streaks
from tests.compare import assert_same_rows


def test_streaks_across_many_segments(spark, sf_dir, duck):
    trips = dedupe_trips_of(spark.read.parquet(f"{sf_dir}/trips.parquet"))
    dated = trips.withColumn("trip_date", strict_date("trip_date")).where(
        F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull()
    )
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        result = longest_streaks(dated, partitions=50)
        assert_same_rows(result, duck.execute(SPEEDING_STREAKS_SQL).fetchall())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_streak_edge_cases(spark):
    # made-up trips: runs crossing days, ties between equal runs, NULL flags ending runs
    rows = [
        (1, 10, "2024-01-01", True), (1, 11, "2024-01-01", True), (1, 12, "2024-01-02", None),
        (1, 13, "2024-01-03", True), (1, 14, "2024-01-03", True), (1, 15, "2024-01-04", False),
        (2, 20, "2024-01-01", False), (2, 21, "2024-01-02", False),
        (3, 31, "2024-02-01", True), (3, 30, "2024-02-01", True), (3, 32, "2024-02-02", True),
    ]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["driver_id", "trip_id", "trip_date", "speed_violation"]))
    df = df.withColumn("trip_date", F.to_date("trip_date")).withColumn("speed_violation", F.col("speed_violation").cast("boolean"))
    got = {r["driver_id"]: (r["longest"], r["streak_start"], r["speeding_trips"]) for r in longest_streaks(df, partitions=4).collect()}
    assert got == {1: (2, 10, 4), 3: (3, 30, 3)}
