"""Consecutive numbers for rows without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir


def number_in_runs(df: DataFrame, group: str, run: str, place: str, name: str) -> DataFrame:
    """Number each group's rows from 1, by run and then by `place`.

    A run is a stretch of a group that one task reads, and `place` counts up by one along it. Only
    one row per run, its first place and length, meets others of its group; every row then adds
    its distance from the start of its run to the lengths of the runs before.
    """
    earlier = Window.partitionBy(group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    runs = df.groupBy(group, run).agg(F.min(place).alias("_start"), F.count("*").alias("_length"))
    starts = runs.select(group, run, (F.coalesce(F.sum("_length").over(earlier), F.lit(0)) + 1 - F.col("_start")).alias("_shift"))
    return df.join(starts, [group, run]).withColumn(name, F.col(place) + F.col("_shift")).drop("_shift")


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in the given order: sorted in ranges, each range counted by itself."""
    checkpoint_dir(df.sparkSession)
    # the sorted rows are stored, so that both uses below see the same ranges
    rows = df.orderBy(*order).checkpoint().withColumn("_place", F.monotonically_increasing_id())
    rows = rows.withColumn("_range", F.shiftright("_place", 33)).withColumn("_all", F.lit(0))
    return number_in_runs(rows, "_all", "_range", "_place", name).drop("_place", "_range", "_all")
