"""Keep the stored analytical table up to date with arriving trips, readings and incident reports.

A batch changes the rows of the trips it names and no others. These are joined anew from everything
that has arrived for them and replace the stored ones, so only the months they lie in are written.
Earlier arrivals are looked up only for trips that had some, which are few where most rows come in time.

Every batch passes two recorded steps, and starting a stopped one again carries on from there:

1. `prepared`: all its rows are kept beside the table, so that they can't be lost any more.
2. `applied`: the changed months are written. Stopped half-way, they are built again from all that has arrived.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators.enrich import with_date_parts
from riskflow.plans.analytical import ANALYTICAL_TABLE, analytical_rows, read_partitioned, write_partitioned
from riskflow.session import checkpoint_dir, output_dir
from riskflow.sources.tables import read_sources

ARRIVAL = {"trips": "received_at", "environment": "received_at", "incidents": "reported_at"}
START = "start"
# tables of at most so many rows are sent whole to every task they are joined in
FEW_ROWS = 1_000_000


def arrived_path(root: str, name: str) -> str:
    return os.path.join(root, "arrived", name)


def keep_arrivals(batch: dict[str, DataFrame], root: str, batch_id: str) -> None:
    """Store a batch's rows; storing the same batch again replaces them."""
    for name in ARRIVAL:
        rows = batch[name].withColumn("batch_id", F.lit(batch_id))
        # sorted by trip, so that the files' statistics rule most of them out for a few trips
        rows.sortWithinPartitions("trip_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(arrived_path(root, name))


def record(spark: SparkSession, root: str, batch_id: str, step: str) -> None:
    spark.createDataFrame([(batch_id, step)], "batch_id string, step string").coalesce(1).write.mode("append").parquet(os.path.join(root, "steps"))


def recorded(spark: SparkSession, root: str) -> set[tuple[str, str]]:
    """The (batch, step) pairs done so far: two small rows per batch."""
    try:
        return {tuple(r) for r in spark.read.parquet(os.path.join(root, "steps")).select("batch_id", "step").collect()}
    except AnalysisException:
        return set()


def start_table(tables: dict[str, DataFrame], root: str) -> None:
    """Build the analytical table from what has arrived so far."""
    keep_arrivals(tables, root, START)
    write_partitioned(analytical_rows(tables | sent_whole(tables, "drivers", "vehicles")), os.path.join(root, ANALYTICAL_TABLE))


def sent_whole(tables: dict[str, DataFrame], *names: str) -> dict[str, DataFrame]:
    """The named tables, marked for broadcast where they are small, so that joining them moves no trips."""
    return {name: F.broadcast(tables[name]) if tables[name].count() <= FEW_ROWS else tables[name] for name in names}


def arrived(like: dict[str, DataFrame], root: str, batches: set[str]) -> dict[str, DataFrame]:
    """The kept rows of some batches, in tables of the same columns as those given."""

    def rows(name: str) -> DataFrame:
        schema = like[name].withColumn("batch_id", F.lit("")).schema
        kept = like[name].sparkSession.read.schema(schema).parquet(arrived_path(root, name))
        return kept.where(F.col("batch_id").isin(sorted(batches))).drop("batch_id")

    return {name: rows(name) for name in ARRIVAL}


def trip_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [tables[name].select("trip_id") for name in ARRIVAL]).where("trip_id is not null")


def month_number() -> F.Column:
    """Year and month in one number; 0 for rows without a date."""
    return F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))


def months_of(trips: DataFrame) -> list[int]:
    return [r[0] for r in with_date_parts(trips.select("trip_date")).select(month_number()).distinct().collect()]


def apply_batch(new: dict[str, DataFrame], earlier: dict[str, DataFrame], dimensions: dict[str, DataFrame], root: str) -> None:
    """Write the months in which the new rows change any, with all rows as they should be now."""
    spark = dimensions["drivers"].sparkSession
    checkpoint_dir(spark)
    known = trip_ids(new).distinct().join(trip_ids(earlier), "trip_id", "left_semi").checkpoint()
    first, last = known.agg(F.min("trip_id"), F.max("trip_id")).first()
    known = sent_whole({"known": known}, "known")["known"]
    again = {name: rows.where(F.col("trip_id").between(first, last)).join(known, "trip_id", "left_semi") for name, rows in earlier.items()}
    current = {name: new[name].unionByName(again[name]) for name in ARRIVAL}
    # trips never go away, so their rows now lie in every month that held old ones
    months = months_of(current["trips"])
    if months:
        table = os.path.join(root, ANALYTICAL_TABLE)
        others = read_partitioned(spark, table).where(month_number().isin(months)).join(known, "trip_id", "left_anti")
        fresh = analytical_rows(current | dimensions)
        write_partitioned(others.select(*fresh.columns).union(fresh), table, dynamic=True)


def restore_months(new: dict[str, DataFrame], everything: dict[str, DataFrame], dimensions: dict[str, DataFrame], root: str) -> None:
    """Build the months that a stopped batch changes from all that has arrived, whatever the stop has left of them."""
    named = everything["trips"].join(trip_ids(new), "trip_id", "left_semi")
    months = months_of(named.select("trip_date").union(new["trips"].select("trip_date")))
    if months:
        rows = analytical_rows(everything | dimensions).where(month_number().isin(months))
        write_partitioned(rows, os.path.join(root, ANALYTICAL_TABLE), dynamic=True)


def refresh_table(batch: dict[str, DataFrame], dimensions: dict[str, DataFrame], root: str, batch_id: str) -> None:
    """Bring the table in `root` up to date with one batch of newly arrived trips, readings and incidents.

    `batch` holds the new rows of each of the three tables, `dimensions` the drivers and vehicles.
    A reading or incident that comes before its trip takes effect with the trip. A batch id counts
    once, however often it is stopped or sent; batches must not run at the same time.
    """
    spark = dimensions["drivers"].sparkSession
    dimensions = sent_whole(dimensions, "drivers", "vehicles")
    done = recorded(spark, root)
    counted = {START} | {other for other, step in done if step == "prepared"}
    for other in sorted(b for b, step in done if step == "prepared" and (b, "applied") not in done):
        restore_months(arrived(batch, root, {other}), arrived(batch, root, counted), dimensions, root)
        record(spark, root, other, "applied")
        done.add((other, "applied"))
    if (batch_id, "applied") in done:
        return
    keep_arrivals(batch, root, batch_id)
    record(spark, root, batch_id, "prepared")
    apply_batch(arrived(batch, root, {batch_id}), arrived(batch, root, counted), dimensions, root)
    record(spark, root, batch_id, "applied")


def refresh_analytical_table(spark: SparkSession, data_dir: str, arrivals: tuple[str, ...] = ("2024-07-01", "2024-10-01")) -> DataFrame:
    """The analytical table as kept up to date: built from what came before the first of the dates, then refreshed.

    Each further date ends a batch of arrivals, and the last batch holds all that came later.
    """
    tables = read_sources(spark, data_dir)
    dimensions = {name: tables[name] for name in ("drivers", "vehicles")}
    root = os.path.join(output_dir(spark), "refreshed", dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))
    bounds = [F.lit(f"{day} 00:00:00 UTC").cast("timestamp") for day in arrivals]
    start_table({name: tables[name].where(F.col(at) < bounds[0]) for name, at in ARRIVAL.items()} | dimensions, root)
    for i, begin in enumerate(bounds):
        since = {name: tables[name].where(F.col(at) >= begin) for name, at in ARRIVAL.items()}
        if i + 1 < len(bounds):
            since = {name: rows.where(F.col(ARRIVAL[name]) < bounds[i + 1]) for name, rows in since.items()}
        refresh_table(since, dimensions, root, arrivals[i])
    return read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
