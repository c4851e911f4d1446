"""The refreshed analytical table equals a full rebuild, whatever the batches and stops."""

import os

import pytest
from pyspark.sql import functions as F

from riskflow.plans import refresh
from riskflow.plans.analytical import ANALYTICAL_TABLE, analytical_rows, read_partitioned
from riskflow.sources.tables import read_sources


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def files(root):
    return {os.path.relpath(os.path.join(folder, f), root) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_table_equals_a_rebuild(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert same_rows(refresh.refresh_analytical_table(spark, path), analytical_rows(read_sources(spark, path)))


def day(n):
    return f"2024-01-{n:02d} 00:00:00"


@pytest.fixture()
def fleet(spark):
    """Three trips in two months and one without a date; a reading and an incident come before their trip."""
    drivers = spark.createDataFrame([(1, 30, 5, 2.0, "C", "North")], "driver_id long, driver_age long, experience_years long, fatigue_score double, license_class string, region string")
    vehicles = spark.createDataFrame([(7, 3, 8.0, True, "Van", 10)], "vehicle_id long, vehicle_age long, maintenance_score double, cargo_weight_compliance boolean, vehicle_type string, mileage long")
    trip = lambda i, date, at, km=10.0: (i, 1, 7, date, "Night", km, 60, 5.0, False, at)
    trips = [trip(1, "2024-01-05", day(5)), trip(2, "2024-02-01", day(6)), trip(3, "bad", day(6)), trip(4, "2024-01-09", day(20)), trip(2, "2024-02-01", day(21), 11.0)]
    readings = [(1, "Clear", "Urban", 5.0, "Dry", day(5)), (4, "Rainy", "Rural", 5.0, "Wet", day(10)), (None, "Clear", "Urban", 5.0, "Dry", day(11))]
    incidents = [(50, 3, "Collision", "Low", False, 10.0, day(20)), (51, 4, "Rollover", "High", True, 20.0, day(11)), (52, 4, "Collision", "Low", False, 5.0, day(25))]
    tables = {
        "trips": spark.createDataFrame(trips, "trip_id long, driver_id long, vehicle_id long, trip_date string, time_of_day string, distance_km double, duration_min long, route_risk_rating double, speed_violation boolean, received_at string"),
        "environment": spark.createDataFrame(readings, "trip_id long, weather_condition string, road_type string, visibility_score double, road_condition string, received_at string"),
        "incidents": spark.createDataFrame(incidents, "incident_id long, trip_id long, incident_type string, severity string, injury_reported boolean, damage_cost_usd double, reported_at string"),
    }
    return {n: t.withColumn(refresh.ARRIVAL[n], F.col(refresh.ARRIVAL[n]).cast("timestamp")) for n, t in tables.items()}, {"drivers": drivers, "vehicles": vehicles}


def between(tables, first, last):
    return {n: t.where((F.col(refresh.ARRIVAL[n]) >= day(first)) & (F.col(refresh.ARRIVAL[n]) < day(last))) for n, t in tables.items()}


@pytest.mark.parametrize("order", [(8, 15, 22), (22, 8, 15)])
def test_batches_in_any_order_leave_other_months_alone(spark, fleet, tmp_path, order):
    tables, dimensions = fleet
    root = str(tmp_path)
    refresh.start_table(between(tables, 1, 8) | dimensions, root)
    february = lambda: {f for f in files(root) if f.startswith(ANALYTICAL_TABLE) and "month=02" in f}
    ranges = {8: (8, 15), 15: (15, 22), 22: (22, 28)}
    for start in order:
        before = february()
        refresh.refresh_table(between(tables, *ranges[start]), dimensions, root, f"from {start}")
        assert before and (february() == before) == (start != 15)  # only that batch corrects a trip of February
    table = read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
    assert same_rows(table, analytical_rows(tables | dimensions))
    assert table.count() == 6 and table.where("trip_id = 4").count() == 2  # two incidents on one trip
    assert table.where("year is null and had_incident = 1").count() == 1


@pytest.mark.parametrize("step", ["prepared", "applied"])
def test_a_stopped_batch_counts_once(spark, fleet, tmp_path, monkeypatch, step):
    tables, dimensions = fleet
    root = str(tmp_path)
    refresh.start_table(between(tables, 1, 8) | dimensions, root)
    record = refresh.record

    def stop(spark, root, batch_id, reached):
        if reached == step:
            raise RuntimeError("stopped")
        record(spark, root, batch_id, reached)

    monkeypatch.setattr(refresh, "record", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_table(between(tables, 8, 28), dimensions, root, "late")
    monkeypatch.setattr(refresh, "record", record)
    for _ in range(2):
        refresh.refresh_table(between(tables, 8, 28), dimensions, root, "late")
        assert same_rows(read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE)), analytical_rows(tables | dimensions))


def test_months_half_replaced_are_restored(spark, fleet, tmp_path, monkeypatch):
    """A stop while the table is written may leave a month without files; the prepared rows bring it back."""
    tables, dimensions = fleet
    root = str(tmp_path)
    refresh.start_table(between(tables, 1, 8) | dimensions, root)
    write = refresh.write_partitioned

    def stop_at_the_table(df, path, dynamic=False):
        if dynamic:
            raise RuntimeError("stopped")
        write(df, path, dynamic)

    monkeypatch.setattr(refresh, "write_partitioned", stop_at_the_table)
    with pytest.raises(RuntimeError):
        refresh.refresh_table(between(tables, 8, 28), dimensions, root, "late")
    monkeypatch.setattr(refresh, "write_partitioned", write)
    for name in (f for f in files(root) if f.startswith(ANALYTICAL_TABLE) and "month=01" in f):
        os.remove(os.path.join(root, name))
    refresh.refresh_table({n: t.limit(0) for n, t in tables.items()}, dimensions, root, "next")
    assert same_rows(read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE)), analytical_rows(tables | dimensions))


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_a_batch_moves_the_changed_months_once(spark, fleet, tmp_path, monkeypatch, few):
    """Also a trip without an id is kept, and the size up to which tables are sent whole changes no row."""
    tables, dimensions = fleet
    nameless = tables["trips"].where("trip_id = 4").withColumn("trip_id", F.lit(None).cast("long"))
    tables = tables | {"trips": tables["trips"].union(nameless)}
    root, writes, write = str(tmp_path), [], refresh.write_partitioned
    monkeypatch.setattr(refresh, "FEW_ROWS", few)
    refresh.start_table(between(tables, 1, 8) | dimensions, root)
    monkeypatch.setattr(refresh, "write_partitioned", lambda df, path, dynamic=False: (writes.append(path), write(df, path, dynamic)))
    refresh.refresh_table(between(tables, 8, 28), dimensions, root, "late")
    assert writes == [os.path.join(root, ANALYTICAL_TABLE)]
    assert same_rows(read_partitioned(spark, writes[0]), analytical_rows(tables | dimensions))
