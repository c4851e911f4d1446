"""A small hand-worked fixture: six trips touching every NULL, range and join edge case."""

import pytest
from pyspark.sql import functions as F

from riskflow.plans.analysis import ranked_factors
from riskflow.plans.analytical import analytical_rows
from riskflow.plans.bi import kpi_summary_of, weather_summary_of
from riskflow.plans.quality import validation_report_of
from riskflow.operators.quality import summarize_checks

TRIPS = [
    (1, 1, 1, "2023-01-05", "Morning", 120.5, 90, 2.0, False),
    (2, 2, 2, "2023-01-31", "Night", 300.0, 240, 8.5, True),
    (3, 3, 3, "2023-02-01", "Evening", 2000.0, 1440, 10.0, False),
    (4, 4, 2, "2024-02-29", "Afternoon", 15.0, 0, 0.0, True),
    (5, 99, 99, "2024-02-10", "Dawn", 50.0, 60, 5.0, None),
    (6, 1, 1, None, "Morning", 80.0, 70, 3.0, False),
]
DRIVERS = [(1, 24, 2, 7.5, "A", "North"), (2, 25, 10, 0.0, "B", "South"), (3, 55, 30, 10.0, "A", "East"), (4, 56, 0, 11.0, "C", "West")]
VEHICLES = [(1, 0, 10.0, True, "Van", 0), (2, 7, 6.25, False, "Truck", 500000), (3, 25, 0.0, True, "Truck", 500001)]
ENVIRONMENT = [
    (1, "Clear", "Highway", 9.5, "Dry"), (2, "Stormy", "Mountain", 1.0, "Wet"), (3, "Clear", "Highway", 10.0, "Dry"),
    (4, "Hail", "Gravel", 4.0, "Icy"), (6, "Windy", "Urban", 8.0, "Dry"), (77, "Rainy", "Rural", 5.0, "Wet"),
]
INCIDENTS = [
    (1, 2, "Collision", "High", True, 1000.0), (2, 2, "Rollover", "Low", False, 501.0), (3, 3, None, "Low", False, 200.0),
    (4, 4, "Collision", None, False, None), (4, 88, "Collision", "Low", False, 250000.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "trips": spark.createDataFrame(
            TRIPS,
            "trip_id bigint, driver_id bigint, vehicle_id bigint, trip_date string, time_of_day string, "
            "distance_km double, duration_min bigint, route_risk_rating double, speed_violation boolean",
        ),
        "drivers": spark.createDataFrame(
            DRIVERS,
            "driver_id bigint, driver_age bigint, experience_years bigint, fatigue_score double, license_class string, region string",
        ),
        "vehicles": spark.createDataFrame(
            VEHICLES,
            "vehicle_id bigint, vehicle_age bigint, maintenance_score double, cargo_weight_compliance boolean, "
            "vehicle_type string, mileage bigint",
        ),
        "environment": spark.createDataFrame(
            ENVIRONMENT, "trip_id bigint, weather_condition string, road_type string, visibility_score double, road_condition string"
        ),
        "incidents": spark.createDataFrame(
            INCIDENTS,
            "incident_id bigint, trip_id bigint, incident_type string, severity string, injury_reported boolean, damage_cost_usd double",
        ),
    }


EXPECTED_FEATURES = {
    # trip: had_incident and the twelve scores in their fixed order
    1: (0, 8, 8.0, 7.5, 0.0, 0.0, 0, 1.0, 4.0, 0.5, 1, 2.0, 3.0),
    2: (1, 3, 0.0, 0.0, 3.5, 3.75, 8, 10.0, 9.0, 9.0, 9, 8.5, 9.0),
    3: (0, 3, 0.0, 10.0, 10.0, 10.0, 0, 1.0, 4.0, 0.0, 1, 10.0, 6.0),
    4: (1, 6, 10.0, 11.0, 3.5, 3.75, 8, 5.0, 5.0, 6.0, 9, 0.0, 2.0),
    5: (0, 3, None, None, None, None, 0, 5.0, 5.0, None, 9, 5.0, 5.0),
    6: (0, 8, 8.0, 7.5, 0.0, 0.0, 0, 3.0, 5.0, 2.0, 1, 3.0, 3.0),
}


def test_features_and_fan_out(tables):
    rows = analytical_rows(tables).collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if r["trip_id"] == 2) == 2
    for r in rows:
        got = (r["had_incident"],) + tuple(r[c] for c in list(r.asDict())[28:40])
        assert got == EXPECTED_FEATURES[r["trip_id"]], r["trip_id"]


def test_dates_and_partitions(tables):
    a = analytical_rows(tables)
    counts = {(r["year"], r["month"]): r["n"] for r in a.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    assert counts == {(2023, 1): 3, (2023, 2): 1, (2024, 2): 2, (None, None): 1}


def test_validation_report(tables):
    report = validation_report_of(tables)
    summary = summarize_checks(report).first()
    assert (summary["total_checks"], summary["passed"], summary["failed"]) == (27, 13, 14)
    failed = {r["check"]: r["detail"] for r in report.where("status = 'FAIL'").collect()}
    assert failed["stg_drivers.fatigue_score: range [0, 10]"] == "1 rows (25.0%)"
    assert failed["stg_vehicles.mileage: range [0, 500000]"] == "1 rows (33.3%)"
    assert failed["stg_trips.duration_min: range [1, 1440]"] == "1 rows (16.7%)"
    assert failed["stg_incidents.damage_cost_usd: range [0, 200000]"] == "1 rows (20.0%)"
    assert failed["stg_incidents: duplicate incident_ids"] == "1 duplicates"
    assert failed["stg_trips.driver_id → stg_drivers"] == "1 orphan rows"
    assert failed["stg_trips.speed_violation: null values"] == "1 nulls found"
    assert summary["safe_to_proceed"] is False


def test_kpis(tables):
    kpis = [(r["metric"], r["value"]) for r in kpi_summary_of(analytical_rows(tables)).collect()]
    assert [v for _, v in kpis] == [7.0, 3.0, 42.86, 1501.0, 750.0, 1.0, 1.0, 50.0]


def test_weather_summary(tables):
    rows = {r["weather_condition"]: tuple(r)[1:] for r in weather_summary_of(analytical_rows(tables)).collect()}
    assert rows == {
        "Hail": (1, 1, 0.0, 100.0),
        "Stormy": (2, 2, 750.5, 100.0),
        "Clear": (2, 0, 200.0, 0.0),
        "Windy": (1, 0, 0.0, 0.0),
    }


def test_top_factor_is_cargo(tables):
    top = ranked_factors(analytical_rows(tables)).orderBy("rank").first()
    assert top["risk_column"] == "risk_cargo" and abs(top["correlation"] - 1.0) < 1e-12


def test_constant_feature_gives_null_correlation(spark):
    from riskflow.operators.correlation import feature_correlations

    df = spark.range(1003).repartition(7).selectExpr("3.7 AS x", "CAST(id % 3 = 0 AS INT) AS y", "id % 5 AS z")
    got = {r["risk_column"]: r["correlation"] for r in feature_correlations(df, ["x", "z"], "y").collect()}
    assert got["x"] is None and got["z"] is not None


def test_heatmap_matrix(tables):
    from riskflow.operators.rates import rate_pivot

    wide = rate_pivot(analytical_rows(tables), "time_of_day", "road_type", "had_incident", ["Morning", "Afternoon", "Evening", "Night"])
    rows = [r.asDict() for r in wide.collect()]
    assert [r["time_of_day"] for r in rows] == ["Morning", "Afternoon", "Evening", "Night"]
    assert {road for r in rows for road in r["rates"]} == {"Gravel", "Highway", "Mountain", "Urban"}
    evening = rows[2]["rates"]
    assert evening["Highway"] == 0.0 and "Urban" not in evening


def test_query_to_csv_and_views(spark, tables, tmp_path):
    from riskflow.plans.bi import query_to_csv

    tables["trips"].createOrReplaceTempView("fixture_trips")
    n = query_to_csv(spark, "SELECT trip_id, time_of_day FROM fixture_trips WHERE trip_id < 4", str(tmp_path / "out"), True)
    assert n == 3
    back = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert sorted(r["trip_id"] for r in back) == ["1", "2", "3"]


def test_fail_fast_stops_on_failed_checks(tables):
    from riskflow.plans.quality import ValidationFailed, check_report

    report = validation_report_of(tables)
    assert check_report(report, fail_fast=False).count() == 27
    with pytest.raises(ValidationFailed):
        check_report(report, fail_fast=True)


def test_fused_checks_equal_separate_checks(tables):
    from riskflow.operators.quality import null_checks, range_checks, table_checks
    from riskflow.schemas import RANGE_RULES

    for name, df in tables.items():
        rules = [(c, lo, hi) for t, c, lo, hi in RANGE_RULES if t == name]
        separate = null_checks(df, name)
        if rules:
            separate = separate.unionByName(range_checks(df, name, rules))
        fused = table_checks(df, name, rules)
        assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, separate.collect()))
