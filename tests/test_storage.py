"""Stored outputs: partitioned table, month rebuilds, CSV round trip, audit log, quarantine split, restarts."""

import glob
import os

from pyspark.sql import functions as F

from riskflow.plans import analytical, bi, pipeline, quality
from riskflow.plans.analytical import ANALYTICAL_TABLE, analytical_frame
from riskflow.plans.current import upsert_table
from riskflow.schemas import ANALYTICAL_COLUMNS
from riskflow.session import output_dir
from riskflow.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_table_round_trip_and_layout(spark, sf_dir):
    stored = analytical.build_analytical_table(spark, sf_dir)
    assert stored.columns == ANALYTICAL_COLUMNS
    assert _same(stored, analytical_frame(spark, sf_dir))
    root = os.path.join(output_dir(spark), ANALYTICAL_TABLE)
    months = {os.path.basename(p) for p in glob.glob(f"{root}/year=2*/month=*")}
    assert "month=01" in months and all(len(m) == len("month=01") for m in months)
    assert glob.glob(f"{root}/year=__HIVE_DEFAULT_PARTITION__")
    summary = spark.read.parquet(os.path.join(output_dir(spark), "risk_factor_summary"))
    assert summary.count() == stored.count()


def test_rebuild_months_touches_only_listed_months(spark, sf_dir):
    analytical.build_analytical_table(spark, sf_dir)
    root = os.path.join(output_dir(spark), ANALYTICAL_TABLE)
    other = sorted(glob.glob(f"{root}/year=2023/month=05/*.parquet"))
    before = {p: os.path.getmtime(p) for p in other}
    rebuilt = analytical.rebuild_months(spark, sf_dir, months=((2023, 1), (2024, 2)))
    wanted = analytical_frame(spark, sf_dir).where(
        ((F.col("year") == 2023) & (F.col("month") == 1)) | ((F.col("year") == 2024) & (F.col("month") == 2))
    )
    assert _same(rebuilt, wanted)
    assert {p: os.path.getmtime(p) for p in sorted(glob.glob(f"{root}/year=2023/month=05/*.parquet"))} == before
    assert _same(analytical.read_partitioned(spark, root), analytical_frame(spark, sf_dir))


def test_csv_export_round_trip(spark, odd_dir):
    back = bi.export_analytical_csv(spark, odd_dir)
    assert _same(back, analytical_frame(spark, odd_dir))


def test_bi_extracts_report_rows(spark, sf_dir):
    rows = {r["extract"]: r["rows"] for r in bi.export_bi_extracts(spark, sf_dir).collect()}
    a = analytical_frame(spark, sf_dir)
    assert rows["fleet_risk_analytical"] == a.count()
    assert rows["incident_detail"] == a.where("had_incident = 1").count()
    assert rows["kpi_summary"] == 8 and rows["risk_correlations"] == 12
    assert rows["weather_summary"] == bi.weather_summary(spark, sf_dir).count()


def test_quarantine_split_is_exact(spark, odd_dir):
    bad = quality.quarantine_invalid_rows(spark, odd_dir)
    good = quality.clean_trips(spark)
    trips = read_table(spark, odd_dir, "trips")
    assert _same(bad.drop("reasons").unionByName(good), trips)
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_resume_equals_uninterrupted_run(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = pipeline.pipeline_root(spark, small, "uninterrupted")
    results = pipeline.run_stages(spark, read_table(spark, small, "landing_csv"), root)
    assert all(status == "DONE" for _, status, _, _ in results)
    clean = analytical.read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
    for stage in ("ingest", "transform"):
        resumed = pipeline.resume_after_stop(spark, small, stop_inside=stage)
        assert _same(resumed, clean)


def test_failed_stage_stops_the_run(spark, tmp_path):
    unnumbered = spark.createDataFrame([], "file_name string, line string")
    results = pipeline.run_stages(spark, unnumbered, str(tmp_path))
    assert [status for _, status, _, _ in results] == ["FAILED"] + ["NOT_RUN"] * 4


def test_command_line_run_on_a_small_folder(spark, tmp_path):
    """Made-up files: one trip, one blank line, one header alone, no vehicles and incidents."""
    files = {
        "trips/a.csv": "trip_id,driver_id,vehicle_id,trip_date,time_of_day,distance_km,duration_min,route_risk_rating,speed_violation\n1,5,7,2024-01-02,Night,3,10,2,True\n\n",
        "trips/b.csv": "trip_id,driver_id\r\n2,5\r\n",
        "drivers/a.csv": "driver_id,driver_age,experience_years,fatigue_score,license_class,region\n5,30,4,2.5,C,North\n",
        "environment/a.csv": "trip_id,weather_condition,road_type,visibility_score,road_condition\n",
    }
    for name, text in files.items():
        path = tmp_path / "in" / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    root = str(tmp_path / "out")
    assert pipeline.main([str(tmp_path / "in"), root]) == 0
    rows = {r["result"]: r["rows"] for r in pipeline.stored_results(spark, root).collect()}
    assert len(rows) == 15
    wanted = {"stg_trips": 3, "stg_drivers": 1, "stg_vehicles": 0, "stg_environment": 0, "stg_incidents": 0, "ingestion_log": 6, "fleet_risk_analytical": 3, "fleet_risk_analytical.csv": 3, "incident_detail.csv": 0, "kpi_summary.csv": 8, "risk_correlations.csv": 12}
    assert {name: rows[name] for name in wanted} == wanted
    assert pipeline.main([root]) == 2


def test_fail_fast_fails_the_validate_stage(spark, tmp_path):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    results = pipeline.run_stages(spark, read_table(spark, small, "landing_csv"), str(tmp_path), fail_fast=True)
    assert [s for _, s, _, _ in results] == ["DONE", "FAILED", "NOT_RUN", "NOT_RUN", "NOT_RUN"]


def test_upsert_appends_only_newer_rows(spark, tmp_path):
    path = str(tmp_path / "current")
    batch = lambda *rows: spark.createDataFrame(rows, "k long, at long, v string")
    result = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    upsert_table(spark, batch((1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (None, 1, "n")), path, "k", "at")
    got = upsert_table(spark, batch((1, 3, "d"), (2, 4, "old"), (None, 1, "n")), path, "k", "at")
    assert result(got) == [(1, 3, "d"), (2, 5, "c"), (None, 1, "n")]
    stored = spark.read.parquet(path).count()
    again = upsert_table(spark, batch((1, 1, "a"), (1, 3, "d")), path, "k", "at")
    assert stored == 4 == spark.read.parquet(path).count() and result(again) == result(got)
