"""Trip history, incident growth, one row per trip, drift, backtest, combinations and delivery scores."""

import datetime as dt

import numpy as np
import pytest

from riskflow.plans import evidence, history, segments
from riskflow.plans.analytical import with_analytical
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    ("trip_history", history.trip_history, history.TRIP_HISTORY_SQL),
    ("incident_development", history.incident_development, history.INCIDENT_DEVELOPMENT_SQL),
    ("trip_level_table", history.trip_level_table, history.TRIP_LEVEL_TABLE_SQL),
    ("risk_factor_drift", evidence.risk_factor_drift, evidence.RISK_FACTOR_DRIFT_SQL),
    ("risk_score_backtest", evidence.risk_score_backtest, segments.RISK_SCORE_BACKTEST_SQL),
    ("dangerous_combinations", evidence.dangerous_combinations, evidence.DANGEROUS_COMBINATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck_over(path).execute(sql).fetchall())


def test_adjusted_correlations_match_least_squares(spark, sf_dir, duck):
    names = RISK_COLUMNS + [LABEL_COLUMN]
    present = " AND ".join(f"{c} IS NOT NULL" for c in RISK_COLUMNS)
    rows = np.array(duck.execute(with_analytical(f"SELECT {', '.join(names)} FROM analytical_dated WHERE {present}")).fetchall(), float)
    got = {r["risk_column"]: r for r in evidence.adjusted_risk_correlations(spark, sf_dir).collect()}
    y = rows[:, -1]
    for i, name in enumerate(RISK_COLUMNS):
        others = np.column_stack([np.ones(len(rows)), np.delete(rows[:, :-1], i, axis=1)])
        left = [v - others @ np.linalg.lstsq(others, v, rcond=None)[0] for v in (rows[:, i], y)]
        assert got[name]["plain"] == pytest.approx(np.corrcoef(rows[:, i], y)[0, 1], abs=1e-9)
        assert got[name]["adjusted"] == pytest.approx(np.corrcoef(*left)[0, 1], abs=1e-8)
        assert got[name]["input_rows"] == len(rows)
    ranked = sorted(got.values(), key=lambda r: r["rank"])
    assert [abs(r["adjusted"]) for r in ranked] == sorted((abs(r["adjusted"]) for r in ranked), reverse=True)


def test_a_factor_that_another_repeats_has_no_adjusted_correlation():
    x, y = np.random.default_rng(1).normal(size=(2, 500))
    r = np.corrcoef([x, 2 * x + 1, y])
    assert evidence.partial_correlation(r, 0, 2) is None
    r = np.full((3, 3), np.nan)
    r[np.ix_([0, 2], [0, 2])] = np.corrcoef(x, y)
    assert evidence.partial_correlation(r, 0, 2) == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert evidence.partial_correlation(r, 1, 2) is None


def test_trip_history_names_changes_and_skips_repeats(spark):
    columns = "trip_id bigint, driver_id bigint, vehicle_id bigint, trip_date string, time_of_day string, distance_km double, duration_min bigint, route_risk_rating double, speed_violation boolean, received_at timestamp"
    at = [dt.datetime(2024, 1, day) for day in range(1, 5)]
    first, longer = (1, None, 5, "2024-01-01", "Night", 10.0, 20, 1.0, True), (1, None, 5, "2024-01-01", "night", 12.0, 20, 1.0, True)
    trips = spark.createDataFrame([(*first, at[0]), (*first, at[0]), (*first, at[1]), (*longer, at[2]), (*first, at[3])], columns)
    got = [(r["version"], r["valid_from"], r["valid_to"], r["changed"]) for r in history.trip_versions(trips).orderBy("version").collect()]
    assert got == [(1, at[0], at[2], []), (2, at[2], at[3], ["time_of_day", "distance_km"]), (3, at[3], None, ["time_of_day", "distance_km"])]
