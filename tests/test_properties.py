"""Properties over generated tables: no trip is lost, scores stay in range, partitioning does not matter."""

from collections import Counter

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from riskflow.operators.correlation import feature_correlations
from riskflow.plans.analytical import analytical_rows
from riskflow.schemas import RISK_COLUMNS

TIMES = ["Morning", "Afternoon", "Evening", "Night", "Dawn", None]
WEATHER = ["Clear", "Windy", "Rainy", "Foggy", "Snowy", "Stormy", "Hail", None]
ROADS = ["Highway", "Urban", "Rural", "Coastal", "Mountain", "Gravel", None]
keys = st.one_of(st.none(), st.integers(1, 6))

trip = st.tuples(
    st.integers(1, 12), keys, keys,
    st.sampled_from(["2023-01-05", "2024-02-29", "2023-02-30", "", None, "2023-12-31"]),
    st.sampled_from(TIMES),
    st.one_of(st.none(), st.floats(0, 2000)), st.one_of(st.none(), st.integers(1, 1440)),
    st.one_of(st.none(), st.floats(0, 10)), st.one_of(st.none(), st.booleans()),
)
driver = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(16, 80)), st.one_of(st.none(), st.integers(0, 60)),
                   st.one_of(st.none(), st.floats(0, 10)), st.sampled_from(["A", "B", None]), st.sampled_from(["North", None]))
vehicle = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(0, 30)), st.one_of(st.none(), st.floats(0, 10)),
                    st.one_of(st.none(), st.booleans()), st.sampled_from(["Van", "Truck", None]), st.one_of(st.none(), st.integers(0, 500000)))
env = st.tuples(st.one_of(st.none(), st.integers(1, 14)), st.sampled_from(WEATHER), st.sampled_from(ROADS),
                st.one_of(st.none(), st.floats(0, 10)), st.sampled_from(["Dry", None]))
incident = st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 14)), st.sampled_from(["Collision", None]),
                     st.sampled_from(["High", "Low", None]), st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.floats(0, 200000)))

SCHEMAS = {
    "trips": "trip_id bigint, driver_id bigint, vehicle_id bigint, trip_date string, time_of_day string, "
    "distance_km double, duration_min bigint, route_risk_rating double, speed_violation boolean",
    "drivers": "driver_id bigint, driver_age bigint, experience_years bigint, fatigue_score double, license_class string, region string",
    "vehicles": "vehicle_id bigint, vehicle_age bigint, maintenance_score double, cargo_weight_compliance boolean, vehicle_type string, mileage bigint",
    "environment": "trip_id bigint, weather_condition string, road_type string, visibility_score double, road_condition string",
    "incidents": "incident_id bigint, trip_id bigint, incident_type string, severity string, injury_reported boolean, damage_cost_usd double",
}

tables_strategy = st.fixed_dictionaries(
    {
        "trips": st.lists(trip, min_size=1, max_size=12),
        "drivers": st.lists(driver, max_size=8),
        "vehicles": st.lists(vehicle, max_size=8),
        "environment": st.lists(env, max_size=14),
        "incidents": st.lists(incident, max_size=10),
    }
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, data):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


@SETTINGS
@given(data=tables_strategy)
def test_no_trip_lost_and_fan_out_exact(spark, data):
    rows = analytical_rows(_frames(spark, data)).collect()

    def matches(table, pos, value):
        return sum(1 for r in data[table] if value is not None and r[pos] == value)

    expected = Counter()
    for t in data["trips"]:
        k = max(1, matches("drivers", 0, t[1])) * max(1, matches("vehicles", 0, t[2]))
        k *= max(1, matches("environment", 0, t[0])) * max(1, matches("incidents", 1, t[0]))
        expected[t[0]] += k
    assert Counter(r["trip_id"] for r in rows) == expected
    dated = sum(1 for r in rows if r["trip_date"] is not None)
    assert dated == sum(1 for r in rows if r["year"] is not None)
    for r in rows:
        for c in RISK_COLUMNS:
            # generated inputs are all within their valid ranges
            assert r[c] is None or 0 <= r[c] <= 10, (c, r[c])


@SETTINGS
@given(data=tables_strategy, parts=st.integers(1, 7))
def test_correlations_do_not_depend_on_partitioning(spark, data, parts):
    a = analytical_rows(_frames(spark, data))
    one = {r["risk_column"]: r["correlation"] for r in feature_correlations(a.repartition(1), RISK_COLUMNS, "had_incident").collect()}
    many = {r["risk_column"]: r["correlation"] for r in feature_correlations(a.repartition(parts), RISK_COLUMNS, "had_incident").collect()}
    assert one.keys() == many.keys()
    for c in one:
        assert (one[c] is None) == (many[c] is None)
        if one[c] is not None:
            assert abs(one[c] - many[c]) < 1e-9
