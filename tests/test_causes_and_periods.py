"""Periods from monthly summaries, category spelling, time to the first incident, rate shifts and the effect of speeding."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.operators.scoring import score
from riskflow.plans import causes, periods, repair
from riskflow.plans.analytical import analytical_frame
from riskflow.plans.history import one_row_per_trip
from riskflow.schemas import CATEGORIES, RISK_COLUMNS
from riskflow.sources.tables import read_sources
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    ("any_period", periods.factor_correlations_any_period, periods.FACTOR_CORRELATIONS_ANY_PERIOD_SQL),
    ("first_incident", causes.time_to_first_incident, causes.TIME_TO_FIRST_INCIDENT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), duck_over(folder).execute(sql).fetchall())


def test_a_new_month_leaves_the_other_summaries_alone(spark, folder, tmp_path):
    rows, path = analytical_frame(spark, folder), str(tmp_path)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    periods.store_summaries(periods.month_summaries(rows.where("year = 2023")), path)
    before = files()
    periods.store_summaries(periods.month_summaries(rows.where("year = 2024")), path)
    assert before and before < files()
    late = periods.period_correlations(periods.read_summaries(spark, path))
    at_once = periods.period_correlations(periods.month_summaries(rows))
    assert_same_rows(late.select(*at_once.columns), [tuple(r) for r in at_once.collect()])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def repaired_plainly(value, listed):
    plain = lambda t: "".join(c for c in t.lower() if not c.isspace() and c != "-")
    distances = sorted((edits(plain(value), plain(v)), v) for v in listed)
    (least, best), (second, _) = distances[:2]
    return least, best if 4 * least <= max(len(plain(value)), len(plain(best))) and second > least else None


def test_spellings_are_repaired_as_by_hand(spark, folder):
    for row in repair.repair_category_spelling(spark, folder).collect():
        listed = next(v for t, c, v in CATEGORIES if (t, c) == (row["table_name"], row["column_name"]))
        assert (row["distance"], row["repaired"]) == repaired_plainly(row["value"], listed), row["value"]


def test_spelling_of_made_up_variants(spark):
    values = ["Urban", "urban", " U r b a n ", "Urbn", "Coas-tal", "Cöastal", "Highwway", "xyz", "", "Rural", None, "Urban"]
    found = {r["value"]: (r["rows"], r["repaired"]) for r in repair.spelling_report(spark.createDataFrame([(v,) for v in values], "road string"), "t", "road", ["Urban", "Rural", "Coastal", "Highway"]).collect()}
    assert found == {
        "Urban": (2, "Urban"), "urban": (1, "Urban"), " U r b a n ": (1, "Urban"), "Urbn": (1, "Urban"), "Coas-tal": (1, "Coastal"),
        "Cöastal": (1, "Coastal"), "Highwway": (1, "Highway"), "xyz": (1, None), "": (1, None), "Rural": (1, "Rural"),
    }


def test_share_without_incident_by_hand(spark):
    """Four made-up drivers: incidents on day 2 and 5, one who leaves on day 2 and one on day 9."""
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    trips = [(1, day(0), 0, 30), (1, day(2), 1, 30), (1, day(3), 1, 30), (2, day(1), 0, None), (2, day(3), 0, None), (3, day(0), 0, 40), (3, day(5), 2, 40), (4, day(0), 0, 50), (4, day(9), 0, 50), (None, day(0), 1, 30), (4, None, 1, 50)]
    table = spark.createDataFrame(trips, "driver_id long, trip_date date, incidents long, driver_age long")
    rows = [tuple(r) for r in causes.incident_free_share(table).orderBy("days").collect()]
    assert rows == [(3, 2, 4, 1, 0.75), (3, 5, 2, 1, 0.375)]


def plain_cost(trips, hits, cuts, penalty):
    total = 0.0
    for a, b in zip(cuts, cuts[1:]):
        n, k = sum(trips[a:b]), sum(hits[a:b])
        total -= 2 * sum(c * np.log(c / n) for c in (k, n - k) if c)
    return total + penalty * (len(cuts) - 2)


def test_segments_equal_the_best_of_all_segmentations():
    pick = np.random.default_rng(5)
    for _ in range(60):
        days = int(pick.integers(1, 9))
        trips = pick.integers(1, 30, days)
        hits = np.minimum(trips, pick.integers(0, 12, days) * pick.integers(0, 2, days))
        every = [[0, *inner, days] for size in range(days) for inner in itertools.combinations(range(1, days), size)]
        best = min(every, key=lambda cuts: (round(plain_cost(trips, hits, cuts, 2.0), 7), len(cuts), cuts))
        assert causes.cheapest_segments(trips, hits, 2.0) == list(zip(best, best[1:]))


def test_every_trip_lies_in_one_segment_of_fleet_and_region(spark, folder):
    trips = one_row_per_trip(read_sources(spark, folder)).where("trip_date is not null")
    sums = {r["scope"]: r["n"] for r in causes.incident_rate_change_points(spark, folder).groupBy("scope").agg(F.sum("trips").alias("n")).collect()}
    assert sums == {"fleet": trips.count(), "region": trips.count()}


def test_speeding_effect_equals_matching_trip_by_trip(spark, folder):
    trips = one_row_per_trip(read_sources(spark, folder))
    others = [c for c in RISK_COLUMNS if c not in ("risk_speed", "risk_road_type")]
    rows = score(trips).where("road_type is not null and speed_violation is not null").select("road_type", "speed_violation", "incidents", *others).toPandas()
    rows["hit"] = rows["incidents"] > 0
    rows["kind"] = ["".join("-" if np.isnan(v) else str(int(v >= 5)) for v in r) for r in rows[others].to_numpy(float)]
    peers = rows[~rows["speed_violation"].astype(bool)].groupby(["road_type", "kind"])[["hit", *others]].mean()
    wanted = []
    for road, fast in rows[rows["speed_violation"].astype(bool)].groupby("road_type"):
        pairs = [(r, peers.loc[(road, r["kind"])]) for _, r in fast.iterrows() if (road, r["kind"]) in peers.index]
        if not pairs:
            wanted.append((road, len(fast), 0, None, None, None, None))
            continue
        own, other = np.mean([r["hit"] for r, _ in pairs]), np.mean([p["hit"] for _, p in pairs])
        both = np.array([[[float(r[c]), float(p[c])] for c in others] for r, p in pairs])
        means = [both[~np.isnan(both[:, i, 0]), i].mean(axis=0) for i in range(10) if not np.isnan(both[:, i, 0]).all()]
        wanted.append((road, len(fast), len(pairs), float(own), float(other), float(own - other), float(max(abs(a - b) for a, b in means))))
    assert_same_rows(causes.speeding_effect(spark, folder), wanted)
