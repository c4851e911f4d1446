"""Approximate, sampled and learned outputs checked against exact brute-force values and quality bars."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskflow.operators import sampling as sampling_ops
from riskflow.plans import groups, sampling, segments
from riskflow.plans.analytical import analytical_frame
from riskflow.plans.current import dedupe_trips_of
from riskflow.schemas import RISK_COLUMNS


@pytest.fixture(scope="module")
def analytical_pdf(spark, sf_dir):
    return analytical_frame(spark, sf_dir).toPandas()


def test_approx_distinct_drivers_within_five_percent(spark, sf_dir, duck):
    exact = dict(
        ((y, m), n)
        for y, m, n in duck.execute(
            """SELECT year(d), month(d), count(DISTINCT driver_id) FROM (
                 SELECT driver_id, CASE WHEN regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(trip_date, '%Y-%m-%d') AS DATE) END AS d FROM trips) WHERE d IS NOT NULL
               GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r["year"], r["month"]): r["drivers"] for r in sampling.approx_distinct_drivers_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_condition(spark, sf_dir, duck):
    from riskflow.plans.current import CURRENT_INCIDENTS_SQL

    cur = duck.execute(f"SELECT incident_type, damage_cost_usd FROM ({CURRENT_INCIDENTS_SQL}) WHERE damage_cost_usd IS NOT NULL").df()
    for r in sampling.approx_damage_quantiles(spark, sf_dir).collect():
        values = np.sort(cur[cur["incident_type"].isna() if r["incident_type"] is None else cur["incident_type"] == r["incident_type"]]["damage_cost_usd"].to_numpy())
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_drivers(spark, sf_dir, duck):
    counts = dict(duck.execute("SELECT driver_id, count(*) FROM trips WHERE driver_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["driver_id"]: r for r in sampling.approx_heavy_drivers(spark, sf_dir).collect()}
    for d, c in counts.items():
        if c > 0.05 * total:
            assert d in got
        if c < 0.04 * total:
            assert d not in got
    for d, r in got.items():
        assert abs(r["rows"] - counts[d]) <= 0.005 * total and math.isclose(r["share"], r["rows"] / total)


def test_stratified_sample_exact_sizes(spark, sf_dir, monkeypatch):
    units = dedupe_trips_of(spark.read.parquet(f"{sf_dir}/trips.parquet")).select("trip_id", "time_of_day")
    sizes = {r["time_of_day"]: r["n"] for r in units.groupBy("time_of_day").agg(F.count("*").alias("n")).collect()}
    for bits in (sampling_ops.PREFIX_BITS, 3):
        # few prefixes put many units into the one that is ranked
        monkeypatch.setattr(sampling_ops, "PREFIX_BITS", bits)
        a = sampling_ops.stratified_sample(units, "trip_id", "time_of_day", 0.1, 42).toPandas()
        b = sampling_ops.stratified_sample(units, "trip_id", "time_of_day", 0.1, 42).toPandas()
        assert a["trip_id"].is_unique
        got = a.groupby(a["time_of_day"].fillna("<null>")).size().to_dict()
        for stratum, s in sizes.items():
            assert got.get("<null>" if stratum is None else stratum, 0) == math.floor(0.1 * s + 0.5)
        assert set(a["trip_id"]) == set(b["trip_id"])
    c = sampling_ops.stratified_sample(units, "trip_id", "time_of_day", 0.1, 7).toPandas()
    assert set(c["trip_id"]) != set(a["trip_id"])


def test_sampled_ranking_uses_all_rows_when_small(spark, sf_dir):
    from riskflow.plans.analysis import ranked_factors

    exact = {r["risk_column"]: r["correlation"] for r in ranked_factors(analytical_frame(spark, sf_dir)).collect()}
    for r in sampling.sampled_factor_ranking(spark, sf_dir).collect():
        assert r["sample_rows"] == 21368
        if exact[r["risk_column"]] is not None:
            assert abs(r["correlation"] - exact[r["risk_column"]]) <= 0.02


def test_sampled_ranking_of_a_part_is_near_the_exact_one(spark, sf_dir):
    from riskflow.plans.analysis import ranked_factors

    exact = {r["risk_column"]: r["correlation"] for r in ranked_factors(analytical_frame(spark, sf_dir)).collect()}
    rows = sampling.sampled_factor_ranking(spark, sf_dir, min_rows=10_000).collect()
    assert len({r["sample_rows"] for r in rows}) == 1 and 9_500 < rows[0]["sample_rows"] < 11_500
    assert all(abs(r["correlation"] - exact[r["risk_column"]]) < 0.05 for r in rows)


def test_bootstrap_intervals_cover_estimate(spark, sf_dir):
    rows = sampling.correlation_bootstrap_intervals(spark, sf_dir, replicates=30).collect()
    assert len(rows) == 12
    covered = sum(1 for r in rows if r["correlation"] is not None and r["ci_low"] <= r["correlation"] <= r["ci_high"])
    assert covered >= 10


def test_composite_matches_pandas(spark, sf_dir, analytical_pdf):
    pdf = analytical_pdf
    weights = {}
    for c in RISK_COLUMNS:
        both = pdf[[c, "had_incident"]].dropna()
        if len(both) >= 2 and both[c].nunique() > 1 and both["had_incident"].nunique() > 1:
            weights[c] = abs(np.corrcoef(both[c].astype(float), both["had_incident"].astype(float))[0, 1])
    vals = pdf[list(weights)].astype(float)
    w = pd.Series(weights)
    num = (vals * w).sum(axis=1, skipna=True)
    den = vals.notna().mul(w).sum(axis=1)
    want = sorted(zip(pdf["trip_id"], pdf["had_incident"], (num / den).where(den > 0)), key=lambda t: (t[0], t[2]))
    got = sorted((tuple(r) for r in segments.composite_risk_score(spark, sf_dir).collect()), key=lambda t: (t[0], t[2]))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[1] == b[1] and math.isclose(a[2], b[2], rel_tol=1e-9)


def test_shrinkage_matches_pandas(spark, sf_dir, analytical_pdf):
    g = analytical_pdf.dropna(subset=["driver_id"]).groupby("driver_id")["had_incident"].agg(["count", "sum"])
    raw = g["sum"] / g["count"]
    m, v = raw.mean(), raw.var(ddof=0)
    c = m * (1 - m) / v - 1
    want = ((g["sum"] + m * c) / (g["count"] + c)).to_dict()
    for r in segments.driver_rate_shrinkage(spark, sf_dir).collect():
        assert math.isclose(r["shrunk"], want[r["driver_id"]], rel_tol=1e-9)


def test_top_risky_drivers(spark, sf_dir, analytical_pdf):
    g = analytical_pdf.dropna(subset=["driver_id"]).groupby("driver_id")["had_incident"].agg(["count", "mean"])
    g = g[g["count"] >= 30].reset_index().sort_values(["mean", "count", "driver_id"], ascending=[False, False, True]).head(20)
    got = segments.top_risky_drivers(spark, sf_dir).orderBy("rank").collect()
    assert [r["driver_id"] for r in got] == list(g["driver_id"])


def test_driver_clusters_fixed_point(spark, sf_dir, analytical_pdf):
    pdf = analytical_pdf.dropna(subset=["driver_id"])
    feats = pdf.groupby("driver_id").agg(
        incident_rate=("had_incident", "mean"), speeding=("risk_speed", "mean"), fatigue=("risk_fatigue", "mean")
    ).fillna({"fatigue": 0.0})
    z = (feats - feats.mean()) / feats.std(ddof=0).replace(0, np.nan)
    z = z.fillna(0.0)
    got = pd.DataFrame([r.asDict() for r in groups.driver_risk_clusters(spark, sf_dir).collect()]).set_index("driver_id")
    z = z.loc[got.index]
    centroids = z.groupby(got["cluster"]).mean()
    assert len(centroids) == 4
    dist = np.sqrt(((z.to_numpy()[:, None, :] - centroids.to_numpy()[None, :, :]) ** 2).sum(axis=2))
    own = dist[np.arange(len(z)), got["cluster"].to_numpy()]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert np.allclose(own, got["distance"].to_numpy(), atol=1e-9)
    rates = feats.loc[got.index, "incident_rate"].groupby(got["cluster"]).mean()
    assert list(rates.sort_values().index) == sorted(rates.index)


def test_sharing_groups_match_union_find(spark, sf_dir, duck):
    edges = duck.execute("SELECT DISTINCT driver_id, vehicle_id FROM trips WHERE driver_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, v in edges:
        find(("d", d))
        if v is not None:
            a, b = find(("d", d)), find(("v", v))
            if a != b:
                parent[a] = b
    comps = {}
    for d, _ in edges:
        comps.setdefault(find(("d", d)), set()).add(d)
    want = {d: min(members) for members in comps.values() for d in members}
    got = {r["driver_id"]: r["group_id"] for r in groups.vehicle_sharing_groups(spark, sf_dir).collect()}
    assert got == want


def _auc(scores, labels):
    order = pd.Series(scores).rank(method="average")
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (order[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
