"""Reports over the analytical rows, each checked against its reference SQL in DuckDB."""

import pytest

from riskflow.plans import analysis, analytical, bi
from tests.compare import assert_same_rows

CASES = [
    ("partition_counts", analytical.partition_counts, analytical.PARTITION_COUNTS_SQL),
    ("risk_correlations", analysis.risk_correlations, analysis.RISK_CORRELATIONS_SQL),
    ("top_incident_drivers", analysis.top_incident_drivers, analysis.TOP_INCIDENT_DRIVERS_SQL),
    ("factor_correlations_by_month", analysis.factor_correlations_by_month, analysis.FACTOR_CORRELATIONS_BY_MONTH_SQL),
    ("correlation_matrix", analysis.correlation_matrix, analysis.CORRELATION_MATRIX_SQL),
    ("summary_stats", analysis.summary_stats, analysis.SUMMARY_STATS_SQL),
    ("incident_rate_by_weather", analysis.incident_rate_by_weather, analysis.INCIDENT_RATE_BY_WEATHER_SQL),
    ("incident_heatmap", analysis.incident_heatmap, analysis.INCIDENT_HEATMAP_SQL),
    ("severity_distribution", analysis.severity_distribution, analysis.SEVERITY_DISTRIBUTION_SQL),
    ("incident_type_frequency", analysis.incident_type_frequency, analysis.INCIDENT_TYPE_FREQUENCY_SQL),
    ("weather_summary", bi.weather_summary, bi.WEATHER_SUMMARY_SQL),
    ("time_road_summary", bi.time_road_summary, bi.TIME_ROAD_SUMMARY_SQL),
    ("incident_detail", bi.incident_detail, bi.INCIDENT_DETAIL_SQL),
    ("kpi_summary", bi.kpi_summary, bi.KPI_SUMMARY_SQL),
    ("risk_factor_summary", analytical.risk_factor_summary, analytical.RISK_FACTOR_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())


def test_heatmap_matrix_matches_long_form(spark, sf_dir):
    long = {(r["time_of_day"], r["road_type"]): r["incident_rate"] for r in analysis.incident_heatmap(spark, sf_dir).collect()}
    wide = analysis.incident_heatmap_wide(spark, sf_dir).collect()
    assert [r["time_of_day"] for r in wide] == [t for t in ["Morning", "Afternoon", "Evening", "Night"] if any(k[0] == t for k in long)]
    assert {(r["time_of_day"], road): rate for r in wide for road, rate in r["rates"].items()} == {k: v for k, v in long.items() if v is not None}
