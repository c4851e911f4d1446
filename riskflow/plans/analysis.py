"""Which risk factors drive incidents, and the breakdowns behind the analysis charts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import round_half_even
from riskflow.operators.correlation import correlation_matrix as pairwise_correlations
from riskflow.operators.correlation import feature_correlations, rank_by_strength, with_labels
from riskflow.operators.rates import ordered_categories, rate_by, rate_pivot, value_counts, with_share
from riskflow.plans.analytical import analytical_frame, with_analytical
from riskflow.session import checkpoint_dir, output_dir
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS, RISK_LABELS, TIME_OF_DAY_ORDER

INCIDENT_RATE_THRESHOLD = 0.15


def ranked_factors(analytical: DataFrame) -> DataFrame:
    """The twelve factors with absolute correlation to the label, rank and label."""
    corr = feature_correlations(analytical, RISK_COLUMNS, LABEL_COLUMN)
    return with_labels(rank_by_strength(corr), RISK_LABELS)


def risk_correlations_of(analytical: DataFrame) -> DataFrame:
    """Factors ranked by unrounded |r|, marked Top 3 / Other, then rounded to four decimals."""
    return ranked_factors(analytical).select(
        "risk_column",
        round_half_even("correlation", 4).alias("correlation"),
        "risk_label",
        "rank",
        F.when(F.col("rank") <= 3, F.lit("Top 3")).otherwise(F.lit("Other")).alias("is_top_3"),
    ).orderBy("rank")


def risk_ranking_of(analytical: DataFrame) -> DataFrame:
    """Factors ranked by |r| with their display labels, unrounded."""
    return ranked_factors(analytical).select("risk_column", "risk_label", "correlation", "rank").orderBy("rank")


def summary_stats_of(analytical: DataFrame) -> DataFrame:
    """Headline figures: rows, incident rows, rate, and damage and injuries over incident rows."""
    inc = F.col(LABEL_COLUMN) == 1
    return analytical.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(inc).alias("total_incidents"),
        F.try_divide(F.count_if(inc) * 100.0, F.count(F.lit(1)).cast("double")).alias("incident_rate_pct"),
        F.avg(F.when(inc, F.col("damage_cost_usd"))).alias("avg_damage_cost"),
        F.coalesce(F.sum(F.when(inc, F.col("damage_cost_usd"))), F.lit(0.0)).alias("total_damage_cost"),
        F.count_if(inc & F.col("injury_reported")).alias("injuries"),
    )


def incident_rate_by_weather_of(analytical: DataFrame) -> DataFrame:
    """Unrounded incident rate and row count per weather, flagging rates above 15%."""
    return rate_by(analytical, ["weather_condition"]).select(
        "weather_condition",
        "incident_rate",
        F.col("rows").alias("trips"),
        (F.col("incident_rate") > INCIDENT_RATE_THRESHOLD).alias("above_threshold"),
    ).orderBy(F.desc("incident_rate"), F.asc("weather_condition"))


def incident_heatmap_of(analytical: DataFrame) -> DataFrame:
    """Incident rate of each listed time of day against every road type, in long form; NULL where they never meet."""
    # the rates are a few dozen rows, so pairing their times with their road types is cheap
    observed = rate_by(analytical, ["time_of_day", "road_type"])
    times = analytical.select("time_of_day").distinct()
    rates = times.join(F.broadcast(observed.select("road_type").distinct())).join(observed, ["time_of_day", "road_type"], "left")
    return (
        ordered_categories(rates, "time_of_day", TIME_OF_DAY_ORDER, "time_order")
        .select("time_of_day", "time_order", "road_type", "incident_rate")
        .orderBy("time_order", "road_type")
    )


def severity_distribution_of(analytical: DataFrame) -> DataFrame:
    """Incident rows per severity with their percentage share, largest first."""
    counts = value_counts(analytical.where(F.col(LABEL_COLUMN) == 1), "severity", "incidents")
    return with_share(counts, "incidents", "share_pct", 1).orderBy(F.desc("incidents"), F.asc("severity"))


def incident_type_frequency_of(analytical: DataFrame) -> DataFrame:
    """Incident rows per incident type, largest first."""
    return value_counts(analytical.where(F.col(LABEL_COLUMN) == 1), "incident_type", "incidents")


def analysis_report_of(analytical: DataFrame) -> dict[str, DataFrame]:
    """All analysis outputs over the given analytical rows, keyed by name."""
    return {
        "ranking": risk_ranking_of(analytical),
        "summary_stats": summary_stats_of(analytical),
        "incident_rate_by_weather": incident_rate_by_weather_of(analytical),
        "incident_heatmap": incident_heatmap_of(analytical),
        "severity_distribution": severity_distribution_of(analytical),
        "incident_type_frequency": incident_type_frequency_of(analytical),
    }


def print_top_factors(ranking: DataFrame, k: int = 3) -> list:
    """Print the k strongest factors (k aggregated rows reach the driver)."""
    top = ranking.where(F.col("rank") <= k).select("rank", "risk_column", "risk_label", "correlation").orderBy("rank").collect()
    print(f"Top {k} incident drivers:")
    for row in top:
        corr = "n/a" if row["correlation"] is None else f"{row['correlation']:.4f}"
        print(f"  {row['rank']}. {row['risk_label']} (r = {corr})")
    return top


# Jobs over the source tables.


def risk_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export table of the twelve factors ranked by correlation with incidents."""
    return risk_correlations_of(analytical_frame(spark, data_dir))


def top_incident_drivers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k factors most strongly correlated with incidents."""
    return risk_ranking_of(analytical_frame(spark, data_dir)).where(F.col("rank") <= k).select("rank", "risk_column", "risk_label", "correlation").orderBy("rank")


def risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors, store every chart breakdown and print the top three.

    The analytical rows are checkpointed once so the six outputs share one
    join; each (small, aggregated) output is written under `analysis/` in the
    output folder. Returns the ranking.
    """
    checkpoint_dir(spark)
    analytical = analytical_frame(spark, data_dir).checkpoint()
    folder = os.path.join(output_dir(spark), "analysis")
    for name, df in analysis_report_of(analytical).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))
    ranking = spark.read.parquet(os.path.join(folder, "ranking"))
    print_top_factors(ranking)
    return ranking


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed correlations among the twelve scores and the label, all 169 ordered pairs."""
    shifts = {c: 5.0 for c in RISK_COLUMNS}
    return pairwise_correlations(analytical_frame(spark, data_dir), RISK_COLUMNS + [LABEL_COLUMN], shifts)


def factor_correlations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve factors ranked within each month (dateless rows left out)."""
    df = analytical_frame(spark, data_dir).where(F.col("year").isNotNull())
    corr = feature_correlations(df, RISK_COLUMNS, LABEL_COLUMN, group_cols=["year", "month"])
    return rank_by_strength(corr, ["year", "month"]).select("year", "month", "risk_column", "correlation", "rank")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the analysed rows: trips, incidents, rate, damage and injuries."""
    return summary_stats_of(analytical_frame(spark, data_dir))


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded incident rate and row count per weather condition, flagging rates above 15%."""
    return incident_rate_by_weather_of(analytical_frame(spark, data_dir))


def incident_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rate of each listed time of day against each road type, in long form."""
    return incident_heatmap_of(analytical_frame(spark, data_dir))


def incident_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap as a matrix: listed times of day as rows, road types as columns."""
    return rate_pivot(analytical_frame(spark, data_dir), "time_of_day", "road_type", LABEL_COLUMN, TIME_OF_DAY_ORDER)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per severity with their percentage share, largest first."""
    return severity_distribution_of(analytical_frame(spark, data_dir))


def incident_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per incident type, largest first."""
    return incident_type_frequency_of(analytical_frame(spark, data_dir))


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2"
        f" AND min(CASE WHEN {both} THEN {x} END) < max(CASE WHEN {both} THEN {x} END)"
        f" AND min(CASE WHEN {both} THEN {y} END) < max(CASE WHEN {both} THEN {y} END)"
        f" THEN corr({y}, {x}) END"
    )


def _factors_sql(where: str = "", group: tuple[str, ...] = ()) -> str:
    """Reference SQL: one row per factor (and group) with its absolute correlation."""
    g = ", ".join(group)
    selects = [
        f"SELECT {g + ', ' if g else ''}'{c}' AS risk_column, '{RISK_LABELS[c]}' AS risk_label,"
        f" {i + 1} AS position, abs({_corr_sql(c, LABEL_COLUMN)}) AS correlation"
        f" FROM analytical_dated {where} {'GROUP BY ' + g if g else ''}"
        for i, c in enumerate(RISK_COLUMNS)
    ]
    return "\nUNION ALL\n".join(selects)


def _ranked_sql(select_sql: str) -> str:
    return with_analytical(
        f", factors AS ({_factors_sql()}),\n"
        "ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, position) AS INTEGER)"
        " AS rank FROM factors)\n" + select_sql
    )


RISK_CORRELATIONS_SQL = _ranked_sql(
    "SELECT risk_column, round_even(correlation, 4) AS correlation, risk_label, rank,"
    " CASE WHEN rank <= 3 THEN 'Top 3' ELSE 'Other' END AS is_top_3 FROM ranked ORDER BY rank"
)
RISK_RANKING_SQL = _ranked_sql("SELECT risk_column, risk_label, correlation, rank FROM ranked ORDER BY rank")
TOP_INCIDENT_DRIVERS_SQL = _ranked_sql(
    "SELECT rank, risk_column, risk_label, correlation FROM ranked WHERE rank <= 3 ORDER BY rank"
)

FACTOR_CORRELATIONS_BY_MONTH_SQL = with_analytical(
    f", factors AS ({_factors_sql('WHERE year IS NOT NULL', ('year', 'month'))})\n"
    "SELECT year, month, risk_column, correlation, CAST(row_number() OVER (PARTITION BY year, month"
    " ORDER BY correlation DESC NULLS LAST, position) AS INTEGER) AS rank FROM factors"
)

_MATRIX_VARS = RISK_COLUMNS + [LABEL_COLUMN]
CORRELATION_MATRIX_SQL = with_analytical(
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b,"
        f" count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) AS pairs,"
        + (f" CASE WHEN ({_corr_sql(a, b)}) IS NOT NULL THEN 1.0 END" if a == b else f" {_corr_sql(a, b)}")
        + " AS correlation FROM analytical_dated"
        for a in _MATRIX_VARS
        for b in _MATRIX_VARS
    )
    + ")"
)

SUMMARY_STATS_SQL = with_analytical(
    """SELECT count(*) AS total_trips, count(*) FILTER (WHERE had_incident = 1) AS total_incidents,
       100.0 * count(*) FILTER (WHERE had_incident = 1) / nullif(count(*), 0) AS incident_rate_pct,
       avg(damage_cost_usd) FILTER (WHERE had_incident = 1) AS avg_damage_cost,
       coalesce(sum(damage_cost_usd) FILTER (WHERE had_incident = 1), 0) AS total_damage_cost,
       count(*) FILTER (WHERE had_incident = 1 AND injury_reported) AS injuries
FROM analytical_dated"""
)

INCIDENT_RATE_BY_WEATHER_SQL = with_analytical(
    """SELECT weather_condition, avg(had_incident) AS incident_rate, count(*) AS trips,
       avg(had_incident) > 0.15 AS above_threshold
FROM analytical_dated WHERE weather_condition IS NOT NULL GROUP BY weather_condition
ORDER BY incident_rate DESC, weather_condition"""
)

INCIDENT_HEATMAP_SQL = with_analytical(
    """SELECT time_of_day, CAST(CASE time_of_day WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
       WHEN 'Evening' THEN 3 ELSE 4 END AS INTEGER) AS time_order, road_type, avg(had_incident) AS incident_rate
FROM (SELECT DISTINCT time_of_day FROM analytical_dated
      WHERE time_of_day IN ('Morning', 'Afternoon', 'Evening', 'Night'))
CROSS JOIN (SELECT DISTINCT road_type FROM analytical_dated WHERE road_type IS NOT NULL AND time_of_day IS NOT NULL)
LEFT JOIN analytical_dated USING (time_of_day, road_type)
GROUP BY time_of_day, road_type"""
)

SEVERITY_DISTRIBUTION_SQL = with_analytical(
    """SELECT severity, count(*) AS incidents,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS share_pct
FROM analytical_dated WHERE had_incident = 1 AND severity IS NOT NULL GROUP BY severity
ORDER BY incidents DESC, severity"""
)

INCIDENT_TYPE_FREQUENCY_SQL = with_analytical(
    """SELECT incident_type, count(*) AS incidents FROM analytical_dated
WHERE had_incident = 1 AND incident_type IS NOT NULL GROUP BY incident_type
ORDER BY incidents DESC, incident_type"""
)
