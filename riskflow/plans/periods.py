"""Factor correlations of any period of months from one stored summary per month."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.plans.analytical import analytical_frame, with_analytical
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS
from riskflow.session import output_dir

CENTRE = 5.0  # scores run from 0 to 10; sums of squares around their middle stay small and exact
SUMS = ("pairs", "x", "y", "xx", "yy", "xy")
EXTREMES = ("x_low", "x_high", "y_low", "y_high")
SUMMARY_SCHEMA = "risk_column string, pairs long, " + ", ".join(f"{c} double" for c in SUMS[1:] + EXTREMES) + ", month date"
# The absolute correlation from summed summaries; NULL when a side is constant.
CORRELATION_SQL = """
CASE WHEN pairs >= 2 AND x_low < x_high AND y_low < y_high THEN
  least(1D, abs(try_divide(xy - x * y / pairs, sqrt(greatest(0D, xx - x * x / pairs) * greatest(0D, yy - y * y / pairs))))) END
"""


def summaries_by(analytical: DataFrame, group: Column, name: str, features: Sequence[str] = RISK_COLUMNS, label: str = LABEL_COLUMN) -> DataFrame:
    """Per group and feature, the count, sums, products and extremes from which a correlation is made; those of several groups add up."""
    y = f"CAST({label} AS DOUBLE)"
    aggregates = []
    for i, feature in enumerate(features):
        x = f"(CAST({feature} AS DOUBLE) - {CENTRE}D)"
        both = f"FILTER (WHERE {feature} IS NOT NULL AND {label} IS NOT NULL)"
        parts = ("count(1)", f"sum({x})", f"sum({y})", f"sum({x} * {x})", f"sum({y} * {y})", f"sum({x} * {y})", f"min({x})", f"max({x})", f"min({y})", f"max({y})")
        aggregates += [F.expr(f"{part} {both} AS p{i}_{k}") for k, part in enumerate(parts)]
    grouped = analytical.groupBy(group.alias(name)).agg(*aggregates)
    rows = ", ".join(f"named_struct('risk_column', '{f}', {', '.join(f'{n!r}, p{i}_{k}' for k, n in enumerate(SUMS + EXTREMES))})" for i, f in enumerate(features))
    return grouped.selectExpr(name, f"inline(array({rows}))")


def month_summaries(analytical: DataFrame) -> DataFrame:
    """The summaries of every month; dateless rows are left out."""
    return summaries_by(analytical.where("year is not null"), F.make_date("year", "month", F.lit(1)), "month")


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store one small file per month; months that `summaries` doesn't hold keep theirs."""
    summaries.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def period_correlations(summaries: DataFrame) -> DataFrame:
    """Each feature's absolute correlation with the label over every period from one stored month to the same or a later one.

    Running sums over the months from each first month on give all its periods. The summaries
    have a row per month and feature, so the windows stay small however many trips there were.
    """
    first = summaries.select(F.col("month").alias("from_month"), "risk_column")
    running = Window.partitionBy("from_month", "risk_column").orderBy("month")
    sums = [F.sum(c).over(running).alias(c) for c in SUMS]
    extremes = [(F.min if c.endswith("low") else F.max)(c).over(running).alias(c) for c in EXTREMES]
    periods = first.join(summaries, "risk_column").where("month >= from_month").select("from_month", F.col("month").alias("to_month"), "risk_column", *sums, *extremes)
    return periods.select("from_month", "to_month", "risk_column", "pairs", F.expr(CORRELATION_SQL).alias("correlation"))


def factor_correlations_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every month of the analytical rows once, then answer all periods from the stored summaries."""
    path = os.path.join(output_dir(spark), "month_summaries", uuid.uuid4().hex)
    store_summaries(month_summaries(analytical_frame(spark, data_dir)), path)
    return period_correlations(read_summaries(spark, path))


# A scan of all rows of every period.
FACTOR_CORRELATIONS_ANY_PERIOD_SQL = with_analytical(
    f"""
, months AS (SELECT DISTINCT make_date(year, month, 1) AS m FROM analytical_dated WHERE year IS NOT NULL),
scores AS (
  SELECT make_date(year, month, 1) AS m, had_incident AS y,
         unnest([{", ".join(f"struct_pack(c := '{c}', x := CAST({c} AS DOUBLE))" for c in RISK_COLUMNS)}]) AS s
  FROM analytical_dated WHERE year IS NOT NULL
)
SELECT a.m AS from_month, b.m AS to_month, s.c AS risk_column, count(s.x) AS pairs,
       CASE WHEN min(s.x) < max(s.x) AND min(y) FILTER (WHERE s.x IS NOT NULL) < max(y) FILTER (WHERE s.x IS NOT NULL)
            THEN abs(corr(s.x, y)) END AS correlation
FROM months a JOIN months b ON a.m <= b.m JOIN scores ON scores.m BETWEEN a.m AND b.m GROUP BY ALL
"""
)
