"""How far the risk factors can be trusted: their own share in incidents, drift, backtests and combinations."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions import round_half_even
from riskflow.operators.correlation import correlation_matrix
from riskflow.operators.rates import rate_by
from riskflow.plans.analytical import analytical_frame, with_analytical
from riskflow.plans.segments import composite_of, factor_bands, factor_weights
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS
from riskflow.session import checkpoint_dir

CONDITIONS = ["weather_condition", "road_type", "time_of_day", "road_condition", "vehicle_type", "license_class", "region", "speed_violation"]


def partial_correlation(r: np.ndarray, x: int, y: int, least: float = 1e-9) -> float | None:
    """Correlation of variables x and y of the matrix `r` with all others held constant.

    Constant variables (NaN on the diagonal) are left out. None if x or y is constant, or if the
    others explain all but `least` of its variance.
    """
    if np.isnan(r[x, x]) or np.isnan(r[y, y]):
        return None
    others = [i for i in range(len(r)) if i not in (x, y) and not np.isnan(r[i, i])]
    pair = [x, y]
    left = r[np.ix_(pair, pair)] - r[np.ix_(pair, others)] @ np.linalg.pinv(r[np.ix_(others, others)], rcond=1e-11, hermitian=True) @ r[np.ix_(others, pair)]
    if min(left[0, 0], left[1, 1]) < least:
        return None
    return float(np.clip(left[0, 1] / np.sqrt(left[0, 0] * left[1, 1]), -1, 1))


def adjusted_correlations(analytical: DataFrame) -> DataFrame:
    """Each risk score's plain and partial correlation with incidents, over rows that have all scores.

    Spark reduces the rows to one 13 × 13 matrix of correlations; the fits need no more than that.
    """
    names = RISK_COLUMNS + [LABEL_COLUMN]
    cells = correlation_matrix(analytical.select(*names).dropna(), names, {c: 5.0 for c in RISK_COLUMNS}).collect()
    r = np.full((len(names), len(names)), np.nan)
    for cell in cells:
        if cell["correlation"] is not None:
            r[names.index(cell["var_a"]), names.index(cell["var_b"])] = cell["correlation"]
    label = len(names) - 1
    found = [(c, None if np.isnan(r[i, label]) else float(r[i, label]), partial_correlation(r, i, label)) for i, c in enumerate(RISK_COLUMNS)]
    found.sort(key=lambda f: -1.0 if f[2] is None else abs(f[2]), reverse=True)
    rows = [(*f, place, cells[0]["pairs"]) for place, f in enumerate(found, 1)]
    return analytical.sparkSession.createDataFrame(rows, "risk_column string, plain double, adjusted double, rank int, input_rows bigint")


def adjusted_risk_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk factors ranked by their link with incidents once the other eleven are held constant."""
    return adjusted_correlations(analytical_frame(spark, data_dir))


def band_drift(analytical: DataFrame, threshold: float = 0.2, least: float = 0.0001) -> DataFrame:
    """Population stability index of each month's score bands against those of all earlier months.

    Only the counts per month, factor and band leave the first aggregate.
    """
    dated = analytical.where("year is not null").withColumn("at", F.col("year") * 12 + F.col("month") - 1)
    counts = factor_bands(dated, "at").groupBy("risk_column", "at", F.coalesce("band", F.lit(-1)).alias("band")).agg(F.count("*").alias("n"))
    # a band without rows in a month still has its share of the earlier months
    month = counts.groupBy("risk_column", "at").agg(F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("held"))
    filled = month.select("risk_column", "at", "held", F.explode(F.sequence(F.lit(-1), F.lit(10))).alias("band"))
    filled = filled.select("risk_column", "at", "band", F.coalesce(F.try_element_at("held", F.col("band")), F.lit(0)).alias("n"))
    earlier = Window.partitionBy("risk_column", "band").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    both = filled.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    whole = Window.partitionBy("risk_column", "at")
    p = F.greatest(F.lit(least), F.try_divide("n", F.sum("n").over(whole)))
    q = F.greatest(F.lit(least), F.try_divide("before", F.sum("before").over(whole)))
    shares = both.select("risk_column", "at", p.alias("p"), q.alias("q"), F.sum("before").over(whole).alias("past")).where("past > 0")
    psi = shares.groupBy("at", "risk_column").agg(F.sum((F.col("p") - F.col("q")) * F.ln(F.col("p") / F.col("q"))).alias("psi"))
    return psi.select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "risk_column", "psi", (F.col("psi") > threshold).alias("drifted")
    )


def risk_factor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a risk factor's distribution moved away from all earlier months."""
    return band_drift(analytical_frame(spark, data_dir))


def decile_lift(scored: DataFrame) -> DataFrame:
    """Incident rate, lift and captured share per decile of `composite`, the riskiest first; equal scores share one.

    Rows are counted per score, and scores per thousandth, so only those few counts are summed in one task.
    """
    checkpoint_dir(scored.sparkSession)
    scores = rate_by(scored, ["composite"]).withColumn("step", F.floor(F.col("composite") * 1000)).checkpoint()
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = scores.groupBy("step").agg(F.sum("rows").alias("n")).select("step", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher"), F.sum("n").over(Window.partitionBy()).alias("all"))
    within = Window.partitionBy("step").orderBy(F.desc("composite")).rowsBetween(Window.unboundedPreceding, -1)
    placed = scores.join(steps, "step").withColumn("higher", F.col("higher") + F.coalesce(F.sum("rows").over(within), F.lit(0)))
    deciles = placed.groupBy(F.expr("cast(10 * higher div all + 1 as int)").alias("decile")).agg(F.sum("rows").alias("rows"), F.sum("incidents").alias("incidents"))
    every, so_far = Window.partitionBy(), Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("incidents") / F.col("rows")
    return deciles.select(
        "decile", "rows", "incidents", rate.alias("incident_rate"),
        F.try_divide(rate, F.sum("incidents").over(every) / F.sum("rows").over(every)).alias("lift"),
        F.try_divide(F.sum("incidents").over(so_far), F.sum("incidents").over(every)).alias("captured"),
    )


def risk_score_backtest(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Whether the composite score, weighted on trips before `split`, finds the incidents of later trips."""
    analytical = analytical_frame(spark, data_dir)
    weights = factor_weights(analytical.where(F.col("trip_date") < F.lit(split)))
    later = composite_of(analytical.where(F.col("trip_date") >= F.lit(split)), weights)
    return decile_lift(later.withColumn("composite", round_half_even("composite", 6)))


def excess_combinations(analytical: DataFrame, conditions: list[str], min_rows: int = 100, min_excess: float = 3.0) -> DataFrame:
    """Pairs and triples of conditions with clearly more incidents than any of their parts.

    `excess` is the distance, in standard errors, of the rate from the highest rate that remains
    when one condition is dropped. Rows are counted once per full set of conditions; the
    singles, pairs and triples are summed from those counts.
    """
    checkpoint_dir(analytical.sparkSession)
    counts = analytical.groupBy(*conditions).agg(F.count("*").alias("n"), F.sum(F.col(LABEL_COLUMN).cast("bigint")).alias("k"))
    sets = [c for size in (1, 2, 3) for c in combinations(range(len(conditions)), size)]
    # an element names its column by position, so that equal texts of two columns stay apart
    values = F.array(*[F.concat(F.lit(f"{i}="), F.col(c).cast("string")) for i, c in enumerate(conditions)])
    chosen = F.explode(F.array(*[F.array(*[F.lit(i) for i in s]) for s in sets]))
    picked = counts.select(values.alias("all"), "n", "k", chosen.alias("set")).select(F.transform("set", lambda i: F.get("all", i)).alias("held"), "n", "k")
    levels = picked.where(~F.exists("held", lambda v: v.isNull())).groupBy("held").agg(F.sum("n").alias("rows"), F.sum("k").alias("incidents"))
    levels = levels.withColumn("incident_rate", F.col("incidents") / F.col("rows")).checkpoint()

    several = levels.where((F.size("held") > 1) & (F.col("rows") >= min_rows))
    parts = several.select("held", F.explode(F.transform("held", lambda v: F.array_remove("held", v))).alias("part"))
    rates = parts.join(levels.select(F.col("held").alias("part"), F.col("incident_rate").alias("part_rate")), "part")
    best = rates.groupBy("held").agg(F.max("part_rate").alias("parts_rate")).where("parts_rate > 0 and parts_rate < 1")
    error = F.sqrt(F.col("parts_rate") * (1 - F.col("parts_rate")) / F.col("rows"))
    found = several.join(best, "held").withColumn("excess", (F.col("incident_rate") - F.col("parts_rate")) / error).where(F.col("excess") >= min_excess)
    kinds = dict(analytical.select(*conditions).dtypes)

    def value(i: int, name: str):
        own = F.get(F.filter("held", lambda v: v.startswith(f"{i}=")), F.lit(0))
        return F.substring(own, len(f"{i}=") + 1, 2**31 - 1).cast(kinds[name]).alias(name)

    return found.select(*[value(i, c) for i, c in enumerate(conditions)], "rows", "incidents", "incident_rate", "parts_rate", "excess")


def dangerous_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and triples of trip conditions that are more dangerous together than any part explains."""
    return excess_combinations(analytical_frame(spark, data_dir), CONDITIONS)


RISK_FACTOR_DRIFT_SQL = with_analytical(
    ", bands AS ("
    + " UNION ALL ".join(
        f"SELECT year * 12 + month - 1 AS mon, '{c}' AS risk_column,"
        f" CAST(CASE WHEN {c} < 0 THEN 0 WHEN {c} > 10 THEN 10 ELSE floor({c}) END AS INTEGER) AS band FROM analytical_dated WHERE year IS NOT NULL"
        for c in RISK_COLUMNS
    )
    + """), counts AS (SELECT mon, risk_column, coalesce(band, -1) AS band, count(*) AS n FROM bands GROUP BY ALL),
months AS (SELECT DISTINCT mon FROM counts),
own AS (SELECT mon, risk_column, band, n / sum(n) OVER (PARTITION BY mon, risk_column) AS p FROM counts),
past AS (
  SELECT months.mon, risk_column, band, sum(n) / sum(sum(n)) OVER (PARTITION BY months.mon, risk_column) AS q
  FROM months JOIN counts ON counts.mon < months.mon GROUP BY months.mon, risk_column, band
),
shares AS (
  SELECT mon, risk_column, greatest(coalesce(p, 0), 0.0001) AS p, greatest(coalesce(q, 0), 0.0001) AS q
  FROM own FULL JOIN past USING (mon, risk_column, band) WHERE mon > (SELECT min(mon) FROM months)
)
SELECT CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month, risk_column,
       sum((p - q) * ln(p / q)) AS psi, sum((p - q) * ln(p / q)) > 0.2 AS drifted
FROM shares GROUP BY mon, risk_column"""
)

_SETS = ", ".join("(" + ", ".join(s) + ")" for size in (1, 2, 3) for s in combinations(CONDITIONS, size))
_HELD = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in CONDITIONS)
_PART_OF = " AND ".join(f"(b.{c} IS NULL OR b.{c} = a.{c})" for c in CONDITIONS)

DANGEROUS_COMBINATIONS_SQL = with_analytical(
    f""", levels AS (
  SELECT {", ".join(CONDITIONS)}, {_HELD} AS held, count(*) AS rows, sum(had_incident) AS incidents, sum(had_incident) / count(*) AS incident_rate,
         {len(CONDITIONS)} - bit_count(grouping({", ".join(CONDITIONS)})) AS size
  FROM analytical_dated GROUP BY GROUPING SETS ({_SETS})
), whole AS (SELECT * FROM levels WHERE held = size),
rated AS (
  SELECT {", ".join("a." + c for c in CONDITIONS)}, a.rows, a.incidents, a.incident_rate, max(b.incident_rate) AS parts_rate
  FROM whole a JOIN whole b ON b.size = a.size - 1 AND {_PART_OF} WHERE a.size > 1 AND a.rows >= 100 GROUP BY ALL
)
SELECT *, (incident_rate - parts_rate) / sqrt(parts_rate * (1 - parts_rate) / rows) AS excess
FROM rated WHERE parts_rate > 0 AND parts_rate < 1 AND (incident_rate - parts_rate) / sqrt(parts_rate * (1 - parts_rate) / rows) >= 3"""
)
