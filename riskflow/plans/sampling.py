"""Approximate and sampled answers: distinct counts, quantiles, heavy hitters, samples and bootstraps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import strict_date
from riskflow.operators.correlation import feature_correlations, rank_by_strength
from riskflow.operators.sampling import stratified_sample
from riskflow.plans.analytical import analytical_frame
from riskflow.plans.current import current_incidents_of, dedupe_trips_of
from riskflow.plans.periods import CORRELATION_SQL, EXTREMES, SUMS, summaries_by
from riskflow.schemas import LABEL_COLUMN, RISK_COLUMNS
from riskflow.session import checkpoint_dir
from riskflow.sources.tables import read_table


def approx_distinct_drivers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per month of valid trip dates."""
    trips = read_table(spark, data_dir, "trips").withColumn("d", strict_date("trip_date")).where(F.col("d").isNotNull())
    return trips.groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month")).agg(
        F.approx_count_distinct("driver_id", rsd).cast("bigint").alias("drivers")
    )


def approx_damage_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile damage per incident type over current incidents."""
    inc = current_incidents_of(read_table(spark, data_dir, "incidents")).where(F.col("damage_cost_usd").isNotNull())
    return inc.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("damage_cost_usd", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select("incident_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_drivers(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Drivers holding a large share of trip rows (skewed accounts).

    Counts per driver aggregate map-side, so even the heaviest account costs
    one partial row per task; the result keeps drivers above `share` of rows.
    """
    trips = read_table(spark, data_dir, "trips").where(F.col("driver_id").isNotNull())
    total = trips.count()
    counts = trips.groupBy("driver_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > share * total).select(
        "driver_id", "rows", (F.col("rows") / F.lit(float(max(total, 1)))).alias("share")
    )


def sampled_factor_ranking(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, min_rows: int = 100_000, seed: int = 7
) -> DataFrame:
    """Factor correlations estimated from a random sample of the analytical rows (at least `min_rows`)."""
    analytical = analytical_frame(spark, data_dir)
    total = analytical.count()
    frac = 1.0 if total <= min_rows else max(fraction, min_rows / total)
    sample = analytical.select(*RISK_COLUMNS, LABEL_COLUMN)
    if frac < 1.0:
        # stored once: drawing it again could give other rows
        checkpoint_dir(spark)
        sample = sample.sample(fraction=min(1.0, frac * 1.02), seed=seed).checkpoint()
    sample_rows = sample.count() if frac < 1.0 else total
    corr = feature_correlations(sample, RISK_COLUMNS, LABEL_COLUMN)
    return rank_by_strength(corr).select("risk_column", "correlation", "rank", F.lit(sample_rows).cast("bigint").alias("sample_rows"))


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Current trips sampled at the same fraction within each time-of-day stratum, exact per stratum."""
    units = dedupe_trips_of(read_table(spark, data_dir, "trips")).select("trip_id", "time_of_day")
    return stratified_sample(units, "trip_id", "time_of_day", fraction, seed)


BLOCKS = 1000

# Poisson(1) cumulative probabilities for k = 0..7: weights of the Poisson bootstrap.
POISSON_1_CDF = (0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940581, 0.99991676, 0.99998975)


def _poisson_weight(u):
    w = F.lit(8)
    for k in reversed(range(len(POISSON_1_CDF))):
        w = F.when(u < POISSON_1_CDF[k], F.lit(k)).otherwise(w)
    return w


def correlation_bootstrap_intervals(
    spark: SparkSession, data_dir: str, replicates: int = 50, level: float = 0.95, seed: int = 11
) -> DataFrame:
    """Percentile bootstrap intervals of each factor's |r| with incidents.

    Rows fall at random into `BLOCKS` blocks, each summed up once. A replicate gives every block
    a Poisson(1) weight, so replicates are drawn from the few block sums and never from the rows.
    """
    analytical = analytical_frame(spark, data_dir).select(LABEL_COLUMN, *RISK_COLUMNS)
    blocks = summaries_by(analytical, F.floor(F.rand(seed) * BLOCKS), "block")
    number = F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate")
    chance = F.pmod(F.xxhash64(F.lit(seed), "replicate", "block"), F.lit(1 << 30)) / (1 << 30)
    # replicate 0 takes every block once: the correlation itself
    drawn = blocks.select("*", number).withColumn("w", F.when(F.col("replicate") == 0, 1).otherwise(_poisson_weight(chance))).where("w > 0")
    extremes = [(F.min if c.endswith("low") else F.max)(c).alias(c) for c in EXTREMES]
    sums = drawn.groupBy("risk_column", "replicate").agg(*[F.sum(F.col("w") * F.col(c)).alias(c) for c in SUMS], *extremes)
    estimates = sums.select("risk_column", "replicate", F.expr(CORRELATION_SQL).alias("r"))
    alpha, again = (1 - level) / 2, F.when(F.col("replicate") > 0, F.col("r"))
    return (
        estimates.groupBy("risk_column")
        .agg(F.max(F.when(F.col("replicate") == 0, F.col("r"))).alias("correlation"), F.percentile(again, [alpha, 1 - alpha]).alias("ci"), F.count(again).alias("replicates"))
        .select("risk_column", "correlation", F.col("ci")[0].alias("ci_low"), F.col("ci")[1].alias("ci_high"), "replicates")
    )
