"""Exact-size random samples that scale: per-stratum counts are exact, no stratum is gathered whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_BITS = 16


def random_key(unit: str | Column, seed: int) -> Column:
    """A reproducible pseudo-random 64-bit key per unit (the same seed gives the same keys)."""
    c = F.col(unit) if isinstance(unit, str) else unit
    return F.xxhash64(c, F.lit(int(seed)))


def stratified_sample(units: DataFrame, unit: str, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Exactly round-half-up(fraction · size) distinct units per stratum (NULL one stratum), at random.

    Units are ordered by a seeded hash. Counts per stratum and hash prefix show in which
    prefix a stratum's cut-off lies: units before it are kept, and only that prefix, one of
    65,536, is ranked, so no stratum is ever sorted as a whole.
    """
    prefix = F.shiftright("_h", 64 - PREFIX_BITS).alias("_p")
    keyed = units.select(unit, stratum, random_key(unit, seed).alias("_h")).select("*", prefix)
    whole = Window.partitionBy("_st")
    counts = keyed.groupBy(F.col(stratum).alias("_st"), F.col("_p").alias("_q")).agg(F.count(F.lit(1)).alias("_n"))
    places = counts.select(
        "_st", "_q", F.floor(F.sum("_n").over(whole) * fraction + 0.5).alias("_k"),
        F.sum("_n").over(whole.orderBy("_q")).alias("_to"), "_n",
    ).where(F.col("_to") - F.col("_n") < F.col("_k"))
    near = keyed.join(places, F.col(stratum).eqNullSafe(F.col("_st")) & (F.col("_p") == F.col("_q")))
    cut = near.where(F.col("_to") > F.col("_k"))
    ranked = cut.withColumn("_r", F.row_number().over(Window.partitionBy(stratum, "_p").orderBy("_h", unit)))
    last = ranked.where(F.col("_r") <= F.col("_k") - F.col("_to") + F.col("_n"))
    return near.where(F.col("_to") <= F.col("_k")).select(unit, stratum).unionByName(last.select(unit, stratum))
