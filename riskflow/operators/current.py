"""Current state from a feed of deliveries and corrections: the latest row per key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key value (NULL as one value): the row with the greatest `order_col`.

    Uses `max` over a struct led by `order_col`, which aggregates partially on
    the map side: each task keeps one candidate per key before the shuffle, so
    repeats and a hot key cost no more than one row per task. Rows equal in key
    and `order_col` are assumed identical, so remaining columns only break
    ties between copies.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
