"""Grouped incident rates, frequencies, pivots and headline figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import round_half_even


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def rate_by(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "had_incident",
    keep_null_keys: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group: `rows`, `incidents` (sum of the 0/1 label) and `incident_rate` (their ratio).

    NULL keys are dropped unless `keep_null_keys`. The aggregate is partial
    map-side, so a hot key costs one row per task before the shuffle.
    """
    src = df if keep_null_keys else drop_null_keys(df, keys)
    return (
        src.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col(label).cast("bigint")), F.lit(0)).cast("bigint").alias("incidents"),
            *extra,
        )
        .withColumn("incident_rate", F.try_divide(F.col("incidents").cast("double"), F.col("rows").cast("double")))
    )


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value, largest first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(column))
    )


def with_share(df: DataFrame, count_col: str, name: str, digits: int = 1) -> DataFrame:
    """Percentage share of each row's count in the total; for already grouped (small) inputs."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, round_half_even(F.col(count_col) * 100.0 / total, digits))


def ordered_categories(df: DataFrame, column: str, order: Sequence[str], position: str = "position") -> DataFrame:
    """Keep only the listed categories and number them in the listed order."""
    return df.where(F.col(column).isin(list(order))).withColumn(
        position, F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column)).cast("int")
    )


def incidents_only(df: DataFrame, label: str = "had_incident") -> DataFrame:
    """The rows that had an incident."""
    return df.where(F.col(label) == 1)


def rate_pivot(df: DataFrame, row: str, column: str, label: str = "had_incident", row_order: Sequence[str] | None = None) -> DataFrame:
    """Mean of the label per `row` value, as a map from each `column` value met there.

    A map keeps values apart that differ only in case, which as columns would clash, and
    needs no list of the values beforehand. NULL keys are dropped. With `row_order`, only the
    listed row values are kept, in that order.
    """
    cells = drop_null_keys(df, [row, column]).groupBy(row, column).agg(F.avg(F.col(label).cast("double")).alias("_rate"))
    wide = cells.groupBy(row).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(column, "_rate")))).alias("rates"))
    if row_order is not None:
        wide = ordered_categories(wide, row, row_order, "_order").orderBy("_order").drop("_order")
    return wide
