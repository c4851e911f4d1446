"""Load the fleet source tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.schemas import SOURCES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str, names=SOURCES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
