"""A hot join key (the depot account) is split across tasks when the dimension is not broadcast."""

import contextlib
import io

import pytest

from riskflow.operators.enrich import left_enrich
from riskflow.schemas import DRIVER_COLUMNS


@pytest.fixture
def small_partitions(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_driver_is_split(spark, sf_dir, small_partitions):
    # a large table arrives in many splits; skew splitting regroups their map outputs
    trips = spark.read.parquet(f"{sf_dir}/trips.parquet").select("trip_id", "driver_id").repartition(16)
    drivers = spark.read.parquet(f"{sf_dir}/drivers.parquet")
    joined = left_enrich(trips, drivers, "driver_id", DRIVER_COLUMNS)
    rows = joined.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain(mode="formatted")
    plan = out.getvalue()
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan
    assert "SortMergeJoin(skew=true)" in plan
    assert len(rows) == trips.join(drivers, "driver_id", "left").count()
