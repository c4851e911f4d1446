"""Physical plans: native code paths, pushed-down filters, pruned columns and shared scans."""

import os

from pyspark.sql import functions as F

from riskflow.operators.quality import range_checks
from riskflow.plans import analytical
from riskflow.plans.analytical import ANALYTICAL_TABLE, analytical_frame
from riskflow.schemas import RANGE_RULES
from riskflow.session import output_dir
from riskflow.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytical_plan_is_native(spark, sf_dir):
    df = analytical_frame(spark, sf_dir)
    df.collect()
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "isFinalPlan=true" in plan and "*(" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    df = read_table(spark, sf_dir, "trips").where(F.col("driver_id") == 100000).select("trip_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(driver_id), EqualTo(driver_id,100000)]" in plan
    assert "ReadSchema: struct<trip_id:bigint,driver_id:bigint>" in plan


def test_month_filter_prunes_partitions(spark, sf_dir):
    analytical.build_analytical_table(spark, sf_dir)
    stored = analytical.read_partitioned(spark, os.path.join(output_dir(spark), ANALYTICAL_TABLE))
    plan = _plan(stored.where((F.col("year") == 2023) & (F.col("month") == 5)))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_range_rules_share_one_scan(spark, sf_dir):
    drivers = spark.read.parquet(f"{sf_dir}/drivers.parquet")
    rules = [(c, lo, hi) for t, c, lo, hi in RANGE_RULES if t == "drivers"]
    plan = _plan(range_checks(drivers, "stg_drivers", rules))
    assert plan.count("FileScan parquet") == 1
