"""Session helpers: a sensible default session and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # stream state (open days, 30 days of unmatched rows) lives on local disk, not the JVM heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "spark.riskflow.outputDir"


def build_session(master: str | None = None, app_name: str = "riskflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder for checkpoints")
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        # without a local SparkContext (Spark Connect) the server applies the setting itself
        pass
    return path


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs store.

    `spark.riskflow.outputDir` when set; otherwise a `riskflow` folder under the
    session's warehouse directory, which on a cluster is shared storage.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "riskflow") if "://" not in warehouse else warehouse.rstrip("/") + "/riskflow"
