"""Small intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskflow.session import checkpoint_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The
    folder is new for every call and is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
