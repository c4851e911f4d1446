"""Feed sources and the folders stream jobs keep their state and output in."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from riskflow.schemas import TABLE_COLUMNS
from riskflow.session import checkpoint_dir, output_dir
from riskflow.sources.landing import LANDING_SCHEMA


def table_schema(name: str) -> str:
    if name == "landing_csv":
        return LANDING_SCHEMA
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])


def feed(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of `table` landing in `folder`: single files `<table>*.parquet` or files in folders of such names."""
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{table}*.parquet"))


def job_dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of stream job `name` fed from `folder`.

    Checkpoints live under the cluster's shared checkpoint folder; a restarted
    job with the same feed and output resumes where it stopped.
    """
    feed_id = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    out = os.path.join(output_dir(spark), "streams", name, feed_id)
    # progress belongs to one (feed, output) pair: a job writing elsewhere starts afresh
    job_id = hashlib.sha1(out.encode()).hexdigest()[:12]
    return out, os.path.join(checkpoint_dir(spark), "streams", name, job_id)


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
