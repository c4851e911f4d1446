"""The full pipeline: ingest → validate → transform → analyze → export, restartable by stage.

Each stage reads only what earlier stages stored and replaces its own output
whole, so re-running a stage after a stop leaves no partial or duplicated
data. A small run-state table records finished stages; a restarted run skips
them. The ingestion log is appended once per run (keyed by the run id), not
once per attempt.

Command line: python -m riskflow.plans.pipeline LANDING_DIR OUTPUT_DIR [--fail-fast]
(exits non-zero when a stage fails; with --fail-fast, failed data-quality checks fail the run).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sys
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.plans.analysis import analysis_report_of, print_top_factors
from riskflow.plans.analytical import ANALYTICAL_TABLE, FEATURE_TABLE, analytical_rows, read_partitioned, store_analytical_table
from riskflow.plans.bi import CSV_READ_OPTIONS, EXTRACTS, export_extracts
from riskflow.plans.ingest import INGESTION_LOG, ingest, staged_tables
from riskflow.plans.quality import VALIDATION_REPORT, check_report, store_validation_report, validation_report_of
from riskflow.session import build_session, output_dir
from riskflow.sources.landing import LANDING_SCHEMA, read_landing_files
from riskflow.sources.tables import read_table

STAGES = ("ingest", "validate", "transform", "analyze", "export")
STATE = "_run_state"
EXPORTS = "exports"
STATE_SCHEMA = "run_id string, stage string, status string, rows_out bigint, seconds double"
RESULT_SCHEMA = "stage string, status string, rows_out bigint, seconds double"


def _read_state(spark: SparkSession, root: str) -> list:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(os.path.join(root, STATE)).collect()
    except AnalysisException:
        return []


def _record(spark: SparkSession, root: str, run_id: str, stage: str, rows_out: int, seconds: float) -> None:
    row = [(run_id, stage, "DONE", int(rows_out), float(seconds))]
    spark.createDataFrame(row, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, STATE))


def _ingest(spark, landing, root, run_id, fail_fast):
    _, counts = ingest(spark, landing, root, run_id=run_id)
    return sum(counts.values())


def _validate(spark, landing, root, run_id, fail_fast):
    return check_report(store_validation_report(validation_report_of(staged_tables(spark, root)), root), fail_fast).count()


def _transform(spark, landing, root, run_id, fail_fast):
    path = store_analytical_table(analytical_rows(staged_tables(spark, root)), root)
    return read_partitioned(spark, path).count()


def _analyze(spark, landing, root, run_id, fail_fast):
    stored = read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
    for name, df in analysis_report_of(stored).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "analysis", name))
    return len(print_top_factors(spark.read.parquet(os.path.join(root, "analysis", "ranking")), 3))


def _export(spark, landing, root, run_id, fail_fast):
    stored = read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
    return len(export_extracts(stored, os.path.join(root, EXPORTS)))


STAGE_FUNCTIONS = {"ingest": _ingest, "validate": _validate, "transform": _transform, "analyze": _analyze, "export": _export}


def run_stages(
    spark: SparkSession, landing: DataFrame, root: str, fail_fast: bool = False, before_record: Callable[[str], None] | None = None
) -> list[tuple]:
    """Run (or resume) the pipeline into `root`; returns (stage, status, rows_out, seconds) rows.

    An unfinished earlier run is resumed: its finished stages are skipped. A
    stage that raises is FAILED and the stages after it are NOT_RUN. Failed
    data-quality checks only fail the validate stage when `fail_fast` is set. `before_record` is
    called with a stage's name when its work is done but not yet recorded.
    """
    state = _read_state(spark, root)
    runs = {}
    for r in state:
        runs.setdefault(r["run_id"], {})[r["stage"]] = r
    open_runs = [rid for rid, stages in runs.items() if not set(STAGES) <= set(stages)]
    run_id = max(open_runs) if open_runs else dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    done = runs.get(run_id, {})
    if not done:
        # known before the first stage, so that a run stopped within it resumes under the same id
        _record(spark, root, run_id, "started", 0, 0.0)
    results, failed = [], False
    for stage in STAGES:
        if failed:
            results.append((stage, "NOT_RUN", None, None))
            continue
        if stage in done:
            results.append((stage, "DONE", done[stage]["rows_out"], done[stage]["seconds"]))
            continue
        start = time.monotonic()
        try:
            rows_out = STAGE_FUNCTIONS[stage](spark, landing, root, run_id, fail_fast)
            if before_record:
                before_record(stage)
        except Exception as exc:  # a failed stage stops the run; its error is reported
            print(f"stage {stage} failed: {exc}", file=sys.stderr)
            results.append((stage, "FAILED", None, time.monotonic() - start))
            failed = True
            continue
        seconds = time.monotonic() - start
        _record(spark, root, run_id, stage, rows_out, seconds)
        results.append((stage, "DONE", int(rows_out), seconds))
    return results


def pipeline_root(spark: SparkSession, data_dir: str, name: str = "pipeline") -> str:
    feed = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark), name, feed)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the delivered CSV files of `data_dir`; one status row per stage."""
    landing = read_table(spark, data_dir, "landing_csv")
    results = run_stages(spark, landing, pipeline_root(spark, data_dir))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def resume_after_stop(spark: SparkSession, data_dir: str, stop_inside: str = "transform") -> DataFrame:
    """Stop a full run inside a stage, restart it, and return the stored analytical table.

    The restart skips the finished stages and replaces whatever the stopped
    stage had written, so the table equals that of an uninterrupted run.
    """

    def stop(stage: str) -> None:
        if stage == stop_inside:
            raise RuntimeError(f"stopped inside {stage}")

    landing = read_table(spark, data_dir, "landing_csv")
    root = os.path.join(pipeline_root(spark, data_dir, "pipeline_resume"), dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))
    first = run_stages(spark, landing, root, before_record=stop)
    if all(status == "DONE" for _, status, _, _ in first):
        raise RuntimeError("the run was expected to stop")
    second = run_stages(spark, landing, root)
    if not all(status == "DONE" for _, status, _, _ in second):
        raise RuntimeError(f"the restarted run did not finish: {second}")
    return read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))


def stored_results(spark: SparkSession, root: str) -> DataFrame:
    """The tables and extracts a finished run left in `root`, with their rows when read back (result, rows)."""
    tables = {f"stg_{source}": df for source, df in staged_tables(spark, root).items()}
    tables |= {name: spark.read.parquet(os.path.join(root, name)) for name in (INGESTION_LOG, VALIDATION_REPORT, FEATURE_TABLE)}
    tables[ANALYTICAL_TABLE] = read_partitioned(spark, os.path.join(root, ANALYTICAL_TABLE))
    tables |= {f"{name}.csv": spark.read.options(**CSV_READ_OPTIONS).csv(os.path.join(root, EXPORTS, name)) for name in EXTRACTS}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.union, counts)


def main(argv: list[str] | None = None) -> int:
    args = list(argv if argv is not None else sys.argv[1:])
    fail_fast = "--fail-fast" in args
    args = [a for a in args if a != "--fail-fast"]
    if len(args) != 2:
        print("usage: python -m riskflow.plans.pipeline LANDING_DIR OUTPUT_DIR [--fail-fast]", file=sys.stderr)
        return 2
    spark = SparkSession.getActiveSession() or build_session()
    folder, root = args
    # the files are read and their lines numbered once, for all sources
    lines = os.path.join(root, "landing_lines")
    read_landing_files(spark, folder).write.mode("overwrite").parquet(lines)
    results = run_stages(spark, spark.read.schema(LANDING_SCHEMA).parquet(lines), root, fail_fast=fail_fast)
    for row in results:
        print(*row, sep="\t")
    if not all(status == "DONE" for _, status, _, _ in results):
        return 1
    for row in stored_results(spark, root).collect():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
