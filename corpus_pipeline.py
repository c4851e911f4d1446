"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

`STAGES` lists the steps in order. Each takes (spark, docs, data_dir) and returns what it keeps,
with the columns of the documents; the last one adds each row's shard. `run` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.decontamination import find_passages
from riskflow.llm.mixing import mixed_rows
from riskflow.llm.near_duplicates import near_duplicates
from riskflow.llm.sharding import sharded_rows
from riskflow.llm.staging import stage
from riskflow.llm.toxicity import score_toxicity
from riskflow.sources.tables import table_path


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; a null id is always kept."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return without(docs, score_toxicity(docs, labels).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates; a repeated row stays once."""
    kept = without(docs, near_duplicates(docs).where("doc_id != class_id"))
    repeated = kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return without(kept, repeated).unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return without(docs, find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    return mixed_rows(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard each goes to."""
    return sharded_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written, and read again by the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
