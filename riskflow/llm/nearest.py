"""Exact top-k search by inner product over a vector-approximation file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

ROWS, QUERIES = 2048, 512


class Best:
    """The k best of the vectors seen so far for each of some queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, cell: int):
        self.ids, self.queries, self.k, self.cell = ids, queries, k, cell
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))  # query, vector's id, score
        self.kth = np.full(len(ids), -np.inf)

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Bound all scores from the vectors' cells, then read only vectors that can still be among the best.

        A component x lies between low = x // cell * cell and low + cell - 1, so q.x differs
        from q.low by no more than what q's positive or negative components add in a cell.
        """
        middle = self.queries @ (vectors // self.cell * self.cell).T
        least = (self.cell - 1) * np.minimum(self.queries, 0).sum(axis=1)
        most = (self.cell - 1) * np.maximum(self.queries, 0).sum(axis=1)
        certain = self.kth
        if len(ids) > self.k and not np.isfinite(certain).all():  # one more than k: a query's own vector doesn't count
            certain = np.maximum(certain, np.partition(middle, -self.k - 1, axis=1)[:, -self.k - 1] + least)
        query, near = np.nonzero(middle >= (certain - most)[:, None])
        other = ids[near] != self.ids[query]
        query, near = query[other], near[other]
        score = np.einsum("ij,ij->i", self.queries[query], vectors[near])
        query, near, score = (np.concatenate(x) for x in zip(self.found, (query, ids[near], score)))
        order = np.lexsort((near, -score, query))
        query, near, score = query[order], near[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = tuple(x[rank < self.k] for x in (query, near, score))
        self.kth[query[rank == self.k - 1]] = score[rank == self.k - 1]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, cell: int = 2, block: int = 4096) -> DataFrame:
    """Each query's k highest inner products with all vectors but its own: query_id, rank, vec_id, score.

    Both tables hold (id long, vector array<long>) of one length. Queries go out in blocks of
    `block`, each against all vectors; every task keeps k candidates per query, so nothing
    larger than that is shuffled. Equal scores go to the smaller id. Scores are exact while
    they stay below 2^53.
    """
    spark = vectors.sparkSession
    blocks = max(1, -(-queries.count() // block))
    found = []
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    for b in range(blocks):
        rows = numbered.where(F.col("block") == b).select("id", "vector").toArrow()
        if not rows.num_rows:
            continue
        sent = spark.sparkContext.broadcast((rows["id"].to_numpy(), np.array(rows["vector"].to_pylist(), np.float64)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, q = sent.value
            parts = [Best(query_ids[i : i + QUERIES], q[i : i + QUERIES], k, cell) for i in range(0, len(q), QUERIES)]
            for batch in batches:
                ids = batch.column(0).to_numpy()
                x = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
                for at in range(0, len(ids), ROWS):
                    for part in parts:
                        part.scan(ids[at : at + ROWS], x[at : at + ROWS])
            for part in parts:
                query, near, score = part.found
                yield pa.RecordBatch.from_arrays([pa.array(part.ids[query]), pa.array(near), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        found.append(vectors.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding, in steps of 1/64, against all others.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    read = spark.read.parquet(table_path(data_dir, "embeddings"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stage(read.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), steps.alias("vector")), "vectors")
    return top_k(vectors, vectors.where("id % 20 = 0"))
