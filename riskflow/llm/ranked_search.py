"""Ranked lexical search by Block-Max MaxScore over an index of postings in small blocks."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

# ASCII letters and digits are kept, capitals in lower case; other ASCII bytes part terms; bytes of other characters are kept.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK = 128  # postings packed together
SHARD = 1 << 15  # documents indexed together
STORED = "id {kind}, n long, terms array<int>, times array<int>"


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, with A to Z in lower case."""
    return text.encode().translate(TERM_BYTES).split() if text else []


class Shard:
    """Postings of up to `SHARD` documents: per term, blocks of document gaps and impacts, with each block's range and highest impact.

    An impact is a term's part of a document's score before its weight.
    """

    def __init__(self, n: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray, vocabulary: int, corpus: tuple[int, int]):
        documents, words = corpus
        norm = 10 + 90 * n * documents // max(words, 1)
        doc = np.repeat(np.arange(len(n)), sizes)
        impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
        order = np.argsort(term, kind="stable")
        doc, term, impact = doc[order], term[order], impact[order]
        held = np.bincount(term, minlength=vocabulary)
        self.first = np.append(0, np.cumsum(-(-held // BLOCK)))  # each term's first block
        place = np.arange(len(doc)) - np.repeat(np.cumsum(held) - held, held)
        at = self.first[term] + place // BLOCK, place % BLOCK
        self.documents, blocks = len(n), int(self.first[-1])
        docs, self.impacts = np.full((blocks, BLOCK), -1, np.int64), np.zeros((blocks, BLOCK), np.int32)
        docs[at], self.impacts[at] = doc, impact
        docs = np.maximum.accumulate(docs, axis=1)  # a short block repeats its last document, with no impact
        self.low, self.high, self.most = docs[:, 0].copy(), docs[:, -1].copy(), self.impacts.max(axis=1, initial=0).astype(np.int64)
        self.gaps = np.diff(docs, axis=1, prepend=docs[:, :1]).astype(np.uint16)
        self.bound = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.bound, np.repeat(np.arange(vocabulary), np.diff(self.first)), self.most)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents and impacts of some blocks."""
        return (self.low[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)).ravel(), self.impacts[blocks].ravel()

    def complete(self, found: np.ndarray, score: np.ndarray, rest: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the `rest` terms to the partial scores of the documents `found`; those that can't reach `least` are left out.

        Block maxima bound what each term can still add, so blocks are unpacked only for
        documents whose bound is high enough. The terms that can add most come first.
        """
        rest = rest[::-1]
        block, most = np.empty((len(rest), len(found)), np.int64), np.zeros((len(rest), len(found)), np.int64)
        for r, t in enumerate(rest):
            begin, end = self.first[t], self.first[t + 1]
            block[r] = np.minimum(begin + np.searchsorted(self.high[begin:end], found), end - 1)
            most[r] = np.where((self.low[block[r]] <= found) & (found <= self.high[block[r]]), self.most[block[r]] * weight[t], 0)
        open_ = most.sum(axis=0)
        for r, t in enumerate(rest):
            good = score + open_ >= least
            found, score, open_, block, most = found[good], score[good], open_[good], block[:, good], most[:, good]
            doc, impact = self.unpack(np.unique(block[r][most[r] > 0]))
            if len(doc):
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score = score + np.where(doc[at] == found, impact[at] * weight[t], 0)
            open_ = open_ - most[r]
        good = score >= max(least, 1)
        return found[good], score[good]

    def search(self, query: np.ndarray, weight: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all of the k best that score `least` or more, ties included.

        MaxScore: the terms that can't reach `least` even together are not essential; only
        documents that hold another term are looked at.
        """
        query = query[np.diff(self.first)[query] > 0]
        bound = self.bound[query] * weight[query]
        order = np.argsort(bound, kind="stable")
        query, together = query[order], np.cumsum(bound[order])
        if not len(query) or together[-1] < max(least, 1):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        def scored(essential: int, least: int) -> tuple[np.ndarray, np.ndarray]:
            blocks = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in query[essential:]])
            doc, impact = self.unpack(blocks)
            value = impact * np.repeat(weight[query[essential:]], np.diff(self.first)[query[essential:]] * BLOCK)
            total = np.bincount(doc, value, self.documents).astype(np.int64)
            found = np.flatnonzero(total)
            return self.complete(found, total[found], query[:essential], weight, least)

        # the documents with the strongest terms give a first threshold
        postings = np.cumsum((np.diff(self.first)[query] * BLOCK)[::-1])
        strongest = len(query) - 1 - int(np.searchsorted(postings, 4 * k).clip(max=len(query) - 1))
        if strongest > 0:
            _, score = scored(strongest, least)
            if len(score) >= k:
                least = max(least, int(np.partition(score, -k)[-k]))
        return scored(int(np.searchsorted(together, max(least, 1))), least)


class Heap:
    """The k best documents of every query so far: by score, then smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.found = k, [([], []) for _ in range(queries)]

    def least(self, query: int) -> int:
        """The score that a document must reach to get among the best."""
        scores = self.found[query][1]
        return scores[-1] if len(scores) == self.k else 1

    def add(self, query: int, ids: list, scores: list[int]) -> None:
        best = sorted(zip(self.found[query][1] + scores, self.found[query][0] + ids), key=lambda s: (-s[0], s[1] is not None, s[1]))[: self.k]
        self.found[query] = [i for _, i in best], [s for s, _ in best]


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Each query's k highest-scoring documents: the query's id, rank, the document's id and score.

    A document scores, for every different term of the query that it holds, the term's weight
    floor(1000 ln((2N + 2) / (2 df + 1))) times 10^9 tf div (1000 tf + 8 m), where m is
    10 + 90 n N div L, N the documents with any term, L all their terms, n the document's own, df
    the documents with the term and tf its occurrences. Scores are whole numbers above 0; equal
    ones are ranked by document id.

    Texts are read whole, once per `block_bytes` of queries; only terms of these queries are
    indexed, in the tasks that hold the documents, and a task passes on k documents per query.
    A null or wordless text takes no part, nor does a query without terms. Repeated documents and
    repeated queries each count; other columns are ignored.
    """
    spark = documents.sparkSession
    ids, names = (df.schema[c].dataType.simpleString() for df, c in ((documents, id_col), (queries, query_col)))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).where("text is not null")
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    numbered = stage(asked.withColumn("number", F.monotonically_increasing_id()), "search-queries")
    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    results = []
    for b in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).select("number", "text").toArrow()
        wanted = [sorted(set(terms(text))) for text in rows["text"].to_pylist()]
        results.append(stage(search_block(read, rows["number"].to_pylist(), wanted, k, ids), "search-results"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    first = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("number", "query"), "number").select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def search_block(read: DataFrame, numbers: list[int], wanted: list[list[bytes]], k: int, kind: str) -> DataFrame:
    """Every task's k best of the (id, text) rows for each query: its number, id and score."""
    spark = read.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for query in wanted for t in query}))}
    sent = spark.sparkContext.broadcast(vocabulary)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            lengths, bounds, term, times = [], [0], [], []
            for text in batch.column(1):
                every = terms(text.as_py())
                held = Counter(map(number, every))
                held.pop(None, None)
                lengths.append(len(every))
                term += held.keys()
                times += held.values()
                bounds.append(len(term))
            offsets = pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    postings = stage(read.mapInArrow(post, STORED.format(kind=kind)).where("n > 0"), "postings")
    size, words = postings.agg(F.count("*"), F.sum("n")).first()
    held = {r["term"]: r["df"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    asked = spark.sparkContext.broadcast(([np.array([vocabulary[t] for t in query], np.int64) for query in wanted], weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = asked.value
        heap = Heap(len(queries), k)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                ids, lists = part.column(0), part.column(2)
                shard = Shard(part.column(1).to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), part.column(3).flatten().to_numpy().astype(np.int64), len(weight), (size, words))
                for q, query in enumerate(queries):
                    found, score = shard.search(query, weight, k, heap.least(q))
                    if len(found):
                        heap.add(q, ids.take(pa.array(found)).to_pylist(), score.tolist())
        for number, (ids, scores) in zip(numbers, heap.found):
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids)), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["number", "id", "score"])

    id_type = to_arrow_type(postings.schema["id"].dataType)
    return postings.mapInArrow(search, f"number long, id {kind}, score long")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, among all of them."""
    return search_documents(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
