"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.labelled import fold_of
from riskflow.llm.textarrays import LETTERS, chunks, fold, grams, mix, text_of
from riskflow.sources.tables import table_path

BUCKETS = 4096
UNKNOWN = "und"


def frequencies(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """By chunks of rows: first row, end row, and damped counts of the letter trigrams by bucket."""
    for row, end, data, offsets in chunks(column):
        folded, at = fold(data, offsets, LETTERS)
        text = text_of(at)
        inside = np.arange(len(folded)) + 3 <= at[1:][text]
        bucket = (mix(grams(folded, 3)[inside]) & np.uint64(BUCKETS - 1)).astype(np.int64)
        counts = np.bincount(text[inside] * BUCKETS + bucket, minlength=(end - row) * BUCKETS)
        yield row, end, np.log1p(counts.reshape(-1, BUCKETS)).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """At most k centroids of unit vectors by cosine, starting from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_languages(training: DataFrame, per_language: int, centroids: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """From (id, text, lang) rows: each centroid's language, the centroids, the trigrams' weights, and each centroid's reach.

    About `per_language` random documents of every language are used. A centroid's reach is
    the cosine three standard deviations below the mean of its own training texts.
    """
    sizes = {r["lang"]: r["count"] for r in training.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS)), np.ones(BUCKETS), np.zeros(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    some = training.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, x in frequencies(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1)[row:end], pa.array([v.tobytes() for v in x], pa.binary())], ["lang", "x"])

    rows = some.select("text", "lang").mapInArrow(vectors, "lang string, x binary").toArrow()
    langs = np.array(rows["lang"].to_pylist())
    x = np.array([np.frombuffer(v, np.float32) for v in rows["x"].to_pylist()]).reshape(-1, BUCKETS)
    idf = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 0.1
    x = unit(x * idf)
    names, centres, reach = [], [], []
    for lang in sorted(set(langs)):
        own = x[langs == lang]
        found = cluster(own, centroids)
        near = own @ found.T
        names += [lang] * len(found)
        centres.append(found)
        members = [near[near.argmax(axis=1) == c, c] for c in range(len(found))]
        reach += [float(m.mean() - 3 * m.std()) if len(m) else 1.0 for m in members]
    return names, np.vstack(centres), idf, np.array(reach)


def identify_languages(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 400, centroids: int = 3, reject: bool = True) -> DataFrame:
    """Each document's language: id, lang_pred, score (the cosine to the nearest centroid) and rejected.

    The languages are those of the rows where `learn` holds and `lang_col` is not null. Texts
    become unit vectors of letter trigrams weighted by their rarity. A text further from its
    centroid than nearly all training texts is `rejected`; with `reject` its language is then
    `und`, as it always is for a null text, one without letters, or when nothing was learnt.
    Repeated rows are identified each; other columns are ignored.
    """
    lower = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    training = documents.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    model = fit_languages(training.select(F.col(id_col).alias("id"), lower.alias("text"), F.col(lang_col).alias("lang")), per_language, centroids)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centres, idf, reach = sent.value
        for batch in batches:
            for row, end, x in frequencies(batch.column(1)):
                if names:
                    near = unit(x * idf) @ centres.T
                    at = near.argmax(axis=1)
                    score = near[np.arange(len(at)), at].astype(float)
                    found = [pa.array([names[c] for c in at]), pa.array(np.clip(score, 0, 1)), pa.array(score < reach[at])]
                else:
                    found = [pa.array([UNKNOWN] * (end - row)), pa.array(np.zeros(end - row)), pa.array(np.ones(end - row, bool))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], *found, batch.column(2)[row:end]], ["id", "lang_pred", "score", "rejected", "letters"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    read = documents.select(F.col(id_col).alias("id"), lower.alias("text"), letters.alias("letters"))
    found = read.mapInArrow(nearest, f"id {documents.schema[id_col].dataType.simpleString()}, lang_pred string, score double, rejected boolean, letters boolean")
    known = F.col("letters") & ~(F.col("rejected") & F.lit(reject))
    return found.select(
        F.col("id").alias(id_col),
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("rejected") | ~F.col("letters")).alias("rejected"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, the nearest learnt one for every text with letters."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = fold_of(F.col("doc_id"), 4) == 2
    found = identify_languages(documents, learn=~held_out, reject=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
