"""A toxicity classifier that keeps its score when a text names another group of people."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.labelled import fold_of, training_rows
from riskflow.llm.logistic import fit, sigmoid
from riskflow.llm.staging import stage
from riskflow.llm.textarrays import LETTERS, KeySet, chunks, fold, grams, text_of
from riskflow.sources.tables import table_path

GRAM = 5  # bytes, with a space at either end of a word

# Words for groups of people; within a line any word can stand for any other.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "foreigners", "refugees"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "foreigner", "refugee"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "latino"),
    ("straight", "gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual"),
    ("young", "old", "disabled", "deaf", "blind", "elderly", "poor", "rich"),
)


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By chunks of rows: first row, end row, and the text and value of every gram in their words."""
    for row, end, data, offsets in chunks(column):
        folded, at = fold(data, offsets, LETTERS)
        text = text_of(at)
        inside = np.arange(len(folded)) + GRAM <= at[1:][text]
        yield row, end, text[inside], grams(folded, GRAM)[inside]


def present(column: pa.Array, known: KeySet) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As `features`, but only the grams of a set, as places in it and once per text."""
    for row, end, text, gram in features(column):
        maybe = known.maybe(gram)
        place = known.find(gram[maybe])
        pairs = np.unique(text[maybe][place >= 0] * len(known.keys) + place[place >= 0])
        yield row, end, pairs // max(1, len(known.keys)), pairs % max(1, len(known.keys))


def swapped(text: str, terms: tuple[tuple[str, ...], ...]) -> Iterator[tuple[str, str]]:
    """Every sentence that names a group, beside a copy for each other group of the same line of `terms`."""
    line = {term: group for group in terms for term in group}
    names = re.compile(rf"\b({'|'.join(map(re.escape, line))})\b")
    for sentence in re.split(r"(?<=[.!?\n])\s+", text):
        for found in dict.fromkeys(names.findall(sentence)):
            for other in line[found]:
                if other != found:
                    yield sentence, re.sub(rf"\b{re.escape(found)}\b", other, sentence)


def telling_grams(training: DataFrame, most: int, least: float) -> np.ndarray:
    """The grams that lean most clearly towards toxic texts, by the likelihood ratio of their text counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for row, end, text, gram in features(batch.column(0)):
                order = np.lexsort((gram, text))
                text, gram = text[order], gram[order]
                new = np.append(True, (text[1:] != text[:-1]) | (gram[1:] != gram[:-1]))[: len(text)]
                values, at = np.unique(gram[new], return_inverse=True)
                toxic = np.bincount(at, labels[row:end][text[new]], len(values)).astype(np.int64)
                every = np.bincount(at, minlength=len(values))
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(toxic), pa.array(every - toxic)], ["gram", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.uint64)
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * expected))).otherwise(0.0)
    counts = training.select("text", "label").mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    leaning = counts.where(F.col("toxic") > both * share).withColumn("ratio", 2 * (part("toxic", share) + part("clean", 1 - share)))
    kept = leaning.where(F.col("ratio") > least).orderBy(F.desc("ratio"), "gram").limit(most).select("gram").toArrow()
    return kept["gram"].to_numpy().astype(np.uint64)


def fit_toxicity(training: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, grams_kept: int = 4096, least: float = 12.0, fairness: float = 10.0) -> tuple[KeySet, float, np.ndarray]:
    """A logistic model of (text, label) rows over telling grams: the grams, intercept and weights.

    Besides the log loss it pays `fairness` times the mean squared change of the score between
    labelled sentences and their copies with another identity term.
    """
    known = KeySet(telling_grams(training, grams_kept, least), bits=20)
    sent = training.sparkSession.sparkContext.broadcast(known)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = sent.value
            changes = [pair for text in batch.column(0).to_pylist() for pair in swapped(text.lower(), terms)]
            both = pa.array([version for pair in changes for version in pair], pa.string())
            for column, labels in ((batch.column(0), batch.column(1).to_pylist()), (both, [-1, -2] * len(changes))):
                on: list[list[int]] = [[] for _ in labels]
                for row, _, text, place in present(column, known):
                    for t, p in zip(text.tolist(), place.tolist()):
                        on[row + t].append(p)
                yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(on, pa.list_(pa.int32()))], ["label", "places"])

    rows = training.select("text", "label").mapInArrow(places, "label int, places array<int>").toArrow()
    label, on = rows["label"].to_numpy(), rows["places"].combine_chunks()
    row = np.repeat(np.arange(len(label)), on.value_lengths().to_numpy())
    place = on.flatten().to_numpy()
    text, pair = label[row] >= 0, label[row] < 0
    renumber = np.cumsum(label >= 0) - 1
    labels = label[label >= 0].astype(float)
    if len(set(labels)) < 2:
        return known, (35.0 if len(labels) and labels[0] else -35.0), np.zeros(len(known.keys))
    # a sentence and its changed copy are neighbours: -1, then -2
    changes = ((np.cumsum(label < 0) - 1)[row[pair]] // 2, place[pair], np.where(label[row[pair]] == -1, 1.0, -1.0))
    return known, *fit(renumber[row[text]], place[text], labels, len(known.keys), ridge=0.0001, rounds=800, pairs=changes, fairness=fairness)


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", folds: int = 5, most: tuple[int, int] = (6000, 3000), cut: float = 0.5, **options) -> DataFrame:
    """Each document's probability of being toxic, from its whole text.

    The model is fitted on at most `most` clean and toxic labelled documents outside fold 0
    and knows words by runs of five bytes, so it also finds inflected forms. Returns id,
    held_out (fold 0), score and predicted (score at least `cut`). Null and empty texts get the
    score of a text without telling words; without labels nothing is toxic. Repeated rows are
    scored each; other columns are ignored.
    """
    training = stage(training_rows(documents, labels, label, folds, most, id_col, text_col).select("text", "label"), "toxicity-training")
    known, intercept, weights = fit_toxicity(training, **options)
    sent = documents.sparkSession.sparkContext.broadcast((known, intercept, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, intercept, weights = sent.value
        for batch in batches:
            total = np.full(batch.num_rows, intercept)
            for row, end, text, place in present(batch.column(1), known):
                total[row:end] += np.bincount(text, weights[place], end - row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sigmoid(total))], ["id", "score"])

    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = read.mapInArrow(score, f"id {documents.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), (fold_of(F.col("id"), folds) == 0).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, learnt from the labelled ones."""
    return score_toxicity(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
