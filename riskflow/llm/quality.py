"""A quality classifier: rules from tree paths over text statistics, weighted by a lasso."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.labelled import fold_of, training_rows
from riskflow.llm.logistic import fit
from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

# A rule holds where all its (statistic, is above, threshold) hold.
Rule = frozenset[tuple[str, bool, float]]


def statistics(text: Column) -> dict[str, Column]:
    """Shape statistics of a whole text; all are 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    left = lambda dropped: F.length(F.regexp_replace(text, dropped, "")) / length
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return {
        "words": F.size(words).cast("double"),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "repeats": F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?=\s+\1(?!\S))")) / F.greatest(F.size(words), F.lit(1)),
        "characters_per_word": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "capitals": left(r"[^\p{Lu}]+"),
        "digits": left(r"[^0-9]+"),
        "symbols": left(r"[\p{L}\p{N}\s.,;:'-]+"),
        "lines": F.regexp_count(text, F.lit("\n")) / F.greatest(F.size(words), F.lit(1)),
    }


def tree_rules(forest: str, names: list[str]) -> list[Rule]:
    """The rule of every path from a root to a node, from the printed form of a tree ensemble."""
    rules, path = set(), []
    for indent, feature, sign, threshold in re.findall(r"\n( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", forest):
        depth = len(indent)
        path = [(d, test) for d, test in path if d < depth] + [(depth, (names[int(feature)], sign == ">", float(threshold)))]
        rules.add(frozenset(test for _, test in path))
    return sorted(rules, key=sorted)


def rule_model(training: DataFrame, names: list[str], trees: int, depth: int, lasso: float) -> tuple[float, dict[Rule, float]]:
    """Intercept and the rules that a lasso keeps, with their weights."""
    rows = training.select("label", *names).toArrow()
    labels = rows["label"].to_numpy().astype(float)
    if len(set(labels)) < 2:
        return (-35.0 if len(labels) and not labels[0] else 35.0 if len(labels) else 0.0), {}
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(training)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="3", seed=1).fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    holds = [reduce(np.logical_and, [(rows[s].to_numpy() > t) == above for s, above, t in rule]) for rule in rules]
    places = np.nonzero(np.array(holds).T)
    intercept, weights = fit(*places, labels, len(rules), lasso=lasso, rounds=2000)
    return intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}


def score_column(intercept: float, rules: dict[Rule, float]) -> Column:
    """The model's probability as one expression over the statistics' columns."""
    test = lambda s, above, t: F.col(s) > t if above else F.col(s) <= t
    fired = [F.when(reduce(Column.__and__, [test(*x) for x in sorted(rule)]), w).otherwise(0.0) for rule, w in rules.items()]
    return 1 / (1 + F.exp(-reduce(Column.__add__, fired, F.lit(intercept))))


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", folds: int = 5, most: tuple[int, int] = (6000, 6000), trees: int = 20, depth: int = 3, lasso: float = 0.001, cut: float = 0.3) -> DataFrame:
    """Each document's probability of good quality, by rules over the statistics of its whole text.

    The model is fitted on at most `most` labelled documents of either label outside fold 0.
    Returns id, held_out (fold 0), score and predicted (score at least `cut`). Null and empty
    texts are scored by their statistics, all 0. Without labels every score is 0.5, and with
    only one label about that label. Repeated rows are scored each; other columns are ignored.
    """
    columns = statistics(F.col("text"))
    sample = training_rows(documents, labels, label, folds, most, id_col, text_col)
    training = stage(sample.select("label", *[c.alias(name) for name, c in columns.items()]), "quality-training")
    model = rule_model(training, list(columns), trees, depth, lasso)
    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    used = {s for rule in model[1] for s, _, _ in rule}
    scored = read.select("id", *[c.alias(name) for name, c in columns.items() if name in used]).withColumn("score", score_column(*model))
    return scored.select(F.col("id").alias(id_col), (fold_of(F.col("id"), folds) == 0).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, learnt from the labelled ones."""
    return score_quality(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
