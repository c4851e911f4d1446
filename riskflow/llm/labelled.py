"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(id_col: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, most: tuple[int, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most `most[k]` documents with label k, outside fold 0.

    The rows are those with the smallest hashes of their ids, so any run picks the same ones.
    Their ids, bounded by `most`, are broadcast; texts are not shuffled.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where(fold_of(F.col("id"), folds) != 0)
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(n) for k, n in enumerate(most)]
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
