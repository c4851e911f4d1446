"""Token counts of whole texts by a two-tier look-up of pre-token lengths inside the tasks."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import table_path

# A word with the spaces before it, spaces before a line break or the end, or a line break.
PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
CACHED, CACHED_LENGTH = 300_000, 64


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens after the one space the encoder puts before it; to the encoder U+2581 is a space too."""
    return PRE_TOKEN.findall(" " + text.replace("\u2581", " "))


class Lengths(dict):
    """Tokens per pre-token: the frequent ones from the start, up to `CACHED` other short ones as they come.

    The vocabulary has no piece with a line break or with a space after another character, so
    no merge crosses the edges of a pre-token and their lengths add up to the text's.
    """

    def __init__(self, frequent: dict[str, int], model_path: str):
        import sentencepiece

        super().__init__(frequent)
        self.frequent, self.encode = frequent, sentencepiece.SentencePieceProcessor(model_file=model_path).encode
        self.largest = len(frequent) + CACHED

    def __missing__(self, piece: str) -> int:
        if piece[0] == " " and piece[-1] != " ":
            n = len(self.encode(piece[1:]))  # the encoder puts one space before each text
        else:
            n = len(self.encode("\n" + piece)) - 2
        if len(piece) <= CACHED_LENGTH:  # long ones hardly come back
            if len(self) >= self.largest:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text))) if text else 0


def frequent_pieces(documents: DataFrame, text_col: str, sample: int, table: int) -> list[str]:
    """The commonest pre-tokens of about `sample` random documents, counted where they lie.

    They only warm the look-up: every other pre-token is encoded when it is met.
    """
    rows = documents.count()
    if not rows:
        return []

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(p for p in pre_tokens(text) if len(p) <= CACHED_LENGTH)
        top = seen.most_common(table)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    some = documents.where(F.col(text_col).isNotNull()).select(text_col).sample(min(1.0, sample / rows), seed=0)
    total: Counter[str] = Counter()
    for piece, n in some.mapInArrow(tally, "piece string, n long").where("n > 1").toLocalIterator():
        total[piece] += n
    return [piece for piece, _ in total.most_common(table)]


def count_tokens(documents: DataFrame, model_path: str, text_col: str = "text", id_col: str = "doc_id", limit: int = 4096, sample: int = 2000, table: int = 50_000) -> DataFrame:
    """Each whole text's tokens by the sentencepiece model at `model_path`, which every worker can read.

    Returns id, n_bytes, n_tokens and over_limit (more than `limit` tokens). A null or empty
    text has no tokens. No begin or end tokens are added and the names of special tokens in a
    text are plain text. Repeated rows are counted each; other columns are ignored.
    """
    warm = Lengths({}, model_path)
    frequent = documents.sparkSession.sparkContext.broadcast({p: warm[p] for p in frequent_pieces(documents, text_col, sample, table)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(frequent.value, model_path)
        for batch in batches:
            tokens = pa.array([lengths.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    bytes_ = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    read = documents.select(F.col(id_col).alias("id"), bytes_.alias("n_bytes"), F.col(text_col).alias("text"))
    counted = read.mapInArrow(count, f"id {documents.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by the 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
