"""Align the tokens of two tokenizers by merging their ends along independent pieces of equal work."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskflow.llm.byte_pairs import PIECES, read_ranks
from riskflow.llm.staging import stage
from riskflow.sources.tables import table_path

PIECE = 1 << 16  # ends that one piece merges
CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 2048
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


class Tokenizers:
    """Tokenizer A (a file of byte-level BPE ranks) and B (a sentencepiece model), with the bytes of every token."""

    def __init__(self, a_path: str, b_path: str):
        ranks = read_ranks(a_path)
        self.a = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.a_size, self.b_size = (np.array([len(t) for t in every], np.int64) for every in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both token arrays of each text; empty ones unless both stand for a space and the text."""
        none, a, b = np.zeros(0, np.int64), [], []
        for text, tokens in zip(texts, self.b.encode(texts, num_threads=1)):
            # A always spells out its text
            same = b"".join(map(self.b_bytes.__getitem__, tokens)) == b" " + text.encode()
            a.append(self.a.encode_to_numpy(" " + text) if same else none)
            b.append(np.array(tokens, np.int64) if same else none)
        return a, b


def vocabulary_size(path: str) -> int:
    """The number of pieces of a sentencepiece model."""
    return SentencePieceProcessor(model_file=path).get_piece_size()


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of the merge path of two sorted arrays after every `work` steps: how much of a and of b lies before each.

    A binary search along each diagonal finds its cut without merging what comes before. Equal
    ends count as a's first; a cut that would part them moves behind both.
    """
    steps = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        other = np.clip(steps - 1 - middle, 0, len(b) - 1)
        first = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[other])
        low, high = np.where(first, middle + 1, low), np.where(first | (low >= high), high, middle)
    i, j = low, steps - low
    parted = (i > 0) & (j < len(b)) & (a[np.maximum(i - 1, 0)] == b[np.minimum(j, len(b) - 1)])
    return i, j + parted


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two tokenizations of the same bytes, given their ends: place in a, place in b, and whether both end there.

    Every end of either side closes exactly one overlap, that of the two tokens around it. A piece
    of the merge path therefore knows its overlaps from its own ends, also where a token began in
    an earlier piece. The groups are stitched from the pieces by counting common ends.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    found = []
    i, j = diagonals(a, b, work)
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        x, y = a[i0:i1], b[j0:j1]
        ends = np.sort(np.concatenate((x, y)), kind="stable")
        last = np.append(ends[1:] != ends[:-1], True)[: len(ends)]
        both = np.append(False, ~last[:-1])[: len(ends)][last]
        ends = ends[last]
        found.append((i0 + np.searchsorted(x, ends), j0 + np.searchsorted(y, ends), both))
    return tuple(np.concatenate(part) for part in zip(*found))


class Aligner:
    """Turns texts into rows of `ALIGNED`."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        a, b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
        # how each token is written within its group, and as the last of its side
        self.written = [f"{t}{end}" for end in ",|" for t in range(a)] + [f"{t}{end}" for end in ",;" for t in range(b)]
        self.a_vocabulary, self.b_vocabulary = a, b

    def align(self, texts: list[str]) -> list[pa.Array]:
        lists_a, lists_b = self.tokenizers.encode(texts)
        at_a, at_b = (np.cumsum([0, *map(len, lists)]) for lists in (lists_a, lists_b))
        a, b = np.concatenate(lists_a).astype(np.int64), np.concatenate(lists_b)
        # both sides of each text end together, so the chunk's texts can be merged as one
        in_a, in_b, both = overlaps(np.cumsum(self.tokenizers.a_size[a]), np.cumsum(self.tokenizers.b_size[b]))
        text = np.searchsorted(at_a, in_a, "right") - 1
        links = np.bincount(text, minlength=len(texts))
        groups = np.bincount(text[both], minlength=len(texts))

        close_a, close_b = in_a[both], in_b[both]
        group_a, group_b = np.searchsorted(close_a, np.arange(len(a))), np.searchsorted(close_b, np.arange(len(b)))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, close_b + 1)[group_a]] = a + self.a_vocabulary * np.isin(np.arange(len(a)), close_a)
        order[np.arange(len(b)) + close_a[group_b] + 1] = 2 * self.a_vocabulary + b + self.b_vocabulary * np.isin(np.arange(len(b)), close_b)
        words = list(map(self.written.__getitem__, order.tolist()))
        cuts = (at_a + at_b).tolist()
        written = ["".join(words[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:])]

        pairs = self.a_vocabulary * self.b_vocabulary
        keys = np.sort(text * pairs + a[in_a] * self.b_vocabulary + b[in_b])
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        times = np.diff(np.append(new, len(keys))).astype(np.int32)
        bounds = pa.array(np.searchsorted(keys[new], np.arange(len(texts) + 1) * pairs).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (keys[new] % pairs, times)]
        return [*map(pa.array, (np.diff(at_a), np.diff(at_b), groups.astype(np.int64), links.astype(np.int64))), pa.array(written, pa.string()), *lists]


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about `CHUNK_BYTES` characters: first row and texts; a null is empty."""
    first, run, size = 0, [], 0
    for row, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= CHUNK_BYTES or len(run) >= CHUNK_ROWS:
            yield first, run
            first, run, size = row + 1, [], 0
    if run:
        yield first, run


def align_tokens(documents: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each whole text by tokenizer A and B, in the smallest groups that cover the same bytes.

    A is a file of byte-level BPE ranks, given a space and the text; B a sentencepiece model, which
    adds that space itself; every worker must be able to read both. Returns the id with n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens that share bytes), `groups` as text (in
    `5,6|7;8|9`, A's tokens 5 and 6 cover the bytes of B's 7, then 8 those of 9), and the distinct
    linked pairs, each as A's id times B's vocabulary size plus B's id, with how often they occur.

    Names of special tokens in a text are plain text. A text that is null, empty, or not spelled
    out exactly by both sides has no tokens. Repeated rows are aligned each; an empty table gives
    no rows; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Tokenizers(a_path, b_path))
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(texts)], *aligner.align(texts)], names)

    kind = documents.schema[id_col].dataType.simpleString()
    names = ["id", *(column.split()[0] for column in ALIGNED.split(", "))]
    read = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return read.mapInArrow(align, f"id {kind}, {ALIGNED}").withColumnRenamed("id", id_col)


def link_support(aligned: DataFrame, b_vocabulary: int, table: int = 1 << 20) -> DataFrame:
    """Rows of `align_tokens` with n_best and count_sum in place of the pairs.

    A pair counts the rows that hold it linked. `count_sum` adds up the counts of a row's links;
    `n_best` is how many of them have the highest count of their A token, ties included. The
    `table` commonest pairs are looked up in the tasks from a broadcast of that fixed size; only
    links outside it, by then rare, are joined by a shuffle.
    """
    aligned = stage(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = stage(counts.withColumn("a", F.floor(F.col("pair") / b_vocabulary)), "pair-counts")
    counts = stage(counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")
    common = counts.orderBy(F.desc("n"), "pair").limit(table).toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counted, best = sent.value
        for batch in batches:
            lists = batch.column(0)
            pair, times = lists.flatten().to_numpy(), batch.column(1).flatten().to_numpy().astype(np.int64)
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            known = keys[at] == pair
            best_links, total = (np.bincount(row[known], (value[at] * times)[known], len(sizes)) for value in (best, counted))
            rest = pa.array(np.append(0, np.cumsum(np.bincount(row[~known], minlength=len(sizes)))).astype(np.int32))
            rare = [pa.ListArray.from_arrays(rest, pa.array(values[~known])) for values in (pair, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(best_links.astype(np.int64)), pa.array(total.astype(np.int64)), *rare], [*kept, "n_best", "count_sum", "rare", "times"])

    if not common.num_rows:  # no text has tokens
        return aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).drop("_row")
    columns = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    found = aligned.select("pairs", "times", *kept).mapInArrow(look_up, f"{columns}, n_best long, count_sum long, rare array<long>, times array<long>")
    if common.num_rows < table:
        return found.drop("_row", "rare", "times")
    found = stage(found, "common-links")
    rare = found.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("link")).select("_row", F.col("link.rare").alias("pair"), F.col("link.times").alias("times"))
    rare = rare.join(counts, "pair").groupBy("_row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return found.join(rare, "_row", "left").select(*[c for c in kept if c != "_row"], more("n_best", "_best"), more("count_sum", "_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' groups of the 50k byte vocabulary and the 32k piece vocabulary, and how common their links are."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = align_tokens(spark.read.parquet(table_path(data_dir, "documents")), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = link_support(aligned.withColumn("groups_sha256", digest).drop("groups"), vocabulary_size(b))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
