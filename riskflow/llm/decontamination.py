"""Find benchmark passages in documents by shared q-grams in diagonal bands and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.textarrays import LETTERS_DIGITS, KeySet, chunks, fold, grams, text_of
from riskflow.sources.tables import table_path

Q = 8
ALIGNED = 4096  # windows aligned at once


class Passages:
    """Benchmark texts with an index of their q-grams, seen as windows that start every few bytes.

    By the q-gram lemma a window of n bytes within k edits of a region shares at least
    n + 1 - Q - k * Q q-grams with it, on diagonals no more than k apart.
    """

    def __init__(self, items: list, texts: pa.Array, window: int, error: float):
        self.window, self.edits = window, int(window * error)
        self.step = max(1, self.edits)
        kept, self.item = [], []
        for row, _, data, offsets in chunks(texts):
            folded, at = fold(data, offsets, LETTERS_DIGITS)
            for i in range(len(at) - 1):
                if at[i + 1] - at[i] > 2 * Q:
                    kept.append(folded[at[i] : at[i + 1]])
                    self.item.append(items[row + i])
        size = np.array([len(t) for t in kept], np.int64)
        self.bytes = np.concatenate([*kept, np.zeros(window, np.uint8)])
        self.begin = np.cumsum(size) - size
        self.length = np.minimum(size, window)
        self.last = size - self.length
        self.budget = (self.length * error).astype(np.int64)
        self.least = np.maximum(1, self.length + 1 - Q - self.budget * Q)
        gram = np.concatenate([grams(t, Q)[: len(t) - Q + 1] for t in kept]) if kept else np.zeros(0, np.uint64)
        self.keys = KeySet(gram)
        count = size - Q + 1
        owner = np.repeat(np.arange(len(kept)), count)
        place = np.arange(len(gram)) - np.repeat(np.cumsum(count) - count, count)
        order = np.argsort(gram, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.first = np.searchsorted(gram[order], np.append(self.keys.keys, np.uint64(2**64 - 1)))
        self.first[-1:] = len(gram)

    def started(self, item: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many windows of each item start at `place` or before; the last one ends with the item."""
        return np.where(place >= self.last[item], 1 - (-self.last[item] // self.step), np.maximum(place // self.step + 1, 0))


def runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for count[0] numbers, then the same for the next ones."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys differs from the one before; true for the first."""
    return np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))[: len(keys[0])]


def regions(folded: np.ndarray, at: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, start of the window in it, diagonal) where a window shares enough q-grams; bands overlap by half."""
    gram = grams(folded, Q)
    hit = np.flatnonzero(known.keys.maybe(gram))
    key = known.keys.find(gram[hit])
    hit, key = hit[key >= 0], key[key >= 0]
    # only where a stretch as long as a window has enough hits of any kind
    reach = known.window + known.edits
    dense = np.searchsorted(hit, hit + reach) - np.arange(len(hit)) >= known.least.min(initial=known.window)
    starts = hit[dense]
    last = np.searchsorted(starts, hit, "right") - 1
    near = (last >= 0) & (hit - starts[np.maximum(last, 0)] < reach) if len(starts) else np.zeros(len(hit), bool)
    hit, key = hit[near], key[near]
    count = known.first[key + 1] - known.first[key]
    entry = runs(known.first[key], count)
    hit, item, place = np.repeat(hit, count), known.owner[entry], known.place[entry]
    width = known.edits + 1
    band = (hit - place) // width
    band = np.concatenate([band, band - 1])  # band b holds the diagonals from b * width to (b + 2) * width
    text, item, place = np.tile(text_of(at)[hit], 2), np.tile(item, 2), np.tile(place, 2)
    order = np.lexsort((band, item, text))
    text, item, band, place = text[order], item[order], band[order], place[order]
    new = np.flatnonzero(changes(text, item, band))
    size = np.diff(np.append(new, len(text)))
    enough = np.repeat(size >= known.least[item[new]], size)
    group = np.repeat(np.arange(len(new)), size)[enough]
    text, item, band, place = text[enough], item[enough], band[enough], place[enough]
    if not len(place):
        return text, item, place, band
    place = place[np.lexsort((place, group))]
    # each window is met at its first q-gram, if the least number of them from there on lie in it
    end = np.arange(len(place)) + known.least[item] - 1
    inside = np.minimum(end, len(place) - 1)
    before = np.where(changes(group), -1, np.roll(place, 1))
    passed = known.started(item, np.maximum(before, place[inside] + Q - known.length[item] - 1))
    count = np.where((end == inside) & (group[inside] == group), np.maximum(known.started(item, place) - passed, 0), 0)
    number = runs(passed, count)
    text, item, band = np.repeat(text, count), np.repeat(item, count), np.repeat(band, count)
    start = np.minimum(number * known.step, known.last[item])
    return text, item, start, band * width + start


def align(folded: np.ndarray, at: np.ndarray, known: Passages, text: np.ndarray, item: np.ndarray, start: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The fewest edits that turn each window into a stretch of its text within the band of diagonals."""
    width = 2 * (known.edits + 1) + 2 * known.edits  # an alignment may leave its q-grams' diagonals by the budget
    offset = np.arange(width, dtype=np.int16)[:, None]
    best = np.full(len(text), known.window)
    for first in range(0, len(text), ALIGNED):
        now = slice(first, first + ALIGNED)
        position = diagonal[now] - known.edits + np.arange(known.window + width)[:, None]
        outside = (position < at[text[now]]) | (position >= at[text[now] + 1])
        stretch = folded[np.clip(position, 0, len(folded) - 1)]
        stretch[outside] = 0
        passage = known.bytes[known.begin[item[now]] + start[now] + np.arange(known.window)[:, None]]
        length = known.length[item[now]]
        cost = np.zeros((width, len(length)), np.int16)
        for i in range(known.window):
            step = cost + (stretch[i : i + width] != passage[i])
            step[:-1] = np.minimum(step[:-1], cost[1:] + 1)  # a byte of the window is missing in the text
            cost = np.minimum.accumulate(step - offset, axis=0) + offset  # the text has more bytes
            ended = np.flatnonzero(length == i + 1)
            best[first + ended] = cost[:, ended].min(axis=0)
    return best


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = 100, error: float = 0.08, block_bytes: int = 1 << 21) -> DataFrame:
    """The benchmark items that documents contain, whole or in part: id, item, windows and edits.

    Texts are compared as lower-case letters and digits with single spaces between words. Each
    benchmark text is seen through windows of `window` bytes, one every `window * error` bytes; a
    document holds an item if any window aligns with some stretch of it within `error` edits per
    byte. An exact quote of `window` bytes is therefore found wherever in the item it starts.
    `windows` counts those that align and `edits` is the fewest among them. Benchmark texts of at
    most 16 bytes can't be told from chance and are left out, as are null texts.

    The benchmark goes out in blocks of about `block_bytes`, each against all documents once, so
    its index has a fixed size in every task. A repeated row is reported once.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    ids, names = (df.schema[c].dataType.simpleString() for df, c in ((documents, id_col), (benchmark, item_col)))
    read = documents.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where("text is not null")
    found = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).toArrow()
        known = Passages(block["item"].to_pylist(), block["text"].combine_chunks(), window, error)
        sent = documents.sparkSession.sparkContext.broadcast(known)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in batches:
                for row, _, data, offsets in chunks(batch.column(1)):
                    folded, at = fold(data, offsets, LETTERS_DIGITS)
                    text, item, start, diagonal = regions(folded, at, known)
                    if len(text):
                        edits = align(folded, at, known, text, item, start, diagonal)
                        good = edits <= known.budget[item]
                        text, item, start, edits = text[good], item[good], start[good], edits[good]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(row + text)), pa.array([known.item[i] for i in item], batch_type(names)), pa.array(known.begin[item] + start), pa.array(edits)], ["id", "item", "piece", "edits"]
                        )

        hits = read.mapInArrow(search, f"id {ids}, item {names}, piece long, edits long")
        found = hits if found is None else found.union(hits)
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.count_distinct("piece").alias("windows"), F.min("edits").alias("edits"))


def batch_type(name: str) -> pa.DataType:
    """The Arrow type of a benchmark item's name."""
    return {"bigint": pa.int64(), "int": pa.int32()}.get(name, pa.string())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return find_passages(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
