"""Find near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.llm.staging import stage
from riskflow.llm.textarrays import mix, shingles
from riskflow.operators.components import connected_components
from riskflow.sources.tables import table_path

BANDS, ROWS = 32, 8
REGISTERS = BANDS * ROWS
# Texts that a band alone would pair with a whole class get longer signatures, and steeper keys from random sets of their registers.
FINE = 1024
STEEP_KEYS, STEEP_ROWS = 800, 22
STEEP = np.random.default_rng(11).permuted(np.tile(np.arange(FINE), (STEEP_KEYS, 1)), axis=1)[:, :STEEP_ROWS]
STEP = np.uint64(0x9E3779B97F4A7C15)


def weights(counts: np.ndarray) -> np.ndarray:
    """A shingle weighs 1, and more, though less than in proportion, if the text repeats it."""
    return 1 + np.log(counts)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash: for each text and register, the element that arrives there first.

    Each element arrives again and again, after exponential waits of mean 1 / weight, at a
    random register each time. It stops once its time is past the latest register of its text.
    Two texts agree in a register with the probability Jaccard similarity of their weights.
    """
    first = np.full(texts * registers, np.inf)
    owner = np.zeros(texts * registers, np.uint64)
    time, done, burst = np.zeros(len(element)), 0, 1
    while len(element):
        random = mix(element[:, None] + np.arange(done + 1, done + burst + 1, dtype=np.uint64) * STEP)
        arrival = time[:, None] + np.cumsum(-np.log(((random >> np.uint64(12)) + 0.5) / 2.0**52) / weight[:, None], axis=1)
        register = text[:, None] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register.ravel(), arrival.ravel())
        won = arrival == first[register]
        owner[register[won]] = np.broadcast_to(element[:, None], won.shape)[won]
        going = arrival[:, -1] < first.reshape(texts, -1).max(axis=1)[text]
        text, element, weight, time = text[going], element[going], weight[going], arrival[going, -1]
        done, burst = done + burst, min(2 * burst, 64, max(1, (1 << 19) // max(1, len(element))))  # a few MB at once
    return owner.reshape(texts, registers)


def packed(owner: np.ndarray) -> pa.Array:
    """8 bits of every register, a value per text."""
    return pa.array([m.tobytes() for m in (owner >> np.uint64(56)).astype(np.uint8)], pa.binary())


def sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(id, copy, text) to (id, copy, marks, bands): 8 bits of every register, and a key for every band."""
    for batch in batches:
        for row, end, text, shingle, count in shingles(batch.column(2), width):
            owner = signatures(text, shingle, weights(count), end - row)
            keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], end - row, axis=0)
            for r in range(ROWS):
                keys = mix(keys * STEP + owner[:, r::ROWS])
            some = np.flatnonzero(np.bincount(text, minlength=end - row))
            bands = pa.ListArray.from_arrays(np.arange(0, BANDS * len(some) + 1, BANDS, dtype=np.int32), pa.array(keys[some].astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:end].take(pa.array(some)), batch.column(1)[row:end].take(pa.array(some)), packed(owner[some]), bands], ["id", "copy", "marks", "bands"])


def sign_finely(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, marks) of `FINE` registers."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for row, end, text, shingle, count in shingles(part.column(1), width):
                owner = signatures(text, shingle, weights(count), end - row, FINE)
                yield pa.RecordBatch.from_arrays([part.column(0)[row:end], packed(owner)], ["id", "marks"])


def steep_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, class, outside, marks) to (id, class, outside, keys)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            marks = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(-1, FINE)
            keys = np.repeat(np.arange(STEEP_KEYS, dtype=np.uint64)[None], len(marks), axis=0)
            for r in range(STEEP_ROWS):
                keys = mix(keys * STEP + marks[:, STEEP[:, r]])
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, STEEP_KEYS, dtype=np.int32), pa.array(keys.astype(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], lists], ["id", "class", "outside", "keys"])


def estimate(batches: Iterator[pa.RecordBatch], registers: int) -> Iterator[pa.RecordBatch]:
    """(a, b, marks of a, marks of b) to (a, b, share of equal registers)."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, registers) for i in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((x == y).mean(axis=1))], ["a", "b", "alike"])


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """The sum over shared elements d of 1 / sum over all e of max(x[e] / x[d], y[e] / y[d])."""
    shared = (x > 0) & (y > 0)
    ratio = np.where(y > 0, x / np.where(y > 0, y, 1), np.inf)
    order = np.argsort(-ratio, kind="stable")
    above = np.cumsum(x[order])
    below = y.sum() - np.cumsum(y[order])
    largest = np.empty(len(x))
    largest[order] = above / np.where(x > 0, x, 1)[order] + below / np.where(y > 0, y, 1)[order]
    return float((1 / largest[shared]).sum())


def verify(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(a, b, text of a, text of b) to (a, b, their exact similarity)."""
    for batch in batches:
        sides: list[list] = [[None] * batch.num_rows, [None] * batch.num_rows]
        for side, column in zip(sides, (batch.column(2), batch.column(3))):
            for row, end, text, shingle, count in shingles(column, width):
                at = np.searchsorted(text, np.arange(end - row + 1))
                for i in range(end - row):
                    side[row + i] = shingle[at[i] : at[i + 1]], weights(count[at[i] : at[i + 1]])
        alike = []
        for (a, wa), (b, wb) in zip(*sides):
            every = np.union1d(a, b)
            x, y = np.zeros(len(every)), np.zeros(len(every))
            x[np.searchsorted(every, a)], y[np.searchsorted(every, b)] = wa, wb
            alike.append(probability_jaccard(x, y))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike, pa.float64())], ["a", "b", "similarity"])


def sieve(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The (id, text) rows whose id may be one of `ids`: all that are, and others by chance.

    The ids are hashed into a bitmap of 1 MB, whatever their number, so that texts nobody asks
    for are not shuffled to the join that follows.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << 23))
    words = ids.select((slot / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int")).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << 18, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.filter(pa.array((sent.value[at // 32] >> (at % 32)) & 1 == 1)).select(["id", "text"])

    return rows.select("id", "text", slot.alias("slot")).mapInArrow(pick, rows.select("id", "text").schema)


def compare(met: DataFrame, marks: DataFrame, kind: str, similarity: float, registers: int = REGISTERS) -> DataFrame:
    """The (a, b) pairs of `met` whose signatures leave it open that they are at least so similar.

    The share of equal registers is off by more than four standard deviations for one pair in 30,000.
    """
    least = similarity - 1.6 / registers**0.5
    both = met.join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
    alike = both.select("a", "b", "marks_a", "marks_b").mapInArrow(lambda b: estimate(b, registers), f"a {kind}, b {kind}, alike double")
    return stage(alike.where(F.col("alike") >= least).select("a", "b"), "candidates")


def central_pairs(buckets: DataFrame, central: int = 2) -> DataFrame:
    """Pairs of every text with the `central` most central ones of its buckets (key, id, centre).

    A text is the more central, the more others it meets in all its buckets. Groups of thousands
    of copies thus cost a few pairs per text; what they leave open, `crossing_pairs` compares.
    """
    first = Window.partitionBy("key").orderBy(F.desc("centre"), "id")
    top = buckets.withColumn("place", F.row_number().over(first)).where(F.col("place") <= central).select("key", F.col("id").alias("b"))
    return buckets.join(top, "key").where("id != b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def crossing_texts(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts that share a band with another class: id, class, and whether they are outside some bucket's largest class.

    `classes` holds the (node, component) found so far; a text not in it is a class of its own.
    """
    named = buckets.join(classes, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("class"))
    sizes = named.groupBy("key", "class").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("key").agg(F.max_by("class", F.struct("size", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    return named.join(mixed, "key").groupBy("id", "class").agg(F.max(F.col("class") != F.col("main")).alias("outside"))


def crossing_pairs(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs of `crossing_texts` of different classes that may still be alike, by their marks of `FINE` registers.

    Only texts outside their bucket's largest class look for partners. A band would pair each of
    them with the whole class, most of it less alike than a band can tell; so partners must agree
    in one of `STEEP_KEYS` keys of `STEEP_ROWS` registers, which finds as large a part of all
    pairs at 0.8, but far fewer below.
    """
    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in ("id", "class", "outside"))
    keyed = texts.join(marks, "id").select("id", "class", "outside", "marks").mapInArrow(steep_keys, f"{kinds}, keys array<long>")
    rows = stage(keyed, "steep-keys").select("id", "class", "outside", F.explode("keys").alias("key"))
    outside = rows.where("outside").select("key", F.col("id").alias("a"), F.col("class").alias("class_a"))
    once = (F.col("class") != F.col("class_a")) & (~F.col("outside") | (F.col("a") < F.col("id")))
    return outside.join(rows, "key").where(once).select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each document's class of near duplicates: id, class_id, links and copies.

    Documents whose weighted shingles of `width` words have a probability Jaccard similarity of
    at least `similarity` are linked, and linked documents share a class, named by its smallest
    id. Texts are first compared with the central ones of each bucket; then those that share a
    bucket but no class are compared with each other, so that no class stays split. `links` counts
    the verified links of the document's text, `copies` the documents with exactly its text.
    Equal texts are collapsed before anything else.

    A null text, or one without any word, is alone in its class. A repeated row comes back as often
    as it is there; an empty table gives no rows. Other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    read = documents.select(F.col(id_col).alias("id"), F.md5(F.encode(text_col, "UTF-8")).alias("copy"), F.lower(text_col).alias("text"))
    signed = stage(read.mapInArrow(lambda b: sign(b, width), f"id {kind}, copy string, marks binary, bands array<long>"), "signatures")
    equal = signed.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stage(signed.join(equal, (signed["copy"] == equal["copy"]) & (signed["id"] == equal["first"])).select("id", "marks", "bands").dropDuplicates(["id"]), "distinct")

    keys = distinct.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    keys = stage(keys.join(shared, "key"), "bands")
    centre = stage(keys.groupBy("id").agg(F.sum("size").alias("centre")), "centres")
    buckets = stage(keys.drop("size").join(centre, "id"), "buckets")
    marks = stage(distinct.select("id", "marks").join(centre, "id", "left_semi"), "marks")

    def texts_of(wanted: DataFrame) -> DataFrame:
        return stage(sieve(read, wanted).join(wanted, "id").dropDuplicates(["id"]), "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        return stage(both.mapInArrow(lambda b: verify(b, width), f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= similarity), "links")

    pairs = compare(central_pairs(buckets), marks, kind, similarity)
    links = verified(pairs)
    classes = connected_components(links.select("a", "b"))
    open_texts = stage(crossing_texts(buckets, classes), "open-texts")
    fine = stage(texts_of(open_texts.select("id")).mapInArrow(lambda b: sign_finely(b, width), f"id {kind}, marks binary"), "fine-marks")
    crossing = compare(crossing_pairs(open_texts, fine).join(pairs, ["a", "b"], "left_anti"), fine, kind, similarity, FINE)
    if not crossing.isEmpty():
        more = verified(crossing)
        links = links.union(more)
        classes = connected_components(classes.select("node", "component").union(more.select("a", "b")))
    degrees = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").agg(F.count("*").alias("links"))
    groups = equal.join(classes.join(degrees, "node"), F.col("first") == F.col("node"), "left")
    groups = groups.select("copy", F.coalesce("component", "first").alias("class"), F.coalesce("links", F.lit(0)).alias("links"), "copies")
    wordless = documents.select(F.col(id_col).alias("id"), F.md5(F.encode(text_col, "UTF-8")).alias("copy"))
    return wordless.join(groups, "copy", "left").select(
        F.col("id").alias(id_col), F.coalesce("class", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate classes of all documents: runs of five words, similarity 0.8 or more."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
