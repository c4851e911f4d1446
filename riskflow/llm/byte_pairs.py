"""Byte-level BPE encoding with a bitmap queue of merge ranks, and decoding."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.sources.tables import table_path

# The pattern that splits text into the pieces encoded by themselves; it belongs to the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 1 << 20  # characters split at once
CACHED, CACHED_LENGTH = 300_000, 64
UNASSIGNED = "\u0378"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_characters() -> dict[int, str]:
    """Letters and numbers that `regex` knows but tiktoken's older Unicode tables don't, each mapped to an unassigned character."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    theirs = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
    known = set(bytes(theirs).decode())
    return {ord(c): UNASSIGNED for c in regex.findall(r"[\p{L}\p{N}]", every) if c not in known}


class Encoder(dict):
    """Pieces of text to their packed token ids; short pieces stay cached.

    The cache has two halves. When the newer one is full it replaces the older one, so pieces
    that keep coming back are never lost.
    """

    def __init__(self, ranks: dict[bytes, int], newer: dict[int, str]):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks, self.newer = ranks, newer
        self.words = [0] * (max(ranks.values()) // 256 + 1)
        self.split = regex.compile(PIECES)
        self.edge = regex.compile(r"\S(?=\s)")
        self.unknown = frozenset(map(chr, newer))

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one piece: again and again the leftmost pair of the lowest rank becomes one token.

        A token is named by its first byte's position; `after` and `before` link it to its
        neighbours. Positions that start a pair wait in a bucket per rank. The bitmap over the
        buckets has two levels: `words` has a bit for every bucket in use and `book` one for every
        word that isn't 0, so the first set bit of each leads to the lowest rank. An entry is
        stale, and skipped, once its position no longer starts a pair of that rank.
        """
        rank_of, words, book, buckets = self.ranks.get, self.words, 0, {}
        size = len(piece)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair: list[int | None] = [rank_of(piece[i : i + 2]) for i in range(size - 1)]
        pair.append(None)
        for i, rank in enumerate(pair):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank is not None:
                buckets[rank] = [i]
                words[rank >> 8] |= 1 << (rank & 255)
                book |= 1 << (rank >> 8)
        while book:
            page = (book & -book).bit_length() - 1
            word = words[page]
            rank = page << 8 | (word & -word).bit_length() - 1
            words[page] = word = word & (word - 1)
            if not word:
                book &= book - 1
            waiting = buckets.pop(rank)
            if len(waiting) > 1:
                waiting.sort()
            lower = False
            for done, i in enumerate(waiting):
                if pair[i] != rank:
                    continue
                if lower:  # a pair of lower rank has appeared: the rest of this bucket waits
                    buckets[rank] = waiting[done:]
                    words[rank >> 8] |= 1 << (rank & 255)
                    book |= 1 << (rank >> 8)
                    break
                gone = after[i]
                following = after[i] = after[gone]
                before[following], pair[gone] = i, None
                for start, end in ((i, after[following] if following < size else 0), (before[i], following)):
                    if start >= 0:
                        pair[start] = joined = rank_of(piece[start:end]) if end else None
                        if joined in buckets:
                            buckets[joined].append(start)
                        elif joined is not None:
                            buckets[joined] = [start]
                            words[joined >> 8] |= 1 << (joined & 255)
                            book |= 1 << (joined >> 8)
                        lower |= joined is not None and joined < rank
        tokens, i = [], 0
        while i < size:
            tokens.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tokens

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            packed = array("I", self.merge(raw) if whole is None else [whole]).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def stretches(self, text: str) -> Iterator[str]:
        """The text in runs of about `STRETCH` characters, cut only where white space follows something else."""
        at = 0
        while at < len(text):
            edge = self.edge.search(text, at + STRETCH) if len(text) - at > STRETCH else None
            end = edge.end() if edge else len(text)
            yield text[at:end]
            at = end

    def pieces(self, text: str) -> list[str]:
        if not text.isascii() and not self.unknown.isdisjoint(text):
            return [text[m.start() : m.end()] for m in self.split.finditer(text.translate(self.newer))]
        return self.split.findall(text)

    def encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, self.pieces(s))) for s in self.stretches(text))


@lru_cache(maxsize=1)
def worker_encoder(ranks_path: str) -> Encoder:
    """One encoder per Python worker, so that its cache serves all tasks that run there."""
    return Encoder(read_ranks(ranks_path), newer_characters())


def encode_texts(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each whole text's tokens by the byte-level BPE ranks in a file that every worker can read: id and tokens.

    `tokens` holds the ids as little-endian unsigned 32-bit integers, the layout of training
    files; numpy reads it with `frombuffer(tokens, "<u4")`. Names of special tokens in a text are
    plain text. A null or empty text has no tokens. Repeated rows are encoded each, an empty
    table gives no rows, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks_path)
        for batch in batches:
            tokens = pa.array([encoder.encode(text.as_py() or "") for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["id", "tokens"])

    read = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(encode, f"id {documents.schema[id_col].dataType.simpleString()}, tokens binary").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens_col: str = "tokens", decoded_col: str = "decoded") -> DataFrame:
    """The rows of `encode_texts` with the bytes that their tokens stand for in a further column."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    sent = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = sent.value.__getitem__
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index(tokens_col))
            texts = [b"".join(map(of, np.frombuffer(p.as_py(), "<u4").tolist())) if p.is_valid else None for p in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, decoded_col])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, `{decoded_col}` binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of all documents' tokens, and of the text decoded from them, by the 50k byte vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_tokens(encode_texts(spark.read.parquet(table_path(data_dir, "documents")), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
