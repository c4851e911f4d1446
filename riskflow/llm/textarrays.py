"""Whole Arrow columns of text as flat numpy byte arrays: words, shingles and key look-ups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 2048

# Byte classes of lower-cased UTF-8: every byte of a non-ASCII character counts as a letter.
LETTERS = np.full(256, SPACE, np.uint8)
LETTERS[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
LETTERS[128:] = range(128, 256)
LETTERS_DIGITS = LETTERS.copy()
LETTERS_DIGITS[ord("0") : ord("9") + 1] = range(ord("0"), ord("9") + 1)

_BYTE_KEYS = np.random.default_rng(7).integers(0, 2**63, (64, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about `size` bytes: first row, end row, their bytes, row offsets. A null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column), row + CHUNK_ROWS)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def fold(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as its words between single spaces, with one space before the first and after the last."""
    n = len(offsets) - 1
    padded = np.full(len(data) + 2 * n, SPACE, np.uint8)
    body = np.ones(len(padded), bool)
    starts = offsets[:-1] + 2 * np.arange(n)
    body[starts] = body[offsets[1:] + 2 * np.arange(n) + 1] = False
    padded[body] = classes[data]
    letter = padded != SPACE
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the one space after a word
    keep[starts] = True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return padded[keep], np.append(kept[starts], kept[-1])


def words(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of folded texts, and the offsets of each text's words."""
    letter = folded != SPACE
    begins = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = begins[0]
    position = np.arange(first, len(folded)) - np.repeat(begins, np.diff(np.append(begins, len(folded))))
    part = np.where(letter[first:], _BYTE_KEYS[position & 63, folded[first:]], np.uint64(0))
    return mix(np.add.reduceat(part, begins - first)), np.searchsorted(begins, offsets)


def shingles(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct runs of `width` words per text, by chunks of rows: first row, end row, text, shingle, count.

    Words are runs of letters and digits of lower-cased text. A text of fewer words has
    one shingle of all of them; a text without words has none. Sorted by text, then shingle.
    """
    for row, end, data, offsets in chunks(column):
        folded, at = fold(data, offsets, LETTERS_DIGITS)
        word, bounds = words(folded, at)
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(end - row), sizes)
        left = np.repeat(bounds[1:], sizes) - np.arange(len(word))  # words from here to the text's end
        hashed = np.zeros(len(word), np.uint64)
        for k in range(min(width, len(word))):
            following = np.zeros(len(word), np.uint64)
            following[: len(word) - k] = word[k:]
            hashed = hashed * _STEP + np.where(left > k, following, np.uint64(0))
        whole = (left >= width) | (left == np.repeat(sizes, sizes))
        text, hashed = text[whole], mix(hashed[whole])
        order = np.lexsort((hashed, text))
        text, hashed = text[order], hashed[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1]))[: len(text)])
        yield row, end, text[new], hashed[new], np.diff(np.append(new, len(text)))


class KeySet:
    """A sorted set of 64-bit keys behind a small bitmap that turns most other keys away."""

    def __init__(self, keys: np.ndarray, bits: int = 22):
        self.keys = np.unique(keys.astype(np.uint64))
        self.shift = np.uint64(64 - bits)
        self.map = np.zeros(1 << bits, bool)
        self.map[self._slot(self.keys)] = True

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values * _STEP) >> self.shift

    def maybe(self, values: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for a few others."""
        return self.map[self._slot(values)]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Each value's place in `keys`, or -1."""
        if not len(self.keys):
            return np.full(len(values), -1)
        at = np.minimum(np.searchsorted(self.keys, values), len(self.keys) - 1)
        return np.where(self.keys[at] == values, at, -1)


def text_of(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each byte or word lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def grams(folded: np.ndarray, length: int) -> np.ndarray:
    """The run of `length` (at most 8) bytes that starts at each position, as a number; the last ones run into zeros."""
    padded = np.concatenate((folded, np.zeros(8, np.uint8)))
    values = np.ndarray((len(folded),), "<u8", padded.tobytes(), 0, (1,))
    return values & np.uint64((1 << (8 * length)) - 1)
