"""Word hashes of Arrow text columns, computed without a Python object per word.

A word is a maximal run of word bytes in the UTF-8 text; A-Z count as a-z.
Its 64-bit hash is a polynomial over its bytes, taken from running sums, so a
batch costs a few array passes. Bytes above 0x7F belong to non-ASCII letters
and are word bytes in both alphabets below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed in one piece; longer texts are cut at a separator.
PIECE_BYTES = 1 << 20
#: Text bytes a caller takes from a batch at a time.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _alphabet(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


#: Words of letters, digits and non-ASCII characters.
ALPHANUMERIC = _alphabet([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words of everything but white space.
NON_SPACE = _alphabet([0x20, *range(0x09, 0x0E)])

_VALUES = np.random.default_rng(20240105).integers(1, 2**63, 256, np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Words of a text column, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and
    ``ends`` are byte positions in the column's buffer. ``prefixes`` holds, per
    requested length, the hash of each word's first bytes (0 if shorter).
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    prefixes: list[np.ndarray]

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(
        np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)
        for base in (_BASE, inverse)
    )


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    _, offsets = text_buffer(batch.column(column))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def _pieces(data: np.ndarray, alphabet: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that end at a separator."""
    while first < last:
        end = min(first + PIECE_BYTES, last)
        while end < last and alphabet[data[end]]:
            window = ~alphabet[data[end : end + 4096]]
            end = min(last, end + (int(window.argmax()) if window.any() else 4096))
        yield first, end
        first = end


def hash_words(column: pa.Array, alphabet: np.ndarray, prefix_lengths: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text of a column."""
    data, offsets = text_buffer(column)
    parts = []
    for first, last in _pieces(data, alphabet, int(offsets[0]), int(offsets[-1])):
        piece = data[first:last]
        word = alphabet[piece]
        joins = word[1:] & word[:-1]
        cuts = offsets[(offsets > first) & (offsets < last)] - first
        joins[cuts - 1] = False
        starts = np.flatnonzero(word & ~np.concatenate([[False], joins]))
        ends = np.flatnonzero(word & ~np.concatenate([joins, [False]])) + 1
        powers, inverses = _powers(max(PIECE_BYTES + 4096, 1 << (len(piece) - 1).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * powers[: len(piece)], out=sums[1:])
        base = sums[starts]
        hashes = mix((sums[ends] - base) * inverses[starts])
        prefixes = []
        for length in prefix_lengths:
            stop = starts + length
            long = stop <= ends
            value = mix((sums[np.minimum(stop, ends)] - base) * inverses[starts] + np.uint64(length))
            prefixes.append(np.where(long, value, np.uint64(0)))
        parts.append((hashes, starts + first, ends + first, *prefixes))
    if not parts:
        empty = np.zeros(0, np.int64)
        parts = [(empty.astype(np.uint64), empty, empty, *(empty.astype(np.uint64) for _ in prefix_lengths))]
    hashes, starts, ends, *prefixes = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets, "left"), prefixes)
