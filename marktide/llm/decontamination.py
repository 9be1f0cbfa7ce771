"""Removal of benchmark passages, found with an FM-index over each shard of the documents.

A shard is a few megabytes of documents. Its words, as numbers of the benchmark
vocabulary, form one sequence; the index is its Burrows-Wheeler transform with
bit planes for ranks and every few suffix positions. All benchmark windows are
searched backwards at once, occurrences are located by walking to the next
sampled position, and their spans are merged.

A window is a run of ``window`` consecutive words of a benchmark item; a shorter
item is one window. Only words of letters, digits and non-ASCII characters
count, and A-Z equal a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktide.llm.words import ALPHANUMERIC, hash_words, slices, text_buffer

#: Benchmark text that one pass over the documents looks for; more takes more passes.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 3 << 20
#: One in so many suffix positions is kept for locating.
SAMPLE_EVERY = 8

OVERLAP = [
    T.StructField("n_words", T.LongType(), False),
    T.StructField("n_hit", T.LongType(), False),
    T.StructField("items", T.ArrayType(T.StringType(), False), False),
    T.StructField("hit_words", T.BinaryType(), False),
]


class Phrases(NamedTuple):
    """Windows of a block of benchmark items, as word numbers from 1 up."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    words = hash_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    sizes = np.diff(words.bounds)
    lengths = np.minimum(sizes, window)
    count = np.where(sizes > 0, sizes - lengths + 1, 0)
    owner = np.repeat(np.arange(len(items)), count)
    starts = words.bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    names = np.array([item for item, _ in items], object)
    return Phrases(vocabulary, (symbols + 1).astype(np.int32), starts, lengths[owner], names[owner])


def _blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[Phrases]:
    rows, size = [], 0
    for name, body in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        if name is not None and body:
            rows.append((name, body))
            size += len(body)
        if size > BLOCK_BYTES:
            yield _phrases(rows, window)
            rows, size = [], 0
    yield _phrases(rows, window)


class FMIndex:
    """Full-text index over a sequence of numbers; 0 separates texts and is never searched for."""

    def __init__(self, sequence: np.ndarray):
        text = np.append(sequence, 0)
        size = len(text)
        suffixes = self._sort_suffixes(text)
        before = text[suffixes - 1]
        self.levels = max(1, int(text.max()).bit_length())
        # bit planes, highest bit first; zeros go before ones from plane to plane
        self.ranks = np.zeros((self.levels, size + 1), np.int32)
        row = before
        for level in range(self.levels):
            ones = (row >> (self.levels - 1 - level)) & 1
            np.cumsum(ones, out=self.ranks[level, 1:])
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.before = before
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # a walk must not cross a separator, so the position after each one is kept too
        self.kept = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.kept_rows = np.flatnonzero(self.kept)
        self.positions = suffixes[self.kept_rows]

    @staticmethod
    def _sort_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; separators count as distinct, which ends the doubling early."""
        size = len(text)
        rank = text.astype(np.int64) + size
        gaps = np.flatnonzero(text == 0)
        rank[gaps] = np.arange(len(gaps))
        step = 1
        while True:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1 if step < size else 0
            order = np.lexsort([after, rank])
            new = (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(new)])
            if new.all() or step >= size:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the first ``rows`` suffixes."""
        low, high = np.zeros_like(rows), rows
        for level in range(self.levels):
            ranks = self.ranks[level]
            bit = (symbol >> (self.levels - 1 - level)) & 1
            zeros = len(ranks) - 1 - ranks[-1]
            low = np.where(bit, zeros + ranks[low], low - ranks[low])
            high = np.where(bit, zeros + ranks[high], high - ranks[high])
        return high - low

    def search(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that begin with each phrase, by backward search of all phrases at once."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.before), np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = symbols[starts[live] + lengths[live] - back]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.smaller[symbol] + self.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by walking back to the next kept one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.kept[rows])
        while len(walking):
            at = rows[walking]
            symbol = self.before[at]
            rows[walking] = self.smaller[symbol] + self.rank(symbol, at)
            steps[walking] += 1
            walking = walking[~self.kept[rows[walking]]]
        return self.positions[np.searchsorted(self.kept_rows, rows)] + steps


def _occurrences(words: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence in a shard."""
    nothing = np.zeros(0, np.int64)
    if not len(phrases.vocabulary) or not len(words):
        return nothing, nothing
    at = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == words, at + 1, 0)
    # runs of benchmark words that are too short for any phrase need no index
    gaps = np.flatnonzero(symbols == 0)
    edges = np.unique(np.concatenate([[0, len(words)], bounds, gaps, gaps + 1]))
    first, last = edges[:-1], edges[1:]
    long = (last - first >= phrases.lengths.min()) & (symbols[first] != 0)
    first, sizes = first[long], (last - first)[long]
    if not len(first):
        return nothing, nothing
    # each run is followed by a separator
    shift = np.concatenate([[0], np.cumsum(sizes + 1)])
    word = np.arange(shift[-1]) - np.repeat(shift[:-1], sizes + 1) + np.repeat(first, sizes + 1)
    sequence = symbols[np.minimum(word, len(symbols) - 1)]
    sequence[shift[1:] - 1] = 0
    index = FMIndex(sequence)
    low, high = index.search(phrases.symbols, phrases.starts, phrases.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = low[phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    return word[index.locate(rows)], phrase


def _cut(data: np.ndarray, offsets: np.ndarray, words, hit: np.ndarray) -> list[str]:
    """The texts of a shard without their hit words and what stands between those."""
    starts_hit = hit.copy()
    starts_hit[1:] &= ~hit[:-1]
    ends_hit = hit.copy()
    ends_hit[:-1] &= ~hit[1:]
    inner = words.bounds[(words.bounds > 0) & (words.bounds < len(hit))]
    starts_hit[inner] |= hit[inner]
    ends_hit[inner - 1] |= hit[inner - 1]
    texts, spans = [], list(zip(words.starts[starts_hit], words.ends[ends_hit]))
    owners = np.searchsorted(offsets, words.starts[starts_hit], "right") - 1
    by_text = np.searchsorted(owners, np.arange(len(offsets)))
    for row in range(len(offsets) - 1):
        at, kept = offsets[row], []
        for start, end in spans[by_text[row] : by_text[row + 1]]:
            kept.append(data[at:start].tobytes())
            at = end
        texts.append(b"".join([*kept, data[at : offsets[row + 1]].tobytes()]).decode("utf-8", "replace"))
    return texts


def _search_block(documents: DataFrame, phrases: Phrases, text: str, cut: bool) -> DataFrame:
    """Add the overlap columns, or extend those an earlier block has added."""
    names = [field.name for field in OVERLAP]
    kept = [c for c in documents.columns if c not in names]
    schema = T.StructType([*(documents.schema[c] for c in kept), *OVERLAP])
    shared = documents.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for rows in slices(batch, text, SHARD_BYTES):
                words = hash_words(rows.column(text), ALPHANUMERIC)
                start, phrase = _occurrences(words.hashes, words.bounds, phrases)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + phrases.lengths[phrase], -1)
                hit = np.cumsum(edge[:-1]) > 0
                items: list[set[str]] = [set() for _ in range(len(rows))]
                for row, item in zip(np.searchsorted(words.bounds, start, "right") - 1, phrases.items[phrase]):
                    items[row].add(item)
                bounds = words.bounds
                if "hit_words" in rows.schema.names:
                    for row, (bits, more) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("hit_words", "items")))):
                        part = slice(bounds[row], bounds[row + 1])
                        hit[part] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=part.stop - part.start).astype(bool)
                        items[row].update(more)
                total = np.concatenate([[0], np.cumsum(hit)])
                columns = {c: rows.column(c) for c in kept}
                if cut:
                    columns[text] = _without(rows.column(text), words, hit)
                columns["n_words"] = np.diff(bounds)
                columns["n_hit"] = total[bounds[1:]] - total[bounds[:-1]]
                columns["items"] = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
                columns["hit_words"] = [np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(run, schema)


def _without(column: pa.Array, words, hit: np.ndarray) -> pa.Array:
    """Cut the hit spans out of the texts that have any; the others, nulls too, stay."""
    total = np.concatenate([[0], np.cumsum(hit)])
    touched = total[words.bounds[1:]] > total[words.bounds[:-1]]
    if not touched.any():
        return column
    data, offsets = text_buffer(column)
    texts = _cut(data, offsets, words, hit)
    return pa.array([new if changed else old for new, old, changed in zip(texts, column.to_pylist(), touched)], column.type)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item: str = "item_id",
    cut: bool = False,
) -> DataFrame:
    """Mark the words of every document that stand inside an occurrence of a benchmark window.

    All rows and columns stay. Added (or replaced) are ``n_words``, ``n_hit``
    (words hit), ``items`` (ids of the items whose windows occur, sorted) and
    ``hit_words`` (one bit per word). With ``cut``, the hit spans are removed
    from the text. A null text has no words. Benchmark rows without id or words
    are left out; the benchmark is searched for in blocks of bounded size.
    """
    documents = documents.drop(*(field.name for field in OVERLAP))
    blocks = _blocks(benchmark, item, text, window)
    block = next(blocks)
    for following in blocks:
        documents, block = _search_block(documents, block, text, cut=False), following
    return _search_block(documents, block, text, cut)
