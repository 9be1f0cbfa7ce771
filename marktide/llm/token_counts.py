"""Exact token counts of a byte-level BPE tokenizer, by finite-state machines.

Two deterministic machines read a text. The first cuts it into the parts that
the tokenizer never merges across; it has eight states, so a chunk of text is a
map from states to states. The maps of all chunks of a batch are built side by
side and composed by a parallel prefix scan, which gives every chunk its first
state. The second machine reads all parts at once, a byte per step. Each of its
transitions carries the number of tokens by which the count changes; it
has a new state only where the vocabulary needs one, and is compiled as texts
call for it. No token is ever written out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marktide.llm.words import slices, text_buffer

#: Characters that one state map covers.
CHUNK = 512
#: Compiled states of the counting machine (about 1 KB each) before it is compiled afresh.
MAX_STATES = 260_000
#: With fewer parts left than this, each is read to its end on its own.
FEW = 24
#: Room for changes of the count in a transition: from -COUNTS / 2 up.
COUNTS = 1 << 12
NEVER = 1 << 30

# kinds of characters
OTHER, LETTER, NUMBER, BLANK = range(4)
# symbols of the cutting machine: what a character and those after it allow
S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_BLANKS, S_SPACE, S_BLANK = range(8)
# its states: what the last part may go on with
NEW, LETTERS, NUMBERS, OTHERS, BLANKS, ANY, ONE_MORE, TWO_MORE = range(8)


def _cutting_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a part begins, by symbol * 8 + state; symbols from 8 on begin a text."""
    follows, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    runs = {S_LETTER: LETTERS, S_NUMBER: NUMBERS, S_OTHER: OTHERS, S_BLANKS: BLANKS}
    ends = {S_SHORT: ONE_MORE, S_LONG: TWO_MORE, S_SPACE: ANY, S_BLANK: NEW}
    for symbol, target in (runs | ends).items():
        follows[symbol] = target
        if symbol in runs:
            begins[symbol, target] = False
        if symbol in (S_LETTER, S_NUMBER, S_OTHER):
            begins[symbol, ANY] = False
        if symbol in (S_SHORT, S_LONG):
            # after other marks, or a space, an apostrophe is a mark like any other
            follows[symbol, [OTHERS, ANY]] = OTHERS
            begins[symbol, [OTHERS, ANY]] = False
        follows[symbol + 8] = follows[symbol, NEW]
        follows[symbol, [ONE_MORE, TWO_MORE]] = NEW, ONE_MORE
        begins[symbol, [ONE_MORE, TWO_MORE]] = False
    return follows.ravel(), begins.ravel()


_FOLLOWS, _BEGINS = _cutting_machine()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return table


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The state of the cutting machine before each symbol."""
    chunks = -(-len(symbols) // CHUNK)
    rows = np.zeros(chunks * CHUNK, np.int16)
    rows[: len(symbols)] = symbols
    rows = np.ascontiguousarray(rows.reshape(chunks, CHUNK).T) * np.int16(8)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in rows:
        maps = _FOLLOWS[row + maps]
    reach = 1
    while reach < chunks:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.concatenate([[NEW], maps[NEW, :-1]]).astype(np.uint8)
    before = np.empty(rows.shape, np.uint8)
    for row, into in zip(rows, before):
        into[:] = state
        state = _FOLLOWS[row + state]
    return before.T.ravel()[: len(symbols)]


class TokenCounter:
    """Counts the tokens of texts for one vocabulary.

    A state of the counting machine says, for each place from which the text
    read so far might still become the beginning of a token: the trie node
    reached from there, the token that ends there, and how many tokens more or
    fewer there are up to there. A place is one number of these three.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)
        cuts = model["pre_tokenizer"] or {}
        plain = not (model["normalizer"] or model["truncation"] or model["model"].get("ignore_merges"))
        if not (plain and cuts.get("type") == "ByteLevel" and cuts.get("use_regex") and not cuts["add_prefix_space"]):
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = model["added_tokens"]
        if any(token[flag] for token in special for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that depend on their surroundings are not supported")
        self.special = sorted((token["content"] for token in special), key=len, reverse=True)
        # printable bytes stand for themselves in the file, the others for characters from 256 on
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        ids = model["model"]["vocab"]
        self.children: dict[int, int] = {}
        self.token, self.inner = [-1], [True]
        for text, i in ids.items():
            if text in self.special:
                continue
            if len(text) >= COUNTS // 2:
                raise ValueError("a token is too long")
            node = 0
            for byte in (byte_of[c] for c in text):
                self.inner[node] = True
                node = self.children.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
                    self.inner.append(False)
            self.token[node] = i
        self.ranks: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[ids[left] << 24 | ids[right]] = rank
            self.halves.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self._forget()

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("special", "children", "token", "inner", "ranks", "halves")}

    def __setstate__(self, kept: dict) -> None:
        self.__dict__.update(kept)
        self._forget()

    def _forget(self) -> None:
        """Drop all compiled states but the first."""
        self.numbers: dict[tuple[int, ...], int] = {}
        self.places: list[tuple[int, ...]] = []
        self.edges: dict[int, tuple[list, list]] = {}
        #: next state * COUNTS + change of the count + COUNTS / 2, by state and column; -1 where not compiled
        self.moves = np.full((1024, 64), -1, np.int32)
        #: the column of each byte met so far; bytes not met share the last one
        self.column = np.full(256, -1)
        self.columns = 0
        self._number((COUNTS // 2,))

    def _number(self, places: tuple[int, ...]) -> int:
        number = self.numbers.setdefault(places, len(self.places))
        if number == len(self.places):
            self.places.append(places)
            if number == len(self.moves):
                self.moves = np.concatenate([self.moves, np.full_like(self.moves, -1)])
        return number

    def _edges(self, token: int) -> tuple[list, list]:
        """The pieces that lie at either end of a token while it is merged, and the merge that ends each."""
        if token not in self.edges:
            self.edges[token] = [(token, NEVER)], [(token, NEVER)]
            for side, pieces in enumerate(self.edges[token]):
                while found := self.halves.get(pieces[-1][0]):
                    pieces.append((found[side], found[2]))
        return self.edges[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row stay as they are: no merge across their border comes first."""
        ranks, after = self.ranks, self._edges(right)[0]
        for a, a_ends in self._edges(left)[1]:
            for b, b_ends in after:
                rank = ranks.get(a << 24 | b)
                # of equal merges the leftmost comes first
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> None:
        going, last, total = [], -1, 0
        for place in self.places[state]:
            child = self.children.get(place >> 48 << 8 | byte)
            if child is None:
                continue
            if last < 0:
                token, before = self.token[child], (place >> 12 & 0xFFFFFFFFF) - 1
                if token >= 0 and (before < 0 or self.stay_apart(before, token)):
                    last, total = token, (place & 0xFFF) - COUNTS // 2 + 1
            if self.inner[child]:
                going.append(child << 48 | place & 0xFFFFFFFFFFFF)
        target = self._number((*(place - total for place in going), last + 1 << 12 | COUNTS // 2))
        if self.column[byte] < 0:
            self.column[byte] = self.columns
            self.columns += 1
            if self.columns == self.moves.shape[1]:
                self.moves = np.pad(self.moves, ((0, 0), (0, 32)), constant_values=-1)
        self.moves[state, self.column[byte]] = target * COUNTS + total + COUNTS // 2

    def count_parts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of tokens of each part (bytes ``starts`` to ``starts + lengths`` of ``data``)."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        counts, states = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        left = len(order) - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1 if len(order) else 1))
        for step, size in enumerate(left):
            if size < FEW:
                for i in range(size):
                    counts[i] += self._count_rest(int(states[i]), data[starts[i] + step : starts[i] + lengths[i]])
                break
            if len(self.places) > MAX_STATES:
                states[:size] = self._keep_only(states[:size])
            state, byte = states[:size], data[starts[:size] + step]
            moves = self.moves[state, self.column[byte]]
            new = moves < 0
            if new.any():
                for key in np.unique(state[new] << 8 | byte[new]).tolist():
                    self._compile(key >> 8, key & 0xFF)
                moves = self.moves[state, self.column[byte]]
            states[:size] = moves // COUNTS
            counts[:size] += moves % COUNTS - COUNTS // 2
        found = np.empty_like(counts)
        found[order] = counts
        return found

    def _count_rest(self, state: int, data: np.ndarray) -> int:
        total = 0
        for byte in data.tolist():
            move = self.moves[state, self.column[byte]]
            if move < 0:
                if len(self.places) > MAX_STATES:
                    state = int(self._keep_only(np.array([state]))[0])
                self._compile(state, byte)
                move = self.moves[state, self.column[byte]]
            state, change = divmod(int(move), COUNTS)
            total += change - COUNTS // 2
        return total

    def _keep_only(self, states: np.ndarray) -> np.ndarray:
        """Drop all compiled states but these; returns their new numbers."""
        live, where = np.unique(states, return_inverse=True)
        places = [self.places[state] for state in live]
        self._forget()
        return np.array([self._number(p) for p in places])[where]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of the texts begin, in bytes."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        codes = data[at].astype(np.int32)
        wide = np.flatnonzero(codes >= 0x80)
        if len(wide):
            lead, place = codes[wide], at[wide]
            size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
            value = lead & (0x7F >> size)
            for i in range(1, 4):
                more = size > i
                value[more] = value[more] << 6 | data[place[more] + i] & 0x3F
            codes[wide] = value
        kind = _kinds()[codes]
        blank = kind == BLANK
        firsts = np.searchsorted(at, np.unique(offsets[:-1][np.diff(offsets) > 0]))
        ends = np.append(firsts[1:], len(at))
        before_blank = np.append(blank[1:], True)
        before_blank[ends - 1] = True
        symbols = np.array([S_OTHER, S_LETTER, S_NUMBER, S_BLANK], np.uint8)[kind]
        symbols[blank & ~before_blank & (codes == 0x20)] = S_SPACE
        symbols[blank & before_blank] = S_BLANKS
        marks = np.flatnonzero(codes == ord("'"))
        if len(marks):
            end = ends[np.searchsorted(firsts, marks, "right") - 1]
            padded = np.append(codes, [0, 0])
            one = np.where(marks + 1 < end, padded[marks + 1], 0)
            two = np.where(marks + 2 < end, padded[marks + 2], 0)
            symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
            for pair in ("re", "ve", "ll"):
                symbols[marks[(one == ord(pair[0])) & (two == ord(pair[1]))]] = S_LONG
        symbols[firsts] += 8
        return at[_BEGINS[symbols.astype(np.int16) * 8 + states_before(symbols)]]

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null has none."""
        owners, extra = None, np.zeros(len(column), np.int64)
        if self.special:
            # special strings are single tokens and cut the text
            pattern = re.compile("|".join(map(re.escape, self.special)))
            held = pa.compute.match_substring_regex(column, pattern.pattern).fill_null(False)
            if pa.compute.any(held).as_py():
                pieces = [pattern.split(text or "") for text in column.to_pylist()]
                sizes = np.array([len(p) for p in pieces])
                owners, extra = np.repeat(np.arange(len(column)), sizes), sizes - 1
                column = pa.array([text for p in pieces for text in p], pa.large_string())
        data, offsets = text_buffer(column)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        if not len(data):
            return extra
        starts = self._cuts(data, offsets)
        tokens = self.count_parts(data, starts, np.diff(np.append(starts, len(data))))
        totals = np.concatenate([[0], np.cumsum(tokens)])[np.searchsorted(starts, offsets)]
        counts = np.diff(totals)
        if owners is not None:
            counts = np.bincount(owners, counts, len(extra)).astype(np.int64)
        return counts + extra


def count_tokens(texts: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the column ``into``: the number of tokens of each whole text.

    ``tokenizer_file`` describes a byte-level BPE tokenizer (JSON), read on
    Spark's driver. Counts are those of its library without begin or end
    tokens; a special string inside a text is one token. Every row is kept with all its columns, repeated rows
    too; a column already called ``into`` is replaced. Null and empty texts have
    0 tokens; texts of any length are counted to their end.
    """
    texts = texts.drop(into)
    shared = texts.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            for rows in slices(batch, text, 4 << 20):
                counts = pa.array(counter.count(rows.column(text)))
                yield pa.RecordBatch.from_arrays([*rows.columns, counts], [*rows.schema.names, into])

    return texts.mapInArrow(run, T.StructType([*texts.schema.fields, T.StructField(into, T.LongType(), False)]))
