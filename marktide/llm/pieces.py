"""SentencePiece encoding with n-best segmentations, and decoding.

A text is a lattice whose edges are vocabulary pieces. Forward Viterbi scores
give the exact cost of reaching every position, and a backward A-star search
that uses them as its heuristic yields the segmentations best first.

Pieces never cross the start of a run of spaces or a line end, so the lattice
of a text is a chain of small lattices. Each distinct one is searched once and
the n best of the text follow from the n best of its parts.

A piece's score is its log-probability under Zipf's law of its rank in the
vocabulary. Characters that no piece holds are spelled as byte pieces. Texts
are encoded whole and exactly: decoding gives the same characters back.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marktide.llm.words import mix, slices

SPACE = "▁"
UNIT = re.compile(r" *[^ \n]+| +|\n")
#: Distinct parts that a Python worker remembers before it starts afresh: about 50 MB, and more than a batch of texts has.
REMEMBERED = 200_000
#: Short parts whose lattices are searched together.
SEARCHED = 4096
#: Token ids that are decoded together.
DECODED_IDS = 1 << 19
#: Parts of more characters are searched one by one.
LONG_PART = 40

#: ``alternatives`` are the runners-up, best first: each says which token ranges
#: of ``ids`` it replaces, and by what.
ENCODED = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
        T.StructField("score", T.DoubleType(), False),
        T.StructField(
            "alternatives",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("score", T.DoubleType(), False),
                        T.StructField(
                            "changes",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("at", T.IntegerType(), False),
                                        T.StructField("length", T.IntegerType(), False),
                                        T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
                                    ]
                                ),
                                False,
                            ),
                            False,
                        ),
                    ]
                ),
                False,
            ),
            False,
        ),
    ]
)


class Vocabulary(NamedTuple):
    """Text pieces with id and score, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    bytes: list[int]
    byte_score: float
    longest: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model that has byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    norm = math.log(sum(1 / rank for rank in range(1, size + 1)))
    pieces: dict[str, tuple[int, float]] = {}
    spelled = {}
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spelled[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace(SPACE, " ")
            if len(UNIT.findall(text)) != 1:
                raise ValueError(f"piece {i} crosses a word boundary")
            pieces[text] = (i, -math.log(i + 1) - norm)
    if len(spelled) != 256:
        raise ValueError("the model has no byte pieces")
    return Vocabulary(pieces, [spelled[b] for b in range(256)], -math.log(size + 1) - norm, max(map(len, pieces)))


def segmentations(text: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The n best-scoring segmentations of a lattice, best first (fewer if there are no more).

    Of equal scores, the one whose search from the end gets ahead first comes first.
    """
    pieces, longest = vocabulary.pieces, vocabulary.longest
    size = len(text)
    best = [0.0] + [-math.inf] * size
    edges: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    for end in range(1, size + 1):
        into = edges[end]
        for start in range(max(0, end - longest), end):
            if found := pieces.get(text[start:end]):
                into.append((start, found[1], (found[0],)))
                if best[start] + found[1] > best[end]:
                    best[end] = best[start] + found[1]
        if text[end - 1] not in pieces:
            spelled = tuple(vocabulary.bytes[b] for b in text[end - 1].encode("utf-8", "surrogatepass"))
            score = vocabulary.byte_score * len(spelled)
            into.append((end - 1, score, spelled))
            best[end] = max(best[end], best[end - 1] + score)
    found_paths: list[tuple[float, list[int]]] = []
    # entries: cost of the whole path (rounded, so that ties are ties), position, order of arrival,
    # score and tokens from there to the end; no position is left more than n times
    queue: list[tuple] = [(round(-best[size], 9), size, 0, 0.0, None)]
    left, arrivals = [0] * (size + 1), 0
    while queue and len(found_paths) < n:
        _, at, _, behind, path = heapq.heappop(queue)
        if at == 0:
            ids = []
            while path:
                ids.extend(path[0])
                path = path[1]
            found_paths.append((behind, ids))
            continue
        if left[at] == n:
            continue
        left[at] += 1
        for start, score, ids in edges[at]:
            arrivals += 1
            cost = round(-(best[start] + score + behind), 9)
            heapq.heappush(queue, (cost, start, arrivals, behind + score, (ids, path)))
    return found_paths


class Lattices:
    """Viterbi over many parts at once, one array step per character position."""

    def __init__(self, vocabulary: Vocabulary):
        self.longest = vocabulary.longest
        keys, ids, scores = [], [], []
        for text, (i, score) in vocabulary.pieces.items():
            keys.append([*self._keys(np.array([[ord(c)] for c in text], np.uint64))][-1][0])
            ids.append(i)
            scores.append(score)
        order = np.argsort(np.array(keys, np.uint64))
        self.keys = np.array(keys, np.uint64)[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")
        self.ids, self.scores = np.array(ids, np.int32)[order], np.array(scores)[order]
        # the first piece of each prefix of 20 bits, and the most pieces that share one
        prefixes = self.keys >> np.uint64(44)
        self.first = np.searchsorted(prefixes, np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.diff(self.first).max())

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys belong to pieces, and the places of these."""
        prefix = (keys >> np.uint64(44)).astype(np.int64)
        at = self.first[prefix]
        rows = np.flatnonzero(at < self.first[prefix + 1])
        at, keys = at[rows], keys[rows]
        for _ in range(self.most - 1):
            at = np.minimum(at + (self.keys[at] < keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return rows[known], at[known]

    @staticmethod
    def _keys(codes: np.ndarray) -> Iterator[np.ndarray]:
        """Hashes of the texts up to each character; ``codes`` has a row per character position."""
        sums = np.zeros(codes.shape[1], np.uint64)
        for characters in codes:
            sums = mix(sums * np.uint64(0x100000001B3) + characters + np.uint64(1))
            yield sums

    def solve(self, parts: list[str]) -> list[tuple[bytes, float, float] | None]:
        """Token ids as bytes, score, and how much worse the next segmentation is.

        None for parts with a character that no piece holds. The next best
        path leaves the best one by some edge, so its score is the best sum of
        a forward score, an edge off the best path, and a backward score.
        """
        size, count = max(map(len, parts)), len(parts)
        text = np.array([part.ljust(size, "\0") for part in parts])
        codes = np.ascontiguousarray(text.view(np.uint32).reshape(count, size).T).astype(np.uint64)
        lengths = np.array([len(part) for part in parts])
        rows = np.arange(count)
        # a row per position, a column per part
        ahead = np.full((size + 1, count), -np.inf)
        ahead[0] = 0.0
        into = np.zeros((size + 1, count), np.int32)
        token = np.zeros((size + 1, count), np.int32)
        edges = []
        for start in range(size):
            for end, keys in enumerate(self._keys(codes[start : start + self.longest]), start + 1):
                live, at = self._find(keys)
                if not len(live):
                    continue
                score, ids = np.full(count, -np.inf), np.zeros(count, np.int32)
                score[live], ids[live] = self.scores[at], self.ids[at]
                score[lengths < end] = -np.inf
                edges.append((start, end, score))
                total = ahead[start] + score
                better = total > ahead[end]
                np.copyto(ahead[end], total, where=better)
                np.copyto(into[end], start, where=better)
                np.copyto(token[end], ids, where=better)
        behind = np.full((size + 1, count), -np.inf)
        behind[lengths, rows] = 0.0
        on_path = np.full((size + 1, count), -1, np.int32)
        position = lengths.copy()
        while position.any():
            moving = np.flatnonzero(position)
            at = position[moving]
            on_path[at, moving] = position[moving] = into[at, moving]
        best, second = ahead[lengths, rows], np.full(count, -np.inf)
        for start, end, score in reversed(edges):
            total = score + behind[end]
            np.maximum(behind[start], total, out=behind[start])
            np.maximum(second, ahead[start] + total, out=second, where=on_path[end] != start)
        on_path, token = on_path.T, token.T
        kept = on_path >= 0
        bounds = np.concatenate([[0], np.cumsum(kept.sum(axis=1))])
        ids = token[kept]
        reached = best > -np.inf
        losses = np.subtract(best, second, where=reached, out=np.full(count, np.inf))
        return [
            (ids[bounds[i] : bounds[i + 1]].tobytes(), float(best[i]), float(losses[i])) if reached[i] else None
            for i in range(count)
        ]


class Encoder:
    """Encodes texts, remembering the segmentations of the parts it has met."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.lattices = Lattices(vocabulary)
        self.known: dict[str, tuple[bytes, float, float]] = {}

    def _learn(self, parts: list[str]) -> None:
        """Search the lattices of new parts: together if short, one by one if long or spelled in bytes."""
        parts.sort(key=len)
        short = [part for part in parts if len(part) <= LONG_PART]
        for first in range(0, len(short), SEARCHED):
            some = short[first : first + SEARCHED]
            self.known.update((part, found) for part, found in zip(some, self.lattices.solve(some)) if found)
        for part in parts:
            if part not in self.known:
                paths = segmentations(part, self.vocabulary, 2)
                loss = paths[0][0] - paths[1][0] if len(paths) > 1 else math.inf
                self.known[part] = (np.array(paths[0][1], np.int32).tobytes(), paths[0][0], loss)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """Ids and score of each text's best segmentation, and the runners-up."""
        units = [UNIT.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list({part for of_text in units for part in of_text if part not in self.known}))
        for of_text in units:
            if not of_text:
                yield np.zeros(0, np.int32), 0.0, []
                continue
            ids, scores, losses = zip(*map(self.known.__getitem__, of_text))
            score = math.fsum(scores)
            yield np.frombuffer(b"".join(ids), np.int32), score, self._alternatives(of_text, ids, losses, score)

    def _ways(self, unit: str, best: bytes) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a part; of several best ones, that already chosen comes first."""
        ways, chosen = segmentations(unit, self.vocabulary, self.n), np.frombuffer(best, np.int32).tolist()
        return [(ways[0][0], chosen), *[way for way in ways if way[1] != chosen][: self.n - 1]]

    def _alternatives(self, units: list[str], ids: tuple[bytes, ...], losses: tuple[float, ...], score: float) -> list[dict]:
        """Only the n - 1 parts that lose least by a change can differ in the n best."""
        nearest = heapq.nsmallest(self.n - 1, range(len(losses)), key=losses.__getitem__)
        chosen: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        paths = {at: self._ways(units[at], ids[at]) for at in nearest if losses[at] < math.inf}
        for at, ways in sorted(paths.items()):
            longer = [
                (loss + ways[0][0] - way[0], changes + (((at, k),) if k else ()))
                for loss, changes in chosen
                for k, way in enumerate(ways)
            ]
            chosen = heapq.nsmallest(self.n, longer)
        found = []
        for loss, changes in chosen[1:]:
            spans = [
                {"at": len(b"".join(ids[:at])) // 4, "length": len(ids[at]) // 4, "ids": paths[at][k][1]}
                for at, k in changes
            ]
            found.append({"score": score - loss, "changes": spans})
        return found


class Spelling(NamedTuple):
    """The bytes of all token ids in a row, and where those of each id begin."""

    data: np.ndarray
    bounds: np.ndarray


def spelling(vocabulary: Vocabulary) -> Spelling:
    by_id = {i: text.encode() for text, (i, _) in vocabulary.pieces.items()}
    by_id |= {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
    words = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return Spelling(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))


def decode_ids(column: pa.ListArray, spelled: Spelling) -> pa.StringArray:
    """The texts of lists of token ids, without the space that encoding puts before each; null for null."""
    bounds = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    ids = column.flatten().to_numpy()
    sizes = spelled.bounds[ids + 1] - spelled.bounds[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = spelled.data[np.repeat(spelled.bounds[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
    starts = ends[bounds]
    worded = np.diff(starts) > 0
    data = np.delete(data, starts[:-1][worded])
    offsets = (starts - np.concatenate([[0], np.cumsum(worded)])).astype(np.int32)
    texts = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(column.is_valid(), texts.cast(pa.string()), None)


def encode(texts: DataFrame, vocabulary: Vocabulary, n: int = 2, text: str = "text", into: str = "encoded") -> DataFrame:
    """Add the column ``into`` (see ENCODED) with the n best segmentations of each text.

    Every row is kept with all its columns; a column already called ``into`` is
    replaced. A null or empty text has no tokens and the score 0. Of runners-up
    with equal scores any may come, but none twice.
    """
    texts = texts.drop(into)
    shared = texts.sparkSession.sparkContext.broadcast(Encoder(vocabulary, n))
    schema = T.StructType([*texts.schema.fields, T.StructField(into, ENCODED)])
    arrow = _arrow_type()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for rows in slices(batch, text):
                found = list(encoder.encode(rows.column(text).to_pylist()))
                lengths = np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(lengths, np.concatenate([ids for ids, _, _ in found]))
                scores = pa.array([score for _, score, _ in found], pa.float64())
                others = pa.array([others for _, _, others in found], arrow.field("alternatives").type)
                made = pa.StructArray.from_arrays([ids.cast(arrow.field("ids").type), scores, others], fields=list(arrow))
                yield pa.RecordBatch.from_arrays([*rows.columns, made], [*rows.schema.names, into])
        encoder.known.clear()  # the encoder outlives the task, with its worker

    return texts.mapInArrow(run, schema)


def _arrow_type() -> pa.StructType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(ENCODED)


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the column ``into`` with the text of the token ids; null ids give null.

    Every row is kept with all its columns; a column already called ``into`` is
    replaced.
    """
    tokens = tokens.drop(into)
    shared = tokens.sparkSession.sparkContext.broadcast(spelling(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends, row = np.cumsum(lengths, dtype=np.int64), 0
            while row < len(batch):
                before = ends[row] - lengths[row]
                end = max(row + 1, int(np.searchsorted(ends, before + DECODED_IDS, "right")))
                rows = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, decode_ids(rows.column(ids), shared.value)], [*rows.schema.names, into]
                )
                row = end

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField(into, T.StringType())]))
