"""Toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over words and word beginnings that
separate toxic from harmless examples. The nearest examples by exact cosine
come from an inverted index whose postings carry the largest weight per block:
blocks are read in the order of their upper bounds until none can still
contribute. Distance-weighted votes, calibrated on the examples themselves,
give the score; the neighbours are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktide.llm.words import ALPHANUMERIC, hash_words, slices

#: Lengths in bytes of the word beginnings that count as terms beside whole words.
BEGINNINGS = (4, 5, 6)
#: A term is kept if its log-likelihood ratio between the labels exceeds this.
MIN_RATIO = 24.0
BLOCK = 64
NONE = np.zeros(0)

MATCHES = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("terms", "counts")]


@dataclass
class ExampleIndex:
    """Inverted index over the distinct vectors of the examples, with calibration.

    Vector i stands for ``rows[i]`` examples, of which the share ``toxic[i]`` is
    toxic and ``ids[i]`` is the first. Postings (``examples``, ``values``) are
    ordered by term, then vector.
    ``starts[t, b]`` is where the postings of term t for block b begin;
    ``highest[t, b]`` is the largest weight among them.
    """

    terms: np.ndarray
    weights: np.ndarray
    neighbours: int
    without_terms: float
    ids: np.ndarray | None = None
    rows: np.ndarray | None = None
    toxic: np.ndarray | None = None
    examples: np.ndarray | None = None
    values: np.ndarray | None = None
    starts: np.ndarray | None = None
    highest: np.ndarray | None = None
    votes: np.ndarray | None = None
    scores: np.ndarray | None = None

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of the given term numbers, scaled to length 1."""
        weight = (1 + np.log(counts)) * self.weights[terms]
        return weight / np.sqrt(np.sum(weight * weight))

    def nearest(self, terms: np.ndarray, vector: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Example numbers and cosines of the nearest examples, best first; ties go to the first example."""
        bounds = vector @ self.highest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) >= self.neighbours and bounds[block] < cosines[-1] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms, vector):
                part = slice(self.starts[term, block], self.starts[term, block + 1])
                sums[self.examples[part] - block * BLOCK] += weight * self.values[part]
            met = np.flatnonzero(sums)
            met = met[met + block * BLOCK != skip]
            found = np.concatenate([found, met + block * BLOCK])
            cosines = np.concatenate([cosines, sums[met]])
            best = np.lexsort([found, -np.round(cosines, 12)])[: self.neighbours]
            found, cosines = found[best], cosines[best]
        return found, np.minimum(cosines, 1.0)

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples, each weighted by its closeness."""
        if not len(found):
            return self.without_terms
        weight = self.rows[found] / (1.05 - cosines)
        return float((weight @ self.toxic[found] + self.without_terms) / (weight.sum() + 1))

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.scores)) if self.votes is not None else vote


def _terms(rows: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every term occurrence."""
    words = hash_words(rows.column(text), ALPHANUMERIC, BEGINNINGS)
    owner = words.owners()
    kept = [(owner, words.hashes), *((owner[p != 0], p[p != 0]) for p in words.prefixes)]
    return np.concatenate([o for o, _ in kept]), np.concatenate([h for _, h in kept])


def _rising(votes: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of the labels to the votes: pools neighbours until the means rise."""
    levels, where = np.unique(votes, return_inverse=True)
    pools: list[list[float]] = []
    for vote, total, size in zip(levels, np.bincount(where, labels * rows), np.bincount(where, rows)):
        pools.append([total, size, vote * size])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([v / n for _, n, v in pools]), np.array([(t + 0.5) / (n + 1) for t, n, _ in pools])


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def fit(examples: DataFrame, id: str = "doc_id", text: str = "text", neighbours: int = 15) -> ExampleIndex:
    """Build the index from labelled rows (id, text and ``toxic``, 0 or 1).

    The examples' vectors are gathered on Spark's driver: pass a bounded sample.
    Rows without text or label are left out.
    """
    rows = examples.where(F.col(text).isNotNull() & F.col("toxic").isin(0, 1))
    rows = rows.select(F.col(id).cast("string").alias("id"), text, F.col("toxic").cast("int").alias("toxic")).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                owner, term = _terms(part, text)
                order = np.lexsort([term, owner])
                owner, term = owner[order], term[order]
                first = np.ones(len(term), bool)
                first[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
                toxic = part.column("toxic").to_numpy()[owner[first]]
                distinct, where = np.unique(term[first], return_inverse=True)
                hit = np.bincount(where, toxic, len(distinct)).astype(np.int64)
                all_ = np.bincount(where, minlength=len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([distinct.view(np.int64), hit, all_], ["term", "toxic", "rows"])

    totals = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    in_all = rows.mapInArrow(count, "term long, toxic long, rows long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows")
    )
    share = totals["toxic"] / max(totals["rows"], 1)
    a, b = F.col("toxic"), F.col("rows") - F.col("toxic")
    ratio = 2 * (_surprise(a, F.col("rows") * share) + _surprise(b, F.col("rows") * (1 - share)))
    kept = (
        in_all.where((a > F.col("rows") * share) & (ratio > MIN_RATIO)).orderBy("term").collect()
        if 0 < share < 1
        else []
    )
    terms = np.array([r["term"] for r in kept], np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    weights = np.log(1 + totals["rows"] / np.array([r["rows"] for r in kept], float)[order]) if len(kept) else np.zeros(0)

    schema = T.StructType([rows.schema["id"], rows.schema["toxic"], *MATCHES])
    vectors = (
        rows.mapInArrow(_matcher(terms, text, ["id", "toxic"]), schema)
        .groupBy("terms", "counts")
        .agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"), F.min("id").alias("id"))
        .collect()
    )
    rows.unpersist()
    return _build(terms, weights, vectors, neighbours)


def _build(terms: np.ndarray, weights: np.ndarray, rows: list[Row], neighbours: int) -> ExampleIndex:
    """Index the distinct vectors; each stands for all examples that have it."""
    size = sum(r["rows"] for r in rows if not r["terms"])
    without_terms = (sum(r["toxic"] for r in rows if not r["terms"]) + 0.5) / (size + 5)
    held = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"], r["counts"]))
    index = ExampleIndex(terms, weights, neighbours, without_terms)
    index.ids = np.array([r["id"] for r in held], object)
    index.rows = np.array([r["rows"] for r in held], float)
    index.toxic = np.array([r["toxic"] for r in held], float) / np.maximum(index.rows, 1)
    blocks = len(held) // BLOCK + 1
    index.highest = np.zeros((len(terms), blocks))
    if not held:
        return index
    vectors = [(np.array(r["terms"]), index.vector(np.array(r["terms"]), np.array(r["counts"]))) for r in held]
    term = np.concatenate([t for t, _ in vectors])
    example = np.repeat(np.arange(len(held)), [len(t) for t, _ in vectors])
    value = np.concatenate([v for _, v in vectors])
    order = np.lexsort([example, term])
    index.examples, index.values = example[order], value[order]
    cell = term * (blocks + 1) + example // BLOCK
    index.starts = np.searchsorted(cell[order], np.arange(len(terms) * (blocks + 1))).reshape(len(terms), blocks + 1)
    np.maximum.at(index.highest, (term, example // BLOCK), value)
    votes = np.array([index.vote(*index.nearest(t, v, skip=i)) for i, (t, v) in enumerate(vectors)])
    index.votes, index.scores = _rising(votes, index.toxic, index.rows)
    return index


def _matcher(terms: np.ndarray, text: str, keep: list[str]):
    """Arrow function that finds each row's known terms and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # most terms are unknown: a table of their low bits turns them away cheaply
        maybe = np.zeros(1 << 20, bool)
        maybe[terms & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            for rows in slices(batch, text):
                owner, term = _terms(rows, text)
                likely = maybe[term & np.uint64((1 << 20) - 1)]
                owner, term = owner[likely], term[likely]
                at = np.searchsorted(terms, term)
                known = at < len(terms)
                known[known] = terms[at[known]] == term[known]
                cell, counts = np.unique(owner[known] * max(len(terms), 1) + at[known], return_counts=True)
                row, number = np.divmod(cell, max(len(terms), 1))
                bounds = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, x.astype(np.int32)) for x in (number, counts)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), *lists], [*keep, "terms", "counts"])

    return run


def score(documents: DataFrame, index: ExampleIndex, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``: the score (0 to 1) and the nearest examples as evidence.

    All rows and columns stay; a column already called ``into`` is replaced. A
    text without known terms, also a null or empty one, gets the share of toxic
    rows among such examples and no evidence.
    """
    documents = documents.drop(into)
    columns = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(index)
    result = T.StructType(
        [
            T.StructField("score", T.DoubleType(), False),
            T.StructField("examples", T.ArrayType(T.StringType()), False),
            T.StructField("cosines", T.ArrayType(T.DoubleType(), False), False),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        seen: dict[tuple, dict] = {}
        for rows in _matcher(index.terms, text, columns)(batches):
            made = []
            for terms, counts in zip(*(rows.column(len(columns) + i).to_pylist() for i in (0, 1))):
                key = (*terms, -1, *counts)
                if key not in seen:
                    near = (np.zeros(0, np.int64), NONE)
                    if terms:
                        near = index.nearest(np.array(terms), index.vector(np.array(terms), np.array(counts)))
                    value = index.score(index.vote(*near)) if len(near[0]) else index.without_terms
                    if len(seen) > 100_000:
                        seen.clear()
                    seen[key] = {"score": value, "examples": index.ids[near[0]].tolist(), "cosines": near[1].tolist()}
                made.append(seen[key])
            column = pa.array(made, _arrow_struct(result))
            yield pa.RecordBatch.from_arrays([*rows.columns[: len(columns)], column], [*columns, into])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField(into, result)]))


def _arrow_struct(kind: T.StructType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
