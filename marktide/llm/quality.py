"""Document quality by co-training two classifiers on separate views.

One classifier sees only the text, the other only the document's metadata. In
every round each scores all documents and labels those it is surest about, the
same share of either class from either view, for the other to learn from. In
the end both are calibrated on the true labels and combined.

Documents enter every round as a short row of numbers, so a round reads a small
part of the corpus. Models are logistic regressions fitted by Newton steps,
whose sums each task returns as one small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.llm.words import NON_SPACE, hash_words, slices, text_buffer

TEXT_FEATURES = (
    "length", "upper", "lower", "digits", "spaces", "commas", "marks", "symbols", "non_ascii", "line_ends",
    "word_length", "distinct_words", "repeated_words", "distinct_pairs", "bars",
)
#: Buckets of each categorical metadata column.
HASHED = 16
#: Share of either class that a view labels for the other in the first round; it grows by as much each round.
SURE = 0.1
#: All pseudo-labels together weigh this much against all true ones.
PSEUDO_WEIGHT = 0.5
STEPS = 8


def _classes(*groups: str) -> np.ndarray:
    table = np.zeros((len(groups), 256), bool)
    for row, group in zip(table, groups):
        row[list(group.encode())] = True
    return table


_BYTES = _classes(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", ",.;:", "!?", "#$%&*+/<=>@\\^_`{}~", "\n", "|"
)


def text_numbers(column: pa.Array) -> np.ndarray:
    """Shares of character kinds and measures of repetition, a row of TEXT_FEATURES per text."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    full = np.maximum(size, 1)
    data = data[offsets[0] : offsets[-1]]
    at = offsets - offsets[0]

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return (total[at[1:]] - total[at[:-1]]) / full

    upper, lower, digits, spaces, commas, marks, symbols, line_ends, bars = (share(table[data]) for table in _BYTES)
    words = hash_words(column, NON_SPACE)
    owner, count = words.owners(), np.diff(words.bounds)
    some = np.maximum(count, 1)

    def distinct(keys: np.ndarray) -> np.ndarray:
        order = np.lexsort([keys, owner])
        new = np.ones(len(keys), bool)
        new[1:] = (owner[order][1:] != owner[order][:-1]) | (keys[order][1:] != keys[order][:-1])
        return np.bincount(owner[order][new], minlength=len(column)) / some

    following = np.roll(words.hashes, -1)
    repeated = np.bincount(owner, (following == words.hashes) & (np.roll(owner, -1) == owner), len(column)) / some
    return np.stack(
        [
            np.log1p(size), upper, lower, digits, spaces, commas, marks, symbols, share(data > 0x7F), line_ends,
            np.log1p(size / some), distinct(words.hashes), repeated, distinct(words.hashes * np.uint64(3) + following), bars,
        ],
        axis=1,
    )


def _text_view(documents: DataFrame, text: str) -> DataFrame:
    columns = [c for c in documents.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                numbers = text_numbers(rows.column(text)).astype(np.float32)
                offsets = np.arange(0, numbers.size + 1, numbers.shape[1], dtype=np.int32)
                view = pa.ListArray.from_arrays(offsets, numbers.ravel())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), view], [*columns, "text_view"])

    schema = documents.select(*columns).withColumn("text_view", F.lit(None).cast("array<float>")).schema
    return documents.mapInArrow(run, schema)


def _metadata_view(categories: list[str], numbers: list[str]) -> Column:
    """Bucket indicators of categorical columns and logarithms of numeric ones; nulls have a bucket of their own."""
    parts: list[Column] = []
    for name in categories:
        bucket = F.when(F.col(name).isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(HASHED)))
        parts += [(bucket == i).cast("float") for i in range(HASHED + 1)]
    for name in numbers:
        parts.append(F.coalesce(F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))), F.lit(0.0)).cast("float"))
    return F.array(*parts)


class Model:
    """Logistic regression on standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale
        self.weights = np.zeros(len(mean) + 1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[1:] + self.weights[0]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _sum_rows(rows: DataFrame, make) -> np.ndarray:
    """Sum of the arrays that ``make`` returns for the batches of all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((make(batch) for batch in batches if len(batch)), start=np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    sums = rows.mapInArrow(run, "sums array<double>").select(F.posexplode("sums"))
    found = sums.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r["total"] for r in found])


class Teacher(NamedTuple):
    """What one view tells the other: a document is bad up to one logit and good from another on."""

    view: str
    model: Model
    bad: float
    good: float
    weight: float


def _teach(rows: DataFrame, view: str, model: Model, share: float) -> Teacher | None:
    """Label the surest ``share`` of either class, in the proportion of the true labels, among rows without one."""

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(model.logits(_matrix(batch.column(view))))], ["logit"])

    known = rows.agg(F.count("label").alias("all"), F.sum("label").alias("good"), F.count("*").alias("rows")).first()
    open_rows = known["rows"] - known["all"]
    if not open_rows or not known["good"] or known["good"] == known["all"]:
        return None
    good = known["good"] / known["all"]
    ends = [share * (1 - good), 1 - share * good]
    below, above = (
        rows.where("label is null").mapInArrow(logits, "logit double").agg(F.percentile_approx("logit", ends, 1000)).first()[0]
    )
    return Teacher(view, model, below, above, min(1.0, PSEUDO_WEIGHT * known["all"] / (share * open_rows)))


def _fit(rows: DataFrame, view: str, teacher: Teacher | None, start: Model) -> Model:
    """Newton steps on the labelled rows and on those that the other view labels."""
    model = Model(start.mean, start.scale)
    size = len(model.weights)

    def targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        label = batch.column("label").cast(pa.float64()).fill_null(-1.0).to_numpy(zero_copy_only=False)
        weight = (label >= 0).astype(float)
        if teacher is not None:
            logit = teacher.model.logits(_matrix(batch.column(teacher.view)))
            good, bad = logit >= teacher.good, logit <= teacher.bad
            sure = (label < 0) & (good != bad)
            label = np.where(sure, good, label)
            weight = np.where(sure, teacher.weight, weight)
        return label, weight

    for _ in range(STEPS):

        def step(batch: pa.RecordBatch) -> np.ndarray:
            label, weight = targets(batch)
            features = (_matrix(batch.column(view)) - model.mean) / model.scale
            features = np.concatenate([np.ones((len(features), 1)), features], axis=1)
            chance = 1 / (1 + np.exp(-np.clip(features @ model.weights, -30, 30)))
            gradient = features.T @ (weight * (label - chance))
            curvature = (features * (weight * chance * (1 - chance))[:, None]).T @ features
            return np.concatenate([gradient, curvature.ravel()])

        sums = _sum_rows(rows, step)
        if len(sums) < size:
            break
        penalty = np.eye(size)
        change = np.linalg.solve(sums[size:].reshape(size, size) + penalty, sums[:size] - penalty @ model.weights)
        model.weights = model.weights + change
        if np.abs(change).max() < 1e-3:
            break
    return model


def _standard(rows: DataFrame, view: str) -> Model:
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        features = _matrix(batch.column(view))
        return np.concatenate([[len(features)], features.sum(axis=0), (features**2).sum(axis=0)])

    sums = _sum_rows(rows, moments)
    if len(sums) < 3:
        return Model(np.zeros(0), np.ones(0))
    size = (len(sums) - 1) // 2
    mean = sums[1 : size + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[size + 1 :] / sums[0] - mean**2, 0))
    return Model(mean, np.where(spread > 1e-9, spread, 1.0))


def score(
    documents: DataFrame,
    categories: list[str],
    numbers: list[str],
    rounds: int = 2,
    text: str = "text",
    label: str = "label",
    into: str = "quality",
    labels: DataFrame | None = None,
    id: str = "doc_id",
) -> DataFrame:
    """Add ``into``, the probability that a document is good, and the logit of either view.

    ``label`` is 1 for good, 0 for bad and null for unknown documents; its
    column is an input and is not returned, nor is the text. It may come in a
    table of its own, ``labels``, with one row per ``id``: texts are then
    measured before the join, and never shuffled. All rows are kept,
    with their other columns; null and empty texts are scored like any other. Without labels
    of both kinds every document scores the same.
    """
    added = (into, "text_logit", "metadata_logit")
    kept = [c for c in documents.columns if c not in (text, label, *added)]
    given = F.lit(None) if labels is not None else F.col(label)
    rows = documents.select(
        F.struct(*kept).alias("kept"), given.cast("int").alias("label"), text, _metadata_view(categories, numbers).alias("metadata_view")
    )
    rows = _text_view(rows, text)
    if labels is not None:
        known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
        rows = rows.drop("label").join(known, F.col("kept")[id] == known["id"], "left").drop("id")
    rows = rows.checkpoint()
    start = {view: _standard(rows, view) for view in ("text_view", "metadata_view")}
    models = {view: _fit(rows.where("label is not null"), view, None, start[view]) for view in start}
    for number in range(1, rounds + 1):
        told = {view: _teach(rows, view, models[view], SURE * number) for view in start}
        models = {
            "text_view": _fit(rows, "text_view", told["metadata_view"], start["text_view"]),
            "metadata_view": _fit(rows, "metadata_view", told["text_view"], start["metadata_view"]),
        }

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.stack([np.clip(models[v].logits(_matrix(batch.column(v))), -30, 30) for v in ("text_view", "metadata_view")], 1)
            offsets = np.arange(0, both.size + 1, 2, dtype=np.int32)
            view = pa.ListArray.from_arrays(offsets, both.astype(np.float32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("label"), view], ["kept", "label", "views"])

    schema = rows.select("kept", "label", F.col("text_view").alias("views")).schema
    scored = rows.mapInArrow(logits, schema)
    # the true labels say how far either view is to be trusted
    final = _fit(scored.where("label is not null"), "views", None, _standard(scored, "views"))
    scale = final.weights[1:] / final.scale if len(final.scale) else np.zeros(2)
    offset = float(final.weights[0] - scale @ final.mean) if len(final.scale) else 0.0
    views = [F.col("views")[i].cast("double") for i in (0, 1)]
    total = F.lit(offset) + views[0] * float(scale[0]) + views[1] * float(scale[1])
    return scored.select(
        "kept.*", (1 / (1 + F.exp(-total))).alias(into), views[0].alias("text_logit"), views[1].alias("metadata_logit")
    )
