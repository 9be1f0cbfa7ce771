"""Character n-gram counts over whole tables, gathered into tables of a fixed width.

An n-gram is a run of UTF-8 bytes; its hash names a cell. Tasks count into
arrays, and the arrays of all tasks are summed pairwise, cell block by cell
block, so no task or driver ever holds more than one set of tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marktide.llm.words import slices, text_buffer

#: Cells are summed in so many blocks, each by its own task.
BLOCKS = 16


def cells(data: np.ndarray, offsets: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell of the n-gram that ends at each byte, and the text number of each byte.

    Upper and lower case ASCII letters differ. At the start of a text, the
    n-gram is filled up with the end of a text, as if texts stood in a row with
    a zero byte between them.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    size = last - first
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spaced = np.zeros(size + len(offsets) - 1, np.uint32)
    at = np.arange(size) + owner + 1
    spaced[at] = data[first:last]
    value = spaced.copy()
    for back in range(1, order):
        value[back:] += spaced[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (value >> np.uint32(32 - bits))[at].astype(np.int64), owner


def class_counts(
    rows: DataFrame, classes: int, orders: dict[int, int], text: str = "text", label: str = "label"
) -> dict[int, np.ndarray]:
    """How often each cell occurs in the texts of each class: arrays of (classes, 2 ** bits) by n-gram length.

    ``orders`` maps each n-gram length to the bits of its table. ``label`` is
    the class number; rows with a null or unknown label, or without text, do not
    count. The texts are read once.
    """
    sizes = {order: 1 << bits for order, bits in orders.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {order: np.zeros((classes, size), np.int64) for order, size in sizes.items()}
        for batch in batches:
            for part in slices(batch, text):
                labels = part.column(label).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
                data, offsets = text_buffer(part.column(text))
                for order, total in totals.items():
                    cell, owner = cells(data, offsets, order, orders[order])
                    mine = labels[owner]
                    known = (mine >= 0) & (mine < classes)
                    key = mine[known] * total.shape[1] + cell[known]
                    total += np.bincount(key, minlength=total.size).reshape(total.shape)
        for order, total in totals.items():
            for block, counts in enumerate(np.array_split(total, BLOCKS, axis=1)):
                key = pa.array([order * BLOCKS + block])
                yield pa.RecordBatch.from_arrays([key, pa.array([counts.tobytes()], pa.binary())], ["block", "counts"])

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.int64) + np.frombuffer(b, np.int64)).tobytes()

    parts = rows.select(text, label).mapInArrow(count, "block long, counts binary").rdd.map(lambda r: (r[0], bytes(r[1])))
    summed = dict(parts.reduceByKey(add, BLOCKS).collect())

    def table(order: int) -> np.ndarray:
        if order * BLOCKS not in summed:
            return np.zeros((classes, sizes[order]), np.int64)
        blocks = [np.frombuffer(summed[order * BLOCKS + block], np.int64).reshape(classes, -1) for block in range(BLOCKS)]
        return np.concatenate(blocks, axis=1)

    return {order: table(order) for order in orders}
