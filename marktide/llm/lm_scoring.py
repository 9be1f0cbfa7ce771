"""Cross-entropy difference between a target and a background language model.

Both are interpolated n-gram models of UTF-8 bytes over one shared vocabulary
of n-grams and with the same smoothing; they differ only in the documents they
count. A document scores the mean loss per byte under the target model minus
that under the background model: the lower, the more it resembles the target.

The models are a table of exact counts that grows with the corpus and is never
held whole. Documents are scored in blocks of some megabytes; each block looks
up its own distinct n-grams by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktide.llm.words import slices, text_buffer

#: Length of the longest n-grams, in bytes (6 at most, as keys are 64 bits wide).
ORDER = 4
#: Weight of the shorter context, as that many pseudo-counts.
BACKOFF = 8.0
#: Text bytes that are counted or scored together.
BLOCK_BYTES = 8 << 20

SCORE = T.StructType(
    [
        T.StructField("n_tokens", T.LongType(), False),
        T.StructField("target_loss", T.DoubleType(), False),
        T.StructField("background_loss", T.DoubleType(), False),
        T.StructField("difference", T.DoubleType(), False),
    ]
)


class Grams(NamedTuple):
    """Distinct n-grams of one length.

    ``context`` and ``suffix`` number the n-grams one byte shorter that lack the
    last and the first byte.
    """

    keys: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def _numbered(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes (all below ``limit``) in ascending order, and the number of each code among them."""
    if limit > max(1 << 24, 4 * len(codes)):
        return np.unique(codes, return_inverse=True)
    place = np.zeros(limit, np.int32)
    place[codes] = 1
    distinct = np.flatnonzero(place)
    place[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, place[codes]


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[list[Grams], np.ndarray, np.ndarray]:
    """The n-grams of some texts by length, from 0 to ORDER.

    Also returns which of the longest ones ends at each position, and where
    each text starts. A text starts with a zero byte of its own, and all before
    it counts as zero bytes.
    """
    starts = offsets[:-1] - offsets[0] + np.arange(len(offsets) - 1)
    letters = np.zeros(int(offsets[-1] - offsets[0]) + len(starts), np.int64)
    inside = np.ones(len(letters), bool)
    inside[starts] = False
    letters[inside] = data[offsets[0] : offsets[-1]]
    nothing = np.zeros(1, np.int64)
    levels, number = [Grams(nothing, nothing, nothing)], np.zeros(len(letters), np.int32)
    for order in range(1, ORDER + 1):
        context = np.roll(number, 1)
        context[starts] = number[starts]
        shorter = levels[-1].keys & ((1 << 56) - 1)
        distinct, longer = _numbered((context.astype(np.int64) << 8) | letters, len(shorter) << 8)
        example = np.zeros(len(distinct), np.int64)
        example[longer] = np.arange(len(letters))
        keys = (order << 56) | (shorter[distinct >> 8] << 8) | (distinct & 255)
        levels.append(Grams(keys, distinct >> 8, number[example]))
        number = longer
    return levels, number, starts


def fit(documents: DataFrame, text: str = "text", target: str = "target") -> DataFrame:
    """Count the n-grams of all documents: of those marked ``target``, and of all the others as background.

    Returns one row (gram, target, background) for each n-gram of the corpus.
    Rows whose mark is null are background.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, BLOCK_BYTES):
                data, offsets = text_buffer(rows.column(text))
                levels, number, _ = grams(data, offsets)
                marked = np.repeat(rows.column("mark").to_numpy(zero_copy_only=False), np.diff(offsets) + 1)
                counts = [np.bincount(number[which], minlength=len(levels[-1].keys)) for which in (marked, ~marked)]
                for level, below in zip(levels[::-1], [*levels[-2::-1], None]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (level.keys, *counts)], ["gram", "target", "background"]
                    )
                    if below is not None:
                        counts = [np.bincount(level.suffix, c, len(below.keys)).astype(np.int64) for c in counts]

    marked = documents.select(text, F.coalesce(F.col(target), F.lit(False)).alias("mark"))
    counted = marked.mapInArrow(count, "gram long, target long, background long")
    return counted.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def _losses(levels: list[Grams], counts: pa.Table) -> np.ndarray:
    """Loss in bits of each of the longest n-grams' last byte, under both models."""
    known = counts.column("gram").to_numpy()
    order = np.argsort(known)
    known = known[order]
    table = np.stack([counts.column(c).to_numpy()[order] for c in ("target", "background")]).astype(np.float64)
    chance, before = np.full((2, 1), 1 / 256), np.zeros((2, 1))
    for level, grams_of_length in enumerate(levels):
        seen = np.zeros((2, len(grams_of_length.keys)))
        if len(known):
            at = np.minimum(np.searchsorted(known, grams_of_length.keys), len(known) - 1)
            seen = np.where(known[at] == grams_of_length.keys, table[:, at], 0.0)
        if level:
            shorter = chance[:, grams_of_length.suffix]
            chance = (seen + BACKOFF * shorter) / (before[:, grams_of_length.context] + BACKOFF)
        before = seen
    return -np.log2(chance)


def score(documents: DataFrame, counts: DataFrame, text: str = "text", into: str = "lm") -> DataFrame:
    """Add ``into`` with both losses per byte and their difference (see SCORE); ``counts`` comes from ``fit``.

    All rows and columns stay; a column already called ``into`` is replaced. A
    null or empty text has no tokens and a difference of 0.
    """
    documents = documents.drop(into)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # whole rows are hashed, so that neither copies of a text nor rows without an id meet in one block
    spread = [f.name for f in documents.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    block = F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in spread)), F.lit(size // BLOCK_BYTES + 1))
    blocks = documents.select(block.alias("block"), F.struct("*").alias("row"))

    def texts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return text_buffer(pa.concat_arrays([pc.struct_field(part, text) for part in rows.column("row").chunks]))

    def distinct(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([level.keys for level in grams(*texts(rows))[0]])
        return pa.table({"block": pa.repeat(rows.column("block")[0], len(keys)), "gram": keys})

    def scored(rows: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets = texts(rows)
        levels, number, starts = grams(data, offsets)
        length = np.diff(offsets)
        means = []
        for loss in _losses(levels, found):
            of_byte = loss[number]
            of_byte[starts] = 0.0
            means.append(np.add.reduceat(of_byte, starts) / np.maximum(length, 1))
        values = [length, *means, means[0] - means[1]]
        fields = [pa.field(f.name, pa.int64() if f.name == "n_tokens" else pa.float64(), False) for f in SCORE]
        made = pa.StructArray.from_arrays([pa.array(x) for x in values], fields=fields)
        return pa.table({"row": rows.column("row"), into: made})

    wanted = blocks.groupBy("block").applyInArrow(distinct, "block long, gram long")
    found = wanted.join(counts, "gram")
    schema = T.StructType([blocks.schema["row"], T.StructField(into, SCORE)])
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(scored, schema).select("row.*", into)
