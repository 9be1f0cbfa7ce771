"""Resampling of a corpus towards a target: documents that resemble it are drawn more often.

A document's features are its words and word pairs, each counted in a hash
bucket. How much more often the target uses a bucket than the corpus does is
the bucket's gain, and the mean gain of a document's features its weight. A
Gumbel number, fixed by the document's id, is added to the weight; the highest
sums are a sample without replacement by these weights.

The last place of the sample is found without sorting the corpus: a quantile
sketch names a narrow bracket of scores, exact counts of the rows above and
inside it prove that the place lies there, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktide.llm.words import ALPHANUMERIC, hash_words, slices, text_buffer
from marktide.operators.numbering import number_rows
from marktide.session import fresh_folder

BUCKETS = 10_000
#: Weights, gains and noise are whole thousandths.
UNIT = 1000
#: Longer words are hashed one by one.
LONG_WORD = 64
#: Share of the rows that the first bracket reaches to either side of the wanted place.
MARGIN = 0.002
#: Relative accuracy of the quantile sketch, as its inverse.
ACCURACY = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def _extend(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC registers after reading ``lengths`` bytes from ``starts`` each, all side by side."""
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1).astype(np.int16), kind="stable")
    state, starts, lengths = crc[order], starts[order], lengths[order]
    long = int(np.count_nonzero(lengths > LONG_WORD))
    for i in range(long):
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    state, starts, lengths, head = state[long:], starts[long:], lengths[long:], state[:long]
    left = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, LONG_WORD + 1))
    for step, size in enumerate(left):
        if not size:
            break
        now = state[:size]
        state[:size] = _CRC[(now ^ data[starts[:size] + step]) & np.uint32(0xFF)] ^ now >> np.uint32(8)
    result = np.empty_like(crc)
    result[order] = np.concatenate([head, state])
    return result


def feature_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every word and of every pair of words in a row."""
    words = hash_words(column, ALPHANUMERIC)
    data = _LOWER[text_buffer(column)[0]]
    lengths = words.ends - words.starts
    single = _extend(np.full(len(lengths), 0xFFFFFFFF, np.uint32), data, words.starts, lengths)
    owner = words.owners()
    first = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = _CRC[(single[first] ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ single[first] >> np.uint32(8)
    pairs = _extend(spaced, data, words.starts[first + 1], lengths[first + 1])
    hashes = np.concatenate([single, pairs]) ^ np.uint32(0xFFFFFFFF)
    return np.concatenate([owner, owner[first]]), (hashes % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in slices(batch, text):
                total += np.bincount(feature_buckets(rows.column(text), buckets)[1], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """How much likelier the target uses each bucket than the corpus does, as a logarithm in thousandths.

    Every bucket is counted once more than it was met.
    """
    a, b = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    ratios = ((t + 1.0) * b / ((s + 1.0) * a) for t, s in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(UNIT * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features, rounded down.

    The text is not returned; all rows and other columns are, but for columns
    that have the names of the new ones. A document without words has weight 0.
    """
    added = ("n_words", "n_features", "weight")
    kept = [c for c in documents.columns if c not in (text, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                owner, bucket = feature_buckets(rows.column(text), len(gains))
                size = np.bincount(owner, minlength=len(rows))
                # a text of n words has n - 1 pairs; sums stay exact in doubles
                total = np.bincount(owner, gains[bucket], len(rows)).astype(np.int64)
                made = [(size + 1) // 2, size, total // np.maximum(size, 1)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *map(pa.array, made)], [*kept, *added])

    schema = T.StructType([*documents.select(*kept).schema.fields, *(T.StructField(c, T.LongType(), False) for c in added)])
    return documents.select(*kept, text).mapInArrow(run, schema)


class Place(NamedTuple):
    """A row's place in the order by score, highest first, then by id."""

    score: int
    id: int


def find_place(rows: DataFrame, wanted: int, score: str, id: str, margin: float = MARGIN) -> Place:
    """The row in place ``wanted`` (from 1) of the order by ``score``, highest first, then by ``id``.

    ``rows`` are read several times: pass a stored table with at least ``wanted`` rows.
    """
    total = rows.count()
    middle = 1 - wanted / total
    while True:
        if margin < 1:
            ends = F.percentile_approx(score, [max(middle - margin, 0.0), min(middle + margin, 1.0)], ACCURACY)
        else:
            ends = F.array(F.min(score), F.max(score))
        low, high = rows.agg(ends.alias("ends")).first()["ends"]
        inside = F.col(score).between(low, high)
        above, held = rows.agg(F.count_if(F.col(score) > high), F.count_if(inside)).first()
        if above < wanted <= above + held:
            break
        margin *= 8
    numbered = number_rows(rows.where(inside).select(score, id), -F.col(score), [F.asc(id)], "place")
    return Place(*numbered.where(F.col("place") == wanted - above).select(score, id).first())


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 20,
    seed: int = 7,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by their likeness to ``target``.

    Every row of ``documents`` is returned without its text and with
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``: 1, 2, 3 ...
    by falling score and then by id, null for rows that are not drawn. Columns
    of ``documents`` with these names are replaced. Rows without an id have no
    score and are not drawn; repeated rows are ranked one after the other. Null and
    empty texts have no features and weight 0.
    """
    gains = bucket_gains(bucket_counts(target, text), bucket_counts(documents, text))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    noise = F.floor(F.lit(-float(UNIT)) * F.log(-F.log(chance)))
    path = fresh_folder(documents.sparkSession, "importance")
    weigh(documents.drop("score", "rank"), gains, text).withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = documents.sparkSession.read.parquet(path)
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    size = scored.where(able).count() * percent // 100
    if not size:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = find_place(scored.where(able), size, "score", id)
    ahead = (F.col("score") > last.score) | (F.col("score") == last.score) & (F.col(id) <= last.id)
    drawn = F.coalesce(able & ahead, F.lit(False))
    ranked = number_rows(scored.where(drawn), -F.col("score"), [F.asc(id)], "rank")
    # rows that repeat the last one may stand behind it
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
