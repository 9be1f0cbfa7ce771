"""Grouping of spelling variants: words one edit apart, the rare form following the common one.

The vocabulary is kept as sorted lists. Two words one edit apart share either
their first or their last half, so a word only needs the lists of words that
begin, or end, like it; those are the units that Spark spreads. All words of a
list are compared with it at once, letter by letter: words that share a prefix
share one row of the edit matrix (three cells, as one edit leaves the diagonal
by one step at most), common prefixes of neighbours say where such a range
splits, and a range whose prefix already costs more than one edit is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.session import fresh_folder

#: Latin letters with their accented forms.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A form must be this many times as frequent as its variant.
DOMINANCE = 10
#: Words compared at a time.
QUERIES = 1 << 14
#: Rows of complete lists that a task gathers before it searches them.
GATHERED = 1 << 17

_FAR = np.int8(3)


def words(documents: DataFrame, min_length: int = 7, text: str = "text", into: str = "word") -> DataFrame:
    """One row per run of at least ``min_length`` letters in the texts, with A to Z in lower case.

    Other columns are kept; the text is not, and a column called ``into`` is replaced.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    kept = [c for c in documents.columns if c not in (text, into)]
    return documents.select(*kept, F.explode(runs).alias(into)).withColumn(into, F.translate(into, UPPER, LOWER))


def _common_prefixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many letters each word shares with the one before it."""
    shared = np.zeros(len(starts), np.int64)
    live = np.arange(1, len(starts))
    depth = 0
    while len(live):
        live = live[(lengths[live] > depth) & (lengths[live - 1] > depth)]
        live = live[data[starts[live] + depth] == data[starts[live - 1] + depth]]
        depth += 1
        shared[live] = depth
    return shared


def near_pairs(spelled: list[str], first: np.ndarray, last: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, row) of different words at most one edit apart, both ways round.

    ``spelled`` is sorted; row i is compared with the rows ``first[i]`` to
    ``last[i] - 1``, which share its first ``known[i]`` letters.
    """
    data = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(word) for word in spelled])
    starts = np.cumsum(lengths) - lengths
    shared = _common_prefixes(data, starts, lengths)
    by_depth = np.argsort(shared, kind="stable")
    depths = shared[by_depth]
    found = []
    for begin in range(0, len(spelled), QUERIES):
        waiting = np.arange(begin, min(begin + QUERIES, len(spelled)))
        depth = int(known[waiting].min())
        query = low = high = np.zeros(0, np.int64)
        row = np.zeros((3, 0), np.int8)
        while len(waiting) or len(query):
            enter = waiting[known[waiting] == depth]
            waiting = waiting[known[waiting] != depth]
            query = np.concatenate([query, enter])
            low, high = np.concatenate([low, first[enter]]), np.concatenate([high, last[enter]])
            fresh = np.repeat(np.array([[1], [0], [1]], np.int8), len(enter), axis=1)
            fresh[2, lengths[enter] <= depth] = _FAR
            row = np.concatenate([row, fresh], axis=1)
            if not len(query):
                depth += 1
                continue
            # the shortest word of a range comes first; it may end here
            over = lengths[low] == depth
            rest = lengths[query] - depth + 1
            hit = np.flatnonzero(over & (rest >= 0) & (rest <= 2) & (low != query))
            hit = hit[row[rest[hit], hit] <= 1]
            found.append((query[hit], low[hit]))
            low = low + over
            going = low < high
            query, low, high, row = query[going], low[going], high[going], row[:, going]
            # split each range by the next letter
            cuts = np.sort(by_depth[np.searchsorted(depths, depth) : np.searchsorted(depths, depth, "right")])
            before, behind = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high, "left")
            parts = behind - before + 1
            source = np.repeat(np.arange(len(query)), parts)
            number = np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
            place = before[source] + number
            padded = np.concatenate([[0], cuts, [0]])
            starts_at = np.where(number == 0, low[source], padded[place])
            ends_at = np.where(number == parts[source] - 1, high[source], padded[place + 1])
            query, low, high, row = query[source], starts_at, ends_at, row[:, source]
            letter = data[starts[low] + depth]
            new = []
            for step in range(3):
                at = depth - 1 + step
                inside = (at >= 0) & (at < lengths[query])
                differs = data[np.where(inside, starts[query] + at, 0)] != letter
                cost = row[step] + differs
                if step < 2:
                    cost = np.minimum(cost, row[step + 1] + 1)
                if new:
                    cost = np.minimum(cost, new[-1] + 1)
                new.append(np.where(inside, np.minimum(cost, _FAR), _FAR).astype(np.int8))
            row = np.stack(new)
            near = row.min(axis=0) <= 1
            query, low, high, row = query[near], low[near], high[near], row[:, near]
            depth += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _halves(longer: Column) -> tuple[Column, Column]:
    """How many first, or else last, letters two words share at least if the longer has ``longer`` letters."""
    first = F.floor((longer - 1) / 2).cast("int")
    return first, longer - first


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within the lists of a sorted partition; a list never spans two partitions."""

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        spelled = rows.column("spelled").to_pylist()
        known, longer = (rows.column(c).to_numpy().astype(np.int64) for c in ("known", "longer"))
        new = _new_lists(rows)
        number = np.cumsum(new) - 1
        bounds = np.append(np.flatnonzero(new), len(new))
        a, b = near_pairs(spelled, bounds[number], bounds[number + 1], known)
        lengths = np.array([len(word) for word in spelled])
        # pairs of two shorter words belong to another list
        full = np.maximum(lengths[a], lengths[b]) == longer[a]
        a, b = a[full], b[full]
        columns = [rows.column(c).take(pa.array(i)) for c, i in (("word", a), ("word", b), ("n", b), ("side", a))]
        yield from pa.table(columns, ["word", "near", "near_n", "side"]).combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= GATHERED:
            rows = pa.Table.from_batches(held).combine_chunks()
            end = int(np.flatnonzero(_new_lists(rows))[-1])
            if end:
                yield from search(rows.slice(0, end).combine_chunks())
                held = rows.slice(end).to_batches()
    if sum(map(len, held)):
        yield from search(pa.Table.from_batches(held).combine_chunks())


def _new_lists(rows: pa.Table) -> np.ndarray:
    """Which rows begin a list."""
    keys = rows.column("list").to_numpy(zero_copy_only=False)
    return np.append(True, keys[1:] != keys[:-1])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``) that one inserted, deleted or replaced letter turns into each other.

    ``vocabulary`` has distinct words of two letters or more with their count ``n``; each pair
    comes both ways round, with the count of ``near``.
    """
    length = F.length("word")
    lists = []
    for extra in (0, 1):
        longer = length + extra
        head, tail = _halves(longer)
        lists.append(F.struct(F.lit("<").alias("side"), longer.alias("longer"), head.alias("known"), F.col("word").alias("spelled")))
        lists.append(F.struct(F.lit(">").alias("side"), longer.alias("longer"), tail.alias("known"), F.reverse("word").alias("spelled")))
    rows = vocabulary.select("word", "n", F.explode(F.array(*lists)).alias("in")).select("word", "n", "in.*")
    rows = rows.withColumn("list", F.concat_ws(" ", "side", "longer", F.expr("substring(spelled, 1, known)")))
    pairs = rows.repartition("list").sortWithinPartitions("list", "spelled").mapInArrow(
        _search, "word string, near string, near_n long, side string"
    )
    # words that share both halves were met on both sides
    first = _halves(F.greatest(F.length("word"), F.length("near")))[0]
    twice = F.col("word").substr(F.lit(1), first) == F.col("near").substr(F.lit(1), first)
    return pairs.where((F.col("side") == "<") | ~twice).drop("side")


def spelling_forms(occurrences: DataFrame, min_count: int = 2, min_length: int = 7, word: str = "word") -> DataFrame:
    """Group the spelling variants among words, given one row per occurrence.

    Returns each distinct word of at least ``min_length`` letters and
    ``min_count`` occurrences with ``n`` (occurrences), ``n_near`` (words one
    edit apart), ``form`` (of these the most frequent one, the first in code-point
    order on ties, if it is DOMINANCE times as frequent as the word), ``form_n`` and ``root``
    (where following the forms ends; the word itself if it has none). Null words do not count.
    """
    spark = occurrences.sparkSession
    folder = fresh_folder(spark, "spelling")
    counted = (
        occurrences.where(F.length(word) >= min_length)
        .groupBy(F.col(word).alias("word"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    counted.write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    best = F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))
    grouped = (
        vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
        .unionByName(near_words(vocabulary).withColumn("n", F.lit(None).cast("long")))
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.count("near").alias("n_near"),
            F.min(F.when(F.col("near").isNotNull(), best)).alias("best"),
        )
    )
    common = -F.col("best.rank") >= DOMINANCE * F.col("n")
    grouped.select(
        "word",
        "n",
        "n_near",
        F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # every step leads to a word DOMINANCE times as frequent, so there are few
    most = forms.agg(F.max("form_n")).first()[0] or 1
    result = forms.withColumn("root", F.coalesce("form", "word"))
    links = forms.where("form is not null").select(F.col("word").alias("_word"), F.col("form").alias("_form"))
    for _ in range(int(math.log(most, DOMINANCE))):
        result = result.join(links, result["root"] == links["_word"], "left")
        result = result.withColumn("root", F.coalesce("_form", "root")).drop("_word", "_form")
    return result.select("word", "form", "root", "n", "n_near", "form_n")
