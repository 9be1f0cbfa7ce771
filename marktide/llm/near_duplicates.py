"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each document's set of word shingles gives MinHash values. Bands of them name
candidates; folding them into a parity bitmap (an odd sketch) lets two sets be
compared by the population count of an XOR, which is precise for high
similarities. Candidates that pass are confirmed on their full shingle sets.

Only the groups matter, so links are not sought between all pairs. First every
band bucket elects its most central document as pivot and compares all others
with it, which joins a group of thousands of near copies at the cost of one
comparison each. In the buckets that still hold several groups, every document
outside the largest group is then compared with those of the other groups. For
this the documents are dealt into blocks, and each task takes two blocks at a
time, so a bucket of any size neither meets in one task nor becomes a table of
pairs. Any two documents of a bucket are thus compared or already joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.llm.words import NON_SPACE, hash_words, mix, slices

#: Bands of so many MinHash values each. Two sets of similarity 0.8 share no
#: band with probability (1 - 0.8 ** 7) ** 70 = 7e-8.
BANDS, BAND_VALUES = 70, 7
#: Bits of an odd sketch. At similarity 0.8 about 98 of the 490 samples differ
#: and set 178 bits of the XOR on average, with a deviation of 16.
SKETCH_BITS = 2048
#: Pivots are elected anew as long as at least this share of comparisons links.
WORTHWHILE = 0.05
#: Members of a pivot's comparisons that one task group holds.
GROUP_ROWS = 128
#: Documents of a bucket, and shingles of these, that one block holds.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 19

_MULTIPLIERS = np.random.default_rng(20240105).integers(1, 2**31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.

    A text of fewer words than ``size`` is one shingle; one without words has none.
    """
    words = hash_words(column, NON_SPACE)
    owner, counts = words.owners(), np.diff(words.bounds)
    shingle = words.hashes.copy()
    left = words.bounds[1:][owner] - np.arange(len(owner)) - 1
    for ahead in range(1, size):
        within = np.flatnonzero(left >= ahead)
        shingle[within] = mix(shingle[within] * np.uint64(3) + words.hashes[within + ahead] + np.uint64(ahead))
    first = np.arange(len(owner)) == words.bounds[:-1][owner]
    kept = (left >= size - 1) | (first & (counts[owner] < size))
    owner, shingle = owner[kept], shingle[kept]
    order = np.lexsort([shingle, owner])
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def _signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, a row per sample, of the sets that are not empty."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (sets >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * m, starts) for m in _MULTIPLIERS]).astype(np.uint64)


def _odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: every (sample, value) pair flips one bit."""
    bit = mix(values + np.arange(1, len(values) + 1, dtype=np.uint64)[:, None]) % np.uint64(SKETCH_BITS)
    bits = np.zeros((values.shape[1], SKETCH_BITS), np.uint8)
    for sample in bit.astype(np.int64):
        bits[np.arange(values.shape[1]), sample] ^= 1
    return np.packbits(bits, axis=1).view(np.int64)


def _describe(size: int, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text, 1 << 20):
                sets, bounds = shingle_sets(rows.column(text), size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                # equal sets have equal sums of two independent hashes
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(k)))]) for k in (1, 2)]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                keys, odd = np.zeros((BANDS, 0), np.int64), np.zeros((0, SKETCH_BITS // 64), np.int64)
                if len(full):
                    values = _signatures(sets, bounds)
                    keys = np.zeros((BANDS, len(full)), np.uint64)
                    for row in range(BAND_VALUES):
                        keys = mix(keys * np.uint64(3) + values[row::BAND_VALUES])
                    keys = mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).view(np.int64)
                    odd = _odd_sketches(values)
                place = np.concatenate([[0], np.cumsum(counts > 0)])
                bands, sketches = (
                    pa.ListArray.from_arrays((place * x.shape[1]).astype(np.int32), x.ravel()) for x in (keys.T, odd)
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), counts, *prints, bands, sketches],
                    ["id", "n_shingles", "print1", "print2", "bands", "sketch"],
                )

    return run


def _confirm(similarity: float, size: int):
    """Arrow function over rows sorted by (a, part, b), null first: compares each member with the pivot before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_set = np.zeros(0, np.uint64)
        for batch in batches:
            for rows in slices(batch, "text"):
                sets, bounds = shingle_sets(rows.column("text"), size)
                linked = np.zeros(len(rows), bool)
                for row, member in enumerate(rows.column("b").to_pylist()):
                    own = sets[bounds[row] : bounds[row + 1]]
                    if member is None:
                        pivot_set = own
                        continue
                    at = np.searchsorted(pivot_set, own)
                    common = np.count_nonzero(pivot_set[np.minimum(at, len(pivot_set) - 1)] == own)
                    linked[row] = 100 * common >= round(100 * similarity) * (len(own) + len(pivot_set) - common)
                kept = pa.array(linked)
                yield pa.RecordBatch.from_arrays([rows.column(c).filter(kept) for c in ("a", "b")], ["a", "b"])

    return run


def components(links: DataFrame) -> DataFrame:
    """Smallest id (``component``) reachable from every ``id`` that has a link, over ``links`` (a, b).

    Labels spread along links and then jump to the label of their label, so
    long chains take few rounds. Each round is cut off by a checkpoint.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    linked = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    linked = linked.select("id", F.least("id", "near").alias("component")).checkpoint()
    while not linked.isEmpty():
        near = (
            both.join(linked.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        spread = linked.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        jump = spread.select(F.col("id").alias("next"), F.col("next").alias("further"))
        moved = spread.join(jump, "next").select("id", F.least("next", "further").alias("next"), "component").checkpoint()
        linked = moved.select("id", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            break
    return linked


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after ``links`` (a, b) have joined some of them.

    Only links between two groups count, once for each two groups.
    """
    of_a, of_b = (groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")) for end in "ab")
    between = links.join(of_a, "a").join(of_b, "b").where("group_a != group_b")
    joined = components(between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("smallest"))
    return groups.join(joined, "component", "left").select("id", F.coalesce("smallest", "component").alias("component"))


def _xor_limit(similarity: float) -> float:
    """Most XOR bits of a pair of at least this similarity, with five and a half deviations to spare."""
    samples = BANDS * BAND_VALUES
    flips = 2 * (1 - similarity) * samples
    rest = (1 - 2 / SKETCH_BITS) ** flips
    sampling = 2 * rest * np.sqrt(samples * similarity * (1 - similarity))
    meeting = flips * np.sqrt(2 / SKETCH_BITS)
    return float(SKETCH_BITS * (1 - rest) / 2 + 5.5 * np.hypot(sampling, meeting))


def _alike(similarity: float) -> Column:
    """Whether two sets (sizes ``n1`` and ``n2``, sketches ``s1`` and ``s2``) may be similar enough."""
    sizes = F.least("n1", "n2") >= F.greatest("n1", "n2") * (similarity - 1e-9)
    return sizes & (_bit_difference("s1", "s2") <= _xor_limit(similarity))


def _bit_difference(a: str, b: str) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")), F.lit(0), lambda total, bits: total + bits
    )


def near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns ``id``, ``n_shingles`` and ``component``, the smallest id reachable
    over such links, for every row of ``documents``. Documents without words
    link with nothing. Rows without an id are left out; rows that share an id
    count as one document if their texts are equal and else link through it.
    """
    rows = documents.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, print1 long, print2 long, bands array<long>, sketch array<long>"
    described = rows.mapInArrow(_describe(size, "text"), schema).checkpoint()
    worded = described.where("n_shingles > 0")
    # equal sets are one group from the start; the first id stands for them
    copies = worded.groupBy("print1", "print2", "n_shingles").agg(F.min("id").alias("first"))
    members = worded.join(copies, ["print1", "print2", "n_shingles"]).select("id", "first").distinct()
    same = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    distinct = worded.join(copies.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    buckets = distinct.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    # a row per document holds its shared bands (BANDS at most), which take far less room than a row for each
    central = buckets.join(shared, "band").groupBy("id").agg(F.sum("n").alias("central"), F.collect_list("band").alias("shared"))
    keys = F.transform("bands", lambda band: F.shiftright(band, 32).cast("int")).alias("keys")
    sketches = distinct.select("id", "sketch", "n_shingles", keys).join(central, "id").checkpoint()
    nodes = sketches.select("id")
    texts = rows.join(nodes, "id", "left_semi").dropDuplicates(["id"])
    groups = nodes.withColumn("component", F.col("id"))

    while True:
        in_buckets = _buckets(sketches, groups)
        pivots = (
            in_buckets.groupBy("band")
            .agg(
                F.min("component").alias("low"),
                F.max("component").alias("high"),
                F.max(F.struct("central", "id", "component")).alias("pivot"),
            )
            .where("low < high")
            .select("band", F.col("pivot.id").alias("a"), F.col("pivot.component").alias("group_a"))
        )
        pairs = in_buckets.join(pivots, "band").where("component != group_a").select("a", F.col("id").alias("b"))
        pairs = pairs.distinct().checkpoint()
        found = _links(_close(pairs, sketches, similarity), texts, similarity, size).checkpoint()
        compared, linked = pairs.count(), found.count()
        if linked:
            groups = _merged(groups, found).checkpoint()
        if linked <= WORTHWHILE * compared:
            break

    rest = _links_across_groups(groups, sketches, texts, similarity, size)
    every = worded.select("id").distinct().join(groups.withColumnRenamed("component", "known"), "id", "left")
    every = every.select("id", F.coalesce("known", "id").alias("component")).checkpoint()
    labels = _merged(every, rest.unionByName(same)).withColumnRenamed("component", "linked")
    return described.select("id", "n_shingles").join(labels, "id", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("linked", "id").alias("component")
    )


def _buckets(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """A row for each shared band of each document, with the document's group as it is now."""
    return sketches.join(groups, "id").select("id", "component", "central", "n_shingles", F.explode("shared").alias("band"))


def _blocks(rows: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(shingles / BLOCK_SHINGLES))


def _links_across_groups(
    groups: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: float, size: int
) -> DataFrame:
    """Links (a, b) between documents of a bucket in different groups; one of them is outside the largest group."""
    kind = texts.schema["id"].dataType.simpleString()
    state = _buckets(sketches, groups)
    sizes = state.groupBy("band", "component").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight"))
    contended = (
        sizes.groupBy("band")
        .agg(
            F.max(F.struct("size", "weight", "component")).alias("top"),
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("held"),
        )
        .where("held > 1")
        .select(
            "band",
            F.col("top.component").alias("largest"),
            _blocks(F.col("size") - F.col("top.size"), F.col("weight") - F.col("top.weight")).alias("outside"),
            _blocks(F.col("top.size"), F.col("top.weight")).alias("inside"),
        )
    )
    # blocks of the largest group meet only those of the others, which also meet each other
    is_outside, deal = F.col("component") != F.col("largest"), F.xxhash64("id")
    block = F.when(is_outside, F.pmod(deal, "outside")).otherwise(F.col("outside") + F.pmod(deal, "inside"))
    met = F.col("outside") + F.when(is_outside, F.col("inside")).otherwise(0)
    cells = (
        state.select("band", "id", "component")
        .join(contended, "band")
        .select("band", "id", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .select(
            F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            F.shiftright("band", 32).cast("int").alias("band"),
            "id",
            "component",
            "block",
            (F.col("block") == F.col("other")).alias("alone"),
        )
        .join(sketches.select("id", "n_shingles", "sketch", "keys"), "id")
    )
    candidates = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_candidates(similarity), f"cell long, id {kind}, partners array<{kind}>")
        .checkpoint()
    )
    return (
        candidates.join(texts, "id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_confirm_partners(similarity, size), f"a {kind}, b {kind}")
    )


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by ``cell`` anew, so that no cell is spread over two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cell = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))
        if held and (last or held[-1].column("cell")[-1].as_py() != cell[0]):
            yield from pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _candidates(similarity: float):
    """Arrow function over whole cells: documents with close sketches, each pair listed with one of the two.

    Two documents that share several bands are compared in the first of these only.
    """
    limit = _xor_limit(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cell, band, group, block, alone, size = (
                rows.column(c).to_numpy(zero_copy_only=False)
                for c in ("cell", "band", "component", "block", "alone", "n_shingles")
            )
            sketch, keys = _matrix(rows.column("sketch")), _matrix(rows.column("keys"))
            pairs = []
            # every row meets the row so many places further on, as long as any cell reaches that far
            for ahead in range(1, len(rows)):
                a = np.flatnonzero(cell[:-ahead] == cell[ahead:])
                if not len(a):
                    break
                b = a + ahead
                meet = (group[a] != group[b]) & (alone[a] | (block[a] != block[b]))
                meet &= np.minimum(size[a], size[b]) >= np.maximum(size[a], size[b]) * (similarity - 1e-9)
                a, b = a[meet], b[meet]
                near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64) <= limit
                a, b = a[near], b[near]
                first = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == band[a]
                pairs.append((a[first], b[first]))
            if not pairs:
                continue
            a, b = (np.concatenate(side) for side in zip(*pairs))
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            members = np.union1d(a, b)
            bounds = pa.array(np.append(np.searchsorted(a, members), len(a)), pa.int32())
            ids = rows.column("id")
            partners = pa.ListArray.from_arrays(bounds, ids.take(pa.array(b)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("cell").take(pa.array(members)), ids.take(pa.array(members)), partners], ["cell", "id", "partners"]
            )

    return run


def _confirm_partners(similarity: float, size: int):
    """Arrow function over whole cells: the listed pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            sets: list[np.ndarray] = []
            for part in slices(rows, "text"):
                found, bounds = shingle_sets(part.column("text"), size)
                sets.extend(found[first:last] for first, last in zip(bounds[:-1], bounds[1:]))
            cells, ids = rows.column("cell").to_pylist(), rows.column("id").to_pylist()
            place = {key: row for row, key in enumerate(zip(cells, ids))}
            a, b = [], []
            for row, partners in enumerate(rows.column("partners").to_pylist()):
                if not partners:
                    continue
                own, others = sets[row], [sets[place[cells[row], partner]] for partner in partners]
                counts = np.array([len(other) for other in others])
                shingles = np.concatenate(others)
                at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                common = np.add.reduceat((own[at] == shingles).astype(np.int64), np.cumsum(counts) - counts)
                linked = 100 * common >= round(100 * similarity) * (len(own) + counts - common)
                b.extend(partners[k] for k in np.flatnonzero(linked))
                a.extend([ids[row]] * int(linked.sum()))
            kind = rows.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    return run


def _close(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sketches are close."""
    return (
        pairs.join(sketches.selectExpr("id a", "sketch s1", "n_shingles n1"), "a")
        .join(sketches.selectExpr("id b", "sketch s2", "n_shingles n2"), "b")
        .where(_alike(similarity))
        .select("a", "b")
    )


def _links(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    # an ``a`` of many pairs is dealt out in parts, each with a copy of its text
    count = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    parts = pairs.join(count, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part")).checkpoint()
    members = parts.join(texts.select(F.col("id").alias("b"), "text"), "b").select("a", "part", "b", "text")
    kind = members.schema["b"].dataType.simpleString()
    pivots = (
        parts.select("a", "part")
        .distinct()
        .join(texts.select(F.col("id").alias("a"), "text"), "a")
        .select("a", "part", F.lit(None).cast(kind).alias("b"), "text")
    )
    return (
        members.unionByName(pivots)
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
        .mapInArrow(_confirm(similarity, size), f"a {kind}, b {kind}")
    )
