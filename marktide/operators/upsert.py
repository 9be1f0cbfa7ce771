"""Keyed upserts of a batch into a table's rows, expressed as joins and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.operators.dedupe import keep_first

FROM_BATCH = "__from_batch"


def upsert_plain(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with equal keys; others are kept.

    Plain equality: a NULL key never matches, so a NULL-key row is added again.
    """
    keep = target.join(source.select(*keys), list(keys), "left_anti")
    return keep.unionByName(source)


def upsert_null_safe(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`upsert_plain`, but NULL matches NULL, so reruns insert nothing twice."""
    src = source.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(src[f"__k{i}"]) for i, k in enumerate(keys)])
    keep = target.join(src, cond, "left_anti")
    return keep.unionByName(source)


def merge_by_rank(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Upsert where the best-ranked row of each key wins, old or new.

    Keys compare NULL-safely. ``order`` ranks candidates (first wins); on a
    full tie the batch row wins, so a reload refreshes lineage stamps. Because
    the winner does not depend on which rows arrived first, loading in several
    batches, reloading, or replaying a batch gives the same table as one load.
    """
    if target is None:
        return keep_first(batch, keys, order)
    candidates = target.withColumn(FROM_BATCH, F.lit(False)).unionByName(batch.withColumn(FROM_BATCH, F.lit(True)))
    ranked = keep_first(candidates, keys, [*order, F.col(FROM_BATCH).desc()])
    return ranked.drop(FROM_BATCH)
