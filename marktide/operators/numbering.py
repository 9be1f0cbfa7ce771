"""Consecutive row numbers in a sort order without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    coarse: Column | str,
    order: Sequence[Column],
    name: str = "row_no",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n within each ``partition`` group in order (``coarse``, then ``order``).

    ``coarse`` must be monotonic with the order (a leading sort column, or a
    truncation of one such as the month of a timestamp), ascending with NULLs
    first. Rows are numbered within each (partition, coarse) slice by a
    window, and each slice is offset by the row count of the slices before
    it; only the slice counts, one row per slice, are ordered together. So
    no task ever holds more than one slice, however large a partition group.
    """
    coarse_col = F.col(coarse) if isinstance(coarse, str) else coarse
    keyed = df.withColumn("__slice", coarse_col)
    keys = [*partition, "__slice"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = (
        Window.partitionBy(*partition)
        .orderBy(F.asc_nulls_first("__slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *[F.col(k).alias(f"__o_{k}") for k in keys],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    numbered = keyed.withColumn("__within", F.row_number().over(within))
    cond = None
    for k in keys:
        term = numbered[k].eqNullSafe(offsets[f"__o_{k}"])
        cond = term if cond is None else cond & term
    joined = numbered.join(offsets, cond, "left")
    return joined.withColumn(name, (F.col("__offset") + F.col("__within")).cast("bigint")).drop(
        "__slice", "__offset", "__within", *[f"__o_{k}" for k in keys]
    )


def number_top(df: DataFrame, order: Sequence[Column], n: int, name: str = "row_no") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a top-k, then numbering of k rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
