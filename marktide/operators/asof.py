"""Backward as-of join: each left row gets the latest right row at or before its time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TAG = "__side"
_MATCH = "__match"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    right_cols: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Left, backward, inclusive as-of join with no staleness limit.

    Every ``left`` row is kept; it gets ``right_cols`` (a list, or a mapping
    from right column to output name)
    of the ``right`` row with the same ``by`` and the greatest ``right_on`` that
    is ``<= left_on``, or NULLs when there is none or either key is NULL.
    ``right`` must hold at most one row per (``by``, ``right_on``).

    Plan: the distinct (by, time) lookups of ``left`` are unioned with
    ``right`` and the latest right row is carried forward with a running
    ``last(..., ignorenulls)`` over a window per ``by`` value, ordered by time
    with right rows first on equal times. The window only ever holds right
    rows and distinct lookup times, so a symbol with a third of all trades
    still yields a small sort. The result is joined back to ``left`` on
    equality, which Spark broadcasts when it measures the lookup table small
    and otherwise shuffles with skew splitting. No pairs of rows are formed.
    """
    names = dict(right_cols) if isinstance(right_cols, Mapping) else {c: c for c in right_cols}
    lookups = (
        left.select(F.col(by).alias(by), F.col(left_on).alias("__t"))
        .where(F.col(by).isNotNull() & F.col("__t").isNotNull())
        .distinct()
        .select(by, "__t", F.lit(1).alias(_TAG), F.lit(None).cast(_payload_type(right, list(names))).alias(_MATCH))
    )
    bars = right.where(F.col(by).isNotNull() & F.col(right_on).isNotNull()).select(
        F.col(by),
        F.col(right_on).cast(left.schema[left_on].dataType).alias("__t"),
        F.lit(0).alias(_TAG),
        F.struct(*[F.col(c) for c in names]).alias(_MATCH),
    )
    w = Window.partitionBy(by).orderBy("__t", _TAG).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = (
        lookups.unionByName(bars)
        .withColumn(_MATCH, F.last(_MATCH, ignorenulls=True).over(w))
        .where(F.col(_TAG) == 1)
        .select(
            F.col(by).alias("__by"),
            F.col("__t").alias("__lt"),
            *[F.col(f"{_MATCH}.{c}").alias(out) for c, out in names.items()],
        )
    )
    joined = left.join(
        marks, (left[by] == marks["__by"]) & (left[left_on] == marks["__lt"]), "left"
    )
    return joined.drop("__by", "__lt")


def _payload_type(right: DataFrame, cols: Sequence[str]) -> str:
    fields = ",".join(f"`{c}`:{right.schema[c].dataType.simpleString()}" for c in cols)
    return f"struct<{fields}>"
