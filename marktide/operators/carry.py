"""Running totals and last-known values along an order, without holding a whole group in one task.

What earlier slices of a group come to is put before the rows of each slice as a
row of its own. So rows are shuffled once, and are not joined with anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tells the row that stands for the slices before (false) from the rows of a slice.
_OWN = "__own"
#: With what the next slice begins.
_NEXT = "__next"


def _after(before: DataFrame, df: DataFrame) -> DataFrame:
    return df.withColumn(_OWN, F.lit(True)).unionByName(before.withColumn(_OWN, F.lit(False)), allowMissingColumns=True)


def carry_forward(
    df: DataFrame, by: Sequence[str], slice: str, order: Sequence[str], columns: Sequence[str], following: tuple[str, str] | None = None
) -> DataFrame:
    """Fill each of ``columns`` with its last value that is not NULL, up to and including the row.

    Rows are ordered within ``by`` by ``slice`` and then ``order``. ``slice`` must
    rise with the order (the day of a timestamp, say). Only one slice is ever sorted in
    a task; what a slice ends with is carried to the next ones over one row per slice.
    With ``following``, a pair of names, the second is added: the first's value in the next row.
    """
    keys, place = [*by, slice], F.struct(*order)
    ends = [F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in columns]
    begins = [F.min_by(following[0], place).alias(_NEXT)] if following else []
    line = Window.partitionBy(*by).orderBy(slice)
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*keys).agg(*ends, *begins).select(
        *keys,
        *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in columns],
        *([F.lead(_NEXT).over(line).alias(_NEXT)] if following else []),
    )
    within = Window.partitionBy(*keys).orderBy(_OWN, *order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {c: F.last(c, ignorenulls=True).over(so_far) for c in columns}
    if following:
        added[following[1]] = F.coalesce(F.lead(following[0]).over(within), F.first(_NEXT).over(so_far))
    return _after(carried, df).withColumns(added).where(_OWN).drop(_OWN, _NEXT)


def running_total(df: DataFrame, by: Sequence[str], slice: str, order: Sequence[str], value: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over all rows before this one, ordered as in :func:`carry_forward`."""
    keys = [*by, slice]
    earlier = Window.partitionBy(*by).orderBy(slice).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(value).alias(value))
    offsets = sums.select(*keys, F.sum(value).over(earlier).alias(value))
    within = Window.partitionBy(*keys).orderBy(_OWN, *order).rowsBetween(Window.unboundedPreceding, -1)
    summed = _after(offsets, df).withColumn(into, F.coalesce(F.sum(value).over(within), F.lit(0))).where(_OWN).drop(_OWN)
    return summed.withColumn(value, F.col(value).cast(df.schema[value].dataType))
