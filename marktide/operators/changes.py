"""Differences between two states of a keyed table, and rows that match a set of keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: Names the kind of change of a row: inserted, updated or deleted.
CHANGE = "__change"
#: Floating-point values closer than this, relatively, are the same: sums depend on the order of their terms.
TOLERANCE = 1e-9


def matching(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``columns`` are among ``keys`` (``left_anti``: are not); NULL matches NULL."""
    other = keys.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(columns)])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__k{i}")) for i, c in enumerate(columns)])
    return df.join(other, same, how)


def with_changes(rows: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` after ``changes`` (at most one per key, as :func:`changed_rows` returns them)."""
    kept = matching(rows, changes, keys, "left_anti")
    return kept.unionByName(changes.where(F.col(CHANGE) != "deleted").select(*rows.columns))


def _same(old: Column, new: Column, numeric: bool) -> Column:
    equal = old.eqNullSafe(new)
    if not numeric:
        return equal
    close = F.abs(old - new) <= F.lit(TOLERANCE) * F.greatest(F.abs(old), F.abs(new))
    return equal | F.coalesce(close & ~F.isnan(old) & ~F.isnan(new), F.lit(False))


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Collection[str] = ()) -> DataFrame:
    """What turns ``old`` into ``new``: inserted and updated rows as in ``new``, deleted ones with their keys only.

    Both have the same columns and one row per key, where NULL equals NULL.
    ``ignore`` names columns whose changes alone do not count. The column
    CHANGE says what happened. The two sides meet in one grouping by key.
    """
    columns = new.columns
    sides = old.select(*columns, F.lit(True).alias("__old")).unionByName(new.withColumn("__old", F.lit(False)))
    row, before = F.struct(*columns), F.col("__old")
    met = sides.groupBy(*keys).agg(
        F.first(F.when(before, row), ignorenulls=True).alias("__before"),
        F.first(F.when(~before, row), ignorenulls=True).alias("__after"),
    )
    return _differences(met, new, keys, ignore)


def upsert_changes(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], place: Column, columns: Sequence[str], ignore: Collection[str] = ()
) -> DataFrame:
    """What an upsert of ``batch`` changes in ``stored``, as :func:`changed_rows` returns it.

    Of the rows of a key, the one with the greatest ``place`` (a struct of columns
    that both sides have) survives; of equals, that of the batch. ``stored`` has
    one row per key. Both sides meet in one grouping by key, to which every task
    sends its best row of a key only.
    """
    # a column that is a key or decides the place is not carried a second time
    deciding = batch.select(place.alias("p")).schema["p"].dataType.fieldNames()
    rest = [c for c in columns if c not in keys and c not in deciding]
    row = F.struct(place.alias("place"), *rest)
    sides = stored.withColumn("__new", F.lit(False)).unionByName(batch.withColumn("__new", F.lit(True)))
    met = sides.groupBy(*keys).agg(
        F.max(F.when(~F.col("__new"), row)).alias("__was"), F.max(F.when(F.col("__new"), row)).alias("__sent")
    )
    survives = F.col("__was").isNull() | (F.col("__sent.place") >= F.col("__was.place"))
    met = met.where(F.col("__sent").isNotNull() & survives)
    sides = []
    for side, name in (("__was", "__before"), ("__sent", "__after")):
        values = [F.col(f"{side}.{c}" if c in rest else f"{side}.place.{c}").alias(c) for c in columns if c not in keys]
        sides.append(F.when(F.col(side).isNotNull(), F.struct(*values)).alias(name))
    met = met.select(*keys, *sides)
    return _differences(met, batch.select(*columns), keys, ignore)


def _differences(met: DataFrame, rows: DataFrame, keys: Sequence[str], ignore: Collection[str]) -> DataFrame:
    """The changes between the structs ``__before`` and ``__after`` of each key; ``rows`` has their columns."""
    columns = rows.columns
    compared = [c for c in columns if c not in keys and c not in ignore]
    floating = {f.name for f in rows.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    same = reduce(
        lambda a, b: a & b,
        [_same(F.col("__before")[c], F.col("__after")[c], c in floating) for c in compared],
        F.lit(True),
    )
    change = (
        F.when(F.col("__before").isNull(), "inserted").when(F.col("__after").isNull(), "deleted").when(~same, "updated")
    )
    values = [F.col(c) if c in keys else F.col("__after")[c].alias(c) for c in columns]
    return met.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull()).select(*values, CHANGE)
