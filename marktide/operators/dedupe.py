"""Top-1 row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order``; NULL keys group together.

    Written as ``row_number() = 1`` so Catalyst plans a partial top-1 on each
    map task before the shuffle (``WindowGroupLimit``): a hot key is reduced to
    one row per task before it is exchanged, so it cannot swamp one reducer.
    ``order`` should be total, or the survivor among ties is arbitrary.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
