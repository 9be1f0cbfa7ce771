"""How much the loads move: rows shuffled and bytes written, not only what they return."""

from __future__ import annotations

from datetime import datetime, timezone
from marktide.sources.inputs import spread

SENT = datetime(2024, 1, 2, 9, tzinfo=timezone.utc)


def test_scan_that_keeps_most_cores_busy_is_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
