"""The service's raw inputs as Spark tables.

A data folder holds one Parquet dataset per input: ``landed_files`` (price
files as they landed, with their text), ``trade_feed`` (raw trade messages),
``watchlist`` (requested symbols), ``bulk_files`` (bulk history dump),
``intraday_files`` (hourly bars) and ``run_metrics`` (audit log of earlier runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_NAMES = ("landed_files", "trade_feed", "watchlist", "bulk_files", "intraday_files", "run_metrics")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw input of a data folder, spread over the cluster's cores."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan that would leave more than half of the cluster's cores idle.

    Parquet splits at row groups, so one large row group is read by a single
    task, and everything up to the first shuffle (parsing, casting, partial
    aggregation) would run there. Spark packs many files into about as many
    partitions as there are cores, often a few less. Such a scan is returned
    unchanged: sorting and shuffling all its rows would cost more than it gains.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 >= cores:
        return df
    return df.repartition(cores)
