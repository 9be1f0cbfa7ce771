"""Session settings the pipeline relies on, and where its working tables live."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job of the pipeline expects. UTC makes trade dates and
#: timestamp parsing independent of the machine; adaptive execution lets Spark
#: turn joins with small sides into broadcasts after measuring them and split
#: skewed shuffle partitions. Tasks read 16 MB, from files or from a shuffle: the
#: tables compress well, and the rows of a task are sorted, which must fit in memory
#: however large the inputs are.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "marktide", **extra: str) -> SparkSession:
    """Create or reuse a session with the pipeline's settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_session(spark: SparkSession) -> None:
    """Apply the runtime settings of SESSION_SETTINGS to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Working tables and stream progress go there, so every executor and a
    restarted driver can see them. A machine-local fallback is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/marktide/{purpose}-{uuid.uuid4().hex[:12]}"
