"""Snapshot tables: a failed write is invisible, compaction keeps every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marktide.session import fresh_folder
from marktide.sources.tables import Lakehouse


def test_failed_write_leaves_table_unchanged_and_new_session_view_agrees(spark):
    lake = Lakehouse(spark, fresh_folder(spark, "tables-test"), new=True)
    lake.replace(spark.range(10).withColumnRenamed("id", "n"), "silver.things", "Things.", {"n": "A number."})
    broken = spark.range(10).select(F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("n"))
    with pytest.raises(Exception):
        lake.replace(broken, "silver.things")
    assert lake.read("silver.things").count() == 10
    reopened = Lakehouse(spark, lake.root)
    assert reopened.read("silver.things").count() == 10
    assert spark.table("silver.things").schema["n"].metadata.get("comment") == "A number."


def test_compaction_keeps_rows(spark):
    lake = Lakehouse(spark, fresh_folder(spark, "tables-test"), new=True)
    lake.replace(spark.range(1000).repartition(12), "gold.things")
    before = sorted(r[0] for r in lake.read("gold.things").collect())
    counts = lake.compact("gold.things", target_file_bytes=1 << 20)
    assert counts["rows_before"] == counts["rows_after"] == 1000
    assert 1 <= counts["files_after"] <= counts["files_before"] == 12
    assert sorted(r[0] for r in lake.read("gold.things").collect()) == before


def test_spark_written_commit_log(spark):
    """Storage pyarrow cannot open falls back to a commit log written by Spark."""
    root = fresh_folder(spark, "tables-test")
    lake = Lakehouse(spark, root, new=True)
    lake._fs = None
    lake.replace(spark.range(3), "bronze.things")
    lake.replace(spark.range(5), "bronze.things")
    reopened = Lakehouse(spark, root)
    reopened._fs = None
    reopened.refresh()
    assert reopened.snapshot("bronze.things").version == 2
    assert reopened.read("bronze.things").count() == 5


def test_listing_finds_newest_commit_of_each_table(spark):
    root = fresh_folder(spark, "tables-test")
    lake = Lakehouse(spark, root, new=True)
    for n in (1, 2, 3):
        lake.replace(spark.range(n), "gold.a")
    lake.replace(spark.range(7), "silver.b")
    reopened = Lakehouse(spark, root)
    assert reopened.snapshot("gold.a").version == 3 and reopened.read("gold.a").count() == 3
    assert reopened.snapshot("silver.b").version == 1 and reopened.read("silver.b").count() == 7
    assert reopened.snapshot("silver.c") is None


def test_partition_commits_replace_only_named_partitions(spark):
    from datetime import date

    lake = Lakehouse(spark, fresh_folder(spark, "tables-test"), new=True)
    rows = [(i, date(2024, 1, 1 + i % 3) if i % 4 else None) for i in range(12)]
    df = spark.createDataFrame(rows, "id int, trade_date date")
    lake.commit_partitions(df, "silver.parts", "trade_date")
    assert sorted(map(tuple, lake.read("silver.parts").collect()), key=str) == sorted(rows, key=str)
    # Rewrite two partitions (one of them the NULL partition) with new rows.
    new = spark.createDataFrame([(100, date(2024, 1, 2)), (101, None)], "id int, trade_date date")
    lake.commit_partitions(new, "silver.parts", "trade_date", [date(2024, 1, 2), None])
    got = sorted(map(tuple, lake.read("silver.parts").collect()), key=str)
    keep = [r for r in rows if r[1] not in (date(2024, 1, 2), None)]
    assert got == sorted(keep + [(100, date(2024, 1, 2)), (101, None)], key=str)
    assert lake.read("silver.parts").columns == ["id", "trade_date"]
    reopened = Lakehouse(spark, lake.root)
    assert sorted(map(tuple, reopened.read("silver.parts").collect()), key=str) == got


def test_compacting_a_partitioned_table_keeps_rows(spark):
    from datetime import date

    lake = Lakehouse(spark, fresh_folder(spark, "tables-test"), new=True)
    rows = [(i, date(2024, 2, 1 + i % 5)) for i in range(40)]
    lake.commit_partitions(spark.createDataFrame(rows, "id int, trade_date date"), "gold.parts", "trade_date")
    lake.commit_partitions(
        spark.createDataFrame([(99, date(2024, 2, 2))], "id int, trade_date date"), "gold.parts", "trade_date",
        [date(2024, 2, 2)],
    )
    expected = sorted([r for r in rows if r[1] != date(2024, 2, 2)] + [(99, date(2024, 2, 2))])
    counts = lake.compact("gold.parts", target_file_bytes=1 << 20)
    assert counts["rows_before"] == counts["rows_after"] == len(expected)
    assert sorted(map(tuple, lake.read("gold.parts").collect())) == expected


def test_compaction_keeps_column_comments_and_partitions(spark):
    lake = Lakehouse(spark, fresh_folder(spark, "tables-test"), new=True)
    rows = spark.range(20).select("id", (F.col("id") % 3).alias("part"))
    lake.replace(rows, "gold.plain", "Things.", {"id": "A number."})
    lake.commit_partitions(rows, "gold.parted", "part", None, "Things.", {"id": "A number."})
    for name in ("gold.plain", "gold.parted"):
        lake.compact(name)
        assert lake.read(name).schema["id"].metadata.get("comment") == "A number."
    assert lake.partitioned_by("gold.parted") == "part"


def test_a_failed_listing_is_not_an_empty_store(spark, monkeypatch):

    root = fresh_folder(spark, "tables-test")
    Lakehouse(spark, root, new=True).replace(spark.range(3), "gold.things")

    def fail(*_):
        raise OSError("storage is away")

    lake = Lakehouse(spark, root)
    lake._fs = (type("Away", (), {"get_file_info": fail})(), lake._fs[1])
    with pytest.raises(OSError):
        lake.exists("gold.things")
