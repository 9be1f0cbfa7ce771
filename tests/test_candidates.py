"""Upserts that only add files, and upserts found in one grouping; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from marktide.plans.bronze import load_bronze_trades, merge_trades, trade_changes
from marktide.session import fresh_folder

FEED = "trade_id string, version int, symbol string, side string, qty string, price string, trade_ts string, book string, received_at timestamp"
AT = datetime(2024, 3, 1)


def message(trade_id, version, price, day):
    return (trade_id, version, "A.US", "BUY", "10", price, "2024-01-03", "b", datetime(2024, 2, day))


def test_an_upsert_shuffles_both_sides_once(spark):
    path = f"{fresh_folder(spark, 'test')}/trades"
    merge_trades(None, spark.createDataFrame([message("a", 1, "5", 2)], FEED)).write.parquet(path)
    changes = trade_changes(spark.read.parquet(path), spark.createDataFrame([message("a", 1, "6", 3), message("c", 1, "1", 1)], FEED))
    assert {(r["trade_id"], r["price"], r["__change"]) for r in changes.collect()} == {("a", "6", "updated"), ("c", "1", "inserted")}
    assert changes._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_an_upsert_carries_no_key_or_deciding_column_twice(spark):
    batch = spark.createDataFrame([message("a", 1, "6", 3)], FEED)
    plan = trade_changes(merge_trades(None, batch), batch)._jdf.queryExecution().analyzed().toString()
    assert "struct(trade_id" not in plan and "struct(received_at" in plan
