"""Upsert laws: null-safe keys, idempotent reloads, batch boundaries do not matter.

Rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marktide.operators.upsert import upsert_null_safe, upsert_plain
from marktide.plans.bronze import merge_trades

KEYED = "k1 string, k2 int, v string"


def test_plain_upsert_adds_null_keys_again_and_null_safe_does_not(spark):
    target = spark.createDataFrame([("a", 1, "old"), (None, 2, "n"), ("b", None, "m")], KEYED)
    source = spark.createDataFrame([("a", 1, "new"), (None, 2, "n2"), ("b", None, "m2")], KEYED)
    plain = upsert_plain(target, source, ["k1", "k2"])
    safe = upsert_null_safe(target, source, ["k1", "k2"])
    assert plain.count() == 5
    assert sorted(map(tuple, safe.collect()), key=str) == sorted(map(tuple, source.collect()), key=str)


FEED = "trade_id string, version int, symbol string, side string, qty string, price string, trade_ts string, book string, received_at timestamp"


def _feed(spark):
    t0 = datetime(2024, 3, 1)
    rows = []
    for i in range(60):
        tid = None if i % 11 == 0 else f"T{i % 17}"
        ver = None if i % 13 == 0 else 1 + i % 3
        rows.append((tid, ver, "AAA.US" if i % 2 else "BBB.US", "BUY", str(i), f"{i}.00", "2024-02-01 10:00:00", "PROP",
                     t0 + timedelta(minutes=i % 20)))
    rows.append(rows[5])  # an exact repeat
    rows.append(("T3", 2, "ZZZ.US", "SELL", "9", "9.00", "2024-02-01 10:00:00", "PROP", t0 + timedelta(minutes=5)))
    return spark.createDataFrame(rows, FEED)


def _rows(df):
    cols = ["trade_id", "version", "symbol", "side", "qty", "price", "trade_ts", "book", "received_at"]
    return sorted(map(tuple, df.select(cols).collect()), key=str)


def test_trade_load_is_idempotent_and_batch_independent(spark):
    feed = _feed(spark)
    once = merge_trades(None, feed)
    twice = merge_trades(once, feed)
    assert _rows(once) == _rows(twice)
    cut = datetime(2024, 3, 1, 0, 10)
    first = merge_trades(None, feed.where(F.col("received_at") < cut))
    split = merge_trades(first, feed.where(F.col("received_at") >= cut))
    assert _rows(split) == _rows(once)
    # Replaying an earlier batch after a later one changes nothing.
    replay = merge_trades(split, feed.where(F.col("received_at") < cut))
    assert _rows(replay) == _rows(once)


def test_one_row_per_null_safe_key(spark):
    once = merge_trades(None, _feed(spark))
    keys = once.groupBy("trade_id", "version").count()
    assert keys.where("count > 1").count() == 0
