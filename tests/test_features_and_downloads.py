"""Price features and the download plan on small rows made up for the tests."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta

import pytest

from marktide.plans.features import PRICE_FEATURES, build_price_features, price_features
from marktide.plans.intake import download_plan
from marktide.session import fresh_folder
from marktide.sources.tables import Lakehouse

BARS = "symbol string, date date, close double, volume bigint"


def test_features_wait_for_full_windows(spark):
    first = date(2022, 1, 1)
    closes = [100 + (i * 37) % 23 for i in range(260)]
    rows = [("A", first + timedelta(days=3 * i), float(c), None if i == 30 else i) for i, c in enumerate(closes)]
    rows += [("A", first + timedelta(days=1), 0.0, 1), ("A", first + timedelta(days=2), float("nan"), 1), ("", first, 5.0, 1), ("B", first, 5.0, 1)]
    found = {(r["symbol"], r["date"]): r for r in price_features(spark.createDataFrame(rows, BARS)).collect()}
    assert len(found) == 261
    moves = [b / a - 1 for a, b in zip(closes, closes[1:])]
    for i in (0, 1, 19, 20, 48, 49, 50, 51, 250, 251, 259):
        row = found["A", first + timedelta(days=3 * i)]
        expected = [
            moves[i - 1] if i else None,
            statistics.stdev(moves[i - 20 : i]) if i >= 20 else None,
            statistics.fmean(closes[i - 49 : i + 1]) if i >= 49 else None,
            closes[i] / max(closes[i - 251 : i + 1]) - 1 if i >= 251 else None,
            i / statistics.fmean(range(i - 20, i)) if i >= 20 and not i - 20 <= 30 <= i else None,
        ]
        assert list(row)[3:] == [pytest.approx(x) if x is not None else None for x in expected], i


def test_feature_table_is_described(spark):
    lake = Lakehouse(spark, fresh_folder(spark, "test"), register=False, new=True)
    build_price_features(lake, spark.createDataFrame([("A", date(2024, 1, 2), 1.0, 1)], BARS))
    assert all(table and column for _, _, table, column in lake.describe(PRICE_FEATURES))


def test_plan_covers_every_gap_once(spark):
    good, bad = "Date,Open\n", "No data"
    files = [
        ("p/A.US_20240101_20240110.csv", good),
        ("p/A.US_20240103_20240105.csv", good),  # inside the first
        ("p/A.US_20240112_20240115.csv", bad),
        ("p/retry/A.US_20240112_20240115.csv", bad),
        ("p/A.US_20240114_20240120.csv", good),
        ("p/A.US_20240230_20240301.csv", good),  # no such day
        ("p/A.US_20240501_20240401.csv", good),  # ends before it begins
        ("p/B.US_20240101_20240131.csv", bad),
        ("p/C.US_20240101_20240131.csv", good),
        ("p/E.US_20240101_20240201.csv", good),
    ]
    landed = spark.createDataFrame([(p, datetime(2024, 3, 1), b) for p, b in files], "path string, modified_at timestamp, body string")
    tickers = spark.createDataFrame([("A.US",), ("B.US",), ("D.US",), ("E.US",)], "ticker string")
    plan = {tuple(r) for r in download_plan(tickers, landed).collect()}
    assert plan == {
        ("A.US", date(2024, 1, 11), date(2024, 1, 13), 2),
        ("A.US", date(2024, 1, 21), date(2024, 2, 1), 0),
        ("B.US", date(2024, 1, 1), date(2024, 2, 1), 1),
        ("D.US", date(2023, 11, 3), date(2024, 2, 1), 0),
    }
    done = [(f"p/{t}_{a:%Y%m%d}_{b:%Y%m%d}.csv", datetime(2024, 3, 2), good) for t, a, b, _ in plan]
    assert download_plan(tickers, landed.union(spark.createDataFrame(done, landed.schema))).count() == 0
