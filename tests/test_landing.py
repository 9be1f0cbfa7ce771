"""Landed price files: parsing, names, screening and the newest-download rule.

File bodies are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

from marktide.plans.bronze import merge_prices
from marktide.sources.landing import landed_price_bars, screen_landing

SCHEMA = "path string, modified_at timestamp, body string"
T0 = datetime(2024, 1, 10)


def files(spark, rows):
    return spark.createDataFrame([(p, T0, b) for p, b in rows], SCHEMA)


def test_fields_bind_by_position_and_bad_fields_become_null(spark):
    body = (
        "Date,Close,High,Low,Open,Volume\r\n"  # swapped header names: values keep their order
        "2024-01-03,x,2,0.5,1.5,10\r\n"
        "bad,1,2,0.5,1.5,10\r\n"
        "2024-01-04,1,2,0.5,1.5\r\n"
        "2024-01-05,1,2,0.5,1.5,10.5\r\n"
        "\r\n"
        "2024-1-8,NaN,2,0.5,1.5,1e6"
    )
    rows = landed_price_bars(files(spark, [("landing/prices/AAA.US_20240101_20240131.csv", body)])).collect()
    by_line = {r.line_no: r for r in rows}
    assert sorted(by_line) == [2, 3, 4, 5, 7]
    assert by_line[2].open is None and by_line[2].high == 2.0 and by_line[2].volume == 10
    assert by_line[3].date is None and by_line[3].close == 1.5
    assert by_line[4].volume is None
    assert by_line[5].volume is None
    assert by_line[7].date == date(2024, 1, 8) and by_line[7].open != by_line[7].open
    assert {r.ticker for r in rows} == {"AAA.US"}


def test_ticker_from_name(spark):
    names = {
        "landing/prices/^SPX_20240101_20240131.csv": "^SPX",
        "landing/prices/retry/ABCD-B.US_20240101_20240131.csv": "ABCD-B.US",
        "landing/prices/ABCD.US_20240105.csv": "",
        "landing/prices/ABCD.US_20240105_latest.csv": "",
        "landing/prices/ABCD.US_2023-10-08_2024-01-05.csv": "",
        "landing/prices/ABCD.US_20240101_20240131.CSV": "",
        "odd.csv": "",
    }
    df = files(spark, [(p, "Date\n2024-01-02,1,1,1,1,1") for p in names])
    got = {r.source_file: r.ticker for r in landed_price_bars(df).collect()}
    assert got == names


def test_screen_statuses(spark):
    rows = [
        ("a/empty.csv", ""),
        ("a/blank.csv", "  \n \r\n"),
        ("a/nodata.csv", "No data"),
        ("a/header.csv", "Date,Open,High,Low,Close,Volume\n"),
        ("a/lower.csv", "\n  date,open\n2024-01-02,1"),
        ("a/ünï.csv", "Date\n"),
    ]
    got = {r.path: (r.status, r.bytes, r.file_name) for r in screen_landing(files(spark, rows)).collect()}
    assert got["a/empty.csv"][0] == "empty"
    assert got["a/blank.csv"][0] == "empty"
    assert got["a/nodata.csv"][0] == "not_csv"
    assert got["a/header.csv"][0] == "ok"
    assert got["a/lower.csv"][0] == "ok"
    assert got["a/ünï.csv"] == ("ok", 5, "ünï.csv")


def test_newest_window_wins_and_reload_is_stable(spark):
    older = ("landing/prices/AAA.US_20231101_20240131.csv", "Date\n2024-01-02,1,1,1,10,1\n2024-01-03,1,1,1,11,1")
    newer = ("landing/prices/AAA.US_20231201_20240228.csv", "Date\n2024-01-03,1,1,1,12,1\n2024-02-01,1,1,1,13,1")
    off = ("landing/prices/zzz/AAA.US_20240301.csv", "Date\n2024-01-03,1,1,1,99,1")
    bars = landed_price_bars(files(spark, [older, newer, off]))
    full = merge_prices(None, bars)
    closes = {(r.ticker, r.date): r.close for r in full.collect()}
    assert closes[("AAA.US", date(2024, 1, 2))] == 10
    assert closes[("AAA.US", date(2024, 1, 3))] == 12
    assert closes[("AAA.US", date(2024, 2, 1))] == 13
    # Reloading only the older file after a full load changes nothing but the stamp.
    again = merge_prices(full, landed_price_bars(files(spark, [older])))
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", "source_file"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, full.select(cols).collect()))


def test_null_dates_of_a_ticker_form_one_key(spark):
    a = ("landing/prices/AAA.US_20240101_20240131.csv", "Date\nbad,1,1,1,1,1\nworse,2,2,2,2,2")
    out = merge_prices(None, landed_price_bars(files(spark, [a]))).collect()
    assert len(out) == 1 and out[0].close == 2.0
    twice = merge_prices(merge_prices(None, landed_price_bars(files(spark, [a]))), landed_price_bars(files(spark, [a])))
    assert twice.count() == 1
