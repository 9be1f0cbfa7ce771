"""Scanning real folders: names with ^, + and spaces come back as written, and
the rows equal parsing the same bodies from a table.

Files and bodies are made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime

from marktide.session import fresh_folder
from marktide.sources.bulk import read_bulk_bars, read_bulk_folder
from marktide.sources.landing import landed_price_bars, read_price_folder

PRICE_FILES = {
    "landing/prices/^SPX_20240101_20240131.csv": "Date,Open,High,Low,Close,Volume\r\n2024-01-02,1,2,0.5,1.5,10\r\n",
    "landing/prices/A+B.US_20240101_20240131.csv": "Date,Open,High,Low,Close,Volume\n2024-01-02,1,2,0.5,1.5,10\nbad,x,,,,",
    "landing/prices/retry/ABCD-B.US_20240101_20240131.CSV": "date,open\n2024-01-03,1,1,1,1,1",
    "landing/prices/empty_20240101_20240131.csv": "",
}

BULK_FILES = {
    "bulk/eod/us/nasdaq stocks/1/aaa.us.txt": "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>\n"
    "aaa.us,D,20240102,000000,1,2,0.5,1.5,100,0\naaa.us,D,20240103,000000,1,2,0.5,n/a,1.5e6,0\n",
    "bulk/eod/us/nasdaq stocks/1/readme.md": "not bars",
}


def _write(root: str, files: dict[str, str]) -> None:
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(body)


def _local(folder: str) -> str:
    return folder[len("file:"):] if folder.startswith("file:") else folder


def test_price_folder_equals_table_parse(spark):
    root = _local(fresh_folder(spark, "folder-test"))
    _write(root, PRICE_FILES)
    scanned = read_price_folder(spark, root).drop("ingested_at")
    table = spark.createDataFrame(
        [(p, datetime(2024, 2, 1), b) for p, b in PRICE_FILES.items()], "path string, modified_at timestamp, body string"
    )
    expected = landed_price_bars(table)
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, expected.collect()))
    tickers = {r.ticker for r in scanned.collect()}
    assert tickers == {"^SPX", "A+B.US", ""}


def test_bulk_folder_equals_table_parse(spark):
    root = _local(fresh_folder(spark, "bulk-test"))
    _write(root, BULK_FILES)
    scanned = read_bulk_folder(spark, root)
    table = spark.createDataFrame(list(BULK_FILES.items()), "path string, body string")
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, read_bulk_bars(table).collect()))
    rows = sorted(scanned.collect(), key=lambda r: r.line_no)
    assert [r.ticker for r in rows] == ["AAA.US", "AAA.US"]
    assert rows[1].close is None and rows[1].volume is None
