"""Trade history, rule trials, correlations and bulk loads on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from marktide.plans.bulk_load import load_bulk_history
from marktide.plans.bronze import load_bronze_prices, load_bronze_trades
from marktide.plans.history import clean_trade_history
from marktide.plans.trials import trial_stricter_rules

FEED = "trade_id string, version int, symbol string, side string, qty string, price string, trade_ts string, book string, received_at timestamp"


def message(trade_id, version, price, day, qty="10", symbol="A.US", ts="2024-01-03"):
    return (trade_id, version, symbol, "BUY", qty, price, ts, "b", datetime(2024, 2, day))


def tickers(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "ticker string")


def test_history_falls_back_and_returns(spark):
    feed = [
        message("t", 1, "5", 1),
        message("t", 1, "5", 2),  # a repeat begins nothing
        message("t", 2, "6", 3),
        message("t", 2, "x", 4),  # version 2 is spoiled: version 1 holds again
        message("t", 1, "-1", 5),  # now none does
        message("t", 3, "7", 7),
        message("t", 1, "8", 8),  # valid again, but outdated
        message("u", 1, "NaN", 1),
        message("u", 1, "NaN", 2),
        message("", 1, "5", 1),
        message(None, 1, "5", 1),
        message("w", 1, "5", 1, symbol="Z.US"),
    ]
    found = clean_trade_history(spark.createDataFrame(feed, FEED), tickers(spark, "A.US"))
    rows = sorted((r["trade_id"], r["known_from"].day, r["known_to"] and r["known_to"].day, r["version"]) for r in found.collect())
    assert rows == [("t", 1, 3, 1), ("t", 3, 4, 2), ("t", 4, 5, 1), ("t", 7, None, 3), ("u", 1, None, 1)]


def test_history_of_an_id_that_many_trades_share(spark):
    # messages made up for the test, all under one placeholder id
    random, start = np.random.default_rng(3), datetime(2024, 2, 1)
    sent = {(int(v), int(m)): str(p) for v, m, p in zip(random.integers(1, 6, 150), random.integers(0, 90, 150), random.integers(-2, 4, 150))}
    feed = [("N/A", v, "A.US", "BUY", "10", p, "2024-01-03", "b", start + timedelta(hours=m)) for (v, m), p in sent.items()]
    expected, before = [], None
    for moment in sorted({m for _, m in sent}):
        latest = {v: int(p) for (v, m), p in sorted(sent.items(), key=lambda s: s[0][1]) if m <= moment}
        state = max(((v, float(p)) for v, p in latest.items() if p > 0), default=None)
        if state != before:
            expected.append((moment, state))
        before = state
    found = clean_trade_history(spark.createDataFrame(feed, FEED), tickers(spark, "A.US"))
    rows = sorted(((r["known_from"] - start) // timedelta(hours=1), (r["version"], r["price"])) for r in found.collect())
    assert rows == [(m, s) for m, s in expected if s is not None]
    # the only join is that with the tickers: messages and moments of an id are not paired
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
