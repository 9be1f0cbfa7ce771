"""Lots, intraday marks, daily profit, value at risk and repairs on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest

from marktide.operators.carry import carry_forward, running_total
from marktide.plans.intraday import hourly_bars, intraday_marks
from marktide.plans.lots import fifo_trade_lots
from marktide.plans.repair import repair_quarantined_trades
from marktide.plans.risk import book_value_at_risk, daily_book_pnl
from tests.conftest import data_dir

CLEAN = "trade_id string, book string, symbol string, side string, qty bigint, price double, trade_ts timestamp, trade_date date"
NOON = datetime(2024, 1, 2, 12)


def _trade(i, book, symbol, side, qty, price, at):
    return (i, book, symbol, side, qty, price, at, at.date() if at else None)


def test_carrying_over_slices(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", None]), i // 7, i, draw.choice([None, None, i]), draw.randrange(5)) for i in range(90)]
    frame = spark.createDataFrame(rows, "k string, day int, at int, v int, n int")
    last: dict = {}
    total: dict = {}
    expected = []
    for k, _, at, v, n in rows:
        last[k] = v if v is not None else last.get(k)
        expected.append((at, last[k], total.get(k, 0)))
        total[k] = total.get(k, 0) + n
    carried = carry_forward(running_total(frame, ["k"], "day", ["at"], "n", "before"), ["k"], "day", ["at"], ["v"])
    assert sorted(tuple(r) for r in carried.select("at", "v", "before").collect()) == expected


def _joins(df) -> list[str]:
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in lines if "Join " in line]


def test_rows_are_not_joined_with_what_is_carried(spark):
    frame = spark.createDataFrame([("a", 1, 1, 1)], "k string, day int, at int, v int")
    assert _joins(running_total(frame, ["k"], "day", ["at"], "v", "before")) == []
    assert _joins(carry_forward(frame, ["k"], "day", ["at"], ["v"])) == []
    # only the few groups that are cut into stretches are sent to all trades
    lots = _joins(fifo_trade_lots(spark.createDataFrame([], CLEAN)))
    assert all("broadcast" in join for join in lots)


def test_next_value_comes_from_the_next_slice_that_has_rows(spark):
    frame = spark.createDataFrame([(None, 1, 1), (None, 1, 3), (None, 4, 9), ("b", 1, 5)], "k string, slice int, at int")
    found = carry_forward(frame, ["k"], "slice", ["at"], [], following=("at", "until"))
    assert {r["at"]: r["until"] for r in found.collect()} == {1: 3, 3: 9, 9: None, 5: None}


def _unit_by_unit(trades):
    """Each unit bought and sold on its own, in order."""
    found: dict = {}
    for group in {(t[1], t[2]) for t in trades}:
        lines = {"BUY": [], "SELL": []}
        for t in sorted((t for t in trades if (t[1], t[2]) == group), key=lambda t: (t[6], t[0])):
            lines[t[3]] += [t[0]] * t[4]
        for k in range(max(map(len, lines.values()))):
            pair = tuple(line[k] if k < len(line) else None for line in lines.values())
            found[(*group, *pair)] = found.get((*group, *pair), 0) + 1
    return found


@pytest.mark.parametrize("slice_trades", [200_000, 3])
def test_lots_equal_a_match_of_single_units(spark, slice_trades):
    draw = random.Random(4)
    trades = [
        _trade(f"t{i:03}", draw.choice(["x", None]), "HOT", draw.choice(["BUY", "SELL"]), draw.randrange(1, 9), 10.0 + i,
               NOON + timedelta(hours=draw.randrange(200)))
        for i in range(80)
    ]
    trades += [_trade("only", "x", "BUYS", "BUY", 5, 1.0, NOON), _trade("same", "x", "BUYS", "BUY", 5, 1.0, NOON)]
    odd = [("n1", "x", "HOT", "BUY", None, 1.0, NOON, None), ("n2", "x", "HOT", "BUY", 1, 1.0, None, None)]
    lots = fifo_trade_lots(spark.createDataFrame([*trades, *odd], CLEAN), slice_trades).collect()
    assert {(r["book"], r["symbol"], r["buy_trade_id"], r["sell_trade_id"]): r["qty"] for r in lots} == _unit_by_unit(trades)
    by_id = {t[0]: t for t in trades}
    for r in lots:
        buy, sell = by_id.get(r["buy_trade_id"]), by_id.get(r["sell_trade_id"])
        assert r["opened_at"] == min(t[6] for t in (buy, sell) if t)
        if buy and sell:
            assert r["closed_at"] == max(buy[6], sell[6]) and r["realized_pnl"] == (sell[5] - buy[5]) * r["qty"]
        else:
            assert r["closed_at"] is None and r["realized_pnl"] is None


def test_marks_come_from_strictly_earlier_bars(spark):
    head = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>\n"
    lines = [
        "a.us,60,20240101,170000,1,1,1,5,1,0",
        "A.US,60,20240102,100000,1,1,1,6,1,0",
        "A.US,60,20240102,110000,1,1,1,7,1,0",
        "A.US,60,20240102,110000,1,1,1,n/a,1,0",  # the later line wins, and has no close
        "A.US,60,20240102,90000,1,1,1,8,1,0",
        "A.US,60,20240102,250000,1,1,1,8,1,0",
        "A.US,D,20240102,103000,1,1,1,9,1,0",
    ]
    files = spark.createDataFrame([("1/a.txt", head + "\n".join(lines)), ("1/b.txt", "")], "path string, body string")
    trades = [
        _trade("exact", "x", "A.US", "SELL", 2, 4.0, datetime(2024, 1, 2, 10)),
        _trade("later", "x", "A.US", "BUY", 2, 4.0, datetime(2024, 1, 5, 10)),
        _trade("early", "x", "A.US", "BUY", 2, 4.0, datetime(2024, 1, 1, 9)),
        _trade("untimed", None, "A.US", "BUY", 2, 4.0, None),
        _trade("other", "x", "B.US", "BUY", 2, 4.0, NOON),
    ]
    found = {r["trade_id"]: r for r in intraday_marks(spark.createDataFrame(trades, CLEAN), hourly_bars(files)).collect()}
    assert len(found) == 5
    assert (found["exact"]["bar_ts"], found["exact"]["bar_close"], found["exact"]["pnl"]) == (datetime(2024, 1, 1, 17), 5.0, -2.0)
    assert (found["later"]["bar_ts"], found["later"]["pnl"]) == (datetime(2024, 1, 2, 10), 4.0)
    assert all(found[i]["bar_ts"] is None and found[i]["pnl"] is None for i in ("early", "untimed", "other"))


BARS = "symbol string, date date, close double"


def test_daily_profit_of_new_and_carried_trades(spark):
    bars = [("A", date(2024, 1, 2), 10.0), ("A", date(2024, 1, 4), 12.0), ("B", date(2024, 1, 3), 5.0), ("B", date(2024, 1, 5), math.nan)]
    trades = [
        _trade("1", "x", "A", "BUY", 10, 9.0, datetime(2024, 1, 2, 9)),
        _trade("2", "x", "B", "SELL", 4, 7.0, datetime(2024, 1, 2, 9)),  # no close until the next day
        _trade("3", "x", "A", "SELL", 10, 11.0, datetime(2024, 1, 4, 9)),
        _trade("4", None, "A", "BUY", 1, 11.0, datetime(2024, 1, 3, 9)),
        _trade("5", "late", "A", "BUY", 1, 11.0, datetime(2024, 1, 6, 9)),
        _trade("6", "x", "A", "BUY", 1, math.inf, datetime(2024, 1, 2, 9)),
    ]
    found = daily_book_pnl(spark.createDataFrame(trades, CLEAN), spark.createDataFrame(bars, BARS)).collect()
    rows = {(r["book"], r["market_day"].day): tuple(r)[2:] for r in found}
    assert rows == {
        ("x", 2): (10.0, 0.0, 10.0, 10.0),
        ("x", 3): (0.0, 8.0, 8.0, 18.0),
        ("x", 4): (-10.0, 20.0, 10.0, 28.0),
        (None, 3): (-1.0, 0.0, -1.0, -1.0),
        (None, 4): (0.0, 2.0, 2.0, 1.0),
    }


def test_value_at_risk_is_the_kth_largest_loss(spark):
    first = date(2023, 1, 1)
    closes = [100.0]
    for i in range(1, 261):
        closes.append(closes[-1] * (1 + (i % 17 - 8) / 100))
    bars = [("A", first + timedelta(days=i), c) for i, c in enumerate(closes)] + [("B", first + timedelta(days=300), 3.0)]
    positions = [("x", "A", 10), ("x", "B", 1), (None, "A", -1), ("still", "B", 7), ("gone", "C", 7), ("none", "A", None)]
    frame = spark.createDataFrame(positions, "book string, symbol string, net_qty bigint")
    found = {r["book"]: r for r in book_value_at_risk(frame, spark.createDataFrame(bars, BARS)).collect()}
    assert set(found) == {"x", None, "still"}
    moves = [(b / a - 1, i) for i, (a, b) in enumerate(zip(closes, closes[1:]), 1)][-249:] + [(0.0, 300)]
    for book, qty in (("x", 10), (None, -1)):
        losses = sorted(((-qty * closes[-1] * m, -i) for m, i in moves), reverse=True)
        assert found[book]["scenarios"] == 250
        assert found[book]["var_99"] == pytest.approx(losses[2][0]) and found[book]["worst_loss"] == pytest.approx(losses[0][0])
    assert found["still"]["worst_loss"] == 0 and found["still"]["worst_day"] == first + timedelta(days=12)
    single = spark.createDataFrame(bars[:1], BARS)
    assert [tuple(r)[1:] for r in book_value_at_risk(frame.where("book = 'x'"), single).collect()] == [(0, None, None, None)]


def test_tidied_trades_are_ready_for_reentry(spark):
    # deliberately corrupted text
    rows = [
        (" T1", 2, "A.US", "buy", "1,000", "1,250.00", "2024-01-02 10:00:00 ", "b", "invalid_side"),
        ("T2\n", 1, " a.us", "SELL", "5", None, None, "b", "unknown_symbol"),
        ("T3", 1, "a.us", "SELL", "10,00", "1", None, "b", "non_numeric_qty"),
        (" ", 1, "A.US", "SELL", "5", "1", None, "b", "unknown_symbol"),
        ("T4", 1, "low", " Sell", "5", "1", None, None, "invalid_side"),
        (None, 1, "A.US", "BUY", "5", "1", None, None, "null_or_empty_trade_id"),
    ]
    schema = "trade_id string, version int, symbol string, side string, qty string, price string, trade_ts string, book string, rejection_reason string"
    known = spark.createDataFrame([("A.US",), ("low",)], "ticker string")
    clean = spark.createDataFrame([("T1", 1), ("T2", 3)], "trade_id string, version int")
    found = {r["mended_trade_id"]: r for r in repair_quarantined_trades(spark.createDataFrame(rows, schema), known, clean).collect()}
    assert {i: r["status"] for i, r in found.items()} == {"T1": "newer", "T2": "outdated", "T4": "new"}
    assert tuple(found["T1"])[:8] == (" T1", 2, "T1", "A.US", "BUY", 1000, 1250.0, datetime(2024, 1, 2, 10))
    assert found["T2"]["symbol"] == "A.US" and found["T4"]["symbol"] == "low"
