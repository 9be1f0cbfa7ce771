"""Gold layer: mark-to-market P&L per trade and positions per book and symbol."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marktide.functions.trading import mark_to_market, signed_qty
from marktide.operators.asof import asof_join
from marktide.plans.bronze import as_time
from marktide.plans.layout import COLUMN_COMMENTS, GOLD_PNL, GOLD_POSITIONS, SILVER_CLEAN, SILVER_PRICES, TABLE_COMMENTS
from marktide.sources.tables import Lakehouse

PNL_COLUMNS = (
    "trade_id", "book", "symbol", "side", "qty", "trade_price", "trade_date",
    "close_date", "close_price", "signed_qty", "pnl",
)
POSITION_COLUMNS = ("book", "symbol", "net_qty", "gross_qty", "avg_price", "trade_count")


def _stamp(at: datetime | Column | None) -> Column:
    return at if isinstance(at, Column) else as_time(at)


def daily_pnl(clean: DataFrame, prices: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Mark each clean trade at the latest close of its symbol on or before its trade date.

    One row per clean trade, not a daily series; no staleness limit, so a
    Saturday trade uses Friday's close. Trades with no earlier bar, or no
    trade date, keep NULL close_date, close_price and pnl.
    """
    marked = asof_join(
        clean, prices, by="symbol", left_on="trade_date", right_on="date",
        right_cols={"date": "close_date", "close": "close_price"},
    )
    signed = signed_qty("side", "qty")
    return marked.select(
        "trade_id", "book", "symbol", "side", "qty",
        F.col("price").alias("trade_price"),
        "trade_date", "close_date", "close_price",
        signed.alias("signed_qty"),
        mark_to_market(F.col("close_price"), F.col("price"), signed).alias("pnl"),
        _stamp(at).alias("processed_at"),
    )


def book_positions(clean: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Net and gross quantity, volume-weighted price and trade count per (book, symbol).

    avg_price = sum(qty * price) / sum(qty) over buys and sells together; a
    NULL price still adds its qty to the divisor. NULL when sum(qty) is 0 or
    NULL. A quantity beyond 64 bits is NULL rather than an error. Aggregated partially on each task before the shuffle.
    """
    qty = F.col("qty")
    return clean.groupBy("book", "symbol").agg(
        F.try_sum(signed_qty("side", "qty")).alias("net_qty"),
        F.try_sum(qty).alias("gross_qty"),
        F.try_divide(F.sum(qty * F.col("price")), F.try_sum(qty).cast("double")).alias("avg_price"),
        F.count(F.lit(1)).alias("trade_count"),
    ).withColumn("processed_at", _stamp(at))


def _count() -> Column:
    return F.count(F.lit(1)).alias("rows")


def build_gold(lake: Lakehouse, at: datetime | None = None) -> dict[str, int]:
    """Write P&L and positions from silver; return the layer metrics."""
    obs = {k: Observation(k) for k in ("clean", "pnl", "positions")}
    clean = lake.read(SILVER_CLEAN)
    prices = lake.read(SILVER_PRICES)
    pnl = daily_pnl(clean.observe(obs["clean"], _count()), prices, at).observe(obs["pnl"], _count())
    lake.replace(pnl, GOLD_PNL, TABLE_COMMENTS[GOLD_PNL], COLUMN_COMMENTS[GOLD_PNL])
    positions = book_positions(lake.read(SILVER_CLEAN), at).observe(obs["positions"], _count())
    lake.replace(positions, GOLD_POSITIONS, TABLE_COMMENTS[GOLD_POSITIONS], COLUMN_COMMENTS[GOLD_POSITIONS])
    n = {k: o.get["rows"] for k, o in obs.items()}
    return {"rows_in": n["clean"], "rows_out": n["pnl"] + n["positions"], "rejects": 0, "duplicates": 0}


# --- DuckDB statements -----------------------------------------

# P&L rows by DuckDB's own as-of join, an independent algorithm.
DAILY_PNL_STAGE = (
    "daily_pnl",
    """
SELECT c.trade_id, c.book, c.symbol, c.side, c.qty, c.price AS trade_price, c.trade_date,
       p.date AS close_date, p.close AS close_price,
       CASE WHEN c.side = 'BUY' THEN c.qty ELSE -c.qty END AS signed_qty,
       (p.close - c.price) * CAST(CASE WHEN c.side = 'BUY' THEN c.qty ELSE -c.qty END AS DOUBLE) AS pnl
FROM clean_trades c
ASOF LEFT JOIN silver_prices p ON c.symbol = p.symbol AND c.trade_date >= p.date
""",
)

BOOK_POSITIONS_STAGE = (
    "book_positions",
    """
SELECT book, symbol,
       CAST(sum(CASE WHEN side = 'BUY' THEN qty ELSE -qty END) AS BIGINT) AS net_qty,
       CAST(sum(qty) AS BIGINT) AS gross_qty,
       sum(qty * price) / nullif(CAST(sum(qty) AS DOUBLE), 0) AS avg_price,
       count(*) AS trade_count
FROM clean_trades
GROUP BY book, symbol
""",
)


def gold_chain(final: str, extra: tuple[tuple[str, str], ...] = ()) -> str:
    """DuckDB statement over the whole chain up to gold, then ``final``."""
    from marktide.plans.silver import silver_chain

    return silver_chain(final, (DAILY_PNL_STAGE, BOOK_POSITIONS_STAGE, *extra))


# P&L rows without the processing time.
DAILY_PNL_SQL = gold_chain("SELECT * FROM daily_pnl")
# Positions without the processing time.
BOOK_POSITIONS_SQL = gold_chain("SELECT * FROM book_positions")

# Row counts of the gold layer.
BUILD_GOLD_LAYER_SQL = gold_chain(
    """
SELECT (SELECT count(*) FROM clean_trades) AS rows_in,
       (SELECT count(*) FROM daily_pnl) + (SELECT count(*) FROM book_positions) AS rows_out,
       0 AS rejects, 0 AS duplicates
"""
)

# Row counts per layer of one full run into empty tables.
LAYER_METRICS_SQL = gold_chain(
    """
SELECT 'bronze' AS task,
       (SELECT count(*) FROM landed_price_bars) + (SELECT count(*) FROM trade_feed) AS rows_in,
       (SELECT count(*) FROM bronze_prices) + (SELECT count(*) FROM bronze_trades) AS rows_out,
       0 AS rejects,
       greatest((SELECT count(*) FROM landed_price_bars) + (SELECT count(*) FROM trade_feed)
                - (SELECT count(*) FROM bronze_prices) - (SELECT count(*) FROM bronze_trades), 0) AS duplicates
UNION ALL
SELECT 'silver',
       (SELECT count(*) FROM bronze_prices) + (SELECT count(*) FROM bronze_trades),
       (SELECT count(*) FROM silver_prices) + (SELECT count(*) FROM clean_trades),
       (SELECT count(*) FROM flagged_trades WHERE rejection_reason <> ''),
       (SELECT count(*) FROM flagged_trades WHERE rejection_reason = '') - (SELECT count(*) FROM clean_trades)
UNION ALL
SELECT 'gold',
       (SELECT count(*) FROM clean_trades),
       (SELECT count(*) FROM daily_pnl) + (SELECT count(*) FROM book_positions),
       0, 0
"""
)
