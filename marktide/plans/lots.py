"""First-in-first-out lots: which buy and which sell closed each other, and what is still open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktide.operators.carry import carry_forward, running_total
from marktide.plans.gold import gold_chain

GROUP = ("book", "symbol")
#: About so many trades of a group are matched in one task.
SLICE_TRADES = 200_000


def fifo_trade_lots(clean: DataFrame, slice_trades: int = SLICE_TRADES) -> DataFrame:
    """Match the k-th unit bought of each book and symbol with the k-th unit sold.

    All units bought form a line, and all units sold another; a trade covers a
    stretch of its line. Every place where a trade begins on either line cuts both; between two
    cuts lies one buy and one sell, or one trade without a partner. Lines are
    summed by day and matched in stretches, so a heavily traded symbol is spread
    over many tasks. Trades without quantity, price or time take no part.
    """
    trades = clean.where("qty is not null and price is not null and trade_ts is not null").select(
        *GROUP,
        (F.col("side") == "BUY").alias("buy"),
        # sums may exceed 64 bits
        F.col("qty").cast("decimal(38,0)").alias("units"),
        F.struct("trade_id", "trade_ts", "price").alias("trade"),
        F.to_date("trade_ts").alias("day"),
    )
    line = [*GROUP, "buy"]
    order = ["trade.trade_ts", "trade.trade_id"]
    begins = running_total(trades, line, "day", order, "units", "at").select(*line, "at", "trade")
    # behind its last trade a line is empty
    nobody = F.lit(None).cast(trades.schema["trade"].dataType)
    totals = trades.groupBy(*line).agg(F.sum("units").alias("at"), F.count("*").alias("n"))
    ends = totals.select(*line, "at", F.struct(*[nobody[c].alias(c) for c in ("trade_id", "trade_ts", "price")]).alias("trade"))
    # few groups have so many trades that they are cut into several stretches
    size = totals.groupBy(*GROUP).agg(F.max("at").alias("__units"), F.sum("n").alias("__n")).where(F.col("__n") > slice_trades)
    width = F.greatest(F.ceil(F.col("__units") / F.ceil(F.col("__n") / slice_trades)), F.lit(1))
    widths = F.broadcast(size.select(F.col("book").alias("__book"), F.col("symbol").alias("__symbol"), width.alias("__width")))
    cuts = begins.unionByName(ends)
    cuts = cuts.join(widths, cuts["book"].eqNullSafe(widths["__book"]) & (cuts["symbol"] == widths["__symbol"]), "left")
    cuts = cuts.select(
        *GROUP,
        F.coalesce(F.floor(F.col("at") / F.col("__width")).cast("long"), F.lit(0)).alias("stretch"),
        "at",
        F.when(F.col("buy"), F.col("trade")).alias("bought"),
        F.when(~F.col("buy"), F.col("trade")).alias("sold"),
        F.col("buy").cast("int").alias("side"),
    )
    # the next cut may be the first of the next stretch that has any
    met = carry_forward(cuts, GROUP, "stretch", ["at", "side"], ["bought", "sold"], following=("at", "until"))
    met = met.withColumn("units", F.col("until") - F.col("at"))
    buy, sell = F.col("bought"), F.col("sold")
    both = buy["trade_id"].isNotNull() & sell["trade_id"].isNotNull()
    qty = F.col("units").cast("bigint")
    return met.where(F.col("units") > 0).select(
        *GROUP,
        buy["trade_id"].alias("buy_trade_id"),
        sell["trade_id"].alias("sell_trade_id"),
        qty.alias("qty"),
        F.least(buy["trade_ts"], sell["trade_ts"]).alias("opened_at"),
        F.when(both, F.greatest(buy["trade_ts"], sell["trade_ts"])).alias("closed_at"),
        F.when(both, (sell["price"] - buy["price"]) * qty.cast("double")).alias("realized_pnl"),
    )


# Lots by joining all overlapping stretches of the two lines.
FIFO_TRADE_LOTS_SQL = gold_chain(
    """
SELECT b.book, b.symbol, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
       CAST(least(b.until, s.until) - greatest(b.below, s.below) AS BIGINT) AS qty,
       least(b.trade_ts, s.trade_ts) AS opened_at, greatest(b.trade_ts, s.trade_ts) AS closed_at,
       (s.price - b.price) * (least(b.until, s.until) - greatest(b.below, s.below)) AS realized_pnl
FROM (SELECT * FROM lines WHERE side = 'BUY') b
JOIN (SELECT * FROM lines WHERE side = 'SELL') s
  ON b.book IS NOT DISTINCT FROM s.book AND b.symbol = s.symbol AND b.below < s.until AND s.below < b.until
UNION ALL
SELECT l.book, l.symbol, CASE WHEN side = 'BUY' THEN trade_id END, CASE WHEN side = 'SELL' THEN trade_id END,
       CAST(until - greatest(below, coalesce(matched, 0)) AS BIGINT), trade_ts, NULL, NULL
FROM lines l LEFT JOIN (
  SELECT book, symbol, CASE side WHEN 'BUY' THEN 'SELL' ELSE 'BUY' END AS other, max(until) AS matched
  FROM lines GROUP BY book, symbol, side
) t ON l.book IS NOT DISTINCT FROM t.book AND l.symbol = t.symbol AND l.side = t.other
WHERE until > coalesce(matched, 0)
""".replace(
        "FROM lines",
        """FROM (
    SELECT *, sum(qty) OVER w AS until, sum(qty) OVER w - qty AS below FROM clean_trades
    WHERE qty IS NOT NULL AND price IS NOT NULL AND trade_ts IS NOT NULL
    WINDOW w AS (PARTITION BY book, symbol, side ORDER BY trade_ts, trade_id ROWS UNBOUNDED PRECEDING))""",
    )
)
