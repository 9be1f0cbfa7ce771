"""Trial of stricter trade rules beside the live ones: what they would reject, and the P&L at stake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.functions.rules import REASON_SEPARATOR
from marktide.functions.trading import mark_to_market, signed_qty
from marktide.operators.asof import asof_join
from marktide.plans.silver import accepted, silver_chain

#: A price may lie this many times above or below the close that marks it.
OFF_MARKET_FACTOR = 2.0


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def trial_reason() -> Column:
    """Names of the trial rules that fire on a typed, marked trade, joined in rule order; '' when none does."""
    price, close = F.col("price_cast"), F.col("close_price")
    off_market = (price > OFF_MARKET_FACTOR * close) | (price < close / OFF_MARKET_FACTOR)
    rules = {
        "null_qty": F.col("qty_cast").isNull(),
        "null_price": price.isNull(),
        "null_trade_ts": F.col("ts_cast").isNull(),
        "non_finite_price": price.isNotNull() & ~_finite(price),
        "off_market_price": _finite(price) & _finite(close) & (close > 0) & off_market,
    }
    return F.concat_ws(REASON_SEPARATOR, *[F.when(fires, F.lit(name)) for name, fires in rules.items()])


def trial_stricter_rules(flagged: DataFrame, prices: DataFrame) -> DataFrame:
    """Clean trades that fail a trial rule, and the version that would take their place.

    All valid versions are marked as the P&L table marks clean trades. The
    live and the replacing version of a trade are then found in one grouping,
    which is reduced on each task before the shuffle.
    """
    valid = accepted(flagged).withColumn("trade_date", F.to_date("ts_cast"))
    marked = asof_join(valid, prices, by="symbol", left_on="trade_date", right_on="date", right_cols={"close": "close_price"})
    pnl = mark_to_market("close_price", "price_cast", signed_qty("side", "qty_cast"))
    judged = marked.select("trade_id", "version", "book", "symbol", trial_reason().alias("trial_reason"), pnl.alias("pnl"))
    # the greatest struct is that of the highest version
    live = F.max(F.struct("version", "book", "symbol", "trial_reason", "pnl"))
    passing = F.max(F.when(F.col("trial_reason") == "", F.struct("version", "pnl")))
    trades = judged.groupBy("trade_id").agg(live.alias("live"), passing.alias("trial")).where("live.trial_reason != ''")
    return trades.select(
        "trade_id", "live.version", "live.book", "live.symbol", "live.trial_reason", "live.pnl",
        F.col("trial.version").alias("trial_version"), F.col("trial.pnl").alias("trial_pnl"),
    )


# All valid versions marked by DuckDB's own as-of join, then the best version with and without the trial rules.
_MARKED = """
SELECT f.*, p.close,
       (p.close - f.price_cast) * CAST(CASE WHEN f.side = 'BUY' THEN f.qty_cast ELSE -f.qty_cast END AS DOUBLE) AS pnl
FROM (SELECT *, CAST(ts_cast AS DATE) AS trade_date FROM flagged_trades WHERE rejection_reason = '') f
ASOF LEFT JOIN silver_prices p ON f.symbol = p.symbol AND f.trade_date >= p.date
"""
_JUDGED = """
SELECT *, concat_ws('; ',
  CASE WHEN qty_cast IS NULL THEN 'null_qty' END,
  CASE WHEN price_cast IS NULL THEN 'null_price' END,
  CASE WHEN ts_cast IS NULL THEN 'null_trade_ts' END,
  CASE WHEN NOT isfinite(price_cast) THEN 'non_finite_price' END,
  CASE WHEN isfinite(price_cast) AND isfinite(close) AND close > 0
            AND NOT (price_cast BETWEEN close / 2 AND close * 2) THEN 'off_market_price' END) AS trial_reason
FROM marked
"""
_PASSING = """
SELECT * FROM judged WHERE trial_reason = ''
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC) = 1
"""
TRIAL_STRICTER_RULES_SQL = silver_chain(
    """
SELECT c.trade_id, c.version, c.book, c.symbol, j.trial_reason, j.pnl, p.version AS trial_version, p.pnl AS trial_pnl
FROM clean_trades c
JOIN judged j ON j.trade_id = c.trade_id AND j.version = c.version
LEFT JOIN passing p ON p.trade_id = c.trade_id
WHERE j.trial_reason <> ''
""",
    (("marked", _MARKED), ("judged", _JUDGED), ("passing", _PASSING)),
)
