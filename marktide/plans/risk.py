"""Profit over time and value at risk of each book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktide.functions.trading import signed_qty
from marktide.plans.gold import gold_chain

SCENARIOS = 250
#: Of n losses, the n / TAIL largest (rounded up) lie at or beyond the value at risk.
TAIL = 100


def _finite(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def daily_book_pnl(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Profit of each book on each market day, from the day's trades and from positions carried over.

    What all trades up to a day have earned is ``quantity * close - cost``,
    summed over the symbols of a book. Trades are therefore summed per book,
    symbol and day first, and only these sums meet the bars: no trade is
    repeated per day. A trade on another day counts on the next market day.
    """
    bars = prices.where(_finite("close")).select("symbol", "date", "close")
    trades = clean.where(F.col("trade_date").isNotNull() & F.col("qty").isNotNull() & _finite("price"))
    days = bars.select(F.col("date").alias("market_day")).distinct()

    # calendar-sized: the market day on or after each trade date
    dates = trades.select("trade_date").distinct().unionByName(
        days.select(F.col("market_day").alias("trade_date"), "market_day"), allowMissingColumns=True
    )
    onwards = Window.orderBy("trade_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    dates = dates.groupBy("trade_date").agg(F.max("market_day").alias("market_day"))
    dates = dates.withColumn("market_day", F.first("market_day", ignorenulls=True).over(onwards))

    signed = signed_qty("side", "qty").cast("double")
    bought = (
        trades.groupBy("book", "symbol", "trade_date")
        .agg(F.sum(signed).alias("units"), F.sum(signed * F.col("price")).alias("cost"))
        .join(dates, "trade_date")
        .where("market_day is not null")
    )
    held = bought.select("book", "symbol").distinct()
    closes = held.join(bars, "symbol").select("book", "symbol", F.col("date").alias("market_day"), "close")
    line = (
        bought.select("book", "symbol", "market_day", "units", "cost")
        .unionByName(closes, allowMissingColumns=True)
        .groupBy("book", "symbol", "market_day")
        .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("units", "cost")], F.max("close").alias("close"))
    )
    so_far = Window.partitionBy("book", "symbol").orderBy("market_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = F.last("close", ignorenulls=True).over(so_far)
    earned = F.coalesce(F.sum("units").over(so_far) * close - F.sum("cost").over(so_far), F.lit(0.0))
    by_day = Window.partitionBy("book", "symbol").orderBy("market_day")
    changes = line.select(
        "book", "symbol", "market_day", earned.alias("earned"), F.coalesce(F.col("units") * close - F.col("cost"), F.lit(0.0)).alias("trading")
    ).withColumn("total", F.col("earned") - F.coalesce(F.lag("earned").over(by_day), F.lit(0.0)))

    # a row for every market day, also without changes
    first = bought.groupBy("book").agg(F.min("market_day").alias("__first"))
    calendar = first.join(F.broadcast(days), F.col("market_day") >= F.col("__first")).select(
        "book", "market_day", F.lit(0.0).alias("total"), F.lit(0.0).alias("trading")
    )
    daily = (
        changes.select("book", "market_day", "total", "trading").unionByName(calendar)
        .join(first.select(F.col("book").alias("__book"), "__first"), F.col("book").eqNullSafe(F.col("__book")))
        .where("market_day >= __first")
        .groupBy("book", "market_day")
        .agg(F.sum("total").alias("total"), F.sum("trading").alias("trading"))
    )
    up_to = Window.partitionBy("book").orderBy("market_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "book",
        "market_day",
        F.round("trading", 2).alias("trading_pnl"),
        F.round(F.col("total") - F.col("trading"), 2).alias("carried_pnl"),
        F.round("total", 2).alias("total_pnl"),
        F.round(F.sum("total").over(up_to), 2).alias("cum_pnl"),
    )


def book_value_at_risk(positions: DataFrame, prices: DataFrame, scenarios: int = SCENARIOS) -> DataFrame:
    """What each book would have lost on the latest market days with the positions it has now.

    A symbol moves only on days on which it has a bar, and then from its bar
    before, so moves come from neighbouring bars without filling the days in
    between. Returns per book the number of days, the 99 % value at risk (the
    k-th largest loss), the worst loss and its day; gains are negative losses.
    """
    bars = prices.where(_finite("close")).select("symbol", "date", "close")
    by_date = Window.partitionBy("symbol").orderBy("date")
    before = F.lag("close").over(by_date)
    latest = F.first("close").over(Window.partitionBy("symbol").orderBy(F.desc("date")))
    moves = bars.select(
        "symbol", "date", latest.alias("latest"), F.when(before != 0, F.col("close") / before - 1).otherwise(0.0).alias("move")
    )
    # calendar-sized; the very first market day has nothing to move from
    newest = Window.orderBy(F.desc("date"))
    days = bars.select("date").distinct().select(
        "date", F.row_number().over(newest).alias("__n"), F.lead("date").over(newest).isNotNull().alias("__has_earlier")
    )
    days = days.where((F.col("__n") <= scenarios) & F.col("__has_earlier")).select("date")

    held = positions.where("net_qty is not null").select("book", "symbol", "net_qty")
    known = bars.select("symbol").distinct()
    books = held.join(known, "symbol", "left_semi").select("book").distinct()
    losses = (
        held.join(moves.join(F.broadcast(days), "date", "left_semi"), "symbol")
        .select("book", "date", (-F.col("net_qty") * F.col("latest") * F.col("move")).alias("loss"))
        .unionByName(books.join(F.broadcast(days)).select("book", "date", F.lit(0.0).alias("loss")))
        .groupBy("book", "date")
        .agg(F.sum("loss").alias("loss"))
    )
    ranked = losses.withColumn("rank", F.row_number().over(Window.partitionBy("book").orderBy(F.desc("loss"), "date")))
    ranked = ranked.withColumn("n", F.count("*").over(Window.partitionBy("book")))
    found = ranked.groupBy("book").agg(
        F.max("n").alias("scenarios"),
        F.max(F.when(F.col("rank") == F.ceil(F.col("n") / TAIL), F.col("loss"))).alias("var_99"),
        F.max(F.when(F.col("rank") == 1, F.col("loss"))).alias("worst_loss"),
        F.max(F.when(F.col("rank") == 1, F.col("date"))).alias("worst_day"),
    )
    # books stay without a single market move, too
    found = found.withColumnRenamed("book", "__book")
    return books.join(found, books["book"].eqNullSafe(found["__book"]), "left").select(
        "book", F.coalesce("scenarios", F.lit(0).cast("bigint")).alias("scenarios"), "var_99", "worst_loss", "worst_day"
    )


# Daily profit by marking every trade on every later market day.
DAILY_BOOK_PNL_SQL = gold_chain(
    """
, bars AS (SELECT symbol, date, close FROM silver_prices WHERE isfinite(close)),
days AS (SELECT date AS market_day, lag(date) OVER (ORDER BY date) AS earlier FROM (SELECT DISTINCT date FROM bars)),
closes AS (SELECT s.symbol, d.market_day, b.close FROM (SELECT DISTINCT symbol FROM bars) s CROSS JOIN days d
           ASOF JOIN bars b ON b.symbol = s.symbol AND d.market_day >= b.date),
trades AS (SELECT book, symbol, trade_date, CASE WHEN side = 'BUY' THEN qty ELSE -qty END AS units, price
           FROM clean_trades WHERE trade_date IS NOT NULL AND qty IS NOT NULL AND isfinite(price)),
earned AS (
  SELECT t.book, d.market_day, sum(coalesce(t.units * (c.close - t.price), 0)) AS cum,
         sum(CASE WHEN d.earlier IS NULL OR t.trade_date > d.earlier THEN coalesce(t.units * (c.close - t.price), 0) ELSE 0 END) AS trading
  FROM trades t JOIN days d ON t.trade_date <= d.market_day
  LEFT JOIN closes c ON c.symbol = t.symbol AND c.market_day = d.market_day
  GROUP BY t.book, d.market_day)
SELECT book, market_day, round(trading, 2) AS trading_pnl,
       round(cum - coalesce(lag(cum) OVER w, 0) - trading, 2) AS carried_pnl,
       round(cum - coalesce(lag(cum) OVER w, 0), 2) AS total_pnl, round(cum, 2) AS cum_pnl
FROM earned WINDOW w AS (PARTITION BY book ORDER BY market_day)
"""
).replace(")\n, bars AS", "),\nbars AS")

# Value at risk with every symbol's close filled in for every market day.
BOOK_VALUE_AT_RISK_SQL = gold_chain(
    """
, bars AS (SELECT symbol, date, close FROM silver_prices WHERE isfinite(close)),
days AS (SELECT date AS day, lag(date) OVER (ORDER BY date) AS earlier FROM (SELECT DISTINCT date FROM bars)),
scenarios AS (SELECT * FROM days WHERE earlier IS NOT NULL ORDER BY day DESC LIMIT 250),
latest AS (SELECT symbol, arg_max(close, date) AS close FROM bars GROUP BY symbol),
held AS (SELECT p.book, p.symbol, p.net_qty * l.close AS value FROM book_positions p JOIN latest l USING (symbol) WHERE p.net_qty IS NOT NULL),
filled AS (SELECT l.symbol, d.day, b.close FROM latest l CROSS JOIN days d ASOF LEFT JOIN bars b ON b.symbol = l.symbol AND d.day >= b.date),
moves AS (SELECT s.day, a.symbol, CASE WHEN b.close <> 0 THEN a.close / b.close - 1 ELSE 0 END AS move
          FROM scenarios s JOIN filled a ON a.day = s.day JOIN filled b ON b.symbol = a.symbol AND b.day = s.earlier),
losses AS (SELECT h.book, m.day, -sum(h.value * coalesce(m.move, 0)) AS loss FROM held h JOIN moves m USING (symbol) GROUP BY h.book, m.day),
ranked AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY loss DESC, day) AS place, count(*) OVER (PARTITION BY book) AS n FROM losses)
SELECT book, max(n) AS scenarios, max(CASE WHEN place = CAST(ceil(n / 100.0) AS BIGINT) THEN loss END) AS var_99,
       max(CASE WHEN place = 1 THEN loss END) AS worst_loss, max(CASE WHEN place = 1 THEN day END) AS worst_day
FROM ranked GROUP BY book
"""
).replace(")\n, bars AS", "),\nbars AS")
