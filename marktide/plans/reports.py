"""Reports over the bronze, silver and gold rows: counts, profiles, P&L summaries.

Every report is a DataFrame function of the layer rows it reads, so it runs
the same over stored tables or over freshly computed DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktide.functions.rules import REASON_SEPARATOR, rule_names
from marktide.functions.trading import signed_qty
from marktide.operators.dedupe import keep_first
from marktide.operators.numbering import number_rows, number_top
from marktide.plans.bars import calendar_closes
from marktide.plans.gold import gold_chain
from marktide.plans.silver import silver_chain


def _count() -> Column:
    return F.count(F.lit(1))


def one_row(spark_source: DataFrame, **values: Column) -> DataFrame:
    """A one-row DataFrame of scalar subqueries, so no cross join is needed."""
    return spark_source.sparkSession.range(1).select(*[v.alias(k) for k, v in values.items()])


def count_of(df: DataFrame) -> Column:
    return df.select(_count()).scalar()


# --- bronze ----------------------------------------------------------------


def price_coverage(bronze_prices: DataFrame) -> DataFrame:
    """Per ticker: bars (NULL dates included) and first and last bar date, sorted by ticker."""
    return (
        bronze_prices.groupBy("ticker")
        .agg(_count().alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"))
        .orderBy("ticker")
    )


def bar_date_bounds(bronze_prices: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL bar date over all tickers."""
    return bronze_prices.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


# Number-shape tests of the raw profile; deliberately stricter than the casts,
# so '+5' and ' 12 ' count as non-numeric here.
PROFILE_INTEGER_SHAPE = r"^-?[0-9]+\z"
PROFILE_DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"


def profile_raw_trades(bronze_trades: DataFrame, sentinel: str = "QQXQQ.US") -> DataFrame:
    """One row profiling bronze trades before validation."""
    tid = F.col("trade_id")
    return bronze_trades.agg(
        _count().alias("total"),
        F.count_if(tid.isNull() | (tid == "")).alias("bad_trade_id"),
        F.count_if(F.col("version").isNull()).alias("null_version"),
        F.count_if(F.col("qty").isNotNull() & ~F.col("qty").rlike(PROFILE_INTEGER_SHAPE)).alias("non_numeric_qty"),
        F.count_if(F.col("price").isNotNull() & ~F.col("price").rlike(PROFILE_DECIMAL_SHAPE)).alias(
            "non_numeric_price"
        ),
        F.count_if(F.col("symbol") == sentinel).alias("unknown_symbol_rows"),
        F.count_distinct(tid).alias("distinct_trade_ids"),
    )


def trade_key_conflicts(feed: DataFrame) -> DataFrame:
    """Trade keys sent more than once, and whether the copies disagree in content."""
    content = F.struct("symbol", "side", "qty", "price", "trade_ts", "book")
    return (
        feed.groupBy("trade_id", "version")
        .agg(
            _count().alias("messages"),
            F.count_distinct(content).alias("distinct_contents"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("messages") > 1)
        .withColumn("conflicting", F.col("distinct_contents") > 1)
    )


def late_arrivals(casted: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Trades received more than ``threshold_hours`` after their execution time."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts_cast")) / F.lit(3_600_000_000.0)
    return casted.where(F.col("ts_cast").isNotNull()).select(
        "trade_id", "version", "symbol", "ts_cast", "received_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > threshold_hours)


# --- silver ----------------------------------------------------------------


def rejection_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined trades per combined reason string, largest first."""
    return (
        quarantined.groupBy("rejection_reason")
        .agg(_count().alias("rows"))
        .orderBy(F.desc("rows"), F.asc("rejection_reason"))
    )


def rule_hit_counts(reasons: DataFrame) -> DataFrame:
    """Trades each rule rejects, nine rows, with their share of all trades."""
    names = rule_names()
    parts = F.split(F.col("rejection_reason"), REASON_SEPARATOR, -1)
    wide = reasons.agg(
        _count().alias("__total"),
        *[F.count_if(F.array_contains(parts, name)).alias(f"r{i}") for i, name in enumerate(names, start=1)],
    )
    stacked = wide.select(
        "__total",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("reason"), F.lit(i).alias("rule_order"), F.col(f"r{i}").alias("rows"))
                    for i, name in enumerate(names, start=1)
                ]
            )
        ),
    )
    return stacked.select(
        "reason",
        "rule_order",
        "rows",
        F.try_divide(F.col("rows").cast("double"), F.col("__total").cast("double")).alias("share"),
    )


def silver_funnel(
    bronze_prices: DataFrame,
    prices: DataFrame,
    bronze_trades: DataFrame,
    quarantined: DataFrame,
    clean: DataFrame,
) -> DataFrame:
    """One row: prices in and out, trades in, quarantined, superseded and kept."""
    funnel = one_row(
        bronze_prices,
        prices_rows_in=count_of(bronze_prices),
        prices_rows_out=count_of(prices),
        trades_rows_in=count_of(bronze_trades),
        trades_rows_quarantined=count_of(quarantined),
        trades_rows_out=count_of(clean),
    )
    pre = F.col("trades_rows_in") - F.col("trades_rows_quarantined")
    return funnel.select(
        "prices_rows_in",
        "prices_rows_out",
        "trades_rows_in",
        "trades_rows_quarantined",
        pre.alias("trades_rows_pre_dedup"),
        (pre - F.col("trades_rows_out")).alias("trades_rows_deduped"),
        "trades_rows_out",
    )


def correction_history(flagged: DataFrame, clean: DataFrame) -> DataFrame:
    """Per trade id: versions received, valid ones, the live one, and whether it is the newest."""
    per_id = (
        flagged.where(F.col("trade_id").isNotNull() & (F.col("trade_id") != ""))
        .groupBy("trade_id")
        .agg(
            _count().alias("versions"),
            F.max("version").alias("max_version"),
            F.count_if(F.col("rejection_reason") == "").alias("valid_versions"),
        )
    )
    live = clean.select("trade_id", F.col("version").alias("live_version"))
    return per_id.join(live, "trade_id", "left").select(
        "trade_id",
        "versions",
        "max_version",
        "valid_versions",
        "live_version",
        F.coalesce(F.col("live_version") == F.col("max_version"), F.lit(False)).alias("live_is_latest"),
    )


def quarantine_sample(quarantined: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``k`` quarantined rows per combined reason, drawn uniformly and reproducibly.

    Each row gets a pseudo-random key hashed from the seed and its content, so
    the draw does not depend on partitioning; the ``k`` smallest keys of each
    reason are kept by a partial top-k before the shuffle.
    """
    cols = ["trade_id", "version", "symbol", "side", "qty", "price", "trade_ts", "book", "rejection_reason"]
    keyed = quarantined.withColumn("__draw", F.xxhash64(F.lit(seed), *cols))
    w = Window.partitionBy("rejection_reason").orderBy("__draw", "trade_id", "version")
    return keyed.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= k).select(*cols)


# --- gold ------------------------------------------------------------------


def gold_reconciliation(clean: DataFrame, pnl: DataFrame, positions: DataFrame) -> DataFrame:
    """One row: clean trades, P&L rows, P&L rows without a close, position rows."""
    return one_row(
        clean,
        clean_trades=count_of(clean),
        pnl_rows=count_of(pnl),
        pnl_no_close_match=pnl.select(F.count_if(F.col("close_price").isNull())).scalar(),
        positions_rows=count_of(positions),
    )


PNL_PREVIEW_COLUMNS = (
    "row_no", "trade_id", "book", "symbol", "side", "qty", "trade_price", "trade_date",
    "close_date", "close_price", "signed_qty", "pnl",
)


def pnl_preview(pnl: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` P&L rows by trade date (NULL first) then trade id."""
    order = [F.asc_nulls_first("trade_date"), F.asc_nulls_first("trade_id")]
    return number_top(pnl, order, n).select(*PNL_PREVIEW_COLUMNS)


def positions_report(positions: DataFrame) -> DataFrame:
    """All positions numbered by book then symbol, NULL first."""
    numbered = number_rows(positions, "book", [F.asc_nulls_first("symbol")])
    return numbered.select(
        "row_no", "book", "symbol", "net_qty", "gross_qty", "avg_price", "trade_count"
    ).orderBy("row_no")


def pnl_by_book_day(pnl: DataFrame) -> DataFrame:
    """P&L per book and trade date, with trades marked and gross notional."""
    notional = F.when(F.col("qty").isNotNull() & F.col("trade_price").isNotNull(), F.col("qty") * F.col("trade_price"))
    return pnl.groupBy("book", "trade_date").agg(
        _count().alias("trades"),
        F.count("pnl").alias("marked"),
        F.sum("pnl").alias("total_pnl"),
        F.coalesce(F.sum(notional), F.lit(0.0)).alias("gross_notional"),
    )


def pnl_by_symbol(pnl: DataFrame) -> DataFrame:
    """P&L summary per symbol across books."""
    return pnl.groupBy("symbol").agg(
        _count().alias("trades"),
        F.count_if(F.col("close_price").isNull()).alias("unmarked"),
        F.sum("signed_qty").alias("net_qty"),
        F.sum("pnl").alias("total_pnl"),
        F.max("close_date").alias("last_close_date"),
    )


def stale_marks(pnl: DataFrame) -> DataFrame:
    """Trades marked at a close from an earlier day, with the mark's age in days."""
    return pnl.where(F.col("close_date").isNotNull() & (F.col("close_date") < F.col("trade_date"))).select(
        "trade_id", "symbol", "trade_date", "close_date",
        F.datediff("trade_date", "close_date").cast("int").alias("stale_days"),
    )


def unmarked_trades(pnl: DataFrame, prices: DataFrame) -> DataFrame:
    """Trades without a close, with why: no date, no bars for the symbol, or before the first bar."""
    symbols = prices.select(F.col("symbol").alias("__s")).distinct().withColumn("__has_bars", F.lit(True))
    unmarked = pnl.where(F.col("close_price").isNull())
    joined = unmarked.join(symbols, unmarked["symbol"] == symbols["__s"], "left")
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("no_trade_date"))
        .when(F.col("__has_bars").isNull(), F.lit("no_bars_for_symbol"))
        .otherwise(F.lit("before_first_bar"))
    )
    return joined.select("trade_id", "symbol", "trade_date", reason.alias("reason"))


def daily_trade_vwap(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Volume-weighted trade price per symbol and day against that day's close."""
    both = F.col("qty").isNotNull() & F.col("price").isNotNull()
    per_day = (
        clean.where(F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            _count().alias("trades"),
            F.coalesce(F.sum("qty"), F.lit(0)).alias("volume"),
            F.try_divide(
                F.sum(F.when(both, F.col("qty") * F.col("price"))),
                F.sum(F.when(both, F.col("qty"))).cast("double"),
            ).alias("vwap"),
        )
    )
    closes = prices.select(F.col("symbol").alias("__s"), F.col("date").alias("__d"), "close")
    joined = per_day.join(
        closes, (per_day["symbol"] == closes["__s"]) & (per_day["trade_date"] == closes["__d"]), "left"
    )
    ratio = F.when(F.col("close") != 0, F.col("vwap") / F.col("close") - 1)
    return joined.select("symbol", "trade_date", "trades", "volume", "vwap", "close", ratio.alias("vwap_vs_close"))


def running_positions(clean: DataFrame) -> DataFrame:
    """Net position per book and symbol at the end of each trade date."""
    daily = (
        clean.where(F.col("trade_date").isNotNull())
        .groupBy("book", "symbol", "trade_date")
        .agg(_count().alias("day_trades"), F.sum(signed_qty("side", "qty")).alias("day_net_qty"))
    )
    w = Window.partitionBy("book", "symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "book", "symbol", "trade_date", "day_trades", "day_net_qty", F.sum("day_net_qty").over(w).alias("cum_net_qty")
    )


def latest_closes(prices: DataFrame) -> DataFrame:
    """Each symbol's latest bar: symbol, last_close_date, last_close."""
    last = keep_first(prices, ["symbol"], [F.desc("date")])
    return last.select("symbol", F.col("date").alias("last_close_date"), F.col("close").alias("last_close"))


def position_market_value(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each position valued at its symbol's latest close."""
    closes = latest_closes(prices).withColumnRenamed("symbol", "__s")
    joined = positions.join(closes, positions["symbol"] == closes["__s"], "left")
    return joined.select(
        "book", "symbol", "net_qty", "last_close_date", "last_close",
        (F.col("net_qty").cast("double") * F.col("last_close")).alias("market_value"),
    )


def book_exposure(valued: DataFrame) -> DataFrame:
    """Gross and net market exposure per book."""
    mv = F.col("market_value")
    return valued.groupBy("book").agg(
        _count().alias("positions"),
        F.count(mv).alias("valued"),
        F.sum(mv).alias("net_exposure"),
        F.sum(F.abs(mv)).alias("gross_exposure"),
    )


# --- DuckDB statements (over the raw input tables) ---------------


# Bars and date span per bronze ticker.
PRICE_COVERAGE_SQL = silver_chain(
    "SELECT ticker, count(*) AS rows, min(date) AS min_date, max(date) AS max_date "
    "FROM bronze_prices GROUP BY ticker ORDER BY ticker"
)

# Earliest and latest bronze bar date.
BAR_DATE_BOUNDS_SQL = silver_chain("SELECT min(date) AS min_date, max(date) AS max_date FROM bronze_prices")

# One-row profile of bronze trades before validation.
PROFILE_RAW_TRADES_SQL = silver_chain(
    """
SELECT count(*) AS total,
       count_if(trade_id IS NULL OR trade_id = '') AS bad_trade_id,
       count_if(version IS NULL) AS null_version,
       count_if(qty IS NOT NULL AND NOT regexp_full_match(qty, '-?[0-9]+')) AS non_numeric_qty,
       count_if(price IS NOT NULL AND NOT regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')) AS non_numeric_price,
       count_if(symbol = 'QQXQQ.US') AS unknown_symbol_rows,
       count(DISTINCT trade_id) AS distinct_trade_ids
FROM bronze_trades
"""
)

# Trade keys the feed sent more than once.
TRADE_KEY_CONFLICTS_SQL = """
SELECT trade_id, version, count(*) AS messages,
       count(DISTINCT row(symbol, side, qty, price, trade_ts, book)) AS distinct_contents,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT row(symbol, side, qty, price, trade_ts, book)) > 1 AS conflicting
FROM trade_feed
GROUP BY trade_id, version
HAVING count(*) > 1
"""

# Bronze trades received more than a day after execution.
LATE_ARRIVALS_SQL = silver_chain(
    """
SELECT trade_id, version, symbol, ts_cast, received_at,
       (epoch_us(received_at) - epoch_us(ts_cast)) / 3600000000.0 AS delay_hours
FROM cast_trade_fields
WHERE ts_cast IS NOT NULL AND (epoch_us(received_at) - epoch_us(ts_cast)) / 3600000000.0 > 24
"""
)

# Quarantined trades per combined reason.
REJECTION_SUMMARY_SQL = silver_chain(
    "SELECT rejection_reason, count(*) AS rows FROM flagged_trades WHERE rejection_reason <> '' "
    "GROUP BY rejection_reason ORDER BY rows DESC, rejection_reason"
)

# Trades each single rule rejects.
RULE_HIT_COUNTS_SQL = silver_chain(
    """
SELECT r.reason, CAST(r.rule_order AS INTEGER) AS rule_order,
       count_if(list_contains(string_split(f.rejection_reason, '; '), r.reason)) AS rows,
       count_if(list_contains(string_split(f.rejection_reason, '; '), r.reason)) / count(*) AS share
FROM (SELECT unnest(['null_or_empty_trade_id', 'null_version', 'non_numeric_qty', 'non_numeric_price',
                     'non_parseable_trade_ts', 'non_positive_qty', 'non_positive_price', 'invalid_side',
                     'unknown_symbol']) AS reason,
             unnest(generate_series(1, 9)) AS rule_order) r
CROSS JOIN flagged_trades f
GROUP BY r.reason, r.rule_order
"""
)

# One-row funnel of the silver layer.
SILVER_FUNNEL_SQL = silver_chain(
    """
SELECT prices_rows_in, prices_rows_out, trades_rows_in, trades_rows_quarantined,
       trades_rows_in - trades_rows_quarantined AS trades_rows_pre_dedup,
       trades_rows_in - trades_rows_quarantined - trades_rows_out AS trades_rows_deduped,
       trades_rows_out
FROM (SELECT (SELECT count(*) FROM bronze_prices) AS prices_rows_in,
             (SELECT count(*) FROM silver_prices) AS prices_rows_out,
             (SELECT count(*) FROM bronze_trades) AS trades_rows_in,
             (SELECT count(*) FROM flagged_trades WHERE rejection_reason <> '') AS trades_rows_quarantined,
             (SELECT count(*) FROM clean_trades) AS trades_rows_out)
"""
)

# Per trade id: versions, valid versions, the live one.
CORRECTION_HISTORY_SQL = silver_chain(
    """
SELECT f.trade_id, count(*) AS versions, max(f.version) AS max_version,
       count_if(f.rejection_reason = '') AS valid_versions,
       any_value(c.version) AS live_version,
       coalesce(any_value(c.version) = max(f.version), false) AS live_is_latest
FROM flagged_trades f LEFT JOIN clean_trades c ON c.trade_id = f.trade_id
WHERE f.trade_id IS NOT NULL AND f.trade_id <> ''
GROUP BY f.trade_id
"""
)

# One-row reconciliation of gold against silver.
GOLD_RECONCILIATION_SQL = gold_chain(
    """
SELECT (SELECT count(*) FROM clean_trades) AS clean_trades,
       (SELECT count(*) FROM daily_pnl) AS pnl_rows,
       (SELECT count_if(close_price IS NULL) FROM daily_pnl) AS pnl_no_close_match,
       (SELECT count(*) FROM book_positions) AS positions_rows
"""
)

# First ten P&L rows by trade date then trade id.
PNL_PREVIEW_SQL = gold_chain(
    """
SELECT CAST(row_number() OVER (ORDER BY trade_date ASC NULLS FIRST, trade_id) AS INTEGER) AS row_no,
       trade_id, book, symbol, side, qty, trade_price, trade_date, close_date, close_price, signed_qty, pnl
FROM daily_pnl
ORDER BY trade_date ASC NULLS FIRST, trade_id
LIMIT 10
"""
)

# All positions numbered by book then symbol.
POSITIONS_REPORT_SQL = gold_chain(
    """
SELECT row_number() OVER (ORDER BY book ASC NULLS FIRST, symbol ASC NULLS FIRST) AS row_no,
       book, symbol, net_qty, gross_qty, avg_price, trade_count
FROM book_positions
"""
)

# P&L per book and trade date.
PNL_BY_BOOK_DAY_SQL = gold_chain(
    """
SELECT book, trade_date, count(*) AS trades, count(pnl) AS marked, sum(pnl) AS total_pnl,
       coalesce(sum(CASE WHEN qty IS NOT NULL AND trade_price IS NOT NULL THEN qty * trade_price END), 0.0)
         AS gross_notional
FROM daily_pnl GROUP BY book, trade_date
"""
)

# P&L summary per symbol.
PNL_BY_SYMBOL_SQL = gold_chain(
    """
SELECT symbol, count(*) AS trades, count_if(close_price IS NULL) AS unmarked,
       CAST(sum(signed_qty) AS BIGINT) AS net_qty, sum(pnl) AS total_pnl, max(close_date) AS last_close_date
FROM daily_pnl GROUP BY symbol
"""
)

# Trades marked at an earlier day's close.
STALE_MARKS_SQL = gold_chain(
    """
SELECT trade_id, symbol, trade_date, close_date, CAST(trade_date - close_date AS INTEGER) AS stale_days
FROM daily_pnl WHERE close_date IS NOT NULL AND close_date < trade_date
"""
)

# Trades without a close, with why.
UNMARKED_TRADES_SQL = gold_chain(
    """
SELECT trade_id, symbol, trade_date,
       CASE WHEN trade_date IS NULL THEN 'no_trade_date'
            WHEN symbol NOT IN (SELECT symbol FROM silver_prices) THEN 'no_bars_for_symbol'
            ELSE 'before_first_bar' END AS reason
FROM daily_pnl WHERE close_price IS NULL
"""
)

# Trade VWAP per symbol and day against the close.
DAILY_TRADE_VWAP_SQL = gold_chain(
    """
SELECT d.symbol, d.trade_date, d.trades, d.volume, d.vwap, p.close,
       CASE WHEN p.close <> 0 THEN d.vwap / p.close - 1 END AS vwap_vs_close
FROM (SELECT symbol, trade_date, count(*) AS trades, CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume,
             sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty * price END)
               / nullif(CAST(sum(CASE WHEN qty IS NOT NULL AND price IS NOT NULL THEN qty END) AS DOUBLE), 0) AS vwap
      FROM clean_trades WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date) d
LEFT JOIN silver_prices p ON p.symbol = d.symbol AND p.date = d.trade_date
"""
)

# Net position per book and symbol at the end of each trade date.
RUNNING_POSITIONS_SQL = gold_chain(
    """
SELECT book, symbol, trade_date, day_trades, day_net_qty,
       CAST(sum(day_net_qty) OVER (PARTITION BY book, symbol ORDER BY trade_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_net_qty
FROM (SELECT book, symbol, trade_date, count(*) AS day_trades,
             CAST(sum(CASE WHEN side = 'BUY' THEN qty ELSE -qty END) AS BIGINT) AS day_net_qty
      FROM clean_trades WHERE trade_date IS NOT NULL GROUP BY book, symbol, trade_date)
"""
)

_LAST_CLOSE = """
SELECT symbol, date AS last_close_date, close AS last_close FROM silver_prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
"""

# Positions valued at latest closes.
POSITION_MARKET_VALUE_SQL = gold_chain(
    f"""
SELECT p.book, p.symbol, p.net_qty, l.last_close_date, l.last_close,
       CAST(p.net_qty AS DOUBLE) * l.last_close AS market_value
FROM book_positions p LEFT JOIN ({_LAST_CLOSE}) l ON l.symbol = p.symbol
"""
)

# Gross and net exposure per book.
BOOK_EXPOSURE_SQL = gold_chain(
    f"""
SELECT book, count(*) AS positions, count(market_value) AS valued,
       sum(market_value) AS net_exposure, sum(abs(market_value)) AS gross_exposure
FROM (SELECT p.book, CAST(p.net_qty AS DOUBLE) * l.last_close AS market_value
      FROM book_positions p LEFT JOIN ({_LAST_CLOSE}) l ON l.symbol = p.symbol)
GROUP BY book
"""
)


def daily_position_values(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """End-of-day position of every book and symbol valued at the as-of close, for every calendar day.

    Days run from the position's first dated trade through the latest bar
    date of any symbol. net_qty is the running sum of signed quantities up
    to and including the day; close_date and close are the latest bar of the
    symbol on or before the day (NULL before its first bar); market_value is
    net_qty * close. Positions are carried forward between trade dates by
    generating each span's days, and closes come from the same carry-forward
    over bars, so the result is produced by equality joins only.
    """
    last_day = prices.select(F.max("date")).scalar()
    daily = running_positions(clean)
    w = Window.partitionBy("book", "symbol").orderBy("trade_date")
    spans = daily.select(
        "book",
        "symbol",
        "cum_net_qty",
        "trade_date",
        F.coalesce(F.date_sub(F.lead("trade_date").over(w), 1), F.greatest(F.col("trade_date"), last_day)).alias(
            "__until"
        ),
    )
    days = spans.select(
        "book", "symbol", F.explode(F.sequence("trade_date", "__until")).alias("day"), F.col("cum_net_qty").alias("net_qty")
    )
    closes = calendar_closes(prices).select(
        F.col("symbol").alias("__s"), F.col("day").alias("__d"), "close_date", "close"
    )
    joined = days.join(closes, (days["symbol"] == closes["__s"]) & (days["day"] == closes["__d"]), "left")
    return joined.select(
        "book", "symbol", "day", "net_qty", "close_date", "close",
        (F.col("net_qty").cast("double") * F.col("close")).alias("market_value"),
    )


# Daily end-of-day position values per book and symbol.
DAILY_POSITION_VALUES_SQL = gold_chain(
    """
SELECT d.book, d.symbol, d.day, d.net_qty, p.date AS close_date, p.close,
       CAST(d.net_qty AS DOUBLE) * p.close AS market_value
FROM (
  SELECT r.book, r.symbol, CAST(g.day AS DATE) AS day, r.cum_net_qty AS net_qty
  FROM (
    SELECT book, symbol, trade_date,
           sum(day_net_qty) OVER (PARTITION BY book, symbol ORDER BY trade_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_net_qty,
           coalesce(lead(trade_date) OVER (PARTITION BY book, symbol ORDER BY trade_date) - 1,
                    greatest(trade_date, (SELECT max(date) FROM silver_prices))) AS until
    FROM (SELECT book, symbol, trade_date,
                 sum(CASE WHEN side = 'BUY' THEN qty ELSE -qty END) AS day_net_qty
          FROM clean_trades WHERE trade_date IS NOT NULL GROUP BY book, symbol, trade_date)
  ) r, LATERAL (SELECT unnest(generate_series(r.trade_date, r.until, INTERVAL 1 DAY)) AS day) g
) d
ASOF LEFT JOIN silver_prices p ON p.symbol = d.symbol AND d.day >= p.date
"""
)
