"""Marks at the latest hourly bar before each trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktide.functions.sqltext import sql_compact_date, sql_double
from marktide.functions.trading import mark_to_market, signed_qty
from marktide.operators.carry import carry_forward
from marktide.operators.dedupe import keep_first
from marktide.plans.gold import gold_chain
from marktide.sources.bulk import read_bulk_bars

HOURLY = "60"


def hourly_bars(files: DataFrame) -> DataFrame:
    """One close per ticker and end of an hourly bar: the last line of the greatest path wins.

    Lines of other periods and those without a date or a valid time are left
    out, and so is a bar whose winning line has no close.
    """
    bars = read_bulk_bars(files, timed=True).where(
        (F.col("period") == HOURLY) & F.col("date").isNotNull() & F.col("time").isNotNull()
    )
    ends = F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), "time"), "yyyy-MM-dd HHmmss")
    bars = bars.select(F.col("ticker").alias("symbol"), ends.alias("bar_ts"), "close", "source_file", "line_no")
    latest = keep_first(bars, ["symbol", "bar_ts"], [F.desc("source_file"), F.desc("line_no")])
    return latest.where("close is not null").select("symbol", "bar_ts", "close")


def intraday_marks(clean: DataFrame, bars: DataFrame) -> DataFrame:
    """Mark each clean trade at the latest hourly bar of its symbol that ended before its execution.

    Trades and bars of a symbol form one line in time, cut into days; a trade
    takes the last bar before it, from an earlier day if need be. So a symbol
    with a tenth of all trades is spread over as many tasks as there are days.
    """
    signed = signed_qty("side", "qty")
    trades = clean.select(
        "symbol",
        F.col("trade_ts").alias("__at"),
        F.lit(0).alias("__bar"),  # a bar that ends with the trade comes after it
        F.struct("trade_id", "book", "trade_ts", F.col("price").alias("trade_price"), signed.alias("signed_qty")).alias("__trade"),
    )
    marks = bars.select("symbol", F.col("bar_ts").alias("__at"), F.lit(1).alias("__bar"), F.struct("bar_ts", "close").alias("__mark"))
    line = trades.unionByName(marks, allowMissingColumns=True).withColumn("__day", F.to_date("__at"))
    marked = carry_forward(line, ["symbol"], "__day", ["__at", "__bar"], ["__mark"]).where("__bar = 0")
    close = F.col("__mark.close")
    return marked.select(
        "__trade.trade_id",
        "__trade.book",
        "symbol",
        "__trade.trade_ts",
        "__trade.trade_price",
        "__trade.signed_qty",
        F.col("__mark.bar_ts").alias("bar_ts"),
        close.alias("bar_close"),
        mark_to_market(close, F.col("__trade.trade_price"), F.col("__trade.signed_qty")).alias("pnl"),
    )


# Marks by comparing each trade with all earlier bars of its symbol.
INTRADAY_MARKS_SQL = gold_chain(
    f"""
, hourly AS MATERIALIZED (
  SELECT symbol, bar_ts, close FROM (
    SELECT upper(f[1]) AS symbol, path, line_no, {sql_double("f[8]")} AS close,
           {sql_compact_date("f[3]")}
             + CAST(try_strptime(CASE WHEN regexp_full_match(f[4], '[0-9]{{6}}') THEN f[4] END, '%H%M%S') AS TIME) AS bar_ts
    FROM (SELECT path, line_no, string_split(regexp_replace(raw, '\\r$', ''), ',') AS f
          FROM (SELECT path, unnest(string_split(body, chr(10))) AS raw,
                       unnest(generate_series(1, len(string_split(body, chr(10))))) AS line_no
                FROM intraday_files WHERE suffix(path, '.txt'))
          WHERE line_no > 1 AND raw <> '')
    WHERE f[2] = '60'
    QUALIFY bar_ts IS NOT NULL AND row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY path DESC, line_no DESC) = 1
  ) WHERE close IS NOT NULL
)
SELECT c.trade_id, c.book, c.symbol, c.trade_ts, c.price AS trade_price,
       CASE WHEN c.side = 'BUY' THEN c.qty ELSE -c.qty END AS signed_qty,
       max(b.bar_ts) AS bar_ts, arg_max(b.close, b.bar_ts) AS bar_close,
       (arg_max(b.close, b.bar_ts) - c.price) * CAST(CASE WHEN c.side = 'BUY' THEN c.qty ELSE -c.qty END AS DOUBLE) AS pnl
FROM clean_trades c
LEFT JOIN hourly b ON c.symbol = b.symbol AND c.trade_ts > b.bar_ts
GROUP BY c.trade_id, c.book, c.symbol, c.trade_ts, c.price, c.side, c.qty
"""
).replace(")\n, hourly AS", "),\nhourly AS")
