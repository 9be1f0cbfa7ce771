"""Requested symbols and landing coverage, the checks made around downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktide.functions.casts import parse_compact_date
from marktide.functions.sqltext import sql_compact_date
from marktide.sources.landing import screen_landing, ticker_from_path, window_end, window_start

HEADER_WORD = "TICKER"
#: Days asked for when a ticker has no file yet.
LOOKBACK_DAYS = 90


def normalize_watchlist(watchlist: DataFrame) -> DataFrame:
    """Clean requested tickers with the position each was first seen at.

    Trimmed and upper-cased; NULL and empty dropped; the list's first entry
    dropped when it is the header word; repeats collapse to their first entry.
    No cap on the number of tickers.
    """
    first_entry = watchlist.select(F.min("entry_no")).scalar()
    cleaned = watchlist.select(
        "entry_no", F.upper(F.regexp_replace(F.col("ticker"), r"^\s+|\s+$", "")).alias("ticker")
    ).where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
    cleaned = cleaned.where(~((F.col("entry_no") == first_entry) & (F.col("ticker") == HEADER_WORD)))
    return cleaned.groupBy("ticker").agg(F.min("entry_no").alias("entry_no"))


def require_tickers(tickers: DataFrame) -> DataFrame:
    """Fail when the list yields no ticker."""
    if tickers.isEmpty():
        raise ValueError("the symbol list yields no ticker")
    return tickers


def ingest_coverage(tickers: DataFrame, files: DataFrame) -> DataFrame:
    """Per requested ticker: landed files by status and whether a usable one landed."""
    screened = screen_landing(files).withColumn("ticker", ticker_from_path("path"))
    per_ticker = screened.groupBy("ticker").agg(
        F.count_if(F.col("status") == "ok").alias("files_ok"),
        F.count_if(F.col("status") == "empty").alias("files_empty"),
        F.count_if(F.col("status") == "not_csv").alias("files_not_csv"),
    )
    joined = tickers.join(per_ticker, "ticker", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files_ok", "files_empty", "files_not_csv")]
    return joined.select("ticker", "entry_no", *counts).withColumn("landed", F.col("files_ok") > 0)


def download_plan(tickers: DataFrame, files: DataFrame) -> DataFrame:
    """The date windows of each requested ticker that no usable landed file covers.

    Looked at are the days from the first one that any of the ticker's files was
    asked for (or LOOKBACK_DAYS before the end) to the last one of all files. Gaps lie
    where a usable window starts after all earlier ones have ended, so days are
    never listed one by one. ``failed_files`` counts the ticker's files whose
    window shares a day with the gap.
    """
    windows = screen_landing(files).select(
        ticker_from_path("path").alias("ticker"),
        parse_compact_date(window_start("path")).alias("first"),
        parse_compact_date(window_end("path")).alias("last"),
        (F.col("status") == "ok").alias("usable"),
    )
    windows = windows.where((F.col("ticker") != "") & (F.col("first") <= F.col("last")))
    end = windows.select(F.max("last").alias("end"))
    asked = tickers.select("ticker").join(windows.groupBy("ticker").agg(F.min("first").alias("begin")), "ticker", "left")
    # one row, so the join only adds a column
    asked = asked.join(F.broadcast(end)).where("end is not null")
    asked = asked.withColumn("begin", F.coalesce("begin", F.date_sub("end", LOOKBACK_DAYS)))
    edges = asked.select(
        "ticker",
        F.inline(
            F.array(
                F.struct(F.date_sub("begin", 1).alias("first"), F.date_sub("begin", 1).alias("last")),
                F.struct(F.date_add("end", 1).alias("first"), F.date_add("end", 1).alias("last")),
            )
        ),
    )
    covered = windows.where("usable").join(tickers, "ticker", "left_semi").select("ticker", "first", "last").unionByName(edges)
    earlier = Window.partitionBy("ticker").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.withColumn("until", F.max("last").over(earlier)).where(F.col("first") > F.date_add("until", 1))
    gaps = gaps.select("ticker", F.date_add("until", 1).alias("start_date"), F.date_sub("first", 1).alias("end_date"))
    failed = windows.where(~F.col("usable")).withColumnRenamed("ticker", "__ticker")
    shares = (F.col("ticker") == F.col("__ticker")) & (F.col("first") <= F.col("end_date")) & (F.col("last") >= F.col("start_date"))
    return gaps.join(failed, shares, "left").groupBy("ticker", "start_date", "end_date").agg(F.count("__ticker").alias("failed_files"))


# --- DuckDB statements (over the raw input tables) ---------------

# Clean requested tickers with their first position.
NORMALIZE_WATCHLIST_SQL = """
SELECT ticker, min(entry_no) AS entry_no FROM (
  SELECT entry_no, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker FROM watchlist)
WHERE ticker IS NOT NULL AND ticker <> ''
  AND NOT (entry_no = (SELECT min(entry_no) FROM watchlist) AND ticker = 'TICKER')
GROUP BY ticker
"""

# Per requested ticker, landed files by status.
INGEST_COVERAGE_SQL = f"""
WITH tickers AS ({NORMALIZE_WATCHLIST_SQL}),
screened AS (
  SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*)_[0-9]{{8}}_[0-9]{{8}}\\.csv$', 1) AS ticker,
         CASE WHEN regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
              WHEN NOT contains(lower(split_part(regexp_replace(body, '^\\s+|\\s+$', '', 'g'), chr(10), 1)),
                                'date') THEN 'not_csv'
              ELSE 'ok' END AS status
  FROM landed_files)
SELECT t.ticker, t.entry_no,
       coalesce(count_if(s.status = 'ok'), 0) AS files_ok,
       coalesce(count_if(s.status = 'empty'), 0) AS files_empty,
       coalesce(count_if(s.status = 'not_csv'), 0) AS files_not_csv,
       coalesce(count_if(s.status = 'ok'), 0) > 0 AS landed
FROM tickers t LEFT JOIN screened s ON s.ticker = t.ticker
GROUP BY t.ticker, t.entry_no
"""

_NAME = "regexp_extract(path, '[^/]*$')"

# Missing windows by listing every day.
DOWNLOAD_PLAN_SQL = f"""
WITH tickers AS ({NORMALIZE_WATCHLIST_SQL}),
windows AS (
  SELECT * FROM (
    SELECT regexp_extract({_NAME}, '^(.*)_([0-9]{{8}})_([0-9]{{8}})\\.csv$', 1) AS ticker,
           {sql_compact_date(f"regexp_extract({_NAME}, '^(.*)_([0-9]{{8}})_([0-9]{{8}})\\.csv$', 2)")} AS first,
           {sql_compact_date(f"regexp_extract({_NAME}, '^(.*)_([0-9]{{8}})_([0-9]{{8}})\\.csv$', 3)")} AS last,
           regexp_replace(body, '^\\s+|\\s+$', '', 'g') <> ''
             AND contains(lower(split_part(regexp_replace(body, '^\\s+|\\s+$', '', 'g'), chr(10), 1)), 'date') AS usable
    FROM landed_files) WHERE ticker <> '' AND first <= last),
days AS (
  SELECT ticker, CAST(unnest(generate_series(coalesce(begin, ending - 90), ending, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT t.ticker, (SELECT min(first) FROM windows w WHERE w.ticker = t.ticker) AS begin,
               (SELECT max(last) FROM windows) AS ending FROM tickers t)),
missing AS (
  SELECT ticker, day, day - CAST(row_number() OVER (PARTITION BY ticker ORDER BY day) AS INTEGER) AS run FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM windows w WHERE w.usable AND w.ticker = d.ticker AND d.day BETWEEN w.first AND w.last)),
runs AS (SELECT ticker, min(day) AS start_date, max(day) AS end_date FROM missing GROUP BY ticker, run)
SELECT r.ticker, start_date, end_date, count(w.ticker) AS failed_files
FROM runs r LEFT JOIN windows w ON w.ticker = r.ticker AND w.first <= r.end_date AND w.last >= r.start_date
GROUP BY r.ticker, start_date, end_date
"""
