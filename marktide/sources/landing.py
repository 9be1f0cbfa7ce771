"""Landed price files: screening, ticker from the file name, and bar parsing.

Each price file is named ``TICKER_YYYYMMDD_YYYYMMDD.csv`` (the first and last
requested calendar day) and holds a header then one
``Date,Open,High,Low,Close,Volume`` line per trading day. Files can be empty,
hold ``No data``, swap header names or carry bad fields; a bad field becomes
NULL and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marktide.functions.casts import parse_bar_date, parse_double, parse_long
from marktide.functions.sqltext import chain, sql_double, sql_iso_date, sql_long
from marktide.sources.text import data_lines, field, file_name, relative_path

# File name of a price download: ticker, window start, window end.
PRICE_FILE_NAME = r"^(.*)_([0-9]{8})_([0-9]{8})\.csv\z"

BAR_COLUMNS = ("date", "open", "high", "low", "close", "volume")


def ticker_from_path(path: Column | str) -> Column:
    """Ticker from the file name; '' when the name misses the pattern."""
    return F.regexp_extract(file_name(path), PRICE_FILE_NAME, 1)


def window_start(path: Column | str) -> Column:
    """First requested day of a download (yyyyMMdd text), NULL off-pattern."""
    return F.nullif(F.regexp_extract(file_name(path), PRICE_FILE_NAME, 2), F.lit(""))


def window_end(path: Column | str) -> Column:
    """Last requested day of a download (yyyyMMdd text), NULL off-pattern."""
    return F.nullif(F.regexp_extract(file_name(path), PRICE_FILE_NAME, 3), F.lit(""))


def screen_status(body: Column | str) -> Column:
    """``empty``, ``not_csv`` or ``ok`` for one file body.

    Empty means empty or only white space. Otherwise the first line of the
    stripped body must contain ``date`` in any case. Nothing else is checked.
    """
    body = F.col(body) if isinstance(body, str) else body
    stripped = F.regexp_replace(body, r"^\s+|\s+$", "")
    first_line = F.regexp_extract(stripped, r"^([^\n]*)", 1)
    return (
        F.when(stripped == "", F.lit("empty"))
        .when(~F.lower(first_line).contains("date"), F.lit("not_csv"))
        .otherwise(F.lit("ok"))
    )


def screen_landing(files: DataFrame) -> DataFrame:
    """One row per landed file: path, file_name, UTF-8 bytes and status."""
    return files.select(
        "path",
        file_name("path").alias("file_name"),
        F.octet_length("body").cast("bigint").alias("bytes"),
        screen_status("body").alias("status"),
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Typed bar fields, bound by position, from ``line`` text."""
    kept = [c for c in lines.columns if c != "line"]
    # each line is split once, and each field taken from it once
    fields = lines.select(*kept, F.split("line", ",").alias("__fields"))
    texts = fields.select(*kept, *[F.get("__fields", F.lit(i)).alias(f"__{c}") for i, c in enumerate(BAR_COLUMNS)])
    return texts.select(
        *kept,
        parse_bar_date("__date").alias("date"),
        *[parse_double(f"__{c}").alias(c) for c in BAR_COLUMNS[1:5]],
        parse_long("__volume").alias("volume"),
    )


def landed_price_bars(files: DataFrame, path: str = "path", body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed bar per data line of every landed file, ticker from its name.

    Columns: source_file, line_no, ticker, date, open, high, low, close, volume, and those of the file named in ``keep``.
    Repeated lines are kept; nothing is de-duplicated here.
    """
    named = files.select(
        F.col(path).alias("source_file"), ticker_from_path(path).alias("ticker"), F.col(body).alias("body"), *keep
    )
    bars = parse_bar_lines(data_lines(named, keep=("source_file", "ticker", *keep)))
    return bars.select("source_file", "line_no", "ticker", *BAR_COLUMNS, *keep)


def read_price_folder(spark: SparkSession, root: str, at: Column | None = None) -> DataFrame:
    """Scan a landing folder of price files recursively, in one pass.

    Gives the rows of :func:`landed_price_bars` with ``source_file`` relative to
    ``root``. The binary file source reports paths as written, not
    percent-encoded, so a file named ``^ABCD_...`` gives ticker ``^ABCD`` and a
    plus sign stays a plus sign. ``ingested_at`` is one time for the whole
    scan. Each file is read whole by one task; price files hold one download
    window each, so they stay small.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            relative_path("path", root).alias("path"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        )
    )
    bars = landed_price_bars(files)
    return bars.withColumn("ingested_at", at if at is not None else F.current_timestamp())


# --- DuckDB statements (over the landed_files table) -------------



LANDED_PRICE_BARS_STAGE = (
    "landed_price_bars",
    f"""
SELECT source_file, line_no,
       regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(.*)_[0-9]{{8}}_[0-9]{{8}}\\.csv$', 1) AS ticker,
       {sql_iso_date("f[1]")} AS date,
       {sql_double("f[2]")} AS open,
       {sql_double("f[3]")} AS high,
       {sql_double("f[4]")} AS low,
       {sql_double("f[5]")} AS close,
       {sql_long("f[6]")} AS volume
FROM (
  SELECT source_file, CAST(line_no AS INTEGER) AS line_no, string_split(line, ',') AS f
  FROM (
    SELECT source_file, regexp_replace(raw, '\\r$', '') AS line, line_no
    FROM (
      SELECT path AS source_file, unnest(parts) AS raw, unnest(generate_series(1, len(parts))) AS line_no
      FROM (SELECT path, string_split(body, chr(10)) AS parts FROM landed_files)
    )
  )
  WHERE line_no > 1 AND line <> ''
)
""",
)

# Every data line of every landed file, typed, with its ticker.
LANDED_PRICE_BARS_SQL = chain([LANDED_PRICE_BARS_STAGE], "SELECT * FROM landed_price_bars")

# Each landed file's name, UTF-8 size and screening status.
SCREEN_LANDING_SQL = """
SELECT path,
       regexp_extract(path, '[^/]*$') AS file_name,
       CAST(octet_length(encode(body)) AS BIGINT) AS bytes,
       CASE WHEN regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
            WHEN NOT contains(lower(split_part(regexp_replace(body, '^\\s+|\\s+$', '', 'g'), chr(10), 1)), 'date')
            THEN 'not_csv'
            ELSE 'ok' END AS status
FROM landed_files
"""
