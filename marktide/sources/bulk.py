"""Bulk history dump: one text file per ticker with its whole listed history.

Header ``<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>``,
then one line per trading day. Fields bind by position; period, time and open
interest are dropped; the date is ``yyyyMMdd``; a bad field becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktide.functions.casts import parse_compact_date, parse_double, parse_long
from marktide.functions.sqltext import sql_compact_date, sql_double, sql_long
from marktide.sources.text import data_lines, field, relative_path

BULK_BAR_COLUMNS = ("source_file", "line_no", "ticker", "date", "open", "high", "low", "close", "volume")

LINE_SCHEMA = "source_file string, line_no int, line string"


#: A time of day as HHmmss; anything else is no time.
TIME_SHAPE = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def parse_bulk_lines(lines: DataFrame, timed: bool = False) -> DataFrame:
    """Bronze bar columns from numbered bulk lines (source_file, line_no, line).

    With ``timed``, also the bar's ``period`` and its ``time``, NULL when invalid.
    """
    time = field("line", 3)
    more = [field("line", 1).alias("period"), F.when(time.rlike(TIME_SHAPE), time).alias("time")] if timed else []
    return lines.select(
        *more,
        "source_file",
        "line_no",
        F.upper(field("line", 0)).alias("ticker"),
        parse_compact_date(field("line", 2)).alias("date"),
        parse_double(field("line", 4)).alias("open"),
        parse_double(field("line", 5)).alias("high"),
        parse_double(field("line", 6)).alias("low"),
        parse_double(field("line", 7)).alias("close"),
        parse_long(field("line", 8)).alias("volume"),
    )


def read_bulk_bars(files: DataFrame, path: str = "path", body: str = "body", timed: bool = False) -> DataFrame:
    """One bar per data line of every ``.txt`` file of the dump, conformed to bronze columns."""
    txt = files.where(F.col(path).endswith(".txt")).select(
        F.col(path).alias("source_file"), F.col(body).alias("body")
    )
    return parse_bulk_lines(data_lines(txt, keep=("source_file",)), timed)


def read_bulk_folder(spark: SparkSession, root: str) -> DataFrame:
    """Scan a bulk dump folder tree in one pass (``*.txt`` files only)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt")
        .load(root)
        .select(relative_path("path", root).alias("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    )
    return read_bulk_bars(files)


# --- ZIP archives -----------------------------------------------------------
#
# A ZIP archive cannot be split without its central directory, and one archive
# may be larger than a task's memory. Reading happens in two distributed steps:
# first each archive's member list is read (the directory only), then members
# are spread over tasks and each task streams its members line by line from a
# seekable stream. Only member names and lines cross into Spark; all parsing
# of fields happens in the JVM with the same expressions as the plain scan.

_MEMBER_SCHEMA = "archive string, member string, member_bytes bigint"


# The task functions below are built as closures with their imports inside,
# so they are shipped to Python workers by value and need nothing installed
# there beyond pandas and pyarrow.


def _member_lister():
    def list_members(batches):
        import zipfile

        import pandas as pd
        import pyarrow.fs as pafs

        for pdf in batches:
            rows = []
            for uri in pdf["path"]:
                fs, path = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(path) as handle, zipfile.ZipFile(handle) as archive:
                    for info in archive.infolist():
                        if not info.is_dir():
                            rows.append((uri, info.filename, info.file_size))
            yield pd.DataFrame(rows, columns=["archive", "member", "member_bytes"])

    return list_members


def _line_reader(chunk_rows: int = 20000):
    def member_lines(batches):
        import zipfile

        import pandas as pd
        import pyarrow.fs as pafs

        def emit(buf):
            return pd.DataFrame(buf, columns=["source_file", "line_no", "line"]).astype({"line_no": "int32"})

        for pdf in batches:
            for uri, members in pdf.groupby("archive")["member"]:
                fs, path = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(path) as handle, zipfile.ZipFile(handle) as archive:
                    for member in members:
                        buf = []
                        with archive.open(member) as stream:
                            for line_no, raw in enumerate(stream, start=1):
                                text = raw.decode("utf-8", errors="replace")
                                if text.endswith("\n"):
                                    text = text[:-1]
                                if text.endswith("\r"):
                                    text = text[:-1]
                                buf.append((member, line_no, text))
                                if len(buf) >= chunk_rows:
                                    yield emit(buf)
                                    buf = []
                        if buf:
                            yield emit(buf)

    return member_lines


def read_bar_archives(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """Bars of every ``.txt`` member of the ZIP archives under ``root``.

    Same columns, parsing and values as :func:`read_bulk_bars`, with
    ``source_file`` the member path. Archives are never unpacked to disk or
    read whole into memory.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path")
    )
    members = archives.mapInPandas(_member_lister(), _MEMBER_SCHEMA).where(F.col("member").endswith(".txt"))
    # A fixed number of partitions keeps adaptive execution from merging the
    # short member names into one task; four per core even out member sizes.
    tasks = 4 * spark.sparkContext.defaultParallelism
    spread = members.repartition(tasks, F.col("archive"), F.col("member"))
    lines = spread.mapInPandas(_line_reader(), LINE_SCHEMA)
    kept = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    return parse_bulk_lines(kept)


# --- DuckDB statement (over the bulk_files table) ---------------


BULK_BARS_STAGE = (
    "bulk_bars",
    f"""
SELECT source_file, line_no, upper(f[1]) AS ticker,
       {sql_compact_date("f[3]")} AS date,
       {sql_double("f[5]")} AS open, {sql_double("f[6]")} AS high,
       {sql_double("f[7]")} AS low, {sql_double("f[8]")} AS close,
       {sql_long("f[9]")} AS volume
FROM (
  SELECT source_file, CAST(line_no AS INTEGER) AS line_no, string_split(line, ',') AS f
  FROM (
    SELECT source_file, regexp_replace(raw, '\\r$', '') AS line, line_no
    FROM (
      SELECT path AS source_file, unnest(parts) AS raw, unnest(generate_series(1, len(parts))) AS line_no
      FROM (SELECT path, string_split(body, chr(10)) AS parts FROM bulk_files WHERE suffix(path, '.txt'))
    )
  )
  WHERE line_no > 1 AND line <> ''
)
""",
)

# Every data line of the bulk dump as a bronze bar.
READ_BULK_BARS_SQL = f"WITH {BULK_BARS_STAGE[0]} AS ({BULK_BARS_STAGE[1]})\nSELECT * FROM bulk_bars"
