"""Splitting whole-file text into numbered lines, inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """The text after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def data_lines(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per non-empty line after the first of each file body.

    Lines end in LF or CRLF; ``line_no`` is the line's position in the body,
    the header being 1. The header is skipped whatever it says.
    """
    exploded = files.select(
        *keep, F.posexplode(F.split(F.col(body), "\n")).alias("pos", "line")
    )
    return (
        exploded.where(F.col("pos") > 0)
        .select(
            *keep,
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.regexp_replace(F.col("line"), r"\r\z", "").alias("line"),
        )
        .where(F.col("line") != "")
    )


def field(line: str, index: int) -> Column:
    """The index-th comma-separated field of a line (0-based), NULL when missing."""
    return F.get(F.split(F.col(line), ","), index)


def relative_path(path: Column | str, root: str) -> Column:
    """``path`` relative to the folder ``root``, whatever scheme prefix the file source added."""
    path = F.col(path) if isinstance(path, str) else path
    bare = root.split(":", 1)[1] if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", root) else root
    return F.regexp_replace(path, "^.*?/" + re.escape(bare.strip("/")) + "/", "")
