"""Removal of boilerplate lines: lines that stand on many different sites.

Every line's sites are counted by a HyperLogLog sketch that merges across
tasks, so a line on a third of all pages costs one small row per task. Lines
whose estimate lies near the limit get an exact distinct count. The whole
operator is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of a sketch's registers; its standard error is 1.04 / sqrt(2 ** 8) = 6.5 %.
SKETCH_BITS = 8
#: Estimates within this factor of the limit are counted exactly: over four standard errors.
NEAR = 1.3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """Lines are the same if they are equal after trimming; blank lines have no key."""
    trimmed = F.trim(line)
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _keys_with_site(documents: DataFrame, text: str, site: str) -> DataFrame:
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col(text)), _line_key)))
    return documents.select(F.col(site).alias("site"), F.explode(keys).alias("line"))


def widespread_lines(documents: DataFrame, min_sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """Keys (``line``) of the lines that stand on at least ``min_sites`` distinct sites.

    Rows without a site count for none.
    """
    lines = _keys_with_site(documents.where(F.col(site).isNotNull()), text, site)
    spread = (
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites / NEAR)
        .persist()
    )
    near = spread.where(F.col("sites") < min_sites * NEAR).select("line")
    # each site once, so that a line on many pages of few sites stays a few rows
    exact = lines.distinct().join(near, "line", "left_semi").groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") >= min_sites * NEAR).select("line").unionByName(exact.select("line"))


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    text: str = "text",
    site: str = "source",
    removed: str = "lines_removed",
    min_left: float = 0.0,
) -> DataFrame:
    """Cut the lines that stand on at least ``min_sites`` sites out of every text.

    All rows and columns stay; ``removed`` is added (or replaced) with the
    number of lines cut. A text that consists of such lines alone becomes empty,
    unless ``min_left`` says which share of a text must be left for it to be cut:
    texts that many sites copy whole can so be left to near-duplicate removal.
    Null and empty texts stay as they are; repeated rows are treated alike.
    """
    documents = documents.drop(removed)
    common = widespread_lines(documents, min_sites, text, site)
    # hits belong to the text, not to the row, so repeated rows and missing ids need no care
    text_key = F.struct(F.xxhash64(text), F.crc32(F.col(text).cast("binary")))
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col(text)), _line_key)))
    hits = (
        documents.select(text_key.alias("key"), F.explode(keys).alias("line"))
        .join(common, "line", "left_semi")
        .groupBy("key")
        .agg(F.collect_set("line").alias("common"))
    )
    joined = documents.select(F.struct("*").alias("row"), text_key.alias("key")).join(hits, "key", "left")
    lines = _lines(F.col("row")[text])
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("common", _line_key(x)), F.lit(False)))
    rest, whole = F.array_join(kept, "\n"), F.col("row")[text]
    cut = F.col("common").isNotNull()
    if min_left:
        cut = cut & (F.length(rest) >= F.length(whole) * min_left)
    rest = F.when(cut, rest).otherwise(whole)
    columns = [(rest if c == text else F.col("row")[c]).alias(c) for c in documents.columns]
    lost = F.when(cut, F.size(lines) - F.size(kept)).otherwise(0).cast("int")
    return joined.select(F.struct(*columns, lost.alias(removed)).alias("row")).select("row.*")
