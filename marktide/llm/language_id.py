"""Language of web pages by Bayesian fusion of text, markup, address and host.

The text gives a likelihood per language under character n-gram models. The
declared markup language and the suffix of the host name count as independent
witnesses whose reliability is learned from the pages themselves. The prior is
that of the page's host, smoothed towards its domain and the domain's towards
all pages. All these counts come from grouped aggregation, and a page's own
text is taken out of each before it is used for that page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marktide.llm.ngrams import cells, class_counts
from marktide.llm.words import slices, text_buffer

ORDER, BITS = 4, 18
#: The text's log-likelihood is divided by this: neighbouring n-grams overlap.
OVERLAPPING = float(ORDER)
#: Pages' worth of evidence that each wider level adds to a narrower one's counts.
PRIOR_PAGES = 5.0
#: Hyphen-free code at the start of the html element's lang attribute.
DECLARED = r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})"
#: What is left out before the text is read: scripts, styles, comments and tags.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def fit(documents: DataFrame, languages: list[str], text: str = "text", lang: str = "lang") -> np.ndarray:
    """Log-probability of each n-gram cell in each language, from documents of known language."""
    number = reduce(lambda when, pair: when.when(F.col(lang) == pair[1], pair[0]), enumerate(languages), F.when(F.lit(False), -1))
    counts = class_counts(documents.select(text, number.alias("label")), len(languages), {ORDER: BITS}, text)[ORDER]
    return np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * counts.shape[1])).astype(np.float32)


def _text_evidence(pages: DataFrame, model: np.ndarray, text: str) -> DataFrame:
    """Add ``evidence``: the log-likelihood of the text in each language."""
    columns = pages.columns
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows in slices(batch, text, 1 << 20):
                cell, owner = cells(*text_buffer(rows.column(text)), ORDER, BITS)
                sums = np.stack([np.bincount(owner, of[cell], len(rows)) for of in model], axis=1) / OVERLAPPING
                offsets = np.arange(0, sums.size + 1, len(model), dtype=np.int32)
                evidence = pa.ListArray.from_arrays(offsets, sums.ravel())
                kept = [rows.column(c) for c in columns if c != text]
                yield pa.RecordBatch.from_arrays([*kept, evidence], [*(c for c in columns if c != text), "evidence"])

    fields = [f for f in pages.schema.fields if f.name != text]
    return pages.mapInArrow(run, T.StructType([*fields, T.StructField("evidence", T.ArrayType(T.DoubleType()))]))


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    top = F.array_max(logs)
    shares = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
    return F.transform(shares, lambda x: x / total)


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _sums(rows: DataFrame, key: str, size: int, into: str) -> DataFrame:
    """Summed language probabilities of the pages of each key."""
    sums = F.array(*(F.sum(F.col("belief")[i]) for i in range(size)))
    return rows.groupBy(key).agg(sums.alias(into))


def _smoothed(counts: Column, wider: Column) -> Column:
    """Share of each language, with PRIOR_PAGES pages spread as at the wider level."""
    pages = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, p: (n + PRIOR_PAGES * p) / (pages + PRIOR_PAGES))


def identify(pages: DataFrame, model: np.ndarray, languages: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """Add ``language``, its probability ``confidence`` and the probabilities of all ``languages``.

    All rows and columns stay, but for ``html``; columns with the names of the
    added ones are replaced. A page without text is judged by its markup and
    address; one without those too gets the languages' share of all pages.
    Repeated rows count as pages of their own. Of equally likely languages the
    first in ``languages`` is named.
    """
    added = ("language", "confidence", "probabilities")
    n = len(languages)
    pages = pages.drop(*added)
    kept = [c for c in pages.columns if c != html]
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select(
        F.struct(*kept).alias("page"),
        F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), DECLARED, 1)).alias("declared"),
        host.alias("host"),
        F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), MARKUP, " "), r"\s+", " ").alias("content"),
    )
    read = read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    read = read.withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
    seen = _text_evidence(read, model, "content").withColumn("belief", _posterior(F.col("evidence"))).checkpoint()

    totals = seen.agg(F.array(*(F.coalesce(F.sum(F.col("belief")[i]), F.lit(0.0)) for i in range(n))).alias("all"))
    overall = np.array(totals.first()["all"]) + 1.0
    share = F.array(*(F.lit(float(x)) for x in overall / overall.sum()))
    joined = seen
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(_sums(seen.where(F.col(key) != ""), key, n, f"in_{key}"), key, "left")

    def others(key: str, wider: Column) -> Column:
        """Share of each language among the other pages of the same key; that of the wider level if there are none."""
        rest = F.zip_with(f"in_{key}", "belief", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
        return F.coalesce(_smoothed(rest, wider), wider)

    logs = _add(F.col("evidence"), F.transform(others("host", others("domain", share)), lambda p: F.log(p)))
    for witness in ("declared", "suffix"):
        # how much likelier a language is where this is seen than among all pages
        logs = _add(logs, F.zip_with(others(witness, share), share, lambda here, anywhere: F.log(here / anywhere)))
    result = joined.select("page.*", _posterior(logs).alias("probabilities"))
    best = F.array_max("probabilities")
    return result.select(
        *kept,
        F.array(*(F.lit(x) for x in languages))[F.array_position("probabilities", best).cast("int") - 1].alias("language"),
        best.alias("confidence"),
        "probabilities",
    )
