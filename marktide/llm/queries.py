"""One function per published result, taking (spark, data_dir), with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktide.llm import (
    decontamination,
    importance,
    language_id,
    line_dedup,
    lm_scoring,
    main_text,
    near_duplicates,
    pieces,
    quality,
    token_counts,
    toxicity,
    vector_search,
)

#: Labelled rows the toxicity index is fitted on, at most.
TOXICITY_EXAMPLES = 12_000


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """A fifth of all documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` labelled documents outside the held-out part, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .select("doc_id", label)
        .orderBy(F.xxhash64("doc_id"), label)
        .limit(size)
    )
    return documents.join(F.broadcast(chosen), "doc_id")


def toxicity_index(spark: SparkSession, data_dir: str) -> toxicity.ExampleIndex:
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    examples = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", TOXICITY_EXAMPLES)
    return toxicity.fit(examples)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples nearest to it."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_index(spark, data_dir))
    value = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        value.alias("score"),
        (value >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.examples").alias("nearest_examples"),
        F.col("toxicity.cosines").alias("cosines"),
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on ten sources or more."""
    return line_dedup.remove_boilerplate(_read(spark, data_dir, "documents"))


def piece_model() -> str:
    """Path of the SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, their score, the runner-up segmentation, and the text decoded again."""
    vocabulary = pieces.load_vocabulary(piece_model())
    encoded = pieces.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    tokens = encoded.select("doc_id", "encoded.*", F.size("encoded.ids").alias("n_tokens"))
    return pieces.decode(tokens, vocabulary, into="decoded")


def byte_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context of 512 tokens."""
    documents = _read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = token_counts.count_tokens(documents, byte_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the quarter drawn by it."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    drawn = importance.resample(documents, _read(spark, data_dir, "benchmark").select("text"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates by two-word shingles, and whether it stands for the group."""
    found = near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), size=2)
    return found.withColumnRenamed("component", "component_id").withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(documents, _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product of vectors on a grid of 1/64."""
    # rounding would turn NaN and infinity into numbers, so vectors that hold them go first
    vectors = vector_search.finite(_read(spark, data_dir, "embeddings"), vector="embedding")
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with its probability."""
    languages = ["de", "en", "es", "fr"]
    model = language_id.fit(_read(spark, data_dir, "documents"), languages)
    pages = _read(spark, data_dir, "pages").select("page_id", "url", "html")
    return language_id.identify(pages, model, languages)


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document resembles documents labelled as good than all others."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    good = _read(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    model = lm_scoring.fit(documents.join(good.hint("shuffle_hash"), "doc_id", "left"))
    return lm_scoring.score(documents, model).select("doc_id", "lm.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, from its text and from its metadata."""
    labels = (
        _read(spark, data_dir, "labels")
        .where(F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    documents = _read(spark, data_dir, "documents")
    scored = quality.score(documents, categories=["source", "lang"], numbers=["n_chars"], labels=labels)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "quality", "text_logit", "metadata_logit")
