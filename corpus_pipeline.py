"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. ``run`` writes every stage's result as Parquet to the shared folder
named by ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktide.llm import decontamination, line_dedup, near_duplicates, pieces, queries, toxicity
from marktide.session import fresh_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents whose nearest labelled examples are toxic."""
    scored = toxicity.score(docs, queries.toxicity_index(spark, data_dir))
    return scored.where("toxicity.score < 0.5").select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share out of the texts.

    A text of which they make up more than half is a copied document. It stays
    whole, so that the next stage can keep one of its copies.
    """
    return _measured(line_dedup.remove_boilerplate(docs, min_left=0.5))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, by shingles of five words."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    others = groups.where("doc_id != component").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _measured(decontamination.find_overlaps(docs, benchmark, cut=True))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text that is left, and what its next best segmentation changes in them."""
    encoded = pieces.encode(docs, pieces.load_vocabulary(queries.piece_model()))
    n_tokens = F.size("encoded.ids").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "encoded.ids", n_tokens, "encoded.score", "encoded.alternatives")


def _measured(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
