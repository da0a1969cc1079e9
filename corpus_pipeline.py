"""A training corpus from raw documents: filtered, deduplicated, mixed and encoded.

Every stage takes (spark, docs, corpus_dir) and returns a DataFrame.  Its result is
written to the shared folder and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import exact_dedup, mixing, queries, simhash
from slotwise.llm import toxicity as tox
from slotwise.session import delete_folder, new_run_dir, temporary_tables


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = queries.toxicity_model(spark, docs, corpus_dir)
    return docs.where(tox.toxicity(F.col("text"), model)["score"] < 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mixed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Token counts and digests of every document in the mix."""
    return queries.token_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The last stage's result.  Each stage's own tables and the documents it has read go once
    its result is written."""
    docs, read_from = queries.table(spark, corpus_dir, "documents"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, "corpus-" + name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, corpus_dir).write.parquet(path)
        if read_from:
            delete_folder(spark, read_from)
        docs, read_from = spark.read.parquet(path), path
    return docs
