"""From raw documents to token files: the stages that make a training corpus.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the last keep the
columns of ``docs``.  ``run`` applies them in turn and stores each result in the shared folder, so every
stage runs once and reads what its predecessor kept.

Columns may have any names.  An empty table stays empty.  What a stage does with null or empty
texts and ids, and with repeated rows, is said at the operator that it calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontaminate, quality_rules, simhash_dedup, source_mix, token_files
from tessera.llm.queries import END_ID, tokenizer_path
from tessera.runtime import fresh_path
from tessera.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules; null and empty texts go."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id; texts without words are one group."""
    return simhash_dedup.keep_one_each(docs, shingle=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; null and empty texts hold none."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times; texts without words are never taken."""
    return source_mix.mixed_rows(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their place in the stream of ids, read from token files."""
    return token_files.token_table(docs, tokenizer_path(), END_ID).select("doc_id", "start", "n_tokens", "tokens")


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the training corpus made from the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
