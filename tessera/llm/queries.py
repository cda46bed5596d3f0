"""The operators of this package bound to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (collocations, decontaminate, license_scan, line_dedup, lm_scoring, quality_model, quality_rules,
                         simhash_dedup, source_mix, token_files, url_rules, whitening)
from tessera.sources.tables import read_table

#: The tokenizer file within the folder that TOKENIZER_DIR names, and the id that ends a text.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1

#: The probability from which a document counts as good.
GOOD_QUALITY = 0.7

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed and the learned quality rules, with their measures."""
    return quality_rules.judge(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicates."""
    groups = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle=3)
    return simhash_dedup.with_smallest_id(groups).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and the similarity."""
    return decontaminate.matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("_row")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, and the target of its source."""
    return source_mix.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "source", "passes")


def token_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files."""
    rows = token_files.token_table(read_table(spark, folder, "documents"), tokenizer_path(), END_ID)
    return token_files.with_checksums(rows)


def _remainder(doc_id: str, parts: int) -> Column:
    """A repeatable number from 0 to ``parts`` - 1 for every document."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(parts)).cast("int")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents under a model that one seventh of them is kept from."""
    scored = lm_scoring.score(read_table(spark, folder, "documents"), _remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, has."""
    return line_dedup.cut_repeats(read_table(spark, folder, "documents")).select("row.doc_id", "n_rows", "n_removed", "text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge(read_table(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and the licences that the signature rules detect in every document."""
    return license_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learned from three quarters of the labels."""
    labels = read_table(spark, folder, "labels").filter(_remainder("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen main axes of the distinct ones, with unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two and three words that keep together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
