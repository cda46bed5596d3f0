"""Streaming queries: each table is read as a file stream and processed until caught up.

``out`` is the stream's own folder (checkpoint and results); running again
with the same ``out`` resumes where the previous run stopped.  By default a fresh folder under
the shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import visits
from tessera.runtime import fresh_path
from tessera.sources.tables import read_table
from tessera.streaming import incremental


def _source(folder: str, name: str) -> str:
    """A glob naming the table, so the file stream works whether it is one file or a folder."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def word_count_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    schema = read_table(spark, folder, "text_lines").schema
    return incremental.word_count_stream(spark, _source(folder, "text_lines"), schema,
                                         out or fresh_path(spark, "word-count-stream"))


def inverted_index_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    schema = read_table(spark, folder, "text_lines").schema
    return incremental.inverted_index_stream(spark, _source(folder, "text_lines"), schema,
                                             out or fresh_path(spark, "index-stream"))


def rating_stats_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    schema = read_table(spark, folder, "ratings").schema
    return incremental.rating_stats_stream(spark, _source(folder, "ratings"), schema,
                                           out or fresh_path(spark, "rating-stream"))


def current_ratings_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    schema = read_table(spark, folder, "ratings").schema
    return incremental.current_ratings_stream(spark, _source(folder, "ratings"), schema,
                                              out or fresh_path(spark, "current-ratings-stream"))


def conversion_scoring_stream(spark: SparkSession, folder: str, out: str | None = None,
                              model_path: str | None = None) -> DataFrame:
    """Score streamed visits with the saved conversion model (fitted and saved first when no
    model folder is given)."""
    path = model_path or visits.train_and_save_conversion_model(spark, folder)
    schema = read_table(spark, folder, "site_visits").schema
    return incremental.scoring_stream(spark, _source(folder, "site_visits"), schema, path,
                                      out or fresh_path(spark, "scoring-stream"))


def conversion_monitor_stream(spark: SparkSession, folder: str, out: str | None = None,
                              model_path: str | None = None) -> DataFrame:
    """Predicted and real conversions per day while visits stream in, by the saved conversion model
    (fitted and saved first when no model folder is given)."""
    path = model_path or visits.train_and_save_conversion_model(spark, folder)
    return incremental.conversion_monitor_stream(
        spark, _source(folder, "site_visits"), read_table(spark, folder, "site_visits").schema, path,
        out or fresh_path(spark, "monitor-stream"), visits.FEATURES, visits.LABEL)


def book_change_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    schema = read_table(spark, folder, "book_changes").schema
    return incremental.change_log_stream(spark, read_table(spark, folder, "books"), _source(folder, "book_changes"),
                                         schema, out or fresh_path(spark, "book-stream"))
