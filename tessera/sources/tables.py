"""Parquet tables of an input folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, folder: str, name: str):
    return read_table(spark, folder, name).schema
