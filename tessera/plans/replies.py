"""Recipe replies of a text model (``model_replies``) parsed into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recover
from tessera.operators import replies as ops
from tessera.runtime import fresh_path
from tessera.sources.tables import read_table


def recipe_replies_parse_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``reply_id, pos, recipe_name, ingredients``; invalid replies go to ``quarantine``
    (a new parquet folder) when one is given."""
    rows, rejected = ops.parse_replies(read_table(spark, folder, "model_replies"))
    if quarantine:
        rejected.write.mode("errorifexists").parquet(quarantine)
    return rows


def rejected_replies(spark: SparkSession, folder: str) -> DataFrame:
    _, rejected = ops.parse_replies(read_table(spark, folder, "model_replies"))
    return rejected


def ingredient_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """``first, second, n_recipes, lift``: ingredients that go together, against chance."""
    return ops.ingredient_pairs(read_table(spark, folder, "model_replies"))


def recipe_recovery_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """``reply_id, pos, recipe_name, ingredients, complete``: every complete recipe, also from replies that are
    cut off or wrapped in prose.  The new folder ``out`` gets what each reply gave in ``replies``, and in
    ``without_recipes`` the replies that gave nothing."""
    out = out or fresh_path(spark, "recovered-recipes")
    recover.recover_recipes(read_table(spark, folder, "model_replies")).write.parquet(f"{out}/replies")
    recovered = spark.read.parquet(f"{out}/replies")
    recover.without_recipes(recovered).write.parquet(f"{out}/without_recipes")
    return recovered.select("reply_id", F.inline("recipes"))
