"""Streaming versions of the word count, the inverted index, the rating summaries, visit scoring and
monitoring, and the book change log.

Aggregates of a stream live in Spark's state store.  Every micro-batch appends the groups that it
changed to ``<out>/groups``, and the newest row of each group is the current answer: a batch that
is replayed after a failure adds equal rows.  Streams without groups go to Spark's file sink.
Progress lives in ``<out>/checkpoint``; running again with the same ``out`` resumes after the last
committed batch.  Answers depend on the rows seen, not on their order or on how they were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tessera.operators import classify, records, text
from tessera.operators.ratings import split_valid


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raises if the query failed."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def appended(rows: DataFrame, out: str, name: str, checkpoint: str) -> DataFrame:
    """All rows that the stream gave so far, each once, stored in ``<out>/<name>``."""
    run_available(rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/{name}"), f"{out}/{checkpoint}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{name}")


def _table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Start an empty table for batches to append to, unless there is one."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def current_groups(groups: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Run an aggregation of a stream and return its groups over everything processed."""
    spark, schema = groups.sparkSession, StructType([*groups.schema, StructField("_batch", LongType())])
    path = f"{out}/groups"
    _table(spark, path, schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    run_available(groups.writeStream.outputMode("update").foreachBatch(add), f"{out}/checkpoint")
    values = [c for c in groups.columns if c not in keys]
    newest = spark.read.schema(schema).parquet(path).groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def word_count_stream(spark: SparkSession, source: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """Count words of streamed text lines; returns ``word, n`` over everything processed."""
    return current_groups(text.word_count(text.tokenize(file_stream(spark, source, schema, max_files))), ["word"], out)


def inverted_index_stream(spark: SparkSession, source: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """Maintain the positional index of streamed lines; returns ``word, n_postings, postings``."""
    tokens = text.tokenize(file_stream(spark, source, schema, max_files))
    postings = text.postings_long(tokens).select("word", "doc", F.col("pos").cast("int"))
    return text.inverted_index(appended(postings, out, "postings", "checkpoint"))


def rating_stats_stream(spark: SparkSession, source: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """Per-movie count and mean of streamed valid ratings; late rows count like any other.
    Invalid rows are kept under ``<out>/rejected`` with their reason."""
    valid, invalid = split_valid(file_stream(spark, source, schema, max_files))
    appended(invalid, out, "rejected", "rejected-checkpoint")
    stats = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    return current_groups(stats, ["movie_id"], out)


def current_ratings_stream(spark: SparkSession, source: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """``user_id, movie_id, rating, rated_at``: each user's current rating of each movie.  Late
    rows never replace newer ones (no time is earliest, the highest wins a tie), and invalid rows
    change nothing."""
    valid, _ = split_valid(file_stream(spark, source, schema, max_files))
    last = valid.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
    return current_groups(last, ["user_id", "movie_id"], out).select("user_id", "movie_id", "last.rating", "last.rated_at")


def conversion_monitor_stream(spark: SparkSession, source: str, schema, model_path: str, out: str, features: list[str], label: str,
                              key: str = "visit_id", time: str = "visited_at", max_files: int | None = None) -> DataFrame:
    """``day, visits, conversions, predicted, hits, mean_probability``: how a saved model's
    predictions compare with what visitors did, per day of ``time``.

    A visit that arrives again counts once, however much later: the state store keeps the keys of
    all visits.  Rows without all measures are left out.
    """
    rows = classify.complete_rows(file_stream(spark, source, schema, max_files), [*features, label], key)
    scored = classify.score(classify.load_model(model_path), rows)
    count = lambda c: F.sum(c.cast("long"))
    days = scored.groupBy(F.to_date(time).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), count(F.col(label)).alias("conversions"), count(F.col("prediction")).alias("predicted"),
        count(F.col(label) * F.col("prediction")).alias("hits"), F.avg("probability").alias("mean_probability"))
    return current_groups(days, ["day"], out)


def scoring_stream(spark: SparkSession, source: str, schema, model_path: str, out: str,
                   key: str = "visit_id", max_files: int | None = None) -> DataFrame:
    """Score streamed rows with a saved model, appending to ``<out>/scores``.

    The model is loaded once, on the driver, and applied as a column expression; the file
    sink's commit log makes the output exactly-once across restarts."""
    scored = classify.score(classify.load_model(model_path), file_stream(spark, source, schema, max_files))
    return appended(scored.select(key, "probability", F.col("prediction").cast("int")), out, "scores", "checkpoint")


def change_log_stream(spark: SparkSession, base: DataFrame, source: str, schema, out: str,
                      max_files: int | None = None) -> DataFrame:
    """Keep a record table current under streamed ordered changes; returns the newest snapshot.

    Every delivery batch (``batch_id``) of the changes gets a snapshot, whatever micro-batches Spark
    makes.  It is stored as the records that the batch changed, so it costs no more than they do;
    :func:`snapshot` puts it together.  A change that arrives after a later one was applied makes
    the stream apply all changes to ``base`` again, in their order.
    """
    marks = [StructField("_micro", LongType()), StructField("_run", LongType())]
    stored = {"changes": StructType([*schema, *marks]), "states": StructType([*records.state_schema(base), *marks])}
    for name, columns in stored.items():
        _table(spark, f"{out}/{name}", columns)

    def add(batch: DataFrame, micro: int) -> None:
        # What an interrupted attempt at this micro-batch left behind isn't looked at.
        seen, known = (spark.read.schema(columns).parquet(f"{out}/{name}").filter(F.col("_micro") < micro) for name, columns in stored.items())
        fresh = batch.join(seen.select("change_seq"), "change_seq", "left_anti").select(*batch.columns)
        applied, run = seen.agg(F.max("change_seq"), F.max("_run")).first()
        arrived = fresh.agg(F.min("change_seq")).first()[0]
        if arrived is None:
            return
        tag = lambda df, run: df.withColumn("_micro", F.lit(micro).cast("long")).withColumn("_run", F.lit(run).cast("long"))
        if applied is not None and arrived < applied:
            run, current, changes = micro, base, seen.select(*batch.columns).unionByName(fresh)
        else:
            run = run or 0
            current, changes = records.snapshot(base, known.filter(F.col("_run") == run)), fresh
        tag(records.states_by_batch(current, changes), run).write.mode("append").parquet(f"{out}/states")
        tag(fresh, run).write.mode("append").parquet(f"{out}/changes")

    run_available(file_stream(spark, source, schema, max_files).writeStream.foreachBatch(add), f"{out}/checkpoint")
    return snapshot(base, out)


def snapshot(base: DataFrame, out: str, batch_id: int | None = None) -> DataFrame:
    """The record table after a delivery batch (by default the last one) of a change log stream."""
    states = base.sparkSession.read.parquet(f"{out}/states")
    last_run = states.agg(F.max("_run")).first()[0]
    return records.snapshot(base, states.filter(F.col("_run") == (last_run or 0)), batch_id)
