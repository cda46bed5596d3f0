"""Plain-text inputs and the tab-separated key/value text format of word counts and indexes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SEP = "\n"


def _file_path() -> Column:
    """The scanned file's path as it is named; the scan reports it URL-encoded, '+' excepted."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its full file path.

    Returns ``file_path string, line string``.  The path comes from the scan's hidden
    ``_metadata`` column, so no extra pass over the files is needed.
    """
    return (
        spark.read.option("lineSep", LINE_SEP)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(_file_path(), F.col("value").alias("line"))
    )


def write_kv_text(df: DataFrame, path: str, key: str | Column, value: str | Column) -> None:
    """Write ``key<TAB>value`` lines as part files; fails if ``path`` already exists."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    (
        df.select(F.concat_ws("\t", k.cast("string"), v.cast("string")).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", LINE_SEP)
        .text(path)
    )


def read_kv_text(spark: SparkSession, path: str, value_type: str = "string") -> DataFrame:
    """Read ``key<TAB>value`` lines from all part files under ``path``.

    ``key`` is the text before the first tab and ``value`` the rest, cast to ``value_type``.
    """
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(path).select(
        parts.getItem(0).alias("key"),
        parts.getItem(1).cast(value_type).alias("value"),
    )


def _bytes_before(batches):
    """Running byte count of earlier lines of the same file split, per scan partition.

    Rows of one split arrive together and in file order inside a scan partition, so the count
    is a cumulative sum that restarts wherever (file, split) changes, carried across batches.
    """
    last_key, carry = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        files, blocks = batch.column("file_path"), batch.column("block")
        size = batch.column("size").to_numpy().astype(np.int64)
        starts = np.zeros(n, dtype=bool)
        starts[0] = last_key != (files[0].as_py(), blocks[0].as_py())
        if n > 1:
            changed = pc.or_(pc.not_equal(files.slice(1), files.slice(0, n - 1)),
                             pc.not_equal(blocks.slice(1), blocks.slice(0, n - 1)))
            starts[1:] = changed.to_numpy(zero_copy_only=False)
        upto = np.cumsum(size) - size
        base = np.maximum.accumulate(np.where(starts, upto, 0))
        before = upto - base
        first_start = int(np.argmax(starts)) if starts.any() else n
        before[:first_start] += carry
        carry = int(before[-1] + size[-1])
        last_key = (files[n - 1].as_py(), blocks[n - 1].as_py())
        yield batch.append_column("before", pa.array(before, pa.int64()))


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, byte_offset, line`` for every line of the text files under ``path``.

    The text source gives no offsets, so they are rebuilt without moving the text: a line's
    offset is the size of the earlier splits of its file (a table with one row per split,
    summed map-side) plus the bytes of the earlier lines of its split (a running sum over the
    scan partition, see :func:`_bytes_before`).  A split's first line starts right after the
    previous split's last line, and each line takes its UTF-8 bytes plus one newline.
    """
    raw = (spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(path)
           .select(_file_path(),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.col("value").alias("line"))
           .withColumn("size", (F.octet_length("line") + 1).cast("long")))
    within = raw.mapInArrow(_bytes_before, "file_path string, block long, line string, size long, before long")
    per_split = raw.groupBy("file_path", "block").agg(F.sum("size").alias("split_bytes"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_split.withColumn("base", F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)))
    return within.join(bases.select("file_path", "block", "base"), ["file_path", "block"]).select(
        "file_path", (F.col("base") + F.col("before")).cast("long").alias("byte_offset"), "line")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON lines to the new folder ``path``; fails if it already exists."""
    df.write.mode("errorifexists").json(path)


def _fields(line: str) -> Column:
    """The fields of a line: between single tabs, where empty ones keep their place, or between
    runs of spaces if the line has no tab."""
    text = F.col(line)
    return F.when(F.contains(text, F.lit("\t")), F.split(text, "\t", -1)).otherwise(F.split(F.btrim(text), " +", -1))


def convert_ratings(spark: SparkSession, source: str, target: str) -> DataFrame:
    """'user item rating timestamp' lines to header-less 'user,item,rating' CSV; the fourth field
    is dropped.  Lines with fewer than three fields are skipped."""
    rows = (spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(source)
            .select(_fields("value").alias("f")).filter(F.size("f") >= 3)
            .select(F.get("f", 0).alias("user"), F.get("f", 1).alias("item"), F.get("f", 2).alias("rating")))
    rows.write.mode("errorifexists").csv(target)
    return spark.read.csv(target, schema="user string, item string, rating string")


def load_rating_lines(spark: SparkSession, source: str, out: str) -> DataFrame:
    """``user_id, movie_id, rating`` from raw 'user item rating timestamp' lines.

    The three-field lines go to ``<out>/lines`` and are read back with their types.  Lines that
    don't give two integers and a number go to ``<out>/rejected`` as they are; the time may be
    missing."""
    raw = spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true").text(source) \
        .withColumn("f", _fields("value"))
    user, movie, rating = (F.get("f", i) for i in range(3))
    good = F.coalesce(user.try_cast("long").isNotNull() & movie.try_cast("long").isNotNull()
                      & ~F.isnan(rating.try_cast("float")) & rating.try_cast("float").isNotNull(), F.lit(False))
    raw.filter(~good).select("value").write.text(f"{out}/rejected")
    raw.filter(good).select(F.concat_ws(",", user, movie, rating)).write.text(f"{out}/lines")
    return spark.read.csv(f"{out}/lines", schema="user_id bigint, movie_id bigint, rating float")


#: Quotes are doubled inside quoted fields, so backslashes are text; nothing is trimmed.
CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: What an unquoted empty field reads as.  A quoted empty field is an empty text.
CSV_NULL = "\x00null"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with header lines in the new folder ``path``; nulls are unquoted empty fields."""
    df.write.options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed rows of CSV files with header lines; quoted fields may hold line breaks."""
    return spark.read.options(**CSV_FORMAT, multiLine="true", nullValue=CSV_NULL).csv(path, schema=schema)


def read_rated_movies(spark: SparkSession, movies: str, ratings: str) -> DataFrame:
    """``user_id, movie_id, rating, title, genres``: every row of the ratings files with its
    movie's title and genres, null if the movies files have no such movie."""
    named = read_csv(spark, movies, "movie_id bigint, title string, genres string")
    rated = read_csv(spark, ratings, "user_id bigint, movie_id bigint, rating float, timestamp bigint").drop("timestamp")
    return rated.join(named, "movie_id", "left").select("user_id", "movie_id", "rating", "title", "genres")


def parse_rating_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """``user int, item int, rating float`` from comma-separated lines; unparsable fields are null."""
    parsed = F.from_csv(F.col(line), "user STRING, item STRING, rating STRING")
    return lines.select(parsed["user"].try_cast("int").alias("user"), parsed["item"].try_cast("int").alias("item"),
                        parsed["rating"].try_cast("float").alias("rating"))
