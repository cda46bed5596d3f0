"""Word counts and positional inverted indexes over text lines.

All operators take a ``tokens`` DataFrame made by :func:`tokenize` (one row per kept token with
``doc``, ``pos`` and ``word``), so the word count, the index and the top-word reports share one
definition of a word.  Words compare exactly: case, punctuation and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import base_name, split_words


def tokenize(lines: DataFrame, line: str = "line", path: str = "file_path",
             keep: tuple[str, ...] = ("file_path", "byte_offset")) -> DataFrame:
    """One row per non-empty token: the ``keep`` columns, ``doc``, ``pos`` and ``word``.

    ``doc`` is the base name of ``path``; ``pos`` numbers the pieces of the line from 0 before
    empty pieces are dropped.  Runs as a generator inside one codegen stage, no shuffle.
    """
    pieces = lines.select(
        *[F.col(c) for c in keep],
        base_name(path).alias("doc"),
        F.posexplode(split_words(line)).alias("pos", "word"),
    )
    return pieces.filter(F.col("word") != "")


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, n``: tokens per word.  Partial counts are combined map-side before the shuffle,
    so a very frequent word costs one row per map task, not one per occurrence."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(tokens: DataFrame, n: int = 100) -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent words, ties by word in binary order."""
    counts = word_count(tokens)
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).alias("rank"), "word", "n")


def postings_long(tokens: DataFrame) -> DataFrame:
    """``word, doc, pos``: the distinct postings, the stored form of the index.

    The shuffle hashes all three columns, so one very frequent word is spread over every
    reducer instead of landing in one."""
    return tokens.select("word", "doc", "pos").distinct()


def inverted_index(tokens: DataFrame) -> DataFrame:
    """``word, n_postings, postings``: each word's distinct ``doc:pos`` pairs as one string.

    Pairs are ordered by doc (binary order) then position.  A word found at the same position
    on two lines of one doc is one posting.  The work is split in two aggregations: per
    (word, doc) the distinct positions are collected (de-duplicated map-side, bounded by the
    longest line), then per word the per-doc strings are concatenated in doc order.
    """
    per_doc = (
        tokens.groupBy("word", "doc")
        .agg(F.array_sort(F.collect_set("pos")).alias("positions"))
        .select(
            "word",
            "doc",
            F.size("positions").cast("long").alias("n"),
            F.array_join(
                F.transform("positions", lambda p: F.concat(F.col("doc"), F.lit(":"), p.cast("string"))),
                ", ",
            ).alias("text"),
        )
    )
    return per_doc.groupBy("word").agg(
        F.sum("n").alias("n_postings"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("doc", "text"))), lambda s: s["text"]),
            ", ",
        ).alias("postings"),
    )


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_words, n_tokens``: HyperLogLog++ estimate of distinct words and the exact token count."""
    return tokens.agg(
        F.approx_count_distinct("word", rsd=rsd).alias("n_words"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_top_words(tokens: DataFrame, n: int = 100, tracked: int = 50_000) -> DataFrame:
    """``word, est_count``: the ``n`` heaviest words by a mergeable frequent-items sketch.

    Each task keeps at most about ``tracked`` words whatever the vocabulary size; a count is off
    by at most about 3.5 / ``tracked`` of all tokens.
    """
    return (tokens.agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
            .select(F.inline("top")).toDF("word", "est_count"))


def keywords(lines: DataFrame, n: int = 10, path: str = "file_path") -> DataFrame:
    """``path, position, word, tf, df, score``: the ``n`` words that set each file apart.

    The score is tf * ln((N + 1) / (df + 1)) over the N files with words, to 9 decimals; ties go
    to the smaller word.
    """
    tf = tokenize(lines, path=path, keep=(path,)).groupBy(path, "word").agg(F.count(F.lit(1)).alias("tf"))
    files = tf.select(path).distinct().count()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.log(F.lit(files + 1.0) / (F.col("df") + 1)), 9)
    best = Window.partitionBy(path).orderBy(F.col("score").desc(), "word")
    return (tf.join(df, "word").withColumn("score", score).withColumn("position", F.row_number().over(best))
            .filter(F.col("position") <= n).select(path, "position", "word", "tf", "df", "score"))
