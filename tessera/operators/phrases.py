"""Many phrase searches over text lines at once.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z fold to lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Text is cut into runs of at most so many words; longer phrases are put together from such runs.
RUN = 4
#: Runs of words are told apart by so many bits of their hash before they are looked up.
HASH_BITS = 28


def words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(WORD), 0)


def _runs(lines: DataFrame) -> DataFrame:
    """``words`` as ``pos, n, run``: every run of one to four consecutive words.  Words are picked one by one, as slices
    of a very long line would copy it each time."""
    def of(n: int) -> str:
        run = ", ".join(f"words[i + {k}]" for k in range(n))
        return (f"transform(filter(sequence(0, size(words)), i -> i + {n} <= size(words)), "
                f"i -> struct(i AS pos, {n} AS n, concat_ws(' ', {run}) AS run))")

    return lines.select("*", F.expr(f"inline(concat({', '.join(of(n) for n in range(1, RUN + 1))}))")).drop("words")


def phrases(titles: DataFrame, title: str) -> DataFrame:
    """``phrase, n_words, n_titles``: the different word sequences of all titles."""
    return titles.select(words(title).alias("w")).filter(F.size("w") > 0).groupBy(
        F.array_join("w", " ").alias("phrase"), F.size("w").alias("n_words")).agg(F.count(F.lit(1)).alias("n_titles"))


def _hashed(run: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(run), 64 - HASH_BITS)


def _marks(runs: DataFrame) -> DataFrame:
    """``part, marks``: one bit for each possible hash, set if a run has it.  A part has 16 numbers of 64 bits, and all parts
    together never take more than about 50 MB."""
    numbers = runs.select(_hashed("run").alias("h")).groupBy(F.expr("shiftright(h, 6)").alias("number")).agg(
        F.expr("bit_or(shiftleft(1L, cast(h & 63 AS int)))").alias("bits"))
    parts = numbers.groupBy(F.expr("shiftright(number, 4)").alias("part")).agg(
        F.expr("map_from_entries(collect_list(struct(cast(number & 15 AS int), bits)))").alias("set"))
    return parts.select("part", F.expr("transform(sequence(0, 15), i -> coalesce(try_element_at(set, i), 0L))").alias("marks"))


def possible_runs(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The runs in the ``words`` of all texts that can be one of ``wanted(run)``: all that are, and few others."""
    runs = _runs(texts).withColumn("h", _hashed("run")).withColumn("part", F.expr("shiftright(h, 10)"))
    return runs.join(F.broadcast(_marks(wanted)), "part").filter(
        "getbit(marks[cast(shiftright(h, 6) & 15 AS int)], cast(h & 63 AS int)) = 1").drop("part", "marks", "h")


def occurrences(lines: DataFrame, wanted: DataFrame, line: str = "line", path: str = "file_path") -> DataFrame:
    """``phrase, path, n_hits``: how often each phrase of ``wanted(phrase, n_words)`` stands in the lines of
    each file, overlaps included.

    Phrases of up to four words are looked up as they are.  A longer one is laid out in runs of four
    words, the last run ending with the phrase, and stands wherever all its runs stand at their places.
    Runs of the text that belong to no phrase are left out where they are read, and short ones are counted
    by file before they are looked up.  So what is moved grows with the occurrences and not with all runs.
    """
    offsets = F.expr(f"array_distinct(transform(sequence(0, n_words - 1, {RUN}), i -> greatest(0, least(i, n_words - {RUN}))))")
    pieces = wanted.select("phrase", F.split("phrase", " ").alias("w"), offsets.alias("offsets")).select(
        "phrase", F.size("offsets").alias("n_runs"), F.expr(
            f"inline(transform(offsets, i -> struct(i AS offset, array_join(slice(w, i + 1, {RUN}), ' ') AS run)))"))
    texts = lines.select(path, words(line).alias("words")).withColumn("id", F.monotonically_increasing_id())
    # Only runs of four words can be part of a longer phrase, so only they need their place.
    placed = F.col("n") == RUN
    counted = possible_runs(texts, pieces).groupBy("run", path, F.when(placed, F.col("id")).alias("id"), F.when(placed, F.col("pos")).alias("pos")).agg(
        F.count(F.lit(1)).alias("hits"))
    longer = F.col("n_runs") > 1
    found = counted.join(pieces, "run").groupBy(
        "phrase", path, "n_runs", F.when(longer, F.col("id")).alias("id"), F.when(longer, F.col("pos") - F.col("offset")).alias("start")).agg(
        F.count(F.lit(1)).alias("found"), F.sum("hits").alias("hits"))
    return found.filter("n_runs = 1 OR found = n_runs").groupBy("phrase", path).agg(F.sum(F.when(longer, 1).otherwise(F.col("hits"))).alias("n_hits"))
