"""Quality rules whose cutoffs follow each language and source.

A text is measured by six numbers.  Two fixed rules come first (too few words, too much of it
repeated).  The other cutoffs are learned: quantile sketches of every measure are built per
(language, source), merged to one per language, and turned into fences that lie several
interquartile ranges above the median.  A source with unusual but uniform texts so keeps them,
and only texts far from their own kind are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

WHITE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Learned measures with the least distance between median and fence.  The least distance keeps
#: groups whose texts hardly differ (interquartile range zero) from rejecting ordinary texts.
FENCES = {"symbols_per_word": 0.35, "capital_share": 0.35, "mean_word": 6.0, "dup_line_share": 0.35}
SPREADS = 6.0
SKETCH_SIZE = 800
EVEN_GROUP = 200
MAX_BROADCAST_GROUPS = 20_000


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE, -1))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long) and the
    learned measures in the struct ``measures``; a null text counts as empty.  Existing columns
    of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    df = docs.withColumn("_words", _words(F.col(text))).withColumn("_lines", lines)
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.char_length(body) - F.char_length(F.regexp_replace(body, "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_capitals": F.char_length(body) - F.char_length(F.regexp_replace(body, "\\p{Lu}+", "")),
        "_n_lines": F.size("_lines"),
    })
    one = lambda c: F.greatest(F.col(c), F.lit(1)).cast("double")
    df = df.withColumn("measures", F.struct(
        (F.col("n_symbols") / one("n_words")).alias("symbols_per_word"),
        (F.col("_capitals") / one("word_chars")).alias("capital_share"),
        (F.col("word_chars") / one("n_words")).alias("mean_word"),
        (F.col("n_dup_lines") / one("_n_lines")).alias("dup_line_share"),
    ))
    return _with_repeated_words(df).drop("_words", "_lines", "_capitals", "_n_lines")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside five-word windows that occur twice or more in the
    text.  Works on the array ``_words`` within each row, without a shuffle.  Most texts repeat
    no window and stop after one distinct count."""
    k = WINDOW
    both = lambda a, b: F.xxhash64(a, b)
    df = df.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    df = df.withColumn("_two", F.zip_with("_one", F.expr("slice(_one, 2, size(_one))"), both))
    df = df.withColumn("_four", F.zip_with("_two", F.expr("slice(_two, 3, size(_two))"), both))
    # zip_with pads the shorter side, so the last windows would reach past the end.
    df = df.withColumn("_windows", F.when(F.size("_words") >= k, F.slice(
        F.zip_with("_four", F.expr("slice(_one, 5, size(_one))"), both), F.lit(1), F.size("_words") - k + 1)))
    df = df.withColumn("_sorted", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda x, j: (x["h"] == F.get(F.col("_sorted"), j - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(F.col("_sorted"), j + 1)["h"]).eqNullSafe(True))
    df = df.withColumn("_at", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_at", lambda p, j: F.least(F.lit(k), F.coalesce(F.get(F.col("_at"), j + 1) - p, F.lit(k)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_one", "_two", "_four", "_windows", "_sorted", "_at")


def learned_fences(rows: DataFrame) -> DataFrame:
    """``_lang, _source, _fence``: the highest accepted value of every learned measure, from
    measured rows with ``lang`` and ``source``.

    The sketches merge map-side, so a source that holds a third of all texts sends one sketch
    per task.  The fewer texts a group has, the more its language's quantiles count beside its own:
    half at ``EVEN_GROUP`` texts, so one text more or less never decides by itself.  The result is
    materialised once, so a recomputed task can't see other fences.  It has one row per (language, source) and is sent to every task only if those are few.
    """
    m = rows.select("lang", "source", "n_words", "measures").filter(F.col("n_words") >= MIN_WORDS)
    groups = cut_lineage(m.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(F.col(f"measures.{c}"), SKETCH_SIZE).alias(c) for c in FENCES]))
    whole = groups.groupBy(F.col("lang").alias("_lang")).agg(*[
        F.kll_merge_agg_double(c, SKETCH_SIZE).alias(f"all_{c}") for c in FENCES])

    def fence(c: str) -> Column:
        own = F.col("n") / (F.col("n") + EVEN_GROUP)
        at = lambda sketch, rank: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank))
        q = lambda rank: own * at(c, rank) + (1 - own) * at(f"all_{c}", rank)
        return (q(0.5) + F.greatest(F.lit(SPREADS) * (q(0.75) - q(0.25)), F.lit(FENCES[c]))).alias(c)

    fences = cut_lineage(groups.join(whole, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "_lang", F.col("source").alias("_source"), F.struct(*[fence(c) for c in FENCES]).alias("_fence")))
    return F.broadcast(fences) if fences.count() <= MAX_BROADCAST_GROUPS else fences


def with_verdicts(rows: DataFrame, fences: DataFrame) -> DataFrame:
    """Measured ``rows`` with ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over 20% of the words in repeated windows.  ``kept``:
    not failed, and no learned measure above its group's fence.  Null and empty texts fail the
    word count; null languages and sources form groups of their own; repeated rows are judged
    alike; an empty table gives an empty table.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for c in FENCES:
        within = within & F.coalesce(F.col(f"measures.{c}") <= F.col(f"_fence.{c}"), F.lit(True))
    return rows.join(fences, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left") \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & within).drop("_lang", "_source", "_fence", "measures")


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures and the verdicts of ``docs(doc_id, text, lang, source)``.  Reads
    the texts once: what it measures is kept without them."""
    rows = cut_lineage(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return with_verdicts(rows, learned_fences(rows)).drop("lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns they came with.  Null and empty texts go; an
    empty table gives an empty one."""
    rows = measured(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "lang", "source", "text"))
    # A filter on ``kept`` would be pushed below the projections that build the measures and
    # compute them again for every word; one on a generated column stays above them.
    good = F.explode_outer(F.array(F.when(F.col("kept"), F.col("_row"))))
    return with_verdicts(rows, learned_fences(rows)).select(good.alias("_row")).filter("_row is not null").select("_row.*")
