"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled texts.  A text's virtual finish time is the number of
words of its source up to it, divided by the source's target, so all sources reach their targets
at time 1.  Half of the text itself counts, which leaves a source within half a text of its
share.  The mix is the texts in order of finish time, cut where the total
budget is used up.  A source whose target is above its size runs through its queue again.

The running sums never put a source into one task: a source is dealt over ``PARTS`` ranges of
the shuffle key, whose sums give every range its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
PARTS = 1024
#: The finish times are cut at a multiple of 1/TICKS.
TICKS = 8192
MAX_BROADCAST_ROWS = 200_000


def word_count(text: str) -> Column:
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+", -1))).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources by code point, null last, take the weights in turn and share the sum of all sizes.
    A target stops at ``passes`` times its source's size and the excess is shared by weight
    again: with the sources in order of limit per unit of weight, the final share per unit is
    that of the first source whose limit it doesn't reach.  One row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    t = sizes.withColumn("w", F.get(F.lit(list(weights)), turn).cast("double")) \
        .withColumn("cap", F.col("source_size") * float(passes))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = t.withColumn("unit", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                     / F.sum("w").over(rest))
    t = t.withColumn("unit", F.max(F.when(F.col("unit") <= F.col("cap") / F.col("w"), F.col("unit"))).over(everything))
    return t.select("source", "source_size", F.least("cap", F.coalesce("unit", F.lit(0.0)) * F.col("w")).alias("target"))


def mix(docs: DataFrame, seed: int = 11, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``size, source_size`` (long), ``target`` (double) and ``passes`` (int), how
    often the mix takes the row (0 to 3 times).

    The order comes from a hash of id, text and seed, so reruns agree.  A text of no words,
    nulls included, is taken never.  Null sources form one source.  Repeated rows queue one by
    one; an empty table gives an empty one.  Columns of the names above are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    # Numbers stand in for the names of the given columns, which may be anything.
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "passes")]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"{i}") for i, c in enumerate(names)], word_count(text).alias("size"), key.alias("_key"),
                       F.col(source).alias("_source")).withColumn("_part", F.pmod(F.shiftright("_key", 20), F.lit(PARTS)).cast("int"))

    sums = cut_lineage(rows.groupBy("_source", "_part").agg(F.sum("size").alias("part_size")))
    goals = targets(sums.groupBy(F.col("_source").alias("source")).agg(F.sum("part_size").alias("source_size")))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.withColumn("_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).join(
        goals, F.col("_source").eqNullSafe(F.col("source"))).select(
        F.col("_source").alias("_s"), F.col("_part").alias("_p"), "_start", "source_size", "target")
    parts = cut_lineage(parts)
    if parts.count() <= MAX_BROADCAST_ROWS:
        parts = F.broadcast(parts)

    queue = Window.partitionBy("_source", "_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def finish_times(df: DataFrame) -> DataFrame:
        df = df.withColumn("_sum", F.sum("size").over(queue)).join(
            parts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        return df.withColumn("_finish", F.when(F.col("size") > 0, F.array(*[
            F.ceil((F.col("_start") + F.col("_sum") - F.col("size") / 2 + F.col("source_size") * i) / F.col("target") * TICKS)
            for i in range(MAX_PASSES)])))

    # Words by tick of finish time: at most MAX_PASSES * TICKS rows matter, whatever the input.
    narrow = finish_times(rows.select("size", "_key", "_source", "_part"))
    ticks = narrow.select("size", F.explode("_finish").alias("tick")).filter(F.col("tick") <= 2 * TICKS) \
        .groupBy("tick").agg(F.sum("size").alias("words"))
    budget = goals.agg(F.sum("source_size")).first()[0] or 0
    running = ticks.withColumn("total", F.sum("words").over(Window.orderBy("tick")))
    last = running.filter(F.col("total") <= budget).agg(F.max("tick")).first()[0] or 0

    taken = F.size(F.filter(F.coalesce("_finish", F.array().cast("array<long>")), lambda t: t <= last))
    return finish_times(rows).withColumn("passes", taken).select(
        *[F.col(f"`{i}`").alias(c) for i, c in enumerate(names)], "size", "source_size", "target", "passes")


def mixed_rows(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    names = docs.columns
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), "doc_id", "source", "text")
    return mix(inner, seed).filter("passes > 0").select("_row", F.explode(F.sequence(F.lit(1), "passes"))).select("_row.*")
