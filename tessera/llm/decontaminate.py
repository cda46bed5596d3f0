"""Benchmark passages inside training texts, found with DataFrame functions only.

A text is compared with an item through windows as long as the item.  A window similar enough holds
most of the item's five-word shingles, and so at least one of its few rarest.  Only texts with one of
those are looked at again: windows are laid wherever they share a shingle with that item, aligned to
it.  Their 64-bit SimHash fingerprints are looked up in a multi-index over blocks of the items'
fingerprints: with ``BLOCKS`` blocks, two fingerprints within ``RADIUS`` bits have a block within
``RADIUS // BLOCKS`` bits, and all such values of every block are filed.  What is found is verified
by the exact similarity of the shingles, weighted by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: At similarity 0.8 fingerprints differ in about 10 of 64 bits, with a standard deviation of 3, and
#: in more than 24 for a few windows in a million.
RADIUS = 24
BLOCKS = 5
BLOCK_BITS = 13
MAX_BROADCAST_ROWS = 400_000

_FINGERPRINT = """aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
    2 * aggregate({s}, 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int)) > size({s}), shiftleft(1L, b), 0L))"""


def _with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Adds ``shingles``, the hashes of the text's five-word shingles.  Fewer words are one shingle, and
    no words give null.  Words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(F.col(text)), "[^\\p{L}\\p{N}]+", -1), lambda w: w != "")
    return df.withColumn("_w", words).withColumn("shingles", F.when(F.size("_w") >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size("_w") - SHINGLE),
        lambda i: F.xxhash64(*[F.get(F.col("_w"), i + j) for j in range(SHINGLE)])))
        .when(F.size("_w") > 0, F.array(F.xxhash64("_w")))).drop("_w")


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few, else as it is."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _block(fp: str, i: int) -> Column:
    return F.shiftrightunsigned(F.col(fp), BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _numbered(shingles: str) -> Column:
    """Each shingle with the number of its occurrence, so that set sizes count repeats."""
    s = F.sort_array(shingles)
    return F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h)))


def _row_key(row_id: str, text: str) -> Column:
    return F.struct(F.col(row_id).alias("id"), F.xxhash64(text).alias("text"))


def _rarest(items: DataFrame) -> DataFrame:
    """``_item, h``: of each item the shingles that fewest items use, one more than a match may lack."""
    used = items.select("_item", "length", F.explode("shingles").alias("h"))
    rank = F.row_number().over(Window.partitionBy("_item").orderBy("uses", "h"))
    lacking = F.col("length") - F.ceil(F.col("length") * MIN_SIMILARITY - 1e-9)
    return used.join(used.groupBy("h").agg(F.count(F.lit(1)).alias("uses")), "h").withColumn(
        "rank", rank).filter(F.col("rank") <= lacking + 1).select("_item", "h").distinct()


def matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``_row, doc_id, item_id, first_word, similarity``: the best window of every text for
    every item it holds with similarity of at least 0.8.

    docs(doc_id, text), items(item_id, text).  Texts and items without words match nothing, and an
    item of under five words matches only a text of just these words.  Texts shorter than an item are
    compared as a whole.  Repeated rows of one id and text count once, and ids may be null.
    ``first_word`` counts from 0.
    """
    docs = docs.select(_row_key("doc_id", "text").alias("_row"), "text")
    # The outer forms of explode keep Spark from testing the arrays below the projections that
    # make them, which would build every array once more for each of its elements.
    items = cut_lineage(_with_shingles(items.select(_row_key("item_id", "text").alias("_item"), "text").distinct(), "text").select(
        "_item", "shingles", F.size("shingles").alias("length"),
        F.expr(_FINGERPRINT.format(s="shingles")).alias("fp"))).filter("shingles is not null")

    seen = _with_shingles(docs, "text").select("_row", F.explode_outer("shingles").alias("h"))
    held = cut_lineage(seen.join(_small(cut_lineage(_rarest(items))), "h").select("_row", "_item").distinct())
    texts = cut_lineage(_with_shingles(docs.join(_small(held.select("_row").distinct()), "_row", "left_semi"), "text").select(
        "_row", "shingles").dropDuplicates(["_row"]))

    filed = items.select("_item", "length", F.posexplode("shingles").alias("at", "h"))
    start = F.greatest(F.lit(0), F.least(F.col("p") - F.col("at"), F.col("n") - F.col("length")))
    windows = texts.select("_row", F.size("shingles").alias("n"), F.posexplode("shingles").alias("p", "h")).join(
        _small(filed), "h").join(_small(held), ["_row", "_item"], "left_semi").select("_row", start.alias("start"), "length").distinct()
    laid = windows.join(texts, "_row").select("_row", "start", "length", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("s"))
    laid = cut_lineage(laid.withColumn("fp", F.expr(_FINGERPRINT.format(s="s"))))

    near = [v for v in range(1 << BLOCK_BITS) if v.bit_count() <= RADIUS // BLOCKS]
    index = items.select("*", F.posexplode(F.array(*[_block("fp", i) for i in range(BLOCKS)])).alias("block", "v")) \
        .select("_item", "length", "block", F.explode(F.transform(
            F.lit(near), lambda m: F.col("v").bitwiseXOR(m.cast("long")))).alias("v"))
    asked = laid.select("_row", "start", "length", "fp", F.posexplode(F.array(
        *[_block("fp", i) for i in range(BLOCKS)])).alias("block", "v"))
    pairs = asked.join(index, ["length", "block", "v"]).select("_row", "start", "_item").distinct()

    item = items.select("_item", F.col("fp").alias("item_fp"), F.col("shingles").alias("t"), "length")
    near_pairs = laid.join(pairs, ["_row", "start"]).join(item, ["_item", "length"]).filter(
        F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
    a, b = _numbered("s"), _numbered("t")
    scored = near_pairs.select("_row", "_item", "start", (
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).alias("similarity"))
    best = scored.filter(F.col("similarity") >= MIN_SIMILARITY).groupBy("_row", F.col("_item.id").alias("item_id")).agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("s"))).alias("m"))
    return best.select("_row", F.col("_row.id").alias("doc_id"), "item_id", (-F.col("m.s")).alias("first_word"),
                       F.col("m.similarity").alias("similarity"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item.  Null texts hold none, all rows of a leaking id and text
    go, and an empty table of either kind changes nothing."""
    found = cut_lineage(matches(docs, items).select(F.col("_row").alias("at")).distinct())
    rows = docs.select(_row_key("doc_id", "text").alias("at"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(_small(found), "at", "left_anti").select("row.*")
