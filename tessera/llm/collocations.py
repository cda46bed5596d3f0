"""Phrases whose words keep together, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle.  Words are counted from the start.  A
longer phrase joins in as soon as both phrases that it holds, without its last and without its
first word, have been seen often enough, and leaves after one full cycle: by then it has been
counted once in every shard.  So lengths overlap in time, and phrases that can't be frequent are
hardly ever counted.

Which phrases are frequent enough is kept in a table of fixed size that tasks look up by hash.  Two
phrases that share a place can only make a third one join too early, which costs time and
changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_batches import Words, mixed, slices, span_hashes, words_of
from tessera.runtime import fresh_path

SHARDS = 2
#: Places in the table of frequent phrases of one length: one byte each, in every Python worker.
PLACES = 1 << 24
#: Phrases that a task collects before it adds up equal ones.
HELD = 4_000_000
NEVER = 255

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True

COUNTS = "length int, head long, tail long, lang string, word string, n long"


def pair_key(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64(head, tail)`` gives for two columns of 64-bit integers."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    out = np.full(len(head), 42, dtype=np.uint64)
    for value in (head, tail):
        out += p5 + np.uint64(8)
        out = turn(out ^ (turn(value * p2, 31) * p1), 27) * p1 + p4
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        out ^= out >> np.uint64(32)
    return out


def _added(columns: list[np.ndarray]) -> list[np.ndarray]:
    """``keys..., n`` with the counts of equal keys added up."""
    *keys, n = columns
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    first = np.ones(len(n), dtype=bool)
    first[1:] = reduce(np.logical_or, [k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(first)
    return [k[at] for k in keys] + [np.add.reduceat(n[order], at) if len(at) else n]


def _strings(words: Words, at: np.ndarray) -> pa.Array:
    """The words with the numbers ``at``."""
    size = words.ends[at] - words.starts[at]
    ends = np.cumsum(size)
    data = words.data[np.repeat(words.starts[at] - ends + size, size) + np.arange(int(size.sum()))]
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))


def _scan(docs: DataFrame, step: int, shards: int, longest: int, since: dict[int, np.ndarray]) -> DataFrame:
    """Counts of the phrases that take part in this step, several rows for one phrase.

    ``since[k]`` tells for each place in which step a phrase of ``k`` words became frequent."""
    # Mostly empty tables travel to the tasks packed.
    packed = {k: zlib.compress(table.tobytes(), 1) for k, table in since.items()}

    def whole(length: int, found: list[np.ndarray]) -> pa.RecordBatch:
        head, tail, n = _added(found)
        none = pa.nulls(len(n), pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(n), length, dtype=np.int32)), pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), none, none,
            pa.array(n)], names=["length", "head", "tail", "lang", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = {k: np.frombuffer(zlib.decompress(table), dtype=np.uint8) for k, table in packed.items()}
        kept: dict[int, list[list[np.ndarray]]] = {k: [] for k in range(2, longest + 1)}
        for all_texts in batches:
            for batch in slices(all_texts, 0):
                words = words_of(batch.column(0), lower=True, between=_BETWEEN)
                own = batch.column(2).to_numpy().view(np.uint64)
                keys = mixed(span_hashes(words.data, words.starts, words.ends) + own[words.text])
                if step < shards and len(keys):
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.ones(len(n), dtype=np.int32)), pa.array(keys[first].view(np.int64)), pa.array(np.zeros(len(n), dtype=np.int64)),
                        batch.column(1).take(pa.array(words.text[first])), _strings(words, first), pa.array(n.astype(np.int64))],
                        names=["length", "head", "tail", "lang", "word", "n"])
                # Words of one piece follow each other without a break between them.
                piece = np.cumsum(_BREAK[words.data])[words.starts] + words.text
                at = np.arange(len(keys))
                for k in range(2, longest + 1):
                    if k - 1 not in since:
                        break
                    # ``at`` are the first words of the phrases of k - 1 words that are known by key.
                    near = np.flatnonzero(at[1:] == at[:-1] + 1)
                    near = near[piece[at[near]] == piece[at[near] + k - 1]]
                    start = since[k - 1][(keys & np.uint64(len(since[k - 1]) - 1)).astype(np.int64)]
                    start = np.maximum(start[near], start[near + 1])
                    near, start = near[start < step], start[start < step]
                    head, tail, at = keys[near], keys[near + 1], at[near]
                    keys = pair_key(head, tail)
                    now = start + shards >= step
                    kept[k].append(_added([head[now], tail[now], np.ones(int(now.sum()), dtype=np.int64)]))
                    if sum(len(x[2]) for x in kept[k]) > HELD:
                        yield whole(k, [np.concatenate(x) for x in zip(*kept[k])])
                        kept[k] = []
        for k, found in kept.items():
            if found:
                yield whole(k, [np.concatenate(x) for x in zip(*found)])

    shard = docs.filter(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
    return shard.select("text", "lang", F.xxhash64("lang").alias("own")).mapInArrow(count, COUNTS)


def _frequent(counts: DataFrame, length: int, least: int) -> DataFrame:
    """``key, head, tail, lang, word, n`` of the phrases of one length seen ``least`` times so far."""
    key = F.col("head") if length == 1 else F.xxhash64("head", "tail")
    return counts.filter(F.col("length") == length).groupBy("head", "tail", "lang", "word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least).select(key.alias("key"), "head", "tail", "lang", "word", "n")


def count_phrases(docs: DataFrame, longest: int, least: int, shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """``length, head, tail, lang, word, n``: counts of all words, and of all phrases that occur
    ``least`` times.  Several rows of one phrase add up; some phrases below ``least`` are there too.

    ``places`` is a power of two.  More of them keep rare phrases out of larger texts."""
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "phrase-counts")
    since: dict[int, np.ndarray] = {}
    # Steps after which the last phrases of a length were found to be frequent: those of one more
    # word are counted for a full cycle from there.  Words are counted from the start.
    last, step = {0: -1}, 0
    counted = lambda k: k - 1 in last and step <= last[k - 1] + shards
    while any(map(counted, range(1, longest + 1))):
        _scan(docs, step, shards, longest, since).groupBy("length", "head", "tail", "lang", "word").agg(
            F.sum("n").alias("n")).write.option("compression", "zstd").parquet(f"{path}/step={step}")
        counts = spark.read.schema(COUNTS).parquet(path)
        for k in [k for k in range(1, longest) if counted(k)]:
            # At most ``places`` small numbers.
            place = F.col("key").bitwiseAND(F.lit(places - 1)).cast("int").alias("place")
            new = _frequent(counts, k, least).select(place).distinct().toArrow().column("place").to_numpy()
            seen = since.get(k, np.full(places, NEVER, dtype=np.uint8))
            new = new[seen[new] == NEVER]
            if len(new):
                seen[new] = last[k] = step
                since[k] = seen
        step += 1
    return counts


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, shards: int = SHARDS,
                 places: int = PLACES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the
    language.  The score is ``a * a / (l * r)`` in whole millionths, for the cut that makes it
    smallest, of equal ones the first.  Phrases seen fewer than ``least`` times are left out, and
    those that stand within one longer phrase at least half of the time.

    Null texts are empty, a null language is ``und``.  Repeated rows count repeatedly, however many
    words a text has.  Without frequent phrases the result is empty.  Other columns aren't read.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = count_phrases(docs, longest, least, shards, places)
    totals = counts.filter("length = 1").groupBy("lang").agg(F.sum("n").alias("total"))

    none = F.array().cast("array<long>")
    level = _frequent(counts, 1, least).select(
        "key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", none.alias("heads"), none.alias("tails"))
    levels = []
    for k in range(2, longest + 1):
        path = fresh_path(docs.sparkSession, "phrases")
        part = lambda name, *more: level.select(
            F.col("key").alias(name), F.col("n").alias(f"{name}_n"), F.col(f"{name}s").alias(f"{name}_before"), *more)
        _frequent(counts, k, least).select("key", "head", "tail", "n").join(part("head", "lang", "phrase"), "head").join(part("tail", "last"), "tail").select(
            "key", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n", "head", "tail",
            F.concat("head_before", F.array("head_n")).alias("heads"), F.concat("tail_before", F.array("tail_n")).alias("tails")).write.parquet(path)
        level = docs.sparkSession.read.parquet(path)
        levels.append(level)

    # A phrase that holds a longer one is never more frequent, so one more word is enough to look at.
    kept = levels[-1:]
    for shorter, longer in zip(levels, levels[1:]):
        around = longer.select(F.explode(F.array_distinct(F.array("head", "tail"))).alias("key"), "n").groupBy("key").agg(F.max("n").alias("around"))
        kept.append(shorter.join(around, "key", "left").filter("around is null or 100 * around < 50 * n").drop("around"))

    # heads[i] counts the first i + 1 words, tails[i] the last i + 1.
    exact = lambda c: c.cast("decimal(19,0)")
    whole = reduce(DataFrame.unionByName, kept).withColumn("n", exact(F.col("n")))
    cuts = F.transform(F.sequence(F.lit(1), F.size("heads")), lambda k: F.struct(
        k.alias("k"), exact(F.get("heads", k - 1)).alias("l"), exact(F.get("tails", F.size("tails") - k)).alias("r")))
    scored = whole.select("lang", "phrase", "n", F.array_min(F.transform(cuts, lambda c: F.struct(
        F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * F.col("n") * F.col("n"), c["l"] * c["r"]).alias("score"), c["k"], c["l"], c["r"]))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("n").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    long = lambda c, name: F.col(c).cast("long").alias(name)
    return best.join(totals, "lang").select(
        "lang", long("rank", "rank"), "phrase", long("n", "a"), long("cut.l", "l"), long("cut.r", "r"), long("total", "n"), long("cut.score", "score"))
