"""Passages that repeat across texts, removed wherever they occur again.

A text is read as rows: its lines, with lines of more than 16 words cut where their own words
say so.  Of any 14 neighbouring words of such a line, the one with the smallest hash starts a row,
so equal passages get equal rows wherever in a line they stand.  Windows overlap: one starts at every
row and one ends at every row, each the shortest run that holds three lines, or 24 words of long
lines.  A window's first occurrence over all texts stays; the rows that later occurrences cover
are merged and cut out.

Three lines that repeat are so cut whole, however long they are.  A passage within a long line is
found from 51 words on: at most 13 words stand before its first shared row and 14 after the start
of its last, which leaves the 24 of a window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.llm.text_batches import mixed, slices, span_hashes, words_of
from tessera.runtime import fresh_path

#: Words that a window holds at least; a line of up to ``WHOLE`` words counts as a third of them.
WINDOW = 24
WHOLE = 16
#: So many neighbouring words of a longer line hold the start of a row.
REACH = 14
#: Places in the table that tells which windows may repeat.
PLACES = 1 << 24


@dataclass
class Rows:
    """Rows of a batch in text order: their text, first byte, hash, and how many words came before.

    A row reaches to the start of the next one, so the rows of a text add up to the text but for
    white space before its first word.
    """

    text: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    held: np.ndarray
    offsets: np.ndarray


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """The place of the smallest of every ``reach`` neighbouring values, of equal ones the last."""
    place, width = np.arange(len(values)), 1
    while width < reach:
        step = min(width, reach - width)
        left, right = place[:-step], place[step:]
        place, width = np.where(values[right] <= values[left], right, left), width + step
    return place


def _rows(texts: pa.Array) -> Rows:
    words = words_of(texts)
    if not len(words.starts):
        none = np.zeros(0, dtype=np.int64)
        return Rows(none, none, none.astype(np.uint64), np.zeros(1, dtype=np.int64), words.offsets)
    line = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts)
    fresh = np.ones(len(line), dtype=bool)
    fresh[1:] = (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])
    line = np.cumsum(fresh) - 1
    long = np.bincount(line) > WHOLE
    hashes = span_hashes(words.data, words.starts, words.ends)
    if len(line) >= REACH:
        within = (line[:len(line) - REACH + 1] == line[REACH - 1:]) & long[line[REACH - 1:]]
        fresh[_smallest(hashes, REACH)[within]] = True
    first = np.flatnonzero(fresh)
    n_words = np.diff(first, append=len(line))
    place = (np.arange(len(line)) - np.repeat(first, n_words)).astype(np.uint64)
    row_hashes = np.add.reduceat(mixed(hashes + place * np.uint64(0x9E3779B97F4A7C15)), first)
    held = np.append(0, np.cumsum(np.where(long[line[first]], n_words, WINDOW // 3)))
    return Rows(words.text[first], words.starts[first], row_hashes, held, words.offsets)


def _windows(rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first row of every window, the row after it, and its hash, in the order of first rows."""
    n = len(rows.hash)
    first, after = np.arange(n), np.searchsorted(rows.held, rows.held[:-1] + WINDOW)
    start = np.searchsorted(rows.held, rows.held[1:] - WINDOW, side="right") - 1
    more = np.flatnonzero(start >= 0)
    more = more[after[start[more]] != more + 1]
    first, after = np.concatenate((first, start[more])), np.concatenate((after, more + 1))
    order = np.argsort(first, kind="stable")
    first, after = first[order], after[order]
    whole = after <= n
    whole[whole] = rows.text[first[whole]] == rows.text[after[whole] - 1]
    first, after = first[whole], after[whole]
    joined, going, i = rows.hash[first], np.arange(len(first)), 1
    while len(going := going[first[going] + i < after[going]]):
        joined[going] = mixed(joined[going] * np.uint64(0x2545F4914F6CDD1D) + rows.hash[first[going] + i])
        i += 1
    return first, after, joined


def _own(window: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that tell equal windows of different texts apart."""
    return mixed(window + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _place(window: np.ndarray) -> np.ndarray:
    return (window & np.uint64(PLACES - 1)).astype(np.int64)


def first_texts(docs: DataFrame) -> DataFrame:
    """``window, key, n`` from ``docs(text, key, doc_id)``: the text with the first occurrence of every
    window, and the number of occurrences.  Texts are ordered by doc_id (null last) and key.

    Minimum and count combine map-side, so a window that very many texts share costs one row per task."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                rows = _rows(batch.column(0))
                first, _, window = _windows(rows)
                text = pa.array(rows.text[first])
                yield pa.RecordBatch.from_arrays([pa.array(window.view(np.int64)), batch.column(1).take(text), batch.column(2).take(text)],
                                                 names=["window", "key", "doc_id"])

    found = docs.select("text", "key", "doc_id").mapInArrow(find, f"window long, key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    return found.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).select("window", "first.key", "n")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``row, text, n_rows, n_removed``: each text without repeated passages, and its other columns
    as a struct.

    A text in which nothing repeats comes back as it was, null included.  Wholly repeated rows
    (id and text) count as one text and are cut alike.  Texts too short for a window are never cut.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select("text", F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    path = fresh_path(spark, "first-texts")
    first_texts(rows).write.option("compression", "zstd").parquet(path)
    firsts = spark.read.parquet(path)

    # A table of fixed size tells which windows may repeat.  Every text is told which of those it has
    # first, and cuts the others.  A window that shares its place with a repeated one is first
    # in its own text, so it stays.
    place = F.col("window").bitwiseAND(F.lit(PLACES - 1)).cast("int").alias("place")
    table = np.zeros(PLACES, dtype=bool)
    table[firsts.filter("n > 1").select(place).distinct().toArrow().column("place").to_numpy()] = True
    packed = zlib.compress(np.packbits(table).tobytes(), 1)
    unpacked = lambda: np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8)).view(bool)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = unpacked()
        for batch in batches:
            yield batch.filter(pa.array(repeats[_place(batch.column(0).to_numpy().view(np.uint64))]))

    kept = firsts.select("window", "key").mapInArrow(choose, "window long, key long").groupBy("key").agg(F.collect_list("window").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = unpacked()
        for whole in batches:
            for batch in slices(whole, 0):
                rows = _rows(batch.column(0))
                first, after, window = _windows(rows)
                own = _own(window, rows.text[first])
                lists = batch.column(1)
                mine = _own(lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0)))
                stays = np.zeros(len(own), dtype=bool)
                stays[np.unique(own, return_index=True)[1]] = True
                later = repeats[_place(window)] & ~(stays & np.isin(own, mine))
                n = len(rows.hash)
                steps = np.bincount(first[later], minlength=n + 1) - np.bincount(after[later], minlength=n + 1)
                covered = np.cumsum(steps)[:n] > 0
                bounds = np.searchsorted(rows.text, np.arange(len(batch) + 1))
                removed = np.bincount(rows.text[covered], minlength=len(batch))
                texts = batch.column(0).to_pylist()
                for i in np.flatnonzero(removed):
                    raw, of = texts[i].encode(), slice(bounds[i], bounds[i + 1])
                    at = np.append(rows.start[of] - rows.offsets[i], len(raw)).tolist()
                    texts[i] = (raw[:at[0]] + b"".join(raw[a:b] for a, b, c in zip(at, at[1:], covered[of]) if not c)).decode()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2), pa.array(texts, pa.string()), pa.array(np.diff(bounds).astype(np.int32)), pa.array(removed.astype(np.int32))],
                    names=["row", "text", "n_rows", "n_removed"])

    joined = rows.join(kept, "key", "left").select("text", "windows", "row")
    return joined.mapInArrow(cut, StructType([
        joined.schema["row"], StructField("text", StringType()), StructField("n_rows", IntegerType()), StructField("n_removed", IntegerType())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, by the rules of :func:`cut_repeats`."""
    return cut_repeats(docs).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
