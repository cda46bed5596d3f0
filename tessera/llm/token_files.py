"""Token ids of texts as Parquet files that can be read selectively.

One row is one text, in ascending id order over the files and inside them.  The ids are a list
column with dictionary encoding, and delta encoding where a dictionary doesn't pay.  Small pages
with page indexes let a reader fetch the ids of a few texts, and the other columns (length and
place in the stream of all ids) are read without touching the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_batches import Words, slices, span_hashes, words_of
from tessera.runtime import fresh_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
KNOWN_PIECES = 1_000_000
LINE_PIECES = 200

_letter = np.zeros(256, dtype=bool)
_letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_other = np.zeros(256, dtype=bool)
_other[[c for c in range(0x21, 0x7F) if not _letter[c]]] = True


class Encoder:
    """Ids of many texts with a tokenizer that never joins characters across white space.

    Each distinct piece of text is encoded once and remembered.  A piece is a word, cut where an
    ASCII letter meets a digit or punctuation, which such tokenizers cut as well.  Words with
    '<|' stay whole, as special tokens may stand there.  With ``lowercases`` pure ASCII pieces
    are remembered in lower case.
    """

    def __init__(self, path: str, lowercases: bool = True):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.lowercases = lowercases
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def _pieces(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, the bounds of the pieces and the text of each."""
        data, starts, ends, text = words.data, words.starts, words.ends, words.text
        cut = np.flatnonzero(_letter[data[:-1]] & _other[data[1:]]) + 1
        special = np.flatnonzero((data[:-1] == 0x3C) & (data[1:] == 0x7C))
        whole = np.zeros(len(starts), dtype=bool)
        if len(special):
            whole[np.searchsorted(starts, special, side="right") - 1] = True
            cut = cut[~whole[np.searchsorted(starts, cut, side="right") - 1]]
        all_starts = np.sort(np.concatenate((starts, cut)))
        word = np.searchsorted(starts, all_starts, side="right") - 1
        all_ends = np.minimum(np.append(all_starts[1:], len(data)), ends[word])
        if self.lowercases:
            high = np.concatenate(([0], np.cumsum(data >= 0x80)))
            plain = (high[all_ends] == high[all_starts]) & ~whole[word]
            upper = np.flatnonzero((data >= 0x41) & (data <= 0x5A))
            upper = upper[plain[np.searchsorted(all_starts, upper, side="right") - 1]]
            data = data.copy()
            data[upper] += 0x20
        return data, all_starts, all_ends, text[word]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, many to a line, and tell their ids apart by where they start."""
        count, ids = np.zeros(len(pieces), dtype=np.int64), []
        lines = [pieces[i:i + LINE_PIECES] for i in range(0, len(pieces), LINE_PIECES)]
        for i, (line, e) in enumerate(zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False))):
            starts = np.cumsum(np.fromiter(map(len, line), dtype=np.int64, count=len(line)) + 1)
            at = np.fromiter((a for a, _ in e.offsets), dtype=np.int64, count=len(e.ids))
            count[i * LINE_PIECES:i * LINE_PIECES + len(line)] = np.bincount(np.searchsorted(starts, at, side="right"), minlength=len(line))
            ids.append(np.array(e.ids, dtype=np.int32))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate((self.ids, *ids))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known)
        self.known = known[order]
        self.first = np.concatenate((self.first, first))[order]
        self.count = np.concatenate((self.count, count))[order]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row with ``end`` after each text, and where each text starts."""
        words = words_of(texts)
        n_texts = len(words.offsets) - 1
        if not len(words.starts):
            return np.full(n_texts, end, dtype=np.int32), np.arange(n_texts + 1)
        data, starts, ends, text = self._pieces(words)
        hashes, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self.known, self.first, self.count, self.ids = self.known[:0], self.first[:0], self.count[:0], self.ids[:0]
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        new[place == len(self.known)] = True
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
        place = np.searchsorted(self.known, hashes)[which]
        count = self.count[place]
        length = np.bincount(text, weights=count, minlength=n_texts).astype(np.int64) + 1
        offsets = np.concatenate(([0], np.cumsum(length)))
        out = np.full(offsets[-1], end, dtype=np.int32)
        before = np.cumsum(count) - count
        source = np.repeat(self.first[place] - before, count) + np.arange(int(count.sum()))
        out[np.repeat(text, count) + np.arange(len(source))] = self.ids[source]
        return out, offsets


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later ones find most pieces known."""
    return Encoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, doc_id: str = "doc_id",
                 text: str = "text", keep: tuple[str, ...] = ()) -> None:
    """Encode ``docs`` and write ``part, doc_id, keep..., place, n_tokens, tokens`` to the new
    folder ``path``.

    ``tokenizer`` is a tokenizer file that every executor can open.  ``place`` counts the ids
    before a text within its part.  Null texts are empty and get the end id alone; null ids come
    first; rows of one id follow their text's hash, and repeated rows are written repeatedly.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    rows = rows.withColumn("_tie", F.xxhash64("text")).repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    names = ["doc_id", *keep]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, 0):
                ids, offsets = known.encode(batch.column(0), end)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(batch), part, dtype=np.int32)), *batch.columns[1:],
                    pa.array(offsets[:-1] + place), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                ], names=["part", *names, "place", "n_tokens", "tokens"])
                place += len(ids)

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in names)
    rows.select("text", *names).mapInArrow(encode, f"part int, {kinds}place long, n_tokens long, tokens array<int>") \
        .write.option("compression", "zstd").option("parquet.writer.version", "v2") \
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES) \
        .option("parquet.enable.dictionary", "true").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' columns and ``start``, the number of ids in all texts before each one."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part.
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("_base") + F.col("place")).drop("_base")


def with_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: CRC-32 of the ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)),
                                              pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "tokens").mapInArrow(
        check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_table(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Write the ids of ``docs`` to a new shared folder and read them back."""
    path = fresh_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, end)
    return read_tokens(docs.sparkSession, path)
