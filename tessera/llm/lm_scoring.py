"""Language-model scores of texts by deleted interpolation.

A word's probability after another is a mixture of three estimates: its relative frequency after
that word, its relative frequency anywhere, and one share of the vocabulary.  The weights depend
on how often the preceding word was seen (in powers of two).  They are learned by expectation-
maximisation on training texts that are held out, with the counts of those texts deleted.

The counts never meet in one place.  Texts are dealt into chunks of bounded size.  A chunk asks
for the counts of its distinct words and pairs, shards of the hash space add up what all chunks
ask, and each chunk gets back the counts of its own n-grams, in the order in which it asked.  A
very frequent word so costs one entry per chunk, and no task holds more than a chunk or a shard.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_batches import mixed, slices, span_hashes, words_of
from tessera.runtime import fresh_path

CHUNK_BYTES = 7_000_000
#: One training text in so many is held out to learn the weights.
HELD_SHARE = 10
EM_ROUNDS = 60
#: Estimates enter the weights' fit as powers of two in steps of 1/RATIO_STEPS.
RATIO_STEPS = 4

_START, _END = np.uint64(0x5851F42D4C957F2C), np.uint64(0x14057B7EF767814E)
_PAIR = np.uint64(1)


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, hash of the pair it ends, and the number of its text.  The last
    token of a text is its end.  Pairs have odd hashes, tokens even ones."""
    tokens, pairs, number, before = [], [], [], 0
    batch = pa.record_batch([texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts], names=["text"])
    for part in slices(batch, 0):
        words = words_of(part.column(0), lower=True)
        count = words.per_text() + 1
        token = np.full(int(count.sum()), _END, dtype=np.uint64)
        token[np.arange(len(words.text)) + words.text] = span_hashes(words.data, words.starts, words.ends) & ~_PAIR
        previous = np.empty_like(token)
        previous[1:] = token[:-1]
        previous[np.cumsum(count) - count] = _START
        tokens.append(token)
        pairs.append(mixed(previous * np.uint64(0x2545F4914F6CDD1D) + token) | _PAIR)
        number.append(np.repeat(np.arange(len(part)) + before, count))
        before += len(part)
    return np.concatenate(tokens), np.concatenate(pairs), np.concatenate(number)


def _packed(docs: DataFrame) -> DataFrame:
    """``chunk, block``: the rows of a chunk within a batch, compressed together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            chunk = batch.column(0).to_numpy()
            order = np.argsort(chunk, kind="stable")
            names, starts = np.unique(chunk[order], return_index=True)
            blocks = []
            for a, b in zip(starts, np.append(starts[1:], len(order))):
                out = io.BytesIO()
                with pa.ipc.new_stream(out, batch.schema, options=options) as writer:
                    writer.write_batch(batch.take(pa.array(order[a:b])))
                blocks.append(out.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(blocks, pa.binary())], names=["chunk", "block"])

    return docs.mapInArrow(pack, "chunk int, block binary")


def _unpacked(table: pa.Table) -> pa.Table:
    """The rows of one chunk, in an order that doesn't depend on the shuffle."""
    parts = [pa.ipc.open_stream(x.as_py()).read_all() for x in table.column("block")]
    return pa.concat_tables(parts).sort_by("tie")


def _ask(table: pa.Table, shards: int) -> pa.Table:
    """``shard, chunk, grams, trained, held``: the chunk's n-grams with their counts in it."""
    rows = _unpacked(table)
    role = rows.column("role").to_numpy()
    token, pair, number = _ngrams(rows.column("text"))
    role = np.tile(role[number], 2)
    grams, which = np.unique(np.concatenate((token, pair)), return_inverse=True)
    trained = np.bincount(which[role > 0], minlength=len(grams)).astype(np.uint32)
    held = np.bincount(which[role > 1], minlength=len(grams)).astype(np.uint32)
    bounds = np.searchsorted(_shard(grams, shards), np.arange(shards + 1))
    some = np.flatnonzero(np.diff(bounds))
    cut = lambda x: pa.array([x[bounds[i]:bounds[i + 1]].tobytes() for i in some], pa.binary())
    return pa.table({"shard": pa.array(some, pa.int32()), "chunk": pa.array(np.full(len(some), rows.column("chunk")[0].as_py()), pa.int32()),
                     "grams": cut(grams), "trained": cut(trained), "held": cut(held)})


def _shard(grams: np.ndarray, shards: int) -> np.ndarray:
    return (grams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _answer(table: pa.Table) -> pa.Table:
    """``chunk, shard, trained, held`` with the sums over all chunks, and what the shard's
    distinct words add to the vocabulary."""
    sizes = np.array([len(x.as_py()) // 8 for x in table.column("grams")])
    joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table.column(name)])
    grams, which = np.unique(joined("grams", np.uint64), return_inverse=True)
    trained = np.bincount(which, weights=joined("trained", np.uint32)).astype(np.int64)
    held = np.bincount(which, weights=joined("held", np.uint32)).astype(np.int64)
    words = (grams & _PAIR == 0) & (trained > 0)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    back = lambda x: pa.array([x[which[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
    first = np.arange(len(table)) == 0
    return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "trained": back(trained), "held": back(held),
                     "words": pa.array(np.where(first, words.sum(), 0)), "tokens": pa.array(np.where(first, trained[words].sum(), 0)),
                     "held_tokens": pa.array(np.where(first, held[words].sum(), 0))})


class _Chunk:
    """A chunk's tokens and the counts that came back for them."""

    def __init__(self, blocks: pa.Table, counts: pa.Table):
        self.rows = _unpacked(blocks)
        token, pair, self.number = _ngrams(self.rows.column("text"))
        self.n = len(token)
        self.which = np.unique(np.concatenate((token, pair)), return_inverse=True)[1].astype(np.int32)
        self.counts = counts.sort_by("shard")

    def spread(self, name: str, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of every token, of the pair it ends, and of the token before it."""
        found = np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in self.counts.column(name)])[self.which]
        context = np.empty(self.n, dtype=np.int64)
        context[1:] = found[:self.n - 1]
        context[np.flatnonzero(np.diff(self.number, prepend=-1))] = starts
        return found[:self.n], found[self.n:], context


def _estimates(one: np.ndarray, two: np.ndarray, context: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the context's frequency, and the three estimates."""
    bucket = np.frexp(context.astype(np.float64))[1]
    p = np.empty((3, len(one)))
    p[0] = 1.0 / (words + 1)
    p[1] = one / max(tokens, 1)
    p[2] = two / np.maximum(context, 1)
    return bucket, p


def fit_weights(cells: pd.DataFrame) -> np.ndarray:
    """Mixture weights by bucket (64 x 3) from ``bucket, one, two, n``: how many held-out tokens
    had the estimates ``2**(one / RATIO_STEPS)`` and ``2**(two / RATIO_STEPS)`` times the share
    of the vocabulary (null: zero)."""
    bucket, n = cells["bucket"].to_numpy(dtype=np.int64), cells["n"].to_numpy(dtype=np.float64)
    p = np.ones((3, len(cells)))
    for i, name in ((1, "one"), (2, "two")):
        p[i] = np.nan_to_num(np.exp2(cells[name].to_numpy(dtype=np.float64) / RATIO_STEPS), nan=0.0)
    weights = np.full((64, 3), 1 / 3)
    weights[0] = (0.5, 0.5, 0.0)
    for _ in range(EM_ROUNDS):
        part = weights[bucket].T * p
        part *= n / part.sum(axis=0)
        share = np.stack([np.bincount(bucket, weights=x, minlength=64) for x in part], axis=1).astype(np.float64)
        # One token's worth of the average keeps buckets without held-out tokens usable.
        share += (share.sum(axis=0) + 1) / (share.sum() + 3)
        share[0, 2] = 0
        weights = share / share.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, train: Column) -> DataFrame:
    """``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score`` of every row of
    ``docs(doc_id, text)``; the model learns from the rows where ``train`` holds.

    ``score`` is the log10 probability of the whole text with its end; ``base_score`` that of an
    add-one unigram model.  A null ``train`` counts as false, a null text as empty.  Repeated
    rows count and are scored repeatedly.  An empty table gives an empty one, and without
    training texts every word has the share of an unknown one.
    """
    spark = docs.sparkSession
    tie = F.xxhash64("doc_id", "text")
    held = F.pmod(F.shiftright(tie, 8), F.lit(HELD_SHARE)) == 0
    role = F.when(F.coalesce(train, F.lit(False)), F.when(held, 2).otherwise(1)).otherwise(0)
    rows = docs.select("doc_id", "text", tie.alias("tie"), role.cast("int").alias("role"))

    by_role = {r["role"]: r for r in rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("size")).collect()}
    size = lambda *roles: sum(by_role[r]["size"] for r in roles if r in by_role)
    starts, held_starts = (sum(by_role[r]["n"] for r in roles if r in by_role) for roles in ((1, 2), (2,)))
    held_chunks, chunks = (max(1, -(-s // CHUNK_BYTES)) for s in (size(2), size(0, 1)))
    chunk = F.when(F.col("role") == 2, F.pmod("tie", F.lit(held_chunks))).otherwise(F.pmod("tie", F.lit(chunks)) + held_chunks)
    rows = rows.select(chunk.cast("int").alias("chunk"), "doc_id", "text", "tie", "role")
    shards = held_chunks + chunks

    path = fresh_path(spark, "ngram-counts")
    _packed(rows).groupBy("chunk").applyInArrow(lambda t: _ask(t, shards), "shard int, chunk int, grams binary, trained binary, held binary") \
        .groupBy("shard").applyInArrow(_answer, "chunk int, shard int, trained binary, held binary, words long, tokens long, held_tokens long") \
        .write.option("compression", "zstd").parquet(path)
    counts = spark.read.parquet(path)
    words, tokens, held_tokens = (x or 0 for x in counts.agg(F.sum("words"), F.sum("tokens"), F.sum("held_tokens")).first())

    def tally(blocks: pa.Table, found: pa.Table) -> pa.Table:
        c = _Chunk(blocks, found)
        kept = (a - b for a, b in zip(c.spread("trained", starts), c.spread("held", held_starts)))
        bucket, p = _estimates(*kept, tokens - held_tokens, words)
        with np.errstate(divide="ignore"):
            one, two = (np.where(x > 0, np.round(np.log2(x / p[0]) * RATIO_STEPS), np.nan) for x in p[1:])
        cells = pd.DataFrame({"bucket": bucket, "one": one, "two": two}).groupby(["bucket", "one", "two"], dropna=False).size()
        return pa.Table.from_pandas(cells.reset_index(name="n").astype({"bucket": "int32"}), preserve_index=False)

    sent = counts.select("chunk", "shard", "trained", "held")
    cells = _packed(rows.filter("role = 2")).groupBy("chunk").cogroup(sent.filter(F.col("chunk") < held_chunks).groupBy("chunk")) \
        .applyInArrow(tally, "bucket int, one double, two double, n long")
    # At most 64 buckets times the steps between one and the smallest share: bounded by logarithms.
    weights = fit_weights(cells.groupBy("bucket", "one", "two").agg(F.sum("n").alias("n")).toPandas())

    def judge(blocks: pa.Table, found: pa.Table) -> pa.Table:
        c = _Chunk(blocks, found)
        one, two, context = c.spread("trained", starts)
        bucket, p = _estimates(one, two, context, tokens, words)
        total = lambda x: np.bincount(c.number, weights=x, minlength=len(c.rows))
        return pa.table({
            "doc_id": c.rows.column("doc_id"), "trained": pa.array(c.rows.column("role").to_numpy() > 0),
            "n_tokens": pa.array(np.bincount(c.number, minlength=len(c.rows))), "n_known": pa.array(total(one > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(c.rows), tokens, dtype=np.int64)),
            "base_score": pa.array(total(np.log10((one + 1) / (tokens + words + 1)))),
            "score": pa.array(total(np.log10(np.einsum("ij,ji->i", weights[bucket], p))))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _packed(rows).groupBy("chunk").cogroup(sent.drop("held").groupBy("chunk")) \
        .applyInArrow(judge, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
