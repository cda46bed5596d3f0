"""Whitened embeddings, fitted on distinct vectors.

Equal vectors are grouped first.  Each distinct one enters the covariance with a weight of one, or
with its number of copies, is whitened once, and is then joined back to its rows.  Entries are
rounded down to whole 64ths, so grouping, means and distances to the mean are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.matrix_sums import summed
from tessera.runtime import fresh_path

STEPS, SHIFT = 64, 1_000_000
#: Larger entries don't fit in a 64-bit integer after scaling and count as not finite.
LARGEST = 2.0 ** 56
#: No task gets more than about this share of all rows for one vector's sake.
SHARES = 1000


def _matrices(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of list, the places of those lists and their numbers as a matrix."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``x - total / n`` with a single rounding."""
    return (n * x - total) / n


def axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` leading unit eigenvectors, each over the root of its eigenvalue, and their
    shares of the variance.  Directions without variance are left out."""
    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1], vector[:, ::-1]
    held = min(most, int((value > max(value[0], 0) * len(value) * np.finfo(float).eps).sum()))
    return vector[:, :held] / np.sqrt(value[:held]), value[:held] / np.trace(covariance) if held else value[:0]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
           by_copies: bool = False) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, one row for every
    vector and component.

    ``n`` is the weight of all distinct vectors: their number, or with ``by_copies`` that of all rows.
    ``deviation`` is the exact sum of ``(n * x - sum of all x) ** 2`` over the dimensions (null beyond
    64 bits), ``identity_error`` the largest difference between the covariance of the whitened
    vectors and the identity.  Vectors that are null or empty, or hold null or non-finite entries, give
    no rows.  Vectors of different lengths are spaces of their own; a space without variance
    gives no rows.  Repeated rows and null ids are kept as they are.  Other columns aren't read.
    """
    spark = rows.sparkSession
    fine = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < LARGEST))
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS) + SHIFT)
    rows = rows.filter(fine & (F.size(vector) > 0)).select(F.col(key).alias("vec_id"), x.alias("x"))

    path = fresh_path(spark, "distinct-vectors")
    rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path)
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    weighted = distinct.select("x", weight.alias("weight"))

    def totals(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for at, x in _matrices(batch.column(0)):
            w = batch.column(1).to_numpy()[at]
            yield x.shape[1], np.append(w @ x, w.sum())[None]

    sums = {size: (int(s[0, -1]), s[0, :-1]) for size, s in summed(weighted, totals, np.int64).items()}

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for at, x in _matrices(batch.column(0)):
            c = _centred(x, *sums[x.shape[1]])
            yield x.shape[1], (c * batch.column(1).to_numpy()[at, None]).T @ c

    fitted = {size: axes(g / sums[size][0], components) for size, g in summed(weighted, products).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _matrices(batch.column(0)):
                n, total = sums[x.shape[1]]
                centred = _centred(x, n, total)
                # Whole numbers wrap around, so the sum is exact whenever it fits.
                deviation = ((n * x - total) ** 2).sum(axis=1)
                too_large = (centred ** 2).sum(axis=1) * float(n) ** 2 > 2.0 ** 63 * (1 - 1e-9)
                white = centred @ fitted[x.shape[1]][0]
                yield pa.RecordBatch.from_arrays([
                    *(c.take(pa.array(at)) for c in batch.columns[1:]), pa.array(np.full(len(at), x.shape[1], dtype=np.int32)),
                    pa.array(deviation, mask=too_large),
                    pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                    names=["a", "b", "copies", "weight", "size", "deviation", "white"])

    # Rows find their vector by 128 bits of hash instead of carrying it along.
    a, b = F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b")
    path = fresh_path(spark, "whitened-vectors")
    distinct.select("x", a, b, "copies", weight.alias("weight")).mapInArrow(
        project, "a long, b long, copies long, weight long, size int, deviation long, white array<double>").write.parquet(path)
    white = spark.read.parquet(path)

    def squares(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for size in np.unique(batch.column(2)):
            at = np.flatnonzero(batch.column(2).to_numpy() == size)
            for _, z in _matrices(batch.column(0).take(pa.array(at))):
                yield int(size), (z * batch.column(1).to_numpy()[at, None]).T @ z

    # The whitened vectors are centred already.
    found = summed(white.filter(F.size("white") > 0).select("white", "weight", "size"), squares)
    spaces = spark.createDataFrame(
        [(size, sums[size][0], fitted[size][1].tolist(), float(np.abs(g / sums[size][0] - np.eye(len(g))).max()))
         for size, g in found.items()], "size int, n long, shares array<double>, identity_error double")

    # A vector with very many copies is repeated for several groups of its rows.  At most
    # SHARES vectors need more than one, so their table can be broadcast.
    n_rows = distinct.agg(F.sum("copies")).first()[0] or 0
    parts = F.greatest(F.lit(1), F.ceil(F.col("copies") * SHARES / F.lit(max(n_rows, SHARES)))).cast("int")
    white = white.withColumn("parts", parts)
    common = white.filter("parts > 1").select("a", "b", "parts")
    dealt = rows.select("vec_id", a, b).join(F.broadcast(common), ["a", "b"], "left").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
    copies = white.select("a", "b", "size", "deviation", "white", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(copies, ["a", "b", "part"]).join(F.broadcast(spaces), "size").select(
        "vec_id", "n", "deviation", "shares", "identity_error", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("shares", "at").alias("explained"), "identity_error")
