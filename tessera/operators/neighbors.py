"""Exact k-nearest-neighbour search and voting under L1 distance, without a cross join.

Comparing every query with every training row grows with their product.  Instead:

1. The plane is cut into square cells (side from the data's extent and size), and cells that hold
   many different points are cut again, so neither a far-away point nor a dense cluster leaves
   most points in one cell.  Coarser levels double the side; their populations are added up from
   the finest cells.
2. For each query the finest level whose 3 x 3 block of cells around it holds at least ``k``
   points is found from those counts.  Every point of that block lies within L1 distance
   ``D = 4 * s * 2**l`` of the query, so the k-th nearest is no farther than ``D``.
3. Training points outside every probed cell are dropped (a semi-join on the probed cells);
   the rest are cut to the ``k`` smallest ids per coordinate (only those can be among any
   query's k nearest, since ties go to the smaller id).
4. Each query is joined only with the training points of the cells (at that level) that
   intersect the square of half-side ``D`` around it; distances above ``D`` are dropped and the
   ``k`` best by (distance, id) are kept per query.

The result equals the brute-force answer; the work per query is the population of a few
cells around it rather than the whole training table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

TARGET_PER_CELL = 4
#: Cells with more rows than this, at more than one place, are cut again.
CROWDED = 16
#: Levels added by each such cut, and the smallest side as a power of two of the data's extent.
CUT_LEVELS = 6
FINEST = -32


def points_from_features(df: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``x, y`` from a 2-value feature array; rows with another length or nulls are dropped."""
    f = F.col(features)
    return (df.filter(f.isNotNull() & (F.size(f) == 2))
            .withColumn("x", F.get(f, 0)).withColumn("y", F.get(f, 1))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def l1_distance(ax, ay, bx, by):
    return F.abs(ax - bx) + F.abs(ay - by)


def _cell(v: Column, origin: float, side: float, level: Column) -> Column:
    return F.floor((v - F.lit(origin)) / (F.lit(side) * F.pow(F.lit(2.0), level))).cast("long")


def _populations(train: DataFrame, x0: float, y0: float, side: float, top: int, lowest: int) -> tuple[DataFrame, int]:
    """``lv, cx, cy, n`` of the occupied cells at every level, and the finest level in use.

    Levels below 0 hold only the cells inside crowded ones.  Missing cells can only make a query
    choose a coarser level, never a wrong bound.
    """
    rows, low, high, parts = train.select("x", "y"), 0, top, []
    while True:
        level = F.lit(low)
        cells = cut_lineage(
            rows.groupBy(_cell(F.col("x"), x0, side, level).alias("cx"), _cell(F.col("y"), y0, side, level).alias("cy"))
            .agg(F.count(F.lit(1)).alias("n"), (F.min("x") < F.max("x")).alias("wide"), (F.min("y") < F.max("y")).alias("tall")))
        scale = F.pow(F.lit(2.0), F.col("lv") - low)
        parts.append(cells.select(F.explode(F.sequence(F.lit(low), F.lit(high))).alias("lv"), "cx", "cy", "n")
                     .groupBy("lv", F.floor(F.col("cx") / scale).alias("cx"), F.floor(F.col("cy") / scale).alias("cy"))
                     .agg(F.sum("n").alias("n")))
        crowded = cells.filter((F.col("n") > CROWDED) & (F.col("wide") | F.col("tall"))).select("cx", "cy")
        if low <= lowest or crowded.isEmpty():
            return reduce(DataFrame.unionByName, parts), low
        rows = (rows.withColumn("cx", _cell(F.col("x"), x0, side, level)).withColumn("cy", _cell(F.col("y"), y0, side, level))
                .join(crowded, ["cx", "cy"], "left_semi").select("x", "y"))
        low, high = max(low - CUT_LEVELS, lowest), low - 1


def candidate_pairs(queries: DataFrame, train: DataFrame, k: int = 3, query_key: str = "query_id",
                    key: str = "point_id", label: str = "label") -> DataFrame | None:
    """``query_key, key, distance, d, label``: the training points each query is compared with,
    among them its ``k`` nearest, all within distance ``d``.  None if either side is empty."""
    train = train.select(key, "x", "y", label)
    q = queries.select(query_key, F.col("x").alias("qx"), F.col("y").alias("qy"))
    ext = train.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    qext = q.agg(F.min("qx"), F.max("qx"), F.min("qy"), F.max("qy")).first()
    if ext[4] == 0 or qext[0] is None:
        return None
    x0, y0 = min(ext[0], qext[0]), min(ext[2], qext[2])
    span = max(max(ext[1], qext[1]) - x0, max(ext[3], qext[3]) - y0, 1e-9)
    data_area = max((ext[1] - ext[0]) * (ext[3] - ext[2]), span * span * 1e-6)
    side = max(math.sqrt(data_area * TARGET_PER_CELL / ext[4]), span * 1e-6)
    top = max(0, math.ceil(math.log2(2 * span / side)) + 1)
    counts, low = _populations(train, x0, y0, side, top, min(0, math.ceil(math.log2(span / side)) + FINEST))
    lv = F.explode(F.sequence(F.lit(low), F.lit(top))).alias("lv")

    def cell(v, origin, level):
        return _cell(v, origin, side, level)

    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"))
                                  for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("o")
    blocks = (q.select(query_key, "qx", "qy", lv).select("*", offsets)
              .select(query_key, "lv",
                      (cell(F.col("qx"), x0, F.col("lv")) + F.col("o.dx")).alias("cx"),
                      (cell(F.col("qy"), y0, F.col("lv")) + F.col("o.dy")).alias("cy")))
    enough = (blocks.join(counts, ["lv", "cx", "cy"], "inner").groupBy(query_key, "lv")
              .agg(F.sum("n").alias("n")).filter(F.col("n") >= k)
              .groupBy(query_key).agg(F.min("lv").alias("lv")))
    bound = q.join(enough, query_key, "left").withColumn("lv", F.coalesce(F.col("lv"), F.lit(top)))
    size = F.lit(side) * F.pow(F.lit(2.0), F.col("lv"))
    bound = bound.withColumn("d", F.lit(4.0) * size * F.lit(1.0 + 1e-5))

    def rng(v, origin):
        return F.sequence(F.floor((v - F.col("d") - F.lit(origin)) / size).cast("long"),
                          F.floor((v + F.col("d") - F.lit(origin)) / size).cast("long"))

    probes = (bound.select(query_key, "qx", "qy", "lv", "d", F.explode(rng(F.col("qx"), x0)).alias("cx"),
                           rng(F.col("qy"), y0).alias("cys"))
              .select(query_key, "qx", "qy", "lv", "d", "cx", F.explode("cys").alias("cy")))
    used = [r[0] for r in bound.select("lv").distinct().collect()]
    placed = (train.select(key, "x", "y", label, F.explode(F.array(*[F.lit(u) for u in used])).alias("lv"))
              .withColumn("cx", cell(F.col("x"), x0, F.col("lv")))
              .withColumn("cy", cell(F.col("y"), y0, F.col("lv"))))
    probed = probes.select("lv", "cx", "cy").distinct()
    candidates = placed.join(probed, ["lv", "cx", "cy"], "left_semi")
    # Only the k smallest ids of one coordinate can be among any query's k nearest; the limit
    # is applied map-side before the shuffle, so a heavily repeated point never reaches one task.
    w = Window.partitionBy("lv", "x", "y").orderBy(key)
    candidates = candidates.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= k).drop("__r")
    return probes.join(candidates, ["lv", "cx", "cy"], "inner").select(
        query_key, key, l1_distance(F.col("qx"), F.col("qy"), F.col("x"), F.col("y")).alias("distance"), "d", label)


def nearest_neighbors(queries: DataFrame, train: DataFrame, k: int = 3, query_key: str = "query_id",
                      key: str = "point_id", label: str = "label") -> DataFrame:
    """``query_key, rank, key, distance, label``: the k nearest training points of each query.

    ``queries`` has ``query_key, x, y``; ``train`` has ``key, x, y, label``.  Distance ties go
    to the smaller ``key``.  Fewer than ``k`` rows per query only when the training table has
    fewer than ``k`` rows.  Training rows outside every probed cell are dropped before any
    shuffle of training data, so few queries over a large table move little data.
    """
    pairs = candidate_pairs(queries, train, k, query_key, key, label)
    if pairs is None:
        schema = f"{query_key} long, rank int, {key} long, distance double, {label} int"
        return train.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy(query_key).orderBy(F.col("distance").asc(), F.col(key).asc())
    return (pairs.filter(F.col("distance") <= F.col("d"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(query_key, "rank", key, "distance", label))


def majority_vote(neighbors: DataFrame, query_key: str = "query_id", label: str = "label") -> DataFrame:
    """``query_key, label``: the most frequent label, ties to the smaller label."""
    votes = neighbors.groupBy(query_key, label).agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy(query_key).agg(
        F.max_by(F.col(label), F.struct(F.col("votes"), -F.col(label))).alias(label))


def label_purity(neighbors: DataFrame, query_key: str = "query_id", label: str = "label") -> DataFrame:
    """``query_key, label, k, purity``: the voted label and the share of neighbours carrying it."""
    votes = majority_vote(neighbors, query_key, label)
    sizes = neighbors.groupBy(query_key).agg(
        F.count(F.lit(1)).alias("k"), F.collect_list(label).alias("__labels"))
    return votes.join(sizes, query_key).select(
        query_key, label, F.col("k").cast("int").alias("k"),
        (F.size(F.filter("__labels", lambda x: x == F.col(label))) / F.col("k")).alias("purity"))


def knn_classify(queries: DataFrame, train: DataFrame, k: int = 3, query_key: str = "query_id",
                 key: str = "point_id", label: str = "label") -> DataFrame:
    return majority_vote(nearest_neighbors(queries, train, k, query_key, key, label), query_key, label)
