"""Repeatable sampling: exact-size stratified splits and first-n rows per group."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash
from tessera.runtime import cut_lineage


def stratified_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: ceil(f x n) in total, shared by largest remainder.

    Class c first gets floor(test x n_c / n); the rows left over go to the classes with the
    largest fractional remainders, ties to the smaller label.  Exact rational arithmetic, so
    e.g. 0.3 x 10 is 3, not 4.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    test = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (test * k) // n for c, k in class_counts.items()}
    rem = {c: (test * k) % n for c, k in class_counts.items()}
    left = test - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.3, seed: int = 555,
                     split: str = "split", buckets: int = 65536) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class test sizes (see
    :func:`stratified_quotas`).  Within a class, rows are taken in order of a seeded hash of
    ``key``, so the same seed gives the same split whatever the partitioning.

    A window over a whole class would put the class in one task.  Instead each class is cut
    into ``buckets`` hash buckets; bucket sizes (a table of at most classes x buckets rows)
    locate the one bucket per class where the cut falls, and only that bucket is ranked.  The
    hashed rows are materialised once, so the input is read and de-duplicated a single time.
    """
    u = unit_hash(seed, key)
    scored = cut_lineage(df.withColumn("__u", u).withColumn("__b", F.floor(F.col("__u") * buckets).cast("int")))
    sizes = scored.groupBy(label, "__b").count().collect()
    if not sizes:
        return scored.withColumn(split, F.lit(None).cast("string")).drop("__u", "__b")
    per_class: dict = {}
    for row in sizes:
        per_class.setdefault(row[0], {})[row[1]] = row[2]
    class_counts = {c: sum(v.values()) for c, v in per_class.items()}
    quotas = stratified_quotas(class_counts, test_fraction)
    cut_bucket, need = {}, {}
    for c, quota in quotas.items():
        seen = 0
        cut_bucket[c], need[c] = -1, 0
        if quota <= 0:
            continue
        for b in sorted(per_class.get(c, {})):
            size = per_class[c][b]
            if seen + size >= quota:
                cut_bucket[c], need[c] = b, quota - seen
                break
            seen += size
    cut_col = F.create_map(*[x for c in cut_bucket for x in (F.lit(c), F.lit(cut_bucket[c]))])[F.col(label)]
    need_col = F.create_map(*[x for c in need for x in (F.lit(c), F.lit(need[c]))])[F.col(label)]
    outside = scored.filter(F.col("__b") != cut_col).withColumn(
        split, F.when(F.col("__b") < cut_col, "test").otherwise("train"))
    order = Window.partitionBy(label).orderBy("__u", key)
    inside = scored.filter(F.col("__b") == cut_col).withColumn(
        split, F.when(F.row_number().over(order) <= need_col, "test").otherwise("train"))
    return outside.unionByName(inside).drop("__u", "__b")


def head_per_group(df: DataFrame, group: str, order: str, n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark keep only ``n`` rows per group in each map task
    before the shuffle, so a large group never reaches one reducer whole."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)
