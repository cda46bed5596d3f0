"""Nearest-neighbour queries over ``labelled_points`` and ``query_points``.

Training rows have a label and exactly two feature values; queries need exactly two values.
Distance is L1 in double precision; ties go to the smaller point id, vote ties to the smaller
label; k = 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbors as ops
from tessera.sources.tables import read_table

K = 3


def training_points(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "labelled_points").filter(F.col("label").isNotNull())
    return ops.points_from_features(rows).select("point_id", "x", "y", "label")


def query_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.points_from_features(read_table(spark, folder, "query_points")).select("query_id", "x", "y")


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, rank, point_id, distance, label`` for the 3 nearest points of each query."""
    return ops.nearest_neighbors(query_points(spark, folder), training_points(spark, folder), K)


def knn_classify_job(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, label``: 3-NN majority vote."""
    return ops.knn_classify(query_points(spark, folder), training_points(spark, folder), K)


def knn_neighbor_label_purity(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, label, k, purity``: how unanimous each query's 3-NN vote is."""
    nn = ops.nearest_neighbors(query_points(spark, folder), training_points(spark, folder), K)
    return ops.label_purity(nn)


def knn_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """``n_queries, n_correct, accuracy`` with points whose id ends in 0 held out."""
    pts = training_points(spark, folder)
    held = pts.filter(F.col("point_id") % 10 == 0)
    train = pts.filter(F.col("point_id") % 10 != 0)
    queries = held.select(F.col("point_id").alias("query_id"), "x", "y")
    votes = ops.knn_classify(queries, train, K)
    truth = held.select(F.col("point_id").alias("query_id"), F.col("label").alias("truth"))
    scored = truth.join(votes, "query_id", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_if(F.col("label") == F.col("truth")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_queries")))


_TRAIN_SQL = """
SELECT point_id, features[1] AS x, features[2] AS y, label FROM labelled_points
WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 2
  AND features[1] IS NOT NULL AND features[2] IS NOT NULL
"""

_QUERIES_SQL = """
SELECT query_id, features[1] AS x, features[2] AS y FROM query_points
WHERE features IS NOT NULL AND len(features) = 2 AND features[1] IS NOT NULL AND features[2] IS NOT NULL
"""

NEAREST_NEIGHBORS_SQL = f"""
WITH d AS (
    SELECT q.query_id, t.point_id, abs(q.x - t.x) + abs(q.y - t.y) AS distance, t.label,
           row_number() OVER (PARTITION BY q.query_id ORDER BY abs(q.x - t.x) + abs(q.y - t.y), t.point_id) AS rk
    FROM ({_QUERIES_SQL}) q, ({_TRAIN_SQL}) t
)
SELECT query_id, CAST(rk AS INTEGER) AS rank, point_id, distance, label FROM d WHERE rk <= 3
"""

KNN_CLASSIFY_SQL = f"""
WITH nn AS ({NEAREST_NEIGHBORS_SQL}),
v AS (SELECT query_id, label, count(*) AS votes FROM nn GROUP BY query_id, label)
SELECT query_id, label FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS r FROM v) WHERE r = 1
"""

KNN_LABEL_PURITY_SQL = f"""
WITH nn AS ({NEAREST_NEIGHBORS_SQL}),
v AS (SELECT query_id, label, count(*) AS votes FROM nn GROUP BY query_id, label),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS r FROM v) WHERE r = 1),
k AS (SELECT query_id, count(*) AS k FROM nn GROUP BY query_id)
SELECT w.query_id, w.label, CAST(k.k AS INTEGER) AS k, w.votes / k.k AS purity FROM w JOIN k USING (query_id)
"""

KNN_HOLDOUT_ACCURACY_SQL = f"""
WITH pts AS ({_TRAIN_SQL}),
q AS (SELECT * FROM pts WHERE point_id % 10 = 0),
t AS (SELECT * FROM pts WHERE point_id % 10 <> 0),
d AS (SELECT q.point_id AS query_id, q.label AS truth, t.label,
             row_number() OVER (PARTITION BY q.point_id ORDER BY abs(q.x - t.x) + abs(q.y - t.y), t.point_id) AS rk
      FROM q, t),
v AS (SELECT query_id, truth, label, count(*) AS votes FROM d WHERE rk <= 3 GROUP BY query_id, truth, label),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) AS r FROM v) WHERE r = 1)
SELECT count(*)::BIGINT AS n_queries, count(*) FILTER (WHERE label = truth)::BIGINT AS n_correct,
       count(*) FILTER (WHERE label = truth) / count(*) AS accuracy FROM w
"""
