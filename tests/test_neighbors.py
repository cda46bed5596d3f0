import numpy as np
import pytest

from tessera.operators import neighbors as ops
from tessera.plans import neighbors as plans
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


def _train(spark, rows):
    return spark.createDataFrame(rows, "point_id long, x double, y double, label int")


def _queries(spark, rows):
    return spark.createDataFrame(rows, "query_id long, x double, y double")


def test_small_case_each_k(spark):
    train = _train(spark, [(0, 3.0, 0.0, 1), (1, 2.0, 2.0, 0), (2, 0.0, 4.0, 1)])
    q = _queries(spark, [(7, 0.0, 0.0)])
    expect = {1: 1, 2: 0, 3: 1}
    for k, label in expect.items():
        [row] = ops.knn_classify(q, train, k).collect()
        assert row.label == label


def _brute(train, queries, k):
    out = []
    for qid, qx, qy in queries:
        d = sorted((abs(qx - x) + abs(qy - y), pid, lab) for pid, x, y, lab in train)[:k]
        out += [(qid, i + 1, pid, dist, lab) for i, (dist, pid, lab) in enumerate(d)]
    return out


def test_matches_brute_force_with_repeats_and_ties(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.normal(0, 1, (400, 2)), 1)           # coarse grid: many ties and repeats
    far = [(1000 + i, 50.0 + i, -40.0, i % 2) for i in range(3)]
    train = [(i, float(a), float(b), int(i % 3)) for i, (a, b) in enumerate(pts)] + far
    train += [(2000 + i, 0.0, 0.0, 1) for i in range(10)]    # one coordinate repeated under many ids
    queries = [(i, float(a), float(b)) for i, (a, b) in enumerate(np.round(rng.normal(0, 2, (60, 2)), 1))]
    queries += [(999, 500.0, 500.0), (998, 0.0, 0.0)]
    got = spark_rows(ops.nearest_neighbors(_queries(spark, queries), _train(spark, train).repartition(5), 3))
    assert_rows_equal(got, _brute(train, queries, 3), rel=1e-12)


def test_fewer_training_rows_than_k(spark):
    got = spark_rows(ops.nearest_neighbors(_queries(spark, [(1, 0.0, 0.0)]),
                                           _train(spark, [(5, 1.0, 1.0, 0), (6, 1.0, 1.0, 1)]), 3))
    assert sorted(got) == [(1, 1, 5, 2.0, 0), (1, 2, 6, 2.0, 1)]


@pytest.mark.parametrize("query,sql", [
    ("nearest_neighbors", "NEAREST_NEIGHBORS_SQL"),
    ("knn_classify_job", "KNN_CLASSIFY_SQL"),
    ("knn_holdout_accuracy", "KNN_HOLDOUT_ACCURACY_SQL"),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_knn_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(getattr(plans, query)(spark, path)), duckdb_rows(getattr(plans, sql), path), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_label_purity_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.knn_neighbor_label_purity(spark, path)),
                      duckdb_rows(plans.KNN_LABEL_PURITY_SQL, path), rel=1e-12)


@pytest.mark.parametrize("shape", ["far point", "tight cluster"])
def test_uneven_data_does_not_multiply_candidates(spark, shape):
    rng = np.random.default_rng(5)
    pts = rng.uniform(0, 100, (6000, 2))
    if shape == "far point":
        pts[0] = (1e9, 1e9)
    else:
        pts[:3000] = 50 + rng.uniform(0, 1e-4, (3000, 2))
    train = [(i, float(a), float(b), 0) for i, (a, b) in enumerate(pts)]
    queries = [(i, x + 1e-7, y) for i, x, y, _ in train[1:6000:60]]
    sides = _queries(spark, queries), _train(spark, train)
    assert ops.candidate_pairs(*sides, 3).count() < 400 * len(queries)
    assert_rows_equal(spark_rows(ops.nearest_neighbors(*sides, 3)), _brute(train, queries, 3), rel=1e-12)
