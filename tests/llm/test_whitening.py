"""Whitened vectors against NumPy on small invented vectors."""

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, a string, n string, size string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "n", "s") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: a third are copies of one, others hold nulls or no finite numbers."""
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(20, 20))
    own = [(rng.normal(size=20) @ spread).astype(np.float32).tolist() for _ in range(200)]
    odd = [None, [], [None] * 20, [float("nan")] + [0.0] * 19, [float("inf")] * 20, [3e38] * 20]
    return list(enumerate(own + [own[0]] * 100)) + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, own[1]), (5, own[5])]


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_numpy(spark, vectors, by_copies):
    got = whitening.whiten(table(spark, vectors), by_copies=by_copies).toPandas()
    good = [(i, v) for i, v in vectors if i is None or i < 1000]
    x = np.floor(64 * np.array([v for _, v in good], dtype=float)).astype(np.int64) + 1_000_000
    fit = x if by_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 16 * len(good) and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    ids = np.array([-1 if i is None else i for i, _ in good])
    got["vec_id"] = got["vec_id"].fillna(-1).astype(int)
    deviation = ((n * x - total) ** 2).sum(axis=1)
    for c, rows in got.groupby("component"):
        rows = rows.sort_values(["vec_id"])
        order = np.argsort(ids, kind="stable")
        assert rows["vec_id"].tolist() == ids[order].tolist() and rows["deviation"].tolist() == deviation[order].tolist()
        want = (x - total / n)[order] @ vector[:, -c] / np.sqrt(value[-c])
        assert min(np.abs(rows["whitened"] - s * want).max() for s in (1, -1)) < 1e-8
        assert np.allclose(rows["explained"], value[-c] / value.sum(), rtol=1e-9)


def test_degenerate_tables(spark):
    """No rows, a single vector, vectors on a line, and vectors of two lengths."""
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(6)]
    got = whitening.whiten(table(spark, line + [(10 + i, [float(i * i), float(i)]) for i in range(5)])).toPandas()
    assert got[got["vec_id"] < 10]["component"].tolist() == [1] * 6 and set(got[got["vec_id"] < 10]["n"]) == {6}
    assert (got["vec_id"] >= 10).sum() == 10 and set(got[got["vec_id"] >= 10]["n"]) == {5}


def test_deviations_beyond_64_bits_are_null(spark):
    got = whitening.whiten(table(spark, [(i, [1e9 * i, float(i % 2)]) for i in range(4)])).toPandas()
    assert got["deviation"].isna().all() and got["identity_error"].max() < 1e-6
