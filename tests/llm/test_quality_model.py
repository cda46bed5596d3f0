"""The quality model on made-up texts of two kinds, and on labelled documents it hasn't learned from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import quality_model, queries

SCHEMA = "doc_id long, text string, label string, stats string, fold string"


def prose(rng, n):
    return " ".join(rng.choice("the a house tree walks slowly under green hills and rivers".split()) for _ in range(n)).capitalize() + "."


def noise(rng, n):
    return " ".join("".join(rng.choice("#$%&|<>XYZ19") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(5, 200)) if i % 2 else noise(rng, rng.randint(5, 200)) for i in range(400)]
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [
        (400, None, None, None, None), (401, "", "", "", ""), (402, " \n", "", "", ""), (403, prose(rng, 60_000), "", "", ""),
        (None, prose(rng, 50), "", "", ""), (1, texts[1], "", "", "")]


def test_tells_texts_apart_that_it_has_not_seen(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(200)] + [(3, 1, "x"), (5, None, "x"), (None, 1, "x"), (999, 0, "x")],
                                   "doc_id long, label int, text string")
    got = [tuple(r) for r in quality_model.score(docs, labels).collect()]
    assert len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    by_id = dict(got)
    assert min(by_id[i] for i in range(201, 400, 2)) > 0.5 > max(by_id[i] for i in range(200, 400, 2))
    assert by_id[400] == by_id[401] == by_id[402] and by_id[403] > 0.8
    assert sorted(map(str, got)) == sorted(map(str, (tuple(r) for r in quality_model.score(docs.repartition(7), labels).collect())))


def test_sums_do_not_depend_on_batches():
    """Equations and scores are the same to the last digit, however the rows are cut."""
    stats = np.random.default_rng(2).normal(size=(1000, 18))
    waves = quality_model.Waves(np.zeros(18), np.ones(18))
    x = waves(stats)
    parts = [waves(part) for part in np.array_split(stats, 37)]
    assert np.array_equal(x.T @ x, sum(p.T @ p for p in parts))
    final = quality_model.solve(np.column_stack((x.T @ x, x.T @ (stats[:, 0] > 0))))
    assert np.array_equal(x @ final, np.concatenate([p @ final for p in parts]))


def test_few_labels(spark, rows):
    docs, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "doc_id long, label int")
    assert {r["score"] for r in quality_model.score(docs, none).collect()} == {0.5}
    one_kind = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, label int")
    assert min(r["score"] for r in quality_model.score(docs, one_kind).collect()) > 0.9
    assert quality_model.score(spark.createDataFrame([], SCHEMA), one_kind).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    """A text's statistics are the same alone and among others."""
    rng = random.Random(4)
    texts = [prose(rng, 30), "", None, noise(rng, 30), "Ünï cödé 12, (a)\nb", "x"]
    together = quality_model.statistics(pa.array(texts, pa.string()))
    assert np.allclose(together, np.concatenate([quality_model.statistics(pa.array([t], pa.string())) for t in texts]))
    assert not together[1:3].any()


def test_held_out_documents(spark, data_root):
    """At least 95% of held-out documents of either label are told right."""
    folder = f"{data_root}/sf0.1"
    scored = queries.quality_scores(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    told = {r["quality"]: r["right"] for r in scored.join(labels, "doc_id").groupBy("quality").agg(
        {"*": "count", "predicted": "avg"}).selectExpr("quality", "if(quality = 1, `avg(predicted)`, 1 - `avg(predicted)`) as right").collect()}
    assert told[0] > 0.95 and told[1] > 0.95
