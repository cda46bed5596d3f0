import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import classify, sampling
from tessera.plans import visits as plans
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


@pytest.mark.parametrize("query,sql", [
    ("visits_value_counts", "VALUE_COUNTS_SQL"),
    ("visits_table_info", "TABLE_INFO_SQL"),
    ("visits_describe", "DESCRIBE_SQL"),
    ("visits_feature_vectors", "FEATURE_VECTORS_SQL"),
    ("split_balance", "SPLIT_BALANCE_SQL"),
    ("classification_report", "RULE_REPORT_SQL"),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_visit_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(getattr(plans, query)(spark, path)), duckdb_rows(getattr(plans, sql), path))


def test_quotas():
    assert sampling.stratified_quotas({0: 80, 1: 20}, 0.3) == {0: 24, 1: 6}
    assert sampling.stratified_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert sum(sampling.stratified_quotas({0: 7, 1: 3}, 0.3).values()) == 3


def test_stratified_split_exact_and_repeatable(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = sampling.stratified_split(df.repartition(3), "y", "k", 0.3, 555)
    b = sampling.stratified_split(df.repartition(5), "y", "k", 0.3, 555)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    quotas = sampling.stratified_quotas({0: 857, 1: 143}, 0.3)
    test = a.filter("split = 'test'").groupBy("y").count().collect()
    assert {r.y: r["count"] for r in test} == quotas
    c = sampling.stratified_split(df, "y", "k", 0.3, 556)
    assert sorted(spark_rows(c)) != sorted(spark_rows(a))


def test_report_small_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 0)], "y int, p int")
    rows = {r.row: r for r in classify.classification_report(df, "y", "p").collect()}
    assert rows["accuracy"].f1 == pytest.approx(0.6) and rows["accuracy"].precision is None
    assert rows["0"].precision == pytest.approx(2 / 3) and rows["0"].recall == pytest.approx(2 / 3)
    assert rows["1"].f1 == pytest.approx(0.5) and rows["1"].support == 2
    assert rows["weighted avg"].support == 5


def _newton(x, y, w, c=1.0, iters=100):
    """Independent solution of sum w logloss + ||beta||^2 / (2C), intercept unpenalised."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen @ beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_weighted_logistic_matches_newton(spark):
    rng = np.random.default_rng(7)
    n = 300
    age = rng.integers(17, 60, n)
    new = rng.integers(0, 2, n)
    pages = rng.integers(1, 25, n)
    margin = -6 + 0.02 * age - 1.0 * new + 0.35 * pages
    y = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(int)
    rows = [(int(i), int(a), int(b), int(c), int(d)) for i, a, b, c, d in zip(range(n), age, new, pages, y)]
    df = spark.createDataFrame(rows, "visit_id long, age int, new_user int, total_pages_visited int, converted int")
    model = classify.fit_weighted_logistic(df, plans.FEATURES, plans.LABEL)
    got = np.array([v for _, v in classify.coefficients(model)])
    counts = np.bincount(y)
    w = (n / (2 * counts))[y]
    expect = _newton(np.column_stack([age, new, pages]).astype(float), y, w)
    assert np.allclose(got, expect, atol=1e-5, rtol=1e-5)


def test_training_job_and_reload(spark, sf, tmp_path):
    reports = {}
    report = {r.row: r for r in plans.conversion_train_job(spark, sf, str(tmp_path / "m"), reports).collect()}
    balance = {r.split: r for r in plans.split_balance(spark, sf).collect()}
    assert report["macro avg"].support == balance["test"].n
    assert report["1"].support == balance["test"].positives
    assert report["0"].recall >= 0.7 and report["1"].recall >= 0.7
    assert reports["describe"].count() == 4
    first = spark_rows(plans.conversion_batch_scoring_job(spark, sf, reports["model_path"]))
    again = spark_rows(plans.score_visits(spark, plans.visits(spark, sf), reports["model_path"]))
    assert_rows_equal(first, again, rel=1e-12)


def test_batch_scoring_covers_every_row(spark, odd):
    scored = plans.conversion_batch_scoring_job(spark, odd)
    assert scored.count() == plans.visits(spark, odd).count()
    nulls = scored.filter("probability IS NULL").count()
    incomplete = plans.visits(spark, odd).filter(
        "age IS NULL OR new_user IS NULL OR total_pages_visited IS NULL").count()
    assert nulls == incomplete
    worst = plans.conversion_worst_errors(spark, odd).collect()
    assert [r.position for r in worst] == list(range(1, 11))
    assert all(a.error >= b.error for a, b in zip(worst, worst[1:]))


def _model_rows_numpy(folder):
    rows = duckdb_rows(plans.MODEL_ROWS_SQL, folder)
    ids = np.array([r[0] for r in rows])
    x = np.array([[r[1], r[2], r[3]] for r in rows], dtype=float)
    y = np.array([r[4] for r in rows], dtype=float)
    return ids, x, y


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_coefficients_and_errors_match_numpy_on_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    ids, x, y = _model_rows_numpy(path)
    counts = np.bincount(y.astype(int))
    w = (len(y) / (2 * counts))[y.astype(int)]
    beta = _newton(x, y, w)
    got = dict(spark_rows(plans.logistic_coefficients(spark, path)))
    assert np.allclose([got["intercept"], got["age"], got["new_user"], got["total_pages_visited"]], beta,
                       rtol=1e-4, atol=1e-5)
    model = str(request.getfixturevalue("tmp_path") / "m")
    plans.train_and_save_conversion_model(spark, path, model)
    p = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    err = np.abs(p - y)
    order = sorted(range(len(ids)), key=lambda i: (-err[i], ids[i]))[:10]
    worst = plans.conversion_worst_errors(spark, path, model).orderBy("position").collect()
    assert [r.visit_id for r in worst] == [int(ids[i]) for i in order]
    assert np.allclose([r.error for r in worst], err[order], atol=1e-6)


def test_absent_classes_and_empty_tables(spark):
    from tessera.operators.classify import classification_report
    from tessera.operators.sampling import stratified_split

    rows = {r["row"]: r for r in classification_report(spark.createDataFrame([(0, 0)], "y int, p int"), "y", "p").collect()}
    assert (rows["1"]["precision"], rows["1"]["support"]) == (0.0, 0)
    empty = spark.createDataFrame([], "id long, y int")
    assert stratified_split(empty, "y", "id").columns == ["id", "y", "split"]
    assert stratified_split(empty, "y", "id").count() == 0


def test_the_fit_reads_merged_rows(spark, sf):
    """Every distinct row enters the fit once, and no training row is lost."""
    rows = plans.model_rows(spark, sf)
    merged = classify.merged_rows(rows, plans.FEATURES, plans.LABEL).collect()
    assert sum(r["__n"] for r in merged) == rows.count()
    assert len(merged) == rows.select(*plans.FEATURES, plans.LABEL).distinct().count()
