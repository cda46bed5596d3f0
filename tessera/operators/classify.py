"""Class-weighted logistic regression, scoring with a saved model, and evaluation reports."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage


def complete_rows(df: DataFrame, cols: list[str], key: str | None = None) -> DataFrame:
    """Rows where every column of ``cols`` is set; with ``key``, one row per key (copies of a
    key are identical, so any one is kept)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    kept = df.filter(cond)
    return kept.dropDuplicates([key]) if key else kept


def feature_array(cols: list[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def merged_rows(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """``features..., label, n``: equal training rows merged into one, with their number."""
    return train.groupBy(*features, label).agg(F.count(F.lit(1)).alias("__n"))


def fit_weighted_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0,
                          max_iter: int = 1000, tol: float = 1e-12) -> PipelineModel:
    """Minimise sum_i w_i logloss_i + ||beta||^2 / (2C) with balanced class weights n / (k x n_c).

    Spark's objective is (1/sum w) sum w_i logloss_i + reg/2 ||beta||^2, so reg = 1/(C sum w).
    Features are not standardised in the penalty and the intercept is not penalised.

    Every step of the fit reads all rows, so equal rows are merged first and stored: whole-numbered
    measures leave few of them, however many there were.
    """
    merged = cut_lineage(merged_rows(train, features, label))
    counts = {r[0]: r[1] for r in merged.groupBy(label).agg(F.sum("__n")).collect()}
    n = sum(counts.values())
    weight = F.create_map(*[x for k, m in counts.items() for x in (F.lit(k), F.lit(n / (len(counts) * m)))])[F.col(label)]
    data = merged.withColumn("__w", weight * F.col("__n")).withColumn("__label", F.col(label).cast("double"))
    # The balanced weights of all rows add up to their number.
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", weightCol="__w",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    assembler = VectorAssembler(inputCols=features, outputCol="__features")
    return Pipeline(stages=[assembler, lr]).fit(data)


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    assembler, lr = model.stages[0], model.stages[-1]
    terms = [("intercept", float(lr.intercept))]
    terms += [(name, float(v)) for name, v in zip(assembler.getInputCols(), lr.coefficients.toArray())]
    return terms


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame(coefficients(model), "term string, coefficient double")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (of class 1) and ``prediction`` (1 when probability > 0.5).

    The fitted coefficients are applied by name as a plain column expression, which stays in
    generated code and propagates nulls: a row with a missing feature gets null outputs.
    """
    terms = coefficients(model)
    margin = F.lit(terms[0][1])
    for name, v in terms[1:]:
        margin = margin + F.lit(v) * F.col(name).cast("double")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return df.withColumn("probability", prob).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).when(F.col("probability").isNotNull(), 0))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classification_report(scored: DataFrame, label: str, prediction: str, classes: tuple = (0, 1)) -> DataFrame:
    """``row, precision, recall, f1, support``: per class, macro and weighted means, accuracy.

    ``classes`` get a row each even if no row has them.

    Everything is derived from the confusion counts (one row per (label, prediction) pair),
    so the rows themselves are touched by a single aggregation.  A ratio with a zero
    denominator is 0.
    """
    spark = scored.sparkSession
    confusion = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).count().collect()
    classes = sorted(set(classes) | {r.y for r in confusion} | {r.p for r in confusion})
    total = sum(r["count"] for r in confusion)

    def ratio(a, b):
        return a / b if b else 0.0

    rows, per = [], []
    for c in classes:
        tp = sum(r["count"] for r in confusion if r.y == c and r.p == c)
        support = sum(r["count"] for r in confusion if r.y == c)
        predicted = sum(r["count"] for r in confusion if r.p == c)
        p, rc = ratio(tp, predicted), ratio(tp, support)
        f1 = ratio(2 * p * rc, p + rc)
        per.append((p, rc, f1, support))
        rows.append((str(c), p, rc, f1, support))
    k = len(per)
    if k:
        rows.append(("macro avg", sum(x[0] for x in per) / k, sum(x[1] for x in per) / k,
                     sum(x[2] for x in per) / k, total))
        rows.append(("weighted avg", ratio(sum(x[0] * x[3] for x in per), total),
                     ratio(sum(x[1] * x[3] for x in per), total), ratio(sum(x[2] * x[3] for x in per), total), total))
    correct = sum(r["count"] for r in confusion if r.y == r.p)
    rows.append(("accuracy", None, None, ratio(correct, total), total))
    return spark.createDataFrame(rows, "row string, precision double, recall double, f1 double, support bigint")


def worst_errors(scored: DataFrame, label: str, key: str, n: int = 10) -> DataFrame:
    """``position, key, label, probability, error``: largest |probability - label|, ties by key."""
    errs = scored.filter(F.col("probability").isNotNull()).withColumn(
        "error", F.abs(F.col("probability") - F.col(label).cast("double")))
    best = errs.orderBy(F.col("error").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("error").desc(), F.col(key).asc())
    return best.select(F.row_number().over(order).alias("position"), key, label, "probability", "error")


def threshold_table(scored: DataFrame, label: str, thresholds: list[float]) -> DataFrame:
    """``threshold, conversions, predicted, hits, precision, recall``: what each probability threshold
    catches of the rows with ``label`` 1.  A ratio with a zero denominator is 0.

    All thresholds are counted in one pass over the rows."""
    yes = F.col(label) == 1
    above = [F.col("probability") > t for t in thresholds]
    sums = scored.agg(F.count_if(yes).alias("conversions"), F.array(*map(F.count_if, above)).alias("predicted"),
                      F.array(*[F.count_if(a & yes) for a in above]).alias("hits"))
    rows = sums.select("conversions", F.inline(F.arrays_zip(F.array(*map(F.lit, thresholds)).alias("threshold"), "predicted", "hits")))
    share = lambda of: F.when(F.col(of) > 0, F.col("hits") / F.col(of)).otherwise(0.0)
    return rows.select("threshold", "conversions", "predicted", "hits", share("predicted").alias("precision"),
                       share("conversions").alias("recall"))
