"""Conversion-model queries over ``site_visits`` (visit_id, visited_at, age, new_user,
total_pages_visited, converted).

Model rows are visits whose four measures are all set, one per ``visit_id`` (a visit sent twice
has identical copies).  Odd ages are kept.  Features are matched by name, in the order below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify, profile, sampling
from tessera.runtime import fresh_path
from tessera.sources.tables import read_table

FEATURES = ["age", "new_user", "total_pages_visited"]
LABEL = "converted"
KEY = "visit_id"
SPLIT_SEED = 555
TEST_FRACTION = 0.3


def visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_visits")


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return classify.complete_rows(visits(spark, folder), FEATURES + [LABEL], KEY)


def visits_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``visit_id``, as stored."""
    return read_table(spark, folder, "site_visits").orderBy("visit_id").limit(n)


def visits_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(visits(spark, folder), LABEL)


def visits_table_info(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_info(visits(spark, folder))


def visits_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(visits(spark, folder), FEATURES + [LABEL])


def visits_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``visit_id, features, label``: the model inputs as an array of doubles."""
    return model_rows(spark, folder).select(
        KEY, classify.feature_array(FEATURES).alias("features"), F.col(LABEL).cast("double").alias("label"))


def visits_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """``visit_id, converted, split``: exact 70/30 split keeping class shares, seed 555."""
    rows = model_rows(spark, folder).select(KEY, LABEL)
    return sampling.stratified_split(rows, LABEL, KEY, TEST_FRACTION, SPLIT_SEED)


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """``split, n, positives`` of the stratified split."""
    return visits_stratified_split(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL)).cast("long").alias("positives"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report for the rule 'converted when 13 or more pages were visited' on all model rows."""
    rule = model_rows(spark, folder).withColumn(
        "prediction", F.when(F.col("total_pages_visited") >= 13, 1).otherwise(0))
    return classify.classification_report(rule, LABEL, "prediction")


def fit_conversion_model(spark: SparkSession, folder: str):
    """The class-weighted logistic model fitted on all model rows."""
    return classify.fit_weighted_logistic(model_rows(spark, folder), FEATURES, LABEL)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """``term, coefficient`` of the weighted fit on all model rows."""
    return classify.coefficient_table(spark, fit_conversion_model(spark, folder))


def train_and_save_conversion_model(spark: SparkSession, folder: str, model_path: str | None = None) -> str:
    path = model_path or fresh_path(spark, "conversion-model")
    return classify.save_model(fit_conversion_model(spark, folder), path)


def score_visits(spark: SparkSession, visits_df: DataFrame, model_path: str) -> DataFrame:
    """``visit_id, probability, prediction`` for one record or a whole table of visits."""
    model = classify.load_model(model_path)
    return classify.score(model, visits_df).select(KEY, "probability", F.col("prediction").cast("int"))


def conversion_batch_scoring_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every visit (repeats kept) with the saved model; fits and saves it first when no
    model folder is given."""
    path = model_path or train_and_save_conversion_model(spark, folder)
    return score_visits(spark, visits(spark, folder), path)


def conversion_worst_errors(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The ten model rows with the largest |probability - converted|."""
    path = model_path or train_and_save_conversion_model(spark, folder)
    scored = classify.score(classify.load_model(path), model_rows(spark, folder))
    return classify.worst_errors(scored, LABEL, KEY)


def conversion_train_job(spark: SparkSession, folder: str, model_path: str | None = None,
                         reports: dict | None = None) -> DataFrame:
    """Profile, split 70/30 by class, fit on train, save, and report on the test rows.

    When ``reports`` is a dict it receives the class counts, column info and summary
    statistics as DataFrames, and the saved model's path.
    """
    if reports is not None:
        reports["value_counts"] = visits_value_counts(spark, folder)
        reports["table_info"] = visits_table_info(spark, folder)
        reports["describe"] = visits_describe(spark, folder)
    rows = model_rows(spark, folder)
    split = sampling.stratified_split(rows, LABEL, KEY, TEST_FRACTION, SPLIT_SEED)
    model = classify.fit_weighted_logistic(split.filter(F.col("split") == "train"), FEATURES, LABEL)
    path = classify.save_model(model, model_path or fresh_path(spark, "conversion-model"))
    if reports is not None:
        reports["model_path"] = path
    test = classify.score(classify.load_model(path), split.filter(F.col("split") == "test"))
    return classify.classification_report(test, LABEL, "prediction")


def conversion_threshold_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """What the thresholds 0.05, 0.10, ..., 0.95 would catch and miss among all model rows, as scored by
    the saved model; it is fitted and saved first when no model folder is given."""
    path = model_path or train_and_save_conversion_model(spark, folder)
    scored = classify.score(classify.load_model(path), model_rows(spark, folder))
    return classify.threshold_table(scored, LABEL, [i / 20 for i in range(1, 20)])


MODEL_ROWS_SQL = """
SELECT DISTINCT visit_id, age, new_user, total_pages_visited, converted FROM site_visits
WHERE age IS NOT NULL AND new_user IS NOT NULL AND total_pages_visited IS NOT NULL AND converted IS NOT NULL
"""

VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, converted) AS INTEGER) AS position, converted,
       count(*)::BIGINT AS n
FROM site_visits WHERE converted IS NOT NULL GROUP BY converted
"""

TABLE_INFO_SQL = """
SELECT 'visit_id' AS "column", 'bigint' AS type, count(visit_id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM site_visits
UNION ALL SELECT 'visited_at', 'timestamp', count(visited_at), count(*) FROM site_visits
UNION ALL SELECT 'age', 'int', count(age), count(*) FROM site_visits
UNION ALL SELECT 'new_user', 'int', count(new_user), count(*) FROM site_visits
UNION ALL SELECT 'total_pages_visited', 'int', count(total_pages_visited), count(*) FROM site_visits
UNION ALL SELECT 'converted', 'int', count(converted), count(*) FROM site_visits
"""

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS median,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM site_visits"""
    for c in FEATURES + [LABEL]
)

FEATURE_VECTORS_SQL = f"""
SELECT visit_id, [age::DOUBLE, new_user::DOUBLE, total_pages_visited::DOUBLE] AS features,
       converted::DOUBLE AS label
FROM ({MODEL_ROWS_SQL})
"""

SPLIT_BALANCE_SQL = f"""
WITH c AS (SELECT converted AS label, count(*) AS n_c FROM ({MODEL_ROWS_SQL}) GROUP BY converted),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.3 * sum(n_c)) AS BIGINT) AS test FROM c),
q AS (SELECT label, n_c, (test * n_c) // n AS base, (test * n_c) % n AS rem, test FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, test - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT label, n_c, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS k FROM r)
SELECT 'test' AS split, sum(k)::BIGINT AS n, sum(CASE WHEN label = 1 THEN k ELSE 0 END)::BIGINT AS positives FROM quota
UNION ALL
SELECT 'train', sum(n_c - k)::BIGINT, sum(CASE WHEN label = 1 THEN n_c - k ELSE 0 END)::BIGINT FROM quota
"""

RULE_REPORT_SQL = f"""
WITH s AS (SELECT converted AS y, CASE WHEN total_pages_visited >= 13 THEN 1 ELSE 0 END AS p FROM ({MODEL_ROWS_SQL})),
cls AS (SELECT y AS c FROM s UNION SELECT p FROM s),
per AS (
    SELECT c, count(*) FILTER (WHERE y = c AND p = c) AS tp, count(*) FILTER (WHERE y = c) AS support,
           count(*) FILTER (WHERE p = c) AS predicted
    FROM cls, s GROUP BY c
),
m AS (
    SELECT c, support,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM per
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = p) AS correct FROM s)
SELECT CAST(c AS VARCHAR) AS "row", precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM tot), sum(recall * support) / (SELECT n FROM tot),
                 sum(f1 * support) / (SELECT n FROM tot), (SELECT n FROM tot)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / n, n::BIGINT FROM tot
"""

VISITS_PREVIEW_SQL = "SELECT * FROM site_visits ORDER BY visit_id LIMIT 5"
