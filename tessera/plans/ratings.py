"""Rating-table queries over ``ratings`` (user_id, movie_id, rating, rated_at) and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import ratings as ops
from tessera.sources.tables import read_table


def valid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = ops.split_valid(read_table(spark, folder, "ratings"))
    return valid


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ratings row, repeats kept."""
    return valid_ratings(spark, folder).select("user_id", "movie_id", "rating", "rated_at")


def rejected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    _, invalid = ops.split_valid(read_table(spark, folder, "ratings"))
    return invalid


def ratings_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, movie_id, line``: header-less 'user,movie,rating' lines of all rows."""
    return ops.csv_lines(read_table(spark, folder, "ratings"))


def top_rated_for_user(spark: SparkSession, folder: str, user: int = 100) -> DataFrame:
    return ops.top_rated_for_user(valid_ratings(spark, folder), read_table(spark, folder, "movies"), user)


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.movie_summary(valid_ratings(spark, folder), read_table(spark, folder, "movies"))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.genre_summary(valid_ratings(spark, folder), read_table(spark, folder, "movies"))


def movie_title_year(spark: SparkSession, folder: str) -> DataFrame:
    """``movie_id, title, year, n_movies``: each movie's year and how many movies share it."""
    return ops.title_years(read_table(spark, folder, "movies"))


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``month, n_ratings, avg_rating`` of the valid, timestamped ratings."""
    return ops.ratings_by_month(valid_ratings(spark, folder))


def genre_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """``genre, rating, n``: how the valid ratings of each genre spread over the half stars."""
    return ops.genre_distribution(valid_ratings(spark, folder), read_table(spark, folder, "movies"))


def approx_movie_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_median(valid_ratings(spark, folder))


def prediction_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.movie_mean_error(valid_ratings(spark, folder))


def ratings_random_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 1234) -> DataFrame:
    """Valid rows with ``split`` 'train' or 'test', from a hash of the four values and seed."""
    valid = clean_ratings(spark, folder)
    return ops.random_split(valid, [1.0 - test, test], ["train", "test"], seed,
                            ["user_id", "movie_id", "rating", "rated_at"])


VALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

CLEAN_RATINGS_SQL = VALID_RATINGS_SQL

REJECTED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM ratings
WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

RATINGS_CSV_LINES_SQL = """
SELECT user_id, movie_id,
       CAST(user_id AS VARCHAR) || ',' || CAST(movie_id AS VARCHAR) || ',' || COALESCE(CAST(rating AS VARCHAR), '') AS line
FROM ratings
"""

TOP_RATED_FOR_USER_SQL = f"""
WITH mine AS (SELECT r.movie_id, m.title, r.rating FROM ({VALID_RATINGS_SQL}) r
              JOIN movies m ON m.movie_id = r.movie_id WHERE r.user_id = 100)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, movie_id) AS INTEGER) AS position, movie_id, title, rating
FROM mine ORDER BY rating DESC, movie_id LIMIT 10
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT m.movie_id, m.title, count(r.rating)::BIGINT AS n_ratings, avg(r.rating::DOUBLE) AS avg_rating
FROM movies m LEFT JOIN ({VALID_RATINGS_SQL}) r ON r.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""

RATING_STATS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id
"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH genres AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
                WHERE genres IS NOT NULL)
SELECT g.genre, count(DISTINCT r.movie_id)::BIGINT AS n_movies, count(*)::BIGINT AS n_ratings,
       avg(r.rating::DOUBLE) AS avg_rating
FROM ({VALID_RATINGS_SQL}) r JOIN genres g ON g.movie_id = r.movie_id
GROUP BY g.genre
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', rated_at) AS month, count(*)::BIGINT AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM ({VALID_RATINGS_SQL}) WHERE rated_at IS NOT NULL GROUP BY 1
"""

GENRE_RATING_DISTRIBUTION_SQL = f"""
WITH genres AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
                WHERE genres IS NOT NULL)
SELECT g.genre, r.rating, count(*)::BIGINT AS n
FROM ({VALID_RATINGS_SQL}) r JOIN genres g ON g.movie_id = r.movie_id
GROUP BY g.genre, r.rating
"""

PREDICTION_ERROR_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
m AS (SELECT movie_id, avg(rating::DOUBLE) AS mean FROM v GROUP BY movie_id),
e AS (SELECT (v.rating - m.mean) * (v.rating - m.mean) AS se FROM v JOIN m USING (movie_id))
SELECT count(*)::BIGINT AS n, avg(se) AS mse, sqrt(avg(se)) AS rmse FROM e
"""

MOVIE_TITLE_YEAR_SQL = """
WITH y AS (SELECT movie_id, title, TRY_CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1), '') AS INTEGER) AS year
           FROM movies)
SELECT *, count(*) OVER (PARTITION BY year)::BIGINT AS n_movies FROM y
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""


def movie_charts_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``month, position, movie_id, title, n_users, previous``: each month's ten most rated movies."""
    return ops.monthly_charts(valid_ratings(spark, folder), read_table(spark, folder, "movies"), n)


MOVIE_CHARTS_SQL = f"""
WITH c AS (SELECT date_trunc('month', rated_at)::DATE AS month, movie_id, count(DISTINCT user_id)::BIGINT AS n_users
           FROM ({VALID_RATINGS_SQL}) WHERE rated_at IS NOT NULL GROUP BY ALL),
p AS (SELECT *, (row_number() OVER (PARTITION BY month ORDER BY n_users DESC, movie_id))::INTEGER AS position FROM c)
SELECT p.month, p.position, p.movie_id, title, p.n_users, b.position AS previous
FROM p LEFT JOIN p b ON b.movie_id = p.movie_id AND b.month = p.month - INTERVAL 1 MONTH
LEFT JOIN movies m ON m.movie_id = p.movie_id WHERE p.position <= 10
"""
