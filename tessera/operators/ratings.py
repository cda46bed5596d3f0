"""Explicit ratings: validation, text export and per-movie / per-genre summaries.

A rating is valid when it is not null and one of 0.5, 1.0, ..., 5.0.  Repeated rows and later
re-ratings of one (user, movie) pair stay separate rows everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import choose_split, unit_hash

# The allowed rating values: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_valid_rating(rating: str = "rating") -> Column:
    return F.col(rating).isNotNull() & F.col(rating).isin(VALID_RATINGS)


def split_valid(ratings: DataFrame, rating: str = "rating") -> tuple[DataFrame, DataFrame]:
    """Valid rows unchanged, and invalid rows with a ``reason`` ('null_rating', 'out_of_range')."""
    valid = ratings.filter(is_valid_rating(rating))
    invalid = ratings.filter(~is_valid_rating(rating) | F.col(rating).isNull()).withColumn(
        "reason", F.when(F.col(rating).isNull(), "null_rating").otherwise("out_of_range"))
    return valid, invalid


def csv_lines(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, line`` with line 'user,movie,rating'; a null rating leaves the
    last field empty.  Floats print as the shortest decimal that reads back the same."""
    rating_text = F.coalesce(F.col("rating").cast("string"), F.lit(""))
    return ratings.select(
        "user_id", "movie_id",
        F.concat_ws(",", F.col("user_id").cast("string"), F.col("movie_id").cast("string"), rating_text).alias("line"),
    )


def top_rated_for_user(ratings: DataFrame, movies: DataFrame, user: int, n: int = 10) -> DataFrame:
    """``position, movie_id, title, rating``: one user's best ratings, ties by movie id.

    The user filter reaches the parquet scan, so only that user's row groups are read."""
    mine = ratings.filter(F.col("user_id") == F.lit(user)).select("movie_id", "rating")
    joined = mine.join(movies.select("movie_id", "title"), "movie_id", "inner")
    best = joined.orderBy(F.col("rating").desc(), F.col("movie_id").asc()).limit(n)
    order = Window.orderBy(F.col("rating").desc(), F.col("movie_id").asc())
    return best.select(F.row_number().over(order).alias("position"), "movie_id", "title", "rating")


def per_movie_stats(valid: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, sum_rating``; partial sums are combined map-side, so a movie with
    a large share of all ratings is not a hot reducer."""
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("sum_rating"))


def movie_summary(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """``movie_id, title, n_ratings, avg_rating`` for every movie, rated or not."""
    stats = per_movie_stats(valid)
    return movies.select("movie_id", "title").join(stats, "movie_id", "left").select(
        "movie_id", "title",
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
    )


def genre_summary(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n_movies, n_ratings, avg_rating`` over genres split at '|'.

    Ratings are first reduced to one row per movie, so the genre explode multiplies the
    movie table, never the ratings."""
    stats = per_movie_stats(valid)
    genres = movies.select(
        "movie_id", F.explode(F.array_distinct(F.split(F.col("genres"), "\\|", -1))).alias("genre"))
    return stats.join(genres, "movie_id", "inner").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").cast("long").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


def ratings_by_month(valid: DataFrame, time: str = "rated_at") -> DataFrame:
    """``month, n_ratings, avg_rating``: valid ratings per calendar month of their own
    timestamp, so a late row counts in the month it names; rows without a time are left out."""
    dated = valid.filter(F.col(time).isNotNull()).withColumn("month", F.date_trunc("month", F.col(time)))
    return dated.groupBy("month").agg(F.count(F.lit(1)).alias("n_ratings"),
                                      F.avg(F.col("rating").cast("double")).alias("avg_rating"))


def genre_distribution(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, rating, n``: valid ratings per genre and half-star value.  Ratings are counted
    per (movie, value) first, so the genre explode multiplies that small table only."""
    per_value = valid.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    genres = movies.select(
        "movie_id", F.explode(F.array_distinct(F.split(F.col("genres"), "\\|", -1))).alias("genre"))
    return per_value.join(genres, "movie_id").groupBy("genre", "rating").agg(F.sum("n").cast("long").alias("n"))


def approx_median(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``movie_id, n_ratings, median``: a rating value whose rank is within n/accuracy of n/2.

    The quantile summaries merge map-side like any partial aggregate."""
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median"),
    )


def movie_mean_error(valid: DataFrame) -> DataFrame:
    """``n, mse, rmse`` when each rating is predicted by its movie's mean rating.

    The squared error around a movie's mean is that movie's population variance times its
    count, so one aggregation gives the answer without joining means back to rows."""
    per_movie = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(F.col("rating").cast("double")).alias("v"))
    total = per_movie.agg(F.sum("n").cast("long").alias("n"), F.sum(F.col("v") * F.col("n")).alias("sse"))
    return total.select("n", (F.col("sse") / F.col("n")).alias("mse")).select(
        "n", "mse", F.sqrt("mse").alias("rmse"))


def random_split(df: DataFrame, weights: list[float], names: list[str], seed: int,
                 key: list[str] | None = None, split: str = "split") -> DataFrame:
    """Adds ``split``: a side chosen from a hash of the ``key`` columns (all by default) and
    the seed, so identical rows share a side and partitioning does not matter."""
    cols = key or df.columns
    return df.withColumn(split, choose_split(unit_hash(seed, *cols), weights, names))


def title_years(movies: DataFrame) -> DataFrame:
    """``movie_id, title, year, n_movies``: the year in the bracket that ends the title, and the
    number of movies of that year (those without one are counted together).

    Only four-digit years exist, so the table of counts is small enough to broadcast."""
    year = F.nullif(F.regexp_extract("title", r"\(([0-9]{4})\) *\z", 1), F.lit("")).cast("int")
    rows = movies.select("movie_id", "title", year.alias("year"))
    counts = rows.groupBy(F.col("year").alias("y")).agg(F.count(F.lit(1)).alias("n_movies"))
    return rows.join(F.broadcast(counts), F.col("year").eqNullSafe(F.col("y"))).drop("y")


def monthly_charts(valid: DataFrame, movies: DataFrame, n: int = 10, time: str = "rated_at") -> DataFrame:
    """``month, position, movie_id, title, n_users, previous``: the ``n`` movies that most users rated in
    each month, ties by the smaller id, with their place among all movies of the month before.

    A user counts once for a movie and month.  Only one row per month and movie is ever ranked."""
    month = F.trunc(F.col(time), "month").alias("month")
    users = valid.filter(F.col(time).isNotNull()).select(month, "movie_id", "user_id").distinct()
    counts = users.groupBy("month", "movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    place = Window.partitionBy("month").orderBy(F.col("n_users").desc(), "movie_id")
    earlier = Window.partitionBy("movie_id").orderBy("month")
    placed = counts.withColumn("position", F.row_number().over(place))
    follows = F.add_months(F.lag("month").over(earlier), 1) == F.col("month")
    top = placed.withColumn("previous", F.when(follows, F.lag("position").over(earlier))).filter(F.col("position") <= n)
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "month", "position", "movie_id", "title", "n_users", "previous")
