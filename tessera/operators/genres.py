"""Movies for every user by the genres the user likes, whether or not others have rated them.

How much a movie appeals to a user depends on its set of genres alone.  There are far fewer such sets
than movies, so each user is compared with the sets, and only the best sets are opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.recommend import dense_index
from tessera.runtime import cut_lineage

NO_GENRES = "(no genres listed)"
#: Users are dealt to at least so many groups; so many appeals are worked out at once within a group.
USER_GROUPS, APPEALS = 64, 2**21


def placed_movies(movies: DataFrame, scores: DataFrame) -> DataFrame:
    """``movie_id, title, genres, n_users, place``: movies with a genre, numbered within their set of
    genres by how many users scored them, ties by the smaller id."""
    genres = F.array_sort(F.array_except(F.split("genres", r"\|", -1), F.array(F.lit(""), F.lit(NO_GENRES))))
    users = scores.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    order = Window.partitionBy("genres").orderBy(F.col("n_users").desc(), "movie_id")
    return movies.select("movie_id", "title", genres.alias("genres")).filter(F.size("genres") > 0).join(
        users, "movie_id", "left").fillna(0, ["n_users"]).withColumn("place", F.row_number().over(order))


def _appeals(likings: np.ndarray, genres: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The mean liking over each set's genres for each user, rounded to 9 decimals, halves away from zero.  Set ``i`` has
    the genres up to ``ends[i]``, which are added one by one so that a result doesn't depend on the company it was found in."""
    starts = np.append(0, ends[:-1])
    sizes = ends - starts
    total = np.zeros((len(likings), len(sizes)))
    for k in range(sizes.max()):
        longer = np.flatnonzero(sizes > k)
        total[:, longer] += likings[:, genres[starts[longer] + k]]
    total /= sizes
    return np.copysign(np.floor(np.abs(total) * 1e9 + 0.5) / 1e9, total) + 0.0


def best_sets(scores: DataFrame, placed: DataFrame, n: int) -> DataFrame:
    """``user_id, s, appeal, places``: the sets of genres that hold each user's ``n`` best unseen movies, and how many of
    their first movies to look at.

    Groups of users meet the table of sets.  Sets are ordered by appeal and by their first movie.  Each set puts its first
    movie ahead of all later sets, unless the user has seen that one, so the first ``n`` sets and one more for each first
    movie seen are enough.  So are the sets down to the appeal at which ``n`` unseen movies have come together."""
    groups = max(USER_GROUPS, int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    user = scores.schema["user_id"].dataType.simpleString()
    sets = placed.groupBy("s").agg(F.first("genres").alias("genres"), F.count(F.lit(1)).alias("size"), F.max("n_users").alias("n_users"),
                                   F.min_by("movie_id", "place").alias("movie_id"))
    sets = sets.withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    rated = scores.join(placed.select("movie_id", F.col("s").alias("s"), (F.col("place") == 1).alias("first")), "movie_id", "left").select(
        F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias("g"), "user_id", "score", "s", "first")

    def choose(rated: pa.Table, sets: pa.Table) -> pa.Table:
        ids = pc.dictionary_encode(rated["user_id"].combine_chunks(), null_encoding="encode")
        columns = {"user_id": [], "s": [], "appeal": [], "places": []}
        if rated.num_rows and sets.num_rows:
            sets = sets.sort_by([("n_users", "descending"), ("movie_id", "ascending")])
            lists = sets["genres"].combine_chunks()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            names = lists.flatten().dictionary_encode()
            genres, size, s = names.indices.to_numpy(), sets["size"].to_numpy(), sets["s"].to_numpy()
            users, score = ids.indices.to_numpy(), rated["score"].to_numpy()
            above = score - (np.bincount(users, score) / np.bincount(users))[users]
            known = rated["s"].is_valid().to_numpy()
            by_id = np.argsort(s)
            at = by_id[np.searchsorted(s, rated["s"].drop_null().to_numpy(), sorter=by_id)]
            users, above, first = users[known], above[known], rated["first"].drop_null().to_numpy()
            order = np.argsort(users, kind="stable")
            users, above, first, at = users[order], above[order], first[order], at[order]
            step = max(1, APPEALS // len(s))
            for start in range(0, len(ids.dictionary), step):
                count = min(step, len(ids.dictionary) - start)
                mine = slice(*np.searchsorted(users, [start, start + count]))
                row, place = users[mine] - start, at[mine]
                seen = np.bincount(row * len(s) + place, minlength=count * len(s)).reshape(count, -1)
                # Each score counts for every genre of its movie.
                lengths = np.diff(ends, prepend=0)[place]
                each = np.repeat(np.arange(len(row)), lengths)
                genre = genres[np.arange(len(each)) + np.repeat(ends[place] - np.cumsum(lengths), lengths)]
                likings = np.bincount(row[each] * len(names.dictionary) + genre, above[mine][each], count * len(names.dictionary))
                appeal = _appeals(likings.reshape(count, -1), genres, ends)
                best = np.argsort(-appeal, axis=1, kind="stable")
                appeal = np.take_along_axis(appeal, best, 1)
                enough = np.take_along_axis(size - seen, best, 1).cumsum(axis=1) >= n
                last = np.where(enough[:, -1], enough.argmax(axis=1), len(s) - 1)
                taken = (appeal >= appeal[np.arange(count), last][:, None]) & (
                    np.arange(len(s)) < n + np.bincount(row, first[mine], count)[:, None])
                row, column = np.nonzero(taken)
                best = best[row, column]
                columns["user_id"].append(ids.dictionary.take(pa.array(row + start)))
                columns["s"].append(pa.array(s[best]))
                columns["appeal"].append(pa.array(appeal[row, column]))
                columns["places"].append(pa.array(np.minimum(size[best], n + seen[row, best])))
        types = {"user_id": rated.schema.field("user_id").type, "s": pa.int32(), "appeal": pa.float64(), "places": pa.int64()}
        return pa.table({name: pa.chunked_array(columns[name], kind) for name, kind in types.items()})

    return rated.groupBy("g").cogroup(sets.groupBy("g")).applyInArrow(choose, f"user_id {user}, s int, appeal double, places long")


def recommend_by_genre(scores: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, position, movie_id, title, appeal``: for every user of ``scores(user_id, movie_id, score)`` the
    ``n`` unseen movies that appeal most, ties by more users with a score, then the smaller id.

    A user's liking for a genre adds up how far its movies were scored above the user's mean; a movie's
    appeal is the mean liking over its genres.  Only the first movies of each user's best sets are opened, so
    the rows grow with the ratings, not with users times movies.
    """
    placed = placed_movies(movies, scores)
    numbers = cut_lineage(dense_index(placed, "genres", "s"))
    placed = placed.join(numbers, "genres")
    opened = best_sets(scores, placed, n).withColumn("place", F.explode(F.expr("sequence(1, cast(places AS int))")))
    unseen = opened.join(placed, ["s", "place"]).join(scores, ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("appeal").desc(), F.col("n_users").desc(), "movie_id")
    return unseen.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= n).select(
        "user_id", "position", "movie_id", "title", "appeal")
