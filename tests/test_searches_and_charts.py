"""Click depths, phrase searches, monthly charts, genre lists, thresholds, recovered recipes and image copies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import classify, genres, graph, phrases, recover
from tessera.plans import graph as graph_plans
from tessera.plans import ratings, replies, text
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", [
    (graph_plans.click_depth_job, graph_plans.CLICK_DEPTH_SQL),
    (ratings.movie_charts_job, ratings.MOVIE_CHARTS_SQL),
    (text.phrase_search_job, text.PHRASE_SEARCH_SQL),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(job(spark, path)), duckdb_rows(sql, path))


def test_click_depths_from_a_given_page(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "a"), ("x", "a")], "src string, dst string")
    assert dict(spark_rows(graph.click_depths(links, "b"))) == {"b": 0, "c": 1, "a": 2, "d": 2, "x": None}
    assert dict(spark_rows(graph.click_depths(links)))["c"] == 0
    assert set(dict(spark_rows(graph.click_depths(links, "nowhere"))).values()) == {None}
    assert graph.click_depths(links.limit(0)).count() == 0


def test_phrases_of_any_length_and_overlap(spark):
    titles = ["A a", "a, a!", "one two three four five", "a a a a a", "a b c d e f g h i", "--", "Caf\u00e9"]
    lines = [("f", "a A a a a a"), ("f", "one two three four. FIVE"), ("g", "a b c d e f g h x a b c d e f g h i"), ("g", "caf\u00e9 cafe"), ("g", "")]
    wanted = phrases.phrases(spark.createDataFrame([(t,) for t in titles], "t string"), "t")
    got = phrases.occurrences(spark.createDataFrame(lines, "file_path string, line string"), wanted)
    assert sorted(spark_rows(got)) == [("a a", "f", 5), ("a a a a a", "f", 2), ("a b c d e f g h i", "g", 1), ("caf\u00e9", "g", 1),
                                       ("one two three four five", "f", 1)]
    assert {r.phrase: r.n_titles for r in wanted.collect()}["a a"] == 2


def test_runs_of_no_phrase_stay_where_they_are_read(spark):
    texts = spark.range(200).select(F.expr("transform(sequence(0, 49), i -> if(i = 7, 'green', concat('w', id, 'x', i)))").alias("words"))
    wanted = spark.createDataFrame([("green",), ("w5x1 w5x2 w5x3 w5x4",), ("absent",)], "run string")
    runs = [r.run for r in phrases.possible_runs(texts, wanted).collect()]
    assert runs.count("green") == 200 and runs.count("w5x1 w5x2 w5x3 w5x4") == 1 and len(runs) < 210


def test_only_sets_of_genres_that_can_hold_the_best_movies_are_opened(spark):
    """One user likes 30 movies of one set, of which one is seen; the other has no taste, so all sets are
    alike: the first movies of eleven of them decide."""
    names = ["Drama"] * 30 + [f"G{k}" for k in range(40)]
    placed = spark.createDataFrame([(i, [g], 0, 1 + i if i < 30 else 1, 0 if i < 30 else i - 29) for i, g in enumerate(names)],
                                   "movie_id long, genres array<string>, n_users long, place int, s int")
    scores = spark.createDataFrame([(1, 0, 5.0), (1, 40, 1.0), (2, 0, 3.0)], "user_id long, movie_id long, score double")
    got = spark_rows(genres.best_sets(scores, placed, 10))
    assert [r for r in got if r[0] == 1] == [(1, 0, 2.0, 11)]
    assert sorted(r for r in got if r[0] == 2) == [(2, 0, 0.0, 11)] + [(2, s, 0.0, 1) for s in range(1, 11)]


def test_threshold_table(spark):
    scored = spark.createDataFrame([(0.2, 0), (0.6, 1), (0.7, 0), (0.4, 1)], "probability double, y int")
    assert spark_rows(classify.threshold_table(scored, "y", [0.1, 0.5, 0.9])) == [
        (0.1, 2, 4, 2, 0.5, 1.0), (0.5, 2, 2, 1, 0.5, 0.5), (0.9, 2, 0, 0, 0.0, 0.0)]
    assert spark_rows(classify.threshold_table(scored.limit(0), "y", [0.5])) == [(0.5, 0, 0, 0, 0.0, 0.0)]


def test_recipes_from_damaged_replies(spark):
    """The replies are made up and deliberately broken for the test."""
    texts = {
        1: 'Sure! [1] [ {"recipe_name": "A", "ingredients": " salt ,, oil"}, 5, {"recipe_name": 7, "ingredients": ["x", 1, "y"]} ] Enjoy',
        2: '[{"recipe_name": "B", "recipe_name": "C"}, {"recipe_name": "D", "ingredients": ["x"',
        3: '[{"ingredients": {}}, ]', 4: '[{"a": NaN}]', 5: "no list", 6: None, 7: '[{"recipe_name": "\\ud800"}]', 8: '[{"n": ' + "9" * 5000 + "}]",
    }
    recovered = recover.recover_recipes(spark.createDataFrame(list(texts.items()), "reply_id long, reply_text string"))
    got = {r.reply_id: [tuple(x) for x in r.recipes] if r.recipes is not None else None for r in recovered.collect()}
    assert got == {1: [(0, "A", ["salt", "oil"], True), (2, None, ["x", "y"], True)], 2: [(0, "C", None, False)], 3: [(0, None, None, False)],
                   4: [], 5: None, 6: None, 7: [(0, "\ufffd", None, True)], 8: [(0, None, None, True)]}
    assert dict(spark_rows(recover.without_recipes(recovered))) == {4: "cut_off", 5: "no_list", 6: "no_list"}


def test_whole_replies_give_the_same_recipes(spark, sf):
    """Replies that parse as a whole give the same names here."""
    strict = replies.recipe_replies_parse_job(spark, sf).select("reply_id", "pos", "recipe_name")
    assert strict.exceptAll(replies.recipe_recovery_job(spark, sf).select("reply_id", "pos", "recipe_name")).count() == 0
