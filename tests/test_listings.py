"""Small reports over single tables, compared with their SQL."""

import pytest

from tessera.plans import  ratings, visits
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


@pytest.mark.parametrize("query,sql", [
    (ratings.movie_title_year, ratings.MOVIE_TITLE_YEAR_SQL),
    (visits.visits_preview, visits.VISITS_PREVIEW_SQL),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_listing_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(query(spark, path)), duckdb_rows(sql, path), rel=1e-12)


def test_years_at_the_end_only(spark):
    titles = ["A (1995)", "B(1995)  ", "C (1995) x", "(2001) D", "E (95)", "F (1999) (0000)"]
    rows = ratings.ops.title_years(spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")).collect()
    assert {r.title[0]: (r.year, r.n_movies) for r in rows} == {
        "A": (1995, 2), "B": (1995, 2), "C": (None, 3), "(": (None, 3), "E": (None, 3), "F": (0, 1)}
