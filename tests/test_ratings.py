import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.plans import ratings as plans
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


@pytest.mark.parametrize("query,sql", [
    ("clean_ratings", "CLEAN_RATINGS_SQL"),
    ("ratings_csv_export_job", "RATINGS_CSV_LINES_SQL"),
    ("top_rated_for_user", "TOP_RATED_FOR_USER_SQL"),
    ("movie_rating_summary", "MOVIE_RATING_SUMMARY_SQL"),
    ("genre_rating_summary", "GENRE_RATING_SUMMARY_SQL"),
    ("prediction_error_metrics", "PREDICTION_ERROR_SQL"),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_rating_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(getattr(plans, query)(spark, path)), duckdb_rows(getattr(plans, sql), path))


def test_csv_line_formats(spark):
    df = spark.createDataFrame([(1, 2, 4.0), (3, 4, 4.25), (5, 6, -1.0), (7, 8, None)],
                               "user_id long, movie_id long, rating float")
    assert [r.line for r in ops.csv_lines(df).collect()] == ["1,2,4.0", "3,4,4.25", "5,6,-1.0", "7,8,"]


def test_rejected_ratings_have_reasons(spark, odd):
    bad = plans.rejected_ratings(spark, odd)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_rating", "out_of_range"}
    total = spark.read.parquet(f"{odd}/ratings.parquet").count()
    assert bad.count() + plans.clean_ratings(spark, odd).count() == total


def test_approx_median_rank_bound(spark, sf):
    got = {r.movie_id: (r.n_ratings, r.median) for r in plans.approx_movie_median_rating(spark, sf).collect()}
    values = {}
    for movie, rating in duckdb_rows(f"SELECT movie_id, rating FROM ({plans.VALID_RATINGS_SQL})", sf):
        values.setdefault(movie, []).append(rating)
    assert set(got) == set(values)
    for movie, vals in values.items():
        vals.sort()
        n, median = got[movie]
        assert n == len(vals)
        tol = max(1.0, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert ranks and any(abs(rk - n / 2) <= tol for rk in ranks)


def test_random_split_is_repeatable(spark, sf):
    a = plans.ratings_random_split(spark, sf).repartition(3)
    b = plans.ratings_random_split(spark, sf).repartition(7)
    key = ["user_id", "movie_id", "rating", "rated_at", "split"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    n = a.count()
    share = a.filter(F.col("split") == "test").count() / n
    assert n == plans.clean_ratings(spark, sf).count()
    assert abs(share - 0.2) <= 0.01
    # identical rows land on the same side
    sides = a.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.countDistinct("split").alias("k"))
    assert sides.filter("k > 1").count() == 0


def test_rejected_ratings_match_sql(spark, odd):
    assert_rows_equal(spark_rows(plans.rejected_ratings(spark, odd)), duckdb_rows(plans.REJECTED_RATINGS_SQL, odd))


def test_convert_and_parse_rating_lines(spark, tmp_path):
    from tessera.sources.text_files import convert_ratings, parse_rating_lines, write_json

    src = tmp_path / "u.data"
    src.write_text("196\t242\t3\t881250949\n186  302 3 891717742\n\nbad\n")
    csv = convert_ratings(spark, str(src), str(tmp_path / "csv"))
    assert sorted(spark_rows(csv)) == [("186", "302", "3"), ("196", "242", "3")]
    lines = spark.read.text(str(tmp_path / "csv"))
    typed = sorted(spark_rows(parse_rating_lines(lines)))
    assert typed == [(186, 302, 3.0), (196, 242, 3.0)]
    write_json(parse_rating_lines(lines), str(tmp_path / "json"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_json(parse_rating_lines(lines), str(tmp_path / "json"))
    assert spark.read.json(str(tmp_path / "json")).count() == 2


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_genre_distribution_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.genre_rating_distribution(spark, path)),
                      duckdb_rows(plans.GENRE_RATING_DISTRIBUTION_SQL, path))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_ratings_by_month_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.ratings_by_month(spark, path)), duckdb_rows(plans.RATINGS_BY_MONTH_SQL, path))


def test_csv_files_keep_every_value(spark, tmp_path):
    from tessera.sources.text_files import read_csv, write_csv

    texts = ['a,b', '"', 'say "x"', '\\', '\\"', 'two\nlines', 'r\r\nn', ' both ', '', None, 'é', '#no comment', "tab\t", '""']
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i long, t string"), str(tmp_path / "csv"))
    back = {r.i: r.t for r in read_csv(spark, str(tmp_path / "csv"), "i bigint, t string").collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_rating_lines_keep_their_fields_in_place(spark, tmp_path):
    from tessera.sources.text_files import load_rating_lines

    (tmp_path / "raw").write_text("1\t2\t4.25\t99\n1\t2\t\t99\n3\t4\t5.0\t\nx\t4\t5.0\t7\n5 6 3 8\n\n")
    got = load_rating_lines(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert sorted(spark_rows(got)) == [(1, 2, 4.25), (3, 4, 5.0), (5, 6, 3.0)]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out" / "rejected")).collect()) == ["", "1\t2\t\t99", "x\t4\t5.0\t7"]
