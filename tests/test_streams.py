"""Streams fed in several files and two runs must equal the batch answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import records
from tessera.plans import books, ratings, text, visits
from tessera.plans import streams as plans
from tessera.streaming import incremental
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


def _split_into_files(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``; returns the file paths in that order."""
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ordered.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(tmp_path, name):
    d = tmp_path / name
    d.mkdir()
    return str(d)


def _feed(spark, parts_root, src_paths, upto, schema):
    """Copy the first ``upto`` part files into the folder the stream reads (new ones only)."""
    import os
    for p in src_paths[:upto]:
        target = f"{parts_root}/{p.rsplit('/', 1)[1]}"
        if not os.path.exists(target):
            spark.read.schema(schema).parquet(p).coalesce(1).write.parquet(target)


def test_word_count_and_index_streams_resume(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/text_lines.parquet")
    src = _split_into_files(spark, lines, _stage(tmp_path, "src"), 4, ["file_path", "byte_offset"])
    inbox = _stage(tmp_path, "inbox")
    out_wc, out_ix = str(tmp_path / "wc"), str(tmp_path / "ix")
    files = f"{inbox}/*/*.parquet"
    _feed(spark, inbox, src, 2, lines.schema)
    incremental.word_count_stream(spark, files, lines.schema, out_wc, max_files=1)
    incremental.inverted_index_stream(spark, files, lines.schema, out_ix, max_files=1)
    _feed(spark, inbox, src, 4, lines.schema)          # more data after a stop, then restart
    wc = incremental.word_count_stream(spark, files, lines.schema, out_wc, max_files=1)
    ix = incremental.inverted_index_stream(spark, files, lines.schema, out_ix, max_files=1)
    assert_rows_equal(spark_rows(wc), spark_rows(text.word_count_job(spark, sf)))
    assert_rows_equal(spark_rows(ix), spark_rows(text.inverted_index_job(spark, sf)))


def test_rating_stream_matches_batch(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/ratings.parquet")
    src = _split_into_files(spark, rows, _stage(tmp_path, "src"), 3, ["user_id", "movie_id", "rated_at", "rating"])
    inbox = _stage(tmp_path, "inbox")
    out = str(tmp_path / "out")
    _feed(spark, inbox, src, 1, rows.schema)
    incremental.rating_stats_stream(spark, f"{inbox}/*/*.parquet", rows.schema, out, max_files=1)
    _feed(spark, inbox, src, 3, rows.schema)
    got = incremental.rating_stats_stream(spark, f"{inbox}/*/*.parquet", rows.schema, out, max_files=1)
    batch = ratings.movie_rating_summary(spark, odd).filter("n_ratings > 0").select("movie_id", "n_ratings", "avg_rating")
    assert_rows_equal(spark_rows(got), spark_rows(batch))
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == ratings.rejected_ratings(spark, odd).count()


def test_current_ratings_stream_takes_late_rows(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/ratings.parquet")
    src = _split_into_files(spark, rows, _stage(tmp_path, "src"), 3, [F.col("rated_at").desc(), "user_id", "movie_id", "rating"])
    inbox, out = _stage(tmp_path, "inbox"), str(tmp_path / "out")
    for upto in (1, 3):
        _feed(spark, inbox, src, upto, rows.schema)
        got = incremental.current_ratings_stream(spark, f"{inbox}/*/*.parquet", rows.schema, out, max_files=1)
    assert_rows_equal(spark_rows(got), duckdb_rows(ratings.CURRENT_RATINGS_SQL, odd))


def test_scoring_stream_equals_batch(spark, odd, tmp_path):
    model = visits.train_and_save_conversion_model(spark, odd, str(tmp_path / "model"))
    rows = visits.visits(spark, odd)
    src = _split_into_files(spark, rows, _stage(tmp_path, "src"), 3, ["visited_at", "visit_id"])
    inbox = _stage(tmp_path, "inbox")
    out = str(tmp_path / "out")
    _feed(spark, inbox, src, 2, rows.schema)
    incremental.scoring_stream(spark, f"{inbox}/*/*.parquet", rows.schema, model, out, max_files=1)
    _feed(spark, inbox, src, 3, rows.schema)
    got = incremental.scoring_stream(spark, f"{inbox}/*/*.parquet", rows.schema, model, out, max_files=1)
    batch = visits.conversion_batch_scoring_job(spark, odd, model)
    assert_rows_equal(spark_rows(got), spark_rows(batch), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_book_stream_equals_batch_however_cut(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    ch = spark.read.parquet(f"{path}/book_changes.parquet")
    src = _split_into_files(spark, ch, _stage(tmp_path, "src"), 5, ["change_seq", "batch_id"])
    inbox = _stage(tmp_path, "inbox")
    out = str(tmp_path / "out")
    base = books.books(spark, path)
    _feed(spark, inbox, src, 2, ch.schema)
    incremental.change_log_stream(spark, base, f"{inbox}/*/*.parquet", ch.schema, out, max_files=1)
    _feed(spark, inbox, src, 5, ch.schema)
    got = incremental.change_log_stream(spark, base, f"{inbox}/*/*.parquet", ch.schema, out, max_files=2)
    batch = books.book_changes_apply_job(spark, path, str(tmp_path / "batch"))
    assert_rows_equal(spark_rows(got), spark_rows(batch))


def test_registered_streams_on_whole_tables(spark, tiny):
    assert_rows_equal(spark_rows(plans.word_count_stream(spark, tiny)), spark_rows(text.word_count_job(spark, tiny)))
    assert_rows_equal(spark_rows(plans.rating_stats_stream(spark, tiny)), duckdb_rows(ratings.RATING_STATS_SQL, tiny))
    assert plans.book_change_stream(spark, tiny).count() > 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_monitor_counts_each_visit_once_in_any_order(spark, request, folder, tmp_path):
    """Visits arrive latest first, in several runs, and the first file arrives again at the end."""
    path = request.getfixturevalue(folder)
    model = visits.train_and_save_conversion_model(spark, path, str(tmp_path / "model"))
    rows = visits.visits(spark, path)
    src = _split_into_files(spark, rows, _stage(tmp_path, "src"), 4, [F.col("visited_at").desc(), "visit_id"])
    inbox, out = _stage(tmp_path, "inbox"), str(tmp_path / "out")
    run = lambda: incremental.conversion_monitor_stream(
        spark, f"{inbox}/*/*.parquet", rows.schema, model, out, visits.FEATURES, visits.LABEL, max_files=1)
    for upto in (1, 3, 4):
        _feed(spark, inbox, src, upto, rows.schema)
        run()
    rows.sparkSession.read.parquet(src[0]).coalesce(1).write.parquet(f"{inbox}/again")
    got = {r["day"]: r for r in run().collect()}
    table = visits.score_visits(spark, visits.model_rows(spark, path), model).join(visits.model_rows(spark, path), "visit_id").toPandas()
    days = table.groupby(table["visited_at"].dt.date)
    assert set(got) == set(days.groups)
    for day, t in days:
        r = got[day]
        assert (r["visits"], r["conversions"], r["predicted"]) == (len(t), t["converted"].sum(), t["prediction"].sum())
        assert r["hits"] == (t["converted"] * t["prediction"]).sum() and abs(r["mean_probability"] - t["probability"].mean()) < 1e-12


def test_every_delivery_batch_has_its_snapshot(spark, tiny, odd, tmp_path):
    """However Spark cuts the stream, the table after a delivery batch is that of all changes up to it."""
    for n, folder in enumerate((tiny, odd)):
        changes, base = spark.read.parquet(f"{folder}/book_changes.parquet"), books.books(spark, folder)
        src = _split_into_files(spark, changes, _stage(tmp_path, f"src{n}"), 4, ["change_seq", "batch_id"])
        inbox, out = _stage(tmp_path, f"inbox{n}"), str(tmp_path / f"out{n}")
        for upto in (2, 4):
            _feed(spark, inbox, src, upto, changes.schema)
            incremental.change_log_stream(spark, base, f"{inbox}/*/*.parquet", changes.schema, out, max_files=1)
        ids = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
        for batch_id in {ids[0], ids[len(ids) // 2], ids[-1]}:
            want, _ = records.apply_changes(base, changes.filter(F.col("batch_id") <= batch_id))
            assert_rows_equal(spark_rows(incremental.snapshot(base, out, batch_id)), spark_rows(want))


def test_late_changes_are_applied_in_their_order(spark, tiny, tmp_path):
    changes = spark.read.parquet(f"{tiny}/book_changes.parquet")
    low, high = (changes.agg(f("change_seq")).first()[0] for f in (F.min, F.max))
    inbox, out = tmp_path / "in", str(tmp_path / "out")
    for i in (2, 0, 1):
        part = (F.col("change_seq") - low) * 3 / (high - low + 1)
        changes.filter(F.floor(part) == i).coalesce(1).write.parquet(str(inbox / f"part{i}"))
        got = incremental.change_log_stream(spark, books.books(spark, tiny), f"{inbox}/*/*.parquet", changes.schema, out)
    assert_rows_equal(spark_rows(got), spark_rows(books.book_changes_apply_job(spark, tiny, str(tmp_path / "batch"))))


def test_replayed_batch_counts_once_and_keeps_earlier_files(spark, tmp_path):
    """The last batch of a stream is forgotten, as if the run had been lost before it was committed."""
    rows = [spark.createDataFrame([(w,) for w in words], "word string") for words in ("ab", "aaa", "bc")]
    for i, df in enumerate(rows):
        df.coalesce(1).write.parquet(str(tmp_path / "in" / f"{i}"))
    out = str(tmp_path / "out")

    def run():
        stream = incremental.file_stream(spark, f"{tmp_path}/in/*/*.parquet", "word string", 1)
        return incremental.current_groups(stream.groupBy("word").agg(F.count(F.lit(1)).alias("n")), ["word"], out)

    want = {("a", 4), ("b", 2), ("c", 1)}
    assert {tuple(r) for r in run().collect()} == want
    before = set((tmp_path / "out" / "groups").rglob("*.parquet"))
    commits = tmp_path / "out" / "checkpoint" / "commits"
    for name in ("2", ".2.crc"):
        (commits / name).unlink()
    assert {tuple(r) for r in run().collect()} == want
    assert before < set((tmp_path / "out" / "groups").rglob("*.parquet"))
