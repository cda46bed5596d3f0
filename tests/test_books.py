import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import records as ops
from tessera.plans import books as plans
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows

SCHEMA = "change_seq long, batch_id long, op string, book_id string, payload string"


def _books(spark):
    return spark.createDataFrame(
        [("b1", "One", "Ann", "111"), ("b2", "Two", None, "222"), ("b3", "Three", "Cy", None)],
        "book_id string, book_name string, book_author string, isbn string")


def _payload(name, author, isbn):
    return json.dumps({"book_name": name, "book_author": author, "isbn": isbn})


def _changes(spark):
    # Requests made up for the test, including a truncated payload and an unknown op.
    p = _payload
    rows = [
        (1, 1, "update", "b1", p("One v2", "Ann", "111")),
        (2, 1, "UPDATE", "b1", json.dumps({"book_name": "One v3", "book_author": None, "isbn": "111"})),
        (3, 1, "update", "zz", p("Ghost", "No", "0")),              # unknown id
        (4, 2, "delete", "b2", None),
        (5, 2, "update", "b2", p("Two again", "X", "2")),           # update after delete
        (6, 2, "delete", "b2", "{}"),                               # second delete
        (7, 3, "insert", None, p("New", "Nu", "9")),
        (8, 3, "insert", None, p("New", "Nu", "9")),                # equal payload inserted twice
        (8, 3, "insert", None, p("New", "Nu", "9")),                # replayed copy of change 8
        (9, 3, "update", "b3", '{"book_name": "T", "book_author": "C", "ISBN": "1"}'),  # ISBN is not isbn
        (10, 3, "insert", None, '{"book_name": "trunc'),            # truncated JSON
        (11, 3, "merge", "b3", None),                               # unknown op
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_apply_changes_small_case(spark):
    table, outcomes = ops.apply_changes(_books(spark), _changes(spark))
    got = {r.change_seq: r.outcome for r in outcomes.collect()}
    assert got == {1: "updated", 2: "updated", 3: "not_found", 4: "deleted", 5: "not_found", 6: "not_found",
                   7: "inserted", 8: "inserted", 9: "invalid", 10: "invalid", 11: "invalid"}
    rows = {r.book_id: r for r in table.collect()}
    assert rows["b1"].book_name == "One v3" and rows["b1"].book_author is None   # explicit null overwrites
    assert "b2" not in rows and rows["b3"].book_name == "Three"
    new = [r for r in rows.values() if r.inserted_by is not None]
    assert sorted(r.inserted_by for r in new) == [7, 8]
    assert len({r.book_id for r in rows.values()}) == len(rows) == 4


def test_partial_operations_small_case(spark):
    updated, unknown = ops.apply_updates(_books(spark), _changes(spark))
    rows = {r.book_id: r for r in updated.collect()}
    assert set(rows) == {"b1", "b2"} and rows["b1"].n_updates == 2 and rows["b2"].book_name == "Two again"
    assert [r.book_id for r in unknown.collect()] == ["zz"]
    remaining, outcomes = ops.apply_deletes(_books(spark), _changes(spark))
    assert sorted((r.change_seq, r.outcome) for r in outcomes.collect()) == [(4, "deleted"), (6, "not_found")]
    assert remaining.count() == 2
    appended, new = ops.apply_inserts(_books(spark), _changes(spark))
    assert new.count() == 2 and appended.count() == 5


@pytest.mark.parametrize("query,sql", [
    ("book_change_payloads", "BOOK_CHANGE_PAYLOADS_SQL"),
    ("book_lookup_job", "BOOK_LOOKUP_SQL"),
    ("duplicate_books", "DUPLICATE_BOOKS_SQL"),
    ("delete_all_books", "DELETE_ALL_SQL"),
    ("delete_books", "DELETE_BOOKS_SQL"),
    ("insert_books", "INSERT_BOOKS_SQL"),
    ("update_books", "UPDATE_BOOKS_SQL"),
    ("book_change_outcomes", "BOOK_CHANGE_OUTCOMES_SQL"),
    ("book_changes_apply_job", "BOOK_SNAPSHOT_AFTER_CHANGES_SQL"),
    ("book_history_job", "BOOK_HISTORY_SQL"),
    ("book_isbn_check", "BOOK_ISBN_CHECK_SQL"),
])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_book_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(getattr(plans, query)(spark, path)), duckdb_rows(getattr(plans, sql), path))


def test_json_export(spark, odd):
    rows = plans.books_json_export(spark, odd).collect()
    table = {r.book_id: r for r in plans.books(spark, odd).collect()}
    assert len(rows) == len(table)
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == ["id", "Book Name", "Book Author", "ISBN"]
        b = table[r.book_id]
        assert obj == {"id": b.book_id, "Book Name": b.book_name, "Book Author": b.book_author, "ISBN": b.isbn}


def test_apply_job_writes_snapshot_outcomes_and_invalid(spark, sf, tmp_path):
    out = tmp_path / "books"
    snap = plans.book_changes_apply_job(spark, sf, str(out))
    names = sorted(p.name for p in out.iterdir())
    assert "outcomes" in names and "invalid" in names and any(n.startswith("snapshot-") for n in names)
    assert snap.count() == spark.read.parquet(str(out / [n for n in names if n.startswith("snapshot-")][0])).count()
    invalid = spark.read.parquet(str(out / "invalid"))
    assert invalid.filter("reason IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_unknown_updates_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.unknown_updates(spark, path)), duckdb_rows(plans.UNKNOWN_UPDATES_SQL, path))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_change_batches_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.book_change_batches(spark, path)), duckdb_rows(plans.BOOK_CHANGE_BATCHES_SQL, path))


def test_isbn_reasons(spark):
    rows = [("a", "0-306-40615-2"), ("b", "978-0-306-40615-7"), ("c", "080442957x"), ("d", "0306406153"),
            ("e", "9780306406158"), ("f", "977-0306406157"), ("g", ""), ("h", None), ("i", "0306406152\n")]
    table = spark.createDataFrame(rows, "book_id string, isbn string")
    assert {r.book_id: r.reason for r in ops.invalid_isbns(table).collect()} == {
        "d": "checksum", "e": "checksum", "f": "malformed", "g": "malformed", "h": "missing", "i": "malformed"}


def test_history_numbers_versions_across_blocks(spark):
    changes = [(n, 1, "update", "b1", _payload(f"v{n}", None, None)) for n in range(1, 12)] + [(12, 1, "delete", "b1", None)]
    history, _ = ops.version_history(_books(spark), spark.createDataFrame(changes, SCHEMA), block=4)
    rows = sorted((r.version, r.from_seq, r.to_seq) for r in history.filter("book_id = 'b1'").collect())
    assert rows == [(0, None, 1)] + [(n, n, n + 1) for n in range(1, 12)]


def test_inserts_spread_over_partitions(spark):
    """Inserts name no record, yet no partition may receive them all."""
    inserts = spark.range(4000).selectExpr(
        "id AS change_seq", "1L AS batch_id", "'insert' AS op", "CAST(NULL AS string) AS book_id",
        """'{"book_name": "n", "book_author": null, "isbn": null}' AS payload""")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = (ops.change_outcomes(_books(spark), inserts).groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 1000
