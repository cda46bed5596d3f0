"""Book-collection queries over ``books`` (the current snapshot) and ``book_changes``
(ordered insert/update/delete requests with JSON payloads).

Changes are taken once per ``change_seq`` (a replayed batch repeats rows), ``op`` is read
case-insensitively, and a payload is valid when it is a JSON object holding ``book_name``,
``book_author`` and ``isbn`` (null values allowed, other keys ignored, 'ISBN' is not 'isbn').
Snapshots are written to new folders and never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as ops
from tessera.runtime import fresh_path
from tessera.sources.tables import read_table

# Public field names of the collection's JSON records, in order.
PUBLIC_NAMES = {"book_id": "id", "book_name": "Book Name", "book_author": "Book Author", "isbn": "ISBN"}


def books(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "books")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_changes")


def write_snapshot(table: DataFrame, root: str, batch_id) -> str:
    """Write ``table`` as ``<root>/snapshot-<batch_id>``; fails rather than overwrite."""
    path = f"{root.rstrip('/')}/snapshot-{int(batch_id):010d}"
    table.write.mode("errorifexists").parquet(path)
    return path


def _tally(*parts: DataFrame, names: list[str]) -> DataFrame:
    """One row counting the rows of each part by their label ``k``: one scan per part and a
    single global aggregate, no join."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.agg(*[F.count_if(F.col("k") == F.lit(n)).alias(n) for n in names])


def book_change_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``change_seq, valid, reason, book_name, book_author, isbn`` of insert and update requests."""
    ch = ops.distinct_changes(changes(spark, folder)).filter(F.col("op").isin("insert", "update"))
    return ops.decode_payloads(ch).select("change_seq", "valid", "reason", *ops.FIELDS)


def book_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """``book_id, found, fields``: every id targeted by an update or delete, looked up once."""
    keys = (changes(spark, folder).filter(F.lower("op").isin("update", "delete") & F.col("book_id").isNotNull())
            .select("book_id").distinct())
    return ops.lookup(books(spark, folder), keys)


def books_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """``book_id, json`` with keys "id", "Book Name", "Book Author", "ISBN"; nulls kept."""
    return ops.to_json_records(books(spark, folder), PUBLIC_NAMES)


def duplicate_books(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicates(books(spark, folder))


def delete_all_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write an empty snapshot with the same columns; ``n_before, n_after`` read from both."""
    table = books(spark, folder)
    path = write_snapshot(table.limit(0), out or fresh_path(spark, "books"), 0)
    after = spark.read.parquet(path)
    return _tally(table.select(F.lit("n_before").alias("k")), after.select(F.lit("n_after").alias("k")),
                  names=["n_before", "n_after"])


def delete_books(spark: SparkSession, folder: str) -> DataFrame:
    """``n_before, n_deleted, n_not_found, n_after`` for the delete requests alone."""
    table = books(spark, folder)
    remaining, outcomes = ops.apply_deletes(table, changes(spark, folder))
    return _tally(table.select(F.lit("n_before").alias("k")),
                  outcomes.select(F.concat(F.lit("n_"), F.col("outcome")).alias("k")),
                  remaining.select(F.lit("n_after").alias("k")),
                  names=["n_before", "n_deleted", "n_not_found", "n_after"])


def insert_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append valid inserts as new records, write the new snapshot, and count."""
    table = books(spark, folder)
    appended, new = ops.apply_inserts(table, changes(spark, folder))
    last_batch = changes(spark, folder).agg(F.max("batch_id")).first()[0] or 0
    path = write_snapshot(appended, out or fresh_path(spark, "books"), last_batch)
    written = spark.read.parquet(path)
    counts = _tally(table.select(F.lit("n_before").alias("k")), written.select(F.lit("n_after").alias("k")),
                    names=["n_before", "n_after"])
    return counts.select("n_before", (F.col("n_after") - F.col("n_before")).alias("n_inserted"), "n_after")


def update_books(spark: SparkSession, folder: str) -> DataFrame:
    """``book_id, fields, n_updates``: records hit by valid updates and their final fields."""
    updated, _ = ops.apply_updates(books(spark, folder), changes(spark, folder))
    return updated


def unknown_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid updates whose id is not in the snapshot: reported, never inserted."""
    _, unknown = ops.apply_updates(books(spark, folder), changes(spark, folder))
    return unknown


def book_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """``change_seq, op, outcome``: inserted, updated, deleted, not_found or invalid."""
    return ops.change_outcomes(books(spark, folder), changes(spark, folder)).select("change_seq", "op", "outcome")


def book_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id, outcome, n``: how each delivery batch's changes turned out."""
    outcomes = ops.change_outcomes(books(spark, folder), changes(spark, folder))
    return outcomes.groupBy("batch_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def book_changes_apply_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all changes and write ``snapshot-<last batch id>``, ``outcomes`` and ``invalid``
    under ``out``; returns the new snapshot as written."""
    root = (out or fresh_path(spark, "books")).rstrip("/")
    ch = changes(spark, folder)
    outcomes = ops.change_outcomes(books(spark, folder), ch)
    outcomes = outcomes.select("change_seq", "batch_id", "op", "book_id", "outcome", "reason", *ops.FIELDS)
    outcomes.write.mode("errorifexists").parquet(f"{root}/outcomes")
    done = spark.read.parquet(f"{root}/outcomes")
    done.filter(F.col("outcome") == "invalid").write.mode("errorifexists").parquet(f"{root}/invalid")
    last_batch = done.agg(F.max("batch_id")).first()[0] or 0
    path = write_snapshot(ops.apply_outcomes(books(spark, folder), done), root, last_batch)
    return spark.read.parquet(path)


def book_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of every book of the snapshot, with the changes that started and ended it.

    Writes ``history``, ``not_found`` (updates and deletes that met no book) and ``invalid``
    (updates with a bad payload) under ``out`` and returns the history as written."""
    root = (out or fresh_path(spark, "book-history")).rstrip("/")
    history, outcomes = ops.version_history(books(spark, folder), changes(spark, folder))
    history.write.mode("errorifexists").parquet(f"{root}/history")
    unmatched = outcomes.select("change_seq", "op", "book_id", "outcome", "reason")
    for outcome in ("not_found", "invalid"):
        unmatched.filter(F.col("outcome") == outcome).write.mode("errorifexists").parquet(f"{root}/{outcome}")
    return spark.read.parquet(f"{root}/history")


def book_isbn_check(spark: SparkSession, folder: str) -> DataFrame:
    """``book_id, isbn, reason`` of the books without a valid ISBN: missing, checksum or malformed."""
    return ops.invalid_isbns(books(spark, folder))


_CHANGES_SQL = """
SELECT DISTINCT change_seq, batch_id, lower(op) AS op, book_id, payload FROM book_changes
"""

PAYLOADS_SQL_BODY = f"""
SELECT *, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.book_name') END AS book_name,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.book_author') END AS book_author,
       CASE WHEN reason IS NULL THEN json_extract_string(payload, '$.isbn') END AS isbn
FROM (
    SELECT *,
           CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
                WHEN NOT (list_contains(json_keys(payload), 'book_name') AND list_contains(json_keys(payload), 'book_author')
                          AND list_contains(json_keys(payload), 'isbn')) THEN 'missing_field'
           END AS reason
    FROM ({_CHANGES_SQL})
)
"""

BOOK_CHANGE_PAYLOADS_SQL = f"""
SELECT change_seq, valid, reason, book_name, book_author, isbn FROM ({PAYLOADS_SQL_BODY})
WHERE op IN ('insert', 'update')
"""

BOOK_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT book_id FROM book_changes WHERE lower(op) IN ('update', 'delete') AND book_id IS NOT NULL)
SELECT k.book_id, b.book_id IS NOT NULL AS found, b.book_name, b.book_author, b.isbn
FROM k LEFT JOIN books b ON b.book_id = k.book_id
"""

DUPLICATE_BOOKS_SQL = """
SELECT book_name, book_author, isbn, count(*)::BIGINT AS n_copies, min(book_id) AS first_book_id
FROM books GROUP BY book_name, book_author, isbn HAVING count(*) >= 2
"""

DELETE_ALL_SQL = "SELECT count(*)::BIGINT AS n_before, 0::BIGINT AS n_after FROM books"

DELETE_BOOKS_SQL = f"""
WITH d AS (SELECT c.change_seq, c.book_id, b.book_id IS NOT NULL AS known
           FROM ({_CHANGES_SQL}) c LEFT JOIN books b ON b.book_id = c.book_id WHERE c.op = 'delete'),
hit AS (SELECT count(DISTINCT book_id) AS n FROM d WHERE known)
SELECT (SELECT count(*) FROM books)::BIGINT AS n_before, (SELECT n FROM hit)::BIGINT AS n_deleted,
       ((SELECT count(*) FROM d) - (SELECT n FROM hit))::BIGINT AS n_not_found,
       ((SELECT count(*) FROM books) - (SELECT n FROM hit))::BIGINT AS n_after
"""

INSERT_BOOKS_SQL = f"""
WITH i AS (SELECT count(*) AS n FROM ({PAYLOADS_SQL_BODY}) WHERE op = 'insert' AND valid)
SELECT (SELECT count(*) FROM books)::BIGINT AS n_before, (SELECT n FROM i)::BIGINT AS n_inserted,
       ((SELECT count(*) FROM books) + (SELECT n FROM i))::BIGINT AS n_after
"""

UPDATE_BOOKS_SQL = f"""
WITH u AS (SELECT p.* FROM ({PAYLOADS_SQL_BODY}) p JOIN books b ON b.book_id = p.book_id
           WHERE p.op = 'update' AND p.valid)
SELECT book_id, s.book_name, s.book_author, s.isbn, n_updates FROM (
    SELECT book_id, arg_max(struct_pack(book_name, book_author, isbn), change_seq) AS s, count(*)::BIGINT AS n_updates
    FROM u GROUP BY book_id)
"""

UNKNOWN_UPDATES_SQL = f"""
SELECT p.change_seq, p.book_id FROM ({PAYLOADS_SQL_BODY}) p LEFT JOIN books b ON b.book_id = p.book_id
WHERE p.op = 'update' AND p.valid AND b.book_id IS NULL
"""

_OUTCOMES_SQL = f"""
WITH p AS ({PAYLOADS_SQL_BODY}),
b AS (SELECT book_id, -1 AS born FROM books UNION ALL
      SELECT substr(sha256('insert:' || CAST(change_seq AS VARCHAR)), 1, 24), change_seq FROM p
      WHERE op = 'insert' AND valid),
k AS (SELECT p.*, coalesce(b.born < p.change_seq, false) AS known FROM p LEFT JOIN b ON b.book_id = p.book_id),
fd AS (SELECT book_id, min(change_seq) AS del_seq FROM k WHERE op = 'delete' AND known GROUP BY book_id)
SELECT k.*, CASE
    WHEN op = 'insert' THEN CASE WHEN valid THEN 'inserted' ELSE 'invalid' END
    WHEN op = 'update' THEN CASE WHEN NOT valid THEN 'invalid'
                                 WHEN known AND (fd.del_seq IS NULL OR change_seq < fd.del_seq) THEN 'updated'
                                 ELSE 'not_found' END
    WHEN op = 'delete' THEN CASE WHEN known AND change_seq = fd.del_seq THEN 'deleted' ELSE 'not_found' END
    ELSE 'invalid' END AS outcome
FROM k LEFT JOIN fd ON fd.book_id = k.book_id
"""

BOOK_CHANGE_OUTCOMES_SQL = f"SELECT change_seq, op, outcome FROM ({_OUTCOMES_SQL})"

BOOK_CHANGE_BATCHES_SQL = f"SELECT batch_id, outcome, count(*)::BIGINT AS n FROM ({_OUTCOMES_SQL}) GROUP BY batch_id, outcome"

BOOK_SNAPSHOT_AFTER_CHANGES_SQL = f"""
WITH o AS ({_OUTCOMES_SQL}),
last AS (SELECT book_id, arg_max(struct_pack(book_name, book_author, isbn), change_seq) AS s
         FROM o WHERE outcome = 'updated' GROUP BY book_id),
r AS (SELECT book_id, book_name, book_author, isbn, NULL::BIGINT AS inserted_by FROM books
      UNION ALL
      SELECT substr(sha256('insert:' || CAST(change_seq AS VARCHAR)), 1, 24), book_name, book_author, isbn, change_seq
      FROM o WHERE outcome = 'inserted')
SELECT r.book_id,
       CASE WHEN l.s IS NOT NULL THEN l.s.book_name ELSE r.book_name END AS book_name,
       CASE WHEN l.s IS NOT NULL THEN l.s.book_author ELSE r.book_author END AS book_author,
       CASE WHEN l.s IS NOT NULL THEN l.s.isbn ELSE r.isbn END AS isbn,
       r.inserted_by
FROM r LEFT JOIN last l ON l.book_id = r.book_id
WHERE r.book_id NOT IN (SELECT book_id FROM o WHERE outcome = 'deleted')
"""

BOOK_HISTORY_SQL = f"""
WITH o AS ({_OUTCOMES_SQL}),
e AS (SELECT o.book_id, change_seq, outcome, o.book_name, o.book_author, o.isbn FROM o SEMI JOIN books USING (book_id)
      WHERE outcome IN ('updated', 'deleted')
      UNION ALL SELECT book_id, NULL, 'start', book_name, book_author, isbn FROM books)
SELECT * EXCLUDE (outcome) FROM (
    SELECT book_id, (row_number() OVER w - 1)::INTEGER AS version, book_name, book_author, isbn,
           change_seq AS from_seq, lead(change_seq) OVER w AS to_seq, outcome
    FROM e WINDOW w AS (PARTITION BY book_id ORDER BY change_seq NULLS FIRST))
WHERE outcome <> 'deleted'
"""

BOOK_ISBN_CHECK_SQL = """
WITH d AS (SELECT book_id, isbn, replace(isbn, '-', '') AS s FROM books),
f AS (SELECT *, regexp_full_match(s, '[0-9]{9}[0-9Xx]') AS ten, regexp_full_match(s, '97[89][0-9]{10}') AS thirteen FROM d),
c AS (SELECT *, CASE
        WHEN ten THEN list_sum([(11 - i) * CASE WHEN lower(s[i]) = 'x' THEN 10 ELSE s[i]::INTEGER END
                                FOR i IN range(1, 11)]) % 11 = 0
        WHEN thirteen THEN list_sum([(CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END) * s[i]::INTEGER
                                     FOR i IN range(1, 14)]) % 10 = 0 END AS ok FROM f)
SELECT book_id, isbn, CASE WHEN isbn IS NULL THEN 'missing' WHEN ten OR thirteen THEN 'checksum' ELSE 'malformed' END AS reason
FROM c WHERE ok IS DISTINCT FROM true
"""
