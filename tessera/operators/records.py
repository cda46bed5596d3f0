"""Keyed record tables changed by ordered requests: insert, update, delete, delete-all.

A request stream is applied as a set of per-key aggregates rather than replayed one change at a
time.  A record exists from the start or from the insert that made it, and the outcome of every
change follows from the first delete aimed at it while it exists:

* an update is 'updated' if the record exists and no earlier delete removed it, else
  'not_found'; an update with a bad payload is 'invalid' and does nothing;
* the first delete of an existing record is 'deleted'; any other delete is 'not_found';
* a surviving record takes the fields of its last applied update (explicit nulls overwrite).

Requests are joined on the record they concern.  An insert concerns its own new record, so
inserts spread over all tasks although they name no id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tessera.functions.records import decode_fields, payload_reason

FIELDS = ["book_name", "book_author", "isbn"]
KEY = "book_id"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_seq`` (replayed copies are identical) with ``op`` in lower case."""
    return changes.dropDuplicates(["change_seq"]).withColumn("op", F.lower(F.col("op")))


def decode_payloads(changes: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Adds ``valid``, ``reason`` and the decoded ``fields`` (null when invalid)."""
    reason = payload_reason("payload", fields)
    decoded = decode_fields("payload", fields)
    out = changes.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    for f in fields:
        out = out.withColumn(f, F.when(F.col("valid"), decoded[f]))
    return out


def new_record_id(seq: str | F.Column) -> F.Column:
    """A 24-hex id derived from the inserting change's sequence number."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.substring(F.sha2(F.concat(F.lit("insert:"), s.cast("string")), 256), 1, 24)


def lookup(table: DataFrame, keys: DataFrame, key: str = KEY, fields: list[str] = FIELDS) -> DataFrame:
    """``key, found, fields...``: one row per requested key; misses have null fields."""
    hits = table.select(key, *fields).withColumn("__hit", F.lit(True))
    return keys.select(key).join(hits, key, "left").select(
        key, F.coalesce(F.col("__hit"), F.lit(False)).alias("found"), *fields)


def to_json_records(table: DataFrame, names: dict[str, str], key: str = KEY) -> DataFrame:
    """``key, json``: each row as a JSON object with public field names, nulls written out."""
    obj = F.struct(*[F.col(src).alias(dst) for src, dst in names.items()])
    return table.select(key, F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def duplicates(table: DataFrame, fields: list[str] = FIELDS, key: str = KEY) -> DataFrame:
    """Groups of two or more rows equal in every field (null equals null)."""
    return (table.groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min(key).alias(f"first_{key}"))
            .filter(F.col("n_copies") >= 2))


def change_outcomes(table: DataFrame, changes: DataFrame, key: str = KEY,
                    fields: list[str] = FIELDS) -> DataFrame:
    """Every distinct change with ``op``, ``valid``, ``reason``, fields and its ``outcome``."""
    is_upd, is_del, is_ins = (F.col("op") == "update"), (F.col("op") == "delete"), (F.col("op") == "insert")
    own_id = new_record_id("change_seq")
    ch = decode_payloads(distinct_changes(changes), fields).withColumn(
        "__id", F.when(is_upd | is_del, F.coalesce(F.col(key), own_id)).otherwise(own_id))
    inserted = ch.filter(is_ins & F.col("valid")).select("__id", F.col("change_seq").alias("__born"))
    start = table.select(F.col(key).alias("__id"), F.lit(-2**63).cast("long").alias("__born"))
    ch = ch.join(start.unionByName(inserted), "__id", "left")
    exists = F.col(key).isNotNull() & (F.col("__born") < F.col("change_seq"))
    first_delete = ch.filter(is_del & exists).groupBy("__id").agg(F.min("change_seq").alias("__del_seq"))
    ch = ch.join(first_delete, "__id", "left")
    alive = exists & (F.col("__del_seq").isNull() | (F.col("change_seq") < F.col("__del_seq")))
    outcome = (
        F.when(is_ins, F.when(F.col("valid"), "inserted").otherwise("invalid"))
        .when(is_upd, F.when(~F.col("valid"), "invalid").when(alive, "updated").otherwise("not_found"))
        .when(is_del, F.when(exists & (F.col("change_seq") == F.col("__del_seq")), "deleted")
              .otherwise("not_found"))
        .otherwise("invalid")
    )
    reason = F.when(~(is_ins | is_upd | is_del), F.lit("unknown_op")).when(is_ins | is_upd, F.col("reason"))
    return ch.withColumn("outcome", outcome).withColumn("reason", reason).drop("__id", "__born", "__del_seq")


def apply_outcomes(table: DataFrame, outcomes: DataFrame, key: str = KEY,
                   fields: list[str] = FIELDS) -> DataFrame:
    """The table after the changes: surviving records, old and new, with their last update.
    ``inserted_by`` is the inserting change's sequence number, null for old ones."""
    inserted = outcomes.filter(F.col("outcome") == "inserted").select(
        new_record_id("change_seq").alias(key), *fields, F.col("change_seq").alias("inserted_by"))
    records = table.select(key, *fields, F.lit(None).cast("long").alias("inserted_by")).unionByName(inserted)
    updated = F.col("outcome") == "updated"
    fate = (outcomes.filter(F.col("outcome").isin("updated", "deleted")).groupBy(key)
            .agg(F.max_by(F.when(updated, F.struct(*fields)), F.when(updated, F.col("change_seq"))).alias("__new"),
                 F.bool_or(~updated).alias("__gone")))
    matched = F.col("__new").isNotNull()
    return (records.join(fate, key, "left").filter(~F.coalesce("__gone", F.lit(False)))
            .select(key, *[F.when(matched, F.col("__new")[f]).otherwise(F.col(f)).alias(f) for f in fields],
                    "inserted_by"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str = KEY,
                  fields: list[str] = FIELDS) -> tuple[DataFrame, DataFrame]:
    """``(new_table, outcomes)`` after applying ``changes`` in ``change_seq`` order."""
    outcomes = change_outcomes(table, changes, key, fields)
    return apply_outcomes(table, outcomes, key, fields), outcomes


def state_schema(table: DataFrame, key: str = KEY, fields: list[str] = FIELDS) -> StructType:
    """The columns of :func:`states_by_batch`."""
    kinds = [StructField("alive", BooleanType()), *(StructField(f, StringType()) for f in fields)]
    return StructType([StructField(key, table.schema[key].dataType), StructField("batch_id", LongType()), StructField("change_seq", LongType()),
                       StructField("inserted_by", LongType()), *kinds])


def states_by_batch(table: DataFrame, changes: DataFrame, key: str = KEY, fields: list[str] = FIELDS) -> DataFrame:
    """How each delivery batch leaves the records that it changes: ``key, batch_id, change_seq,
    inserted_by, alive, fields...``, with the last change that counted."""
    outcomes = change_outcomes(table, changes, key, fields).filter(F.col("outcome").isin("inserted", "updated", "deleted"))
    inserted = F.col("outcome") == "inserted"
    record = F.when(inserted, new_record_id("change_seq")).otherwise(F.col(key))
    state = F.struct((F.col("outcome") != "deleted").alias("alive"), *fields)
    return outcomes.groupBy(record.alias(key), "batch_id").agg(
        F.max_by(state, "change_seq").alias("__state"), F.max("change_seq").alias("change_seq"),
        F.max(F.when(inserted, F.col("change_seq"))).alias("inserted_by")).select(key, "batch_id", "change_seq", "inserted_by", "__state.*")


def snapshot(table: DataFrame, states: DataFrame, batch_id: int | None = None, key: str = KEY,
             fields: list[str] = FIELDS) -> DataFrame:
    """``table`` as the batches up to ``batch_id`` (all by default) left it, from their ``states``."""
    if batch_id is not None:
        states = states.filter(F.col("batch_id") <= batch_id)
    last = states.groupBy(key).agg(F.max_by(F.struct("alive", *fields), "change_seq").alias("__last"), F.max("inserted_by").alias("inserted_by"))
    known = F.col("__last").isNotNull()
    return table.select(key, *fields).join(last, key, "full_outer").filter(~known | F.col("__last.alive")).select(
        key, *[F.when(known, F.col("__last")[f]).otherwise(F.col(f)).alias(f) for f in fields], "inserted_by")


def apply_updates(table: DataFrame, changes: DataFrame, key: str = KEY,
                  fields: list[str] = FIELDS) -> tuple[DataFrame, DataFrame]:
    """Only the update requests: ``(updated_records, unknown)``.

    ``updated_records`` has each record hit by a valid update with its final fields and
    ``n_updates``; ``unknown`` lists valid updates whose id is not in the table (they are
    reported, never inserted)."""
    ups = decode_payloads(distinct_changes(changes).filter(F.col("op") == "update"), fields).filter("valid")
    known = table.select(key).withColumn("__known", F.lit(True))
    ups = ups.join(known, key, "left")
    applied = ups.filter(F.col("__known").isNotNull())
    unknown = ups.filter(F.col("__known").isNull()).select("change_seq", key)
    final = applied.groupBy(key).agg(
        F.max_by(F.struct(*fields), F.col("change_seq")).alias("__new"),
        F.count(F.lit(1)).alias("n_updates"))
    return final.select(key, *[F.col("__new")[f].alias(f) for f in fields], "n_updates"), unknown


def apply_inserts(table: DataFrame, changes: DataFrame, key: str = KEY,
                  fields: list[str] = FIELDS) -> tuple[DataFrame, DataFrame]:
    """Only the insert requests: ``(appended_table, new_records)``."""
    ins = decode_payloads(distinct_changes(changes).filter(F.col("op") == "insert"), fields).filter("valid")
    new = ins.select(new_record_id("change_seq").alias(key), *fields)
    return table.select(key, *fields).unionByName(new), new


def apply_deletes(table: DataFrame, changes: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Only the delete requests: ``(remaining_table, outcomes)`` with 'deleted' for the first
    delete of an existing id and 'not_found' for every other."""
    dels = distinct_changes(changes).filter(F.col("op") == "delete")
    known = table.select(key).withColumn("__known", F.lit(True))
    dels = dels.join(known, key, "left")
    first = dels.filter(F.col("__known").isNotNull()).groupBy(key).agg(F.min("change_seq").alias("__first"))
    outcomes = dels.join(first, key, "left").select(
        "change_seq", key,
        F.when(F.col("change_seq") == F.col("__first"), "deleted").otherwise("not_found").alias("outcome"))
    remaining = table.join(first.select(key), key, "left_anti")
    return remaining, outcomes


def version_history(table: DataFrame, changes: DataFrame, key: str = KEY, fields: list[str] = FIELDS,
                    block: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(versions, outcomes)``: every state that the records of ``table`` went through.

    A version has its number ``version`` from 0, the ``fields``, and the changes ``from_seq`` and
    ``to_seq`` that started and ended it (null at the start and for the current one).  Records
    inserted by the log are no part of it.  Versions are numbered within blocks of ``block``
    sequence numbers and shifted by the count of earlier blocks, so no task has to order all the
    changes of a record that changes very often.
    """
    requests = changes.filter(F.lower("op").isin("update", "delete"))
    outcomes = change_outcomes(table, requests, key, fields)
    events = (outcomes.filter(F.col("outcome").isin("updated", "deleted"))
              .select(key, "change_seq", "outcome", *fields,
                      F.floor(F.col("change_seq") / block).alias("__block")))
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = (events.groupBy(key, "__block")
                 .agg(F.count(F.lit(1)).alias("__n"), F.min("change_seq").alias("__first"))
                 .select(key, "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                         F.lead("__first").over(Window.partitionBy(key).orderBy("__block")).alias("__next")))
    within = Window.partitionBy(key, "__block").orderBy("change_seq")
    later = (events.withColumn("__nth", F.row_number().over(within))
             .withColumn("__following", F.lead("change_seq").over(within))
             .join(per_block, [key, "__block"])
             .filter(F.col("outcome") == "updated")
             .select(key, (F.col("__before") + F.col("__nth")).cast("int").alias("version"), *fields,
                     F.col("change_seq").alias("from_seq"),
                     F.coalesce("__following", "__next").alias("to_seq")))
    first_change = events.groupBy(key).agg(F.min("change_seq").alias("to_seq"))
    first = table.select(key, *fields).join(first_change, key, "left").select(
        key, F.lit(0).alias("version"), *fields, F.lit(None).cast("long").alias("from_seq"), "to_seq")
    return first.unionByName(later), outcomes


def invalid_isbns(table: DataFrame, key: str = KEY, isbn: str = "isbn") -> DataFrame:
    """``key, isbn, reason`` of the records whose ISBN, hyphens aside, is neither a valid ISBN-10
    nor a valid ISBN-13: 'missing', 'checksum' (right form, wrong sum) or 'malformed'."""
    digits = F.replace(F.col(isbn), F.lit("-"), F.lit(""))

    def weighted(weights: list[int]) -> F.Column:
        terms = [F.lit(w) * F.when(F.upper(F.substring(digits, i, 1)) == "X", 10)
                 .otherwise(F.substring(digits, i, 1).try_cast("int")) for i, w in enumerate(weights, start=1)]
        return sum(terms[1:], terms[0])

    ten, thirteen = digits.rlike(r"\A[0-9]{9}[0-9Xx]\z"), digits.rlike(r"\A97[89][0-9]{10}\z")
    fails = (F.when(ten, weighted(list(range(10, 0, -1))) % 11 != 0)
             .when(thirteen, weighted([1, 3] * 6 + [1]) % 10 != 0))
    reason = (F.when(F.col(isbn).isNull(), "missing").when(fails, "checksum")
              .when(~(ten | thirteen), "malformed"))
    return table.select(key, isbn, reason.alias("reason")).filter(F.col("reason").isNotNull())
