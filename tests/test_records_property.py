"""Applying a change log with per-record aggregates equals replaying it one change at a time."""

import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import records as ops



def _new_id(seq):
    return hashlib.sha256(f"insert:{seq}".encode()).hexdigest()[:24]


IDS = ["b1", "b2", "b3", "zz", _new_id(1), _new_id(2), _new_id(4)]
BASE = [("b1", "One", "Ann", "1"), ("b2", "Two", None, "2"), ("b3", "Three", "Cy", None)]


def _payload(kind, n):
    if kind == "valid":
        return json.dumps({"book_name": f"name{n}", "book_author": None if n % 3 == 0 else f"a{n}", "isbn": str(n)})
    if kind == "missing":
        return json.dumps({"book_name": f"name{n}", "ISBN": str(n)})
    return '{"book_name": "tru'        # cut-off payload, made up for the test


change = st.tuples(st.sampled_from(["insert", "update", "delete", "UPDATE", "Delete", "merge"]),
                   st.sampled_from(IDS), st.sampled_from(["valid", "valid", "missing", "broken"]), st.booleans())


def _replay(changes):
    table = {b: (n, a, i, None) for b, n, a, i in BASE}
    outcomes = {}
    for seq, op, book, payload in changes:
        op = op.lower()
        obj = None
        try:
            obj = json.loads(payload) if payload is not None else None
        except ValueError:
            obj = None
        valid = isinstance(obj, dict) and all(k in obj for k in ops.FIELDS)
        if op == "insert":
            if valid:
                table[_new_id(seq)] = (obj["book_name"], obj["book_author"], obj["isbn"], seq)
                outcomes[seq] = "inserted"
            else:
                outcomes[seq] = "invalid"
        elif op == "update":
            if not valid:
                outcomes[seq] = "invalid"
            elif book in table:
                table[book] = (obj["book_name"], obj["book_author"], obj["isbn"], table[book][3])
                outcomes[seq] = "updated"
            else:
                outcomes[seq] = "not_found"
        elif op == "delete":
            outcomes[seq] = "deleted" if table.pop(book, None) is not None else "not_found"
        else:
            outcomes[seq] = "invalid"
    return {b: v for b, v in table.items()}, outcomes


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=0, max_size=14))
def test_aggregate_application_equals_replay(spark, log):
    changes = []
    for seq, (op, book, kind, replayed) in enumerate(log, start=1):
        row = (seq, 1 + seq // 4, op, None if op == "insert" else book, _payload(kind, seq))
        changes.append(row)
        if replayed:
            changes.append(row)
    base = spark.createDataFrame(BASE, "book_id string, book_name string, book_author string, isbn string")
    df = spark.createDataFrame(changes, "change_seq long, batch_id long, op string, book_id string, payload string")
    table, outcomes = ops.apply_changes(base, df)
    expect_table, expect_outcomes = _replay([(s, o, b, p) for s, _, o, b, p in sorted(set(changes))])
    assert {r.change_seq: r.outcome for r in outcomes.collect()} == expect_outcomes
    got = {r.book_id: (r.book_name, r.book_author, r.isbn, r.inserted_by) for r in table.collect()}
    assert got == expect_table
