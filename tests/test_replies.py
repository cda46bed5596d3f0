import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.functions.records import is_one_json_value, payload_reason
from tessera.operators import replies as ops
from tessera.plans import replies as plans
from tests.oracle import assert_rows_equal, spark_rows


def _parse_by_rules(reply_id, text):
    """Plain-Python statement of the parsing rules, used as the brute-force answer."""
    if text is None:
        return None
    t = text.strip()
    if t.startswith("```"):
        t = "\n".join(t.split("\n")[1:-1])
    try:
        value = json.loads(t)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    out = []
    for pos, e in enumerate(value):
        if not isinstance(e, dict):
            continue
        name = e.get("recipe_name")
        ingr = e.get("ingredients")
        out.append((reply_id, pos, name if isinstance(name, str) else None,
                    [x if isinstance(x, str) or x is None else json.dumps(x) for x in ingr]
                    if isinstance(ingr, list) else None))
    return out


def test_small_cases(spark):
    # Replies made up for the test: fenced, prose-prefixed, truncated, wrong types.
    rows = [
        (1, '```json\n[{"recipe_name": "A", "ingredients": ["x", "y"]}]\n```'),
        (2, 'Here you go: [{"recipe_name": "B"}]'),
        (3, '[{"recipe_name": "C", "ingredients": ["x"'),
        (4, "[]"),
        (5, None),
        (6, '  [5, {"recipe_name": 7, "ingredients": "salt", "extra": 1}, {"ingredients": []}]  '),
        (7, '{"recipe_name": "D"}'),
    ]
    df = spark.createDataFrame(rows, "reply_id long, reply_text string")
    got, bad = ops.parse_replies(df)
    assert sorted(spark_rows(got)) == [(1, 0, "A", ["x", "y"]), (6, 1, None, None), (6, 2, None, [])]
    assert sorted(spark_rows(bad)) == [(2, "not_json_array"), (3, "not_json_array"), (5, "null"), (7, "not_json_array")]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_plain_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = duckdb.sql(f"SELECT reply_id, reply_text FROM '{path}/model_replies.parquet'").fetchall()
    expect, invalid = [], set()
    for rid, text in raw:
        parsed = _parse_by_rules(rid, text)
        if parsed is None:
            invalid.add(rid)
        else:
            expect += parsed
    assert_rows_equal(spark_rows(plans.recipe_replies_parse_job(spark, path)), expect)
    assert {r.reply_id for r in plans.rejected_replies(spark, path).collect()} == invalid


def test_text_around_one_json_value_is_rejected(spark):
    """The texts are deliberately broken for the test."""
    from pyspark.sql import functions as F

    from tessera.functions.records import is_one_json_value, payload_reason

    bad = ['[{"a":1}] Enjoy your meal!', '{"a":1}}', '{"a":1} {"b":2}', "{'a':1}", '{"a":"x\ny"}', '{"a":', ""]
    good = ['{"a":1}', ' [1, 2] ', '{"a":{"b":[]}}']
    table = spark.createDataFrame([(x, x in good) for x in bad + good], "t string, ok boolean")
    assert table.filter(is_one_json_value(F.col("t")) != F.col("ok")).count() == 0
    assert table.filter(payload_reason("t", []).isNull()).count() == 2


def test_ingredient_pairs(spark):
    # Replies made up for the test.
    replies = ['[{"ingredients": ["b", "a", "a", 3]}, {"ingredients": ["a", "b", "c"]}, {"ingredients": []}, 5]',
               '```json\n[{"ingredients": ["c"]}, {"ingredients": "a"}, {"recipe_name": "x"}]\n```',
               '[{"ingredients": ["a", "b"]}] Enjoy!', None]
    table = spark.createDataFrame(list(enumerate(replies)), "reply_id long, reply_text string")
    got = {(r.first, r.second): (r.n_recipes, r.lift) for r in ops.ingredient_pairs(table).collect()}
    assert got == {("a", "b"): (2, 2.0), ("a", "c"): (1, 1.0), ("b", "c"): (1, 1.0)}


def test_json_values_may_repeat_a_key(spark):
    """The texts are made up for the test; a strict parser takes the ones marked True."""
    texts = {'{"a": 1, "a": 2}': True, '[{"a": 1, "a": [2]}]': True, "[1]\n": True, "{'a': 1}": False, "1] [2": False, '{"a": 1} x': False,
             "[1,]": False, "NaN": False, "": False, '1}{"v": 1': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in df.select("t", is_one_json_value(F.col("t")).alias("v")).collect()} == texts
    payload = '{"book_name": "x", "book_name": "y", "book_author": null, "isbn": "1"}'
    [row] = spark.createDataFrame([(payload,)], "p string").select(payload_reason("p", ["book_name", "book_author", "isbn"]).alias("r")).collect()
    assert row.r is None
