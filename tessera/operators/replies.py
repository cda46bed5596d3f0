"""Typed rows from text-model replies that should hold a JSON list of objects.

A reply is trimmed and, when it opens with a ``` fence, its first and last lines are removed.
It is valid when the rest parses as a JSON array.  Each element that is an object becomes a row
with its 0-based position; a field of the wrong JSON type becomes null.  Parsing uses Spark's
variant type, so the element and field types are inspected in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import is_one_json_value


def unfence(text: str | Column) -> Column:
    """Trim whitespace; when the text starts with ```, drop its first and last lines."""
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"^\s+|\s+$", "")
    lines = F.split(t, "\n", -1)
    inner = F.array_join(F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0))), "\n")
    return F.when(t.startswith("```"), inner).otherwise(t)


def _type_of(expr: str) -> Column:
    return F.expr(f"schema_of_variant({expr})")


def parse_replies(replies: DataFrame, key: str = "reply_id", text: str = "reply_text",
                  fields: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: ``key, pos, <fields>`` per object element, and invalid replies
    with ``key, reason`` ('null' or 'not_json_array').

    ``fields`` maps each field to its type, 'string' or 'array<string>'; the default is the
    recipe shape ``recipe_name string, ingredients array<string>``.
    """
    fields = fields or {"recipe_name": "string", "ingredients": "array<string>"}
    parsed = replies.select(key, F.col(text).alias("__raw"), F.col(text).alias("__t"))
    parsed = parsed.withColumn("__t", unfence("__t")).withColumn("__v", F.expr("try_parse_json(__t)"))
    is_array = _type_of("__v").startswith("ARRAY")
    tagged = parsed.withColumn(
        "reason", F.when(F.col("__raw").isNull(), "null").when(~(F.coalesce(is_array, F.lit(False)) & is_one_json_value(F.col("__t"))), "not_json_array"))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(key, "reason")
    elems = tagged.filter(F.col("reason").isNull()).select(
        key, F.posexplode(F.expr("try_variant_get(__v, '$', 'array<variant>')")).alias("pos", "__e"))
    objects = elems.filter(_type_of("__e").startswith("OBJECT"))
    cols = []
    for name, kind in fields.items():
        path = f"'$.{name}'"
        field_type = _type_of(f"variant_get(__e, {path})")
        want = "STRING" if kind == "string" else "ARRAY"
        ok = field_type == want if kind == "string" else field_type.startswith(want)
        cols.append(F.when(ok, F.expr(f"try_variant_get(__e, {path}, '{kind}')")).alias(name))
    rows = objects.select(key, F.col("pos").cast("int").alias("pos"), *cols)
    return rows, rejected


def ingredient_pairs(replies: DataFrame, text: str = "reply_text") -> DataFrame:
    """``first, second, n_recipes, lift`` of every two ingredients that share a recipe.

    ``lift`` compares the recipes holding both with what independent ingredients would give; it
    counts every recipe with an ingredient array, empty ones too."""
    rows, _ = parse_replies(replies, text=text, fields={"ingredients": "array<variant>"})
    strings = F.expr("""array_sort(array_distinct(transform(
        filter(ingredients, v -> schema_of_variant(v) = 'STRING'), v -> variant_get(v, '$', 'string'))))""")
    recipes = rows.filter(F.col("ingredients").isNotNull()).select(strings.alias("items"))
    total = recipes.count()
    single = recipes.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.expr("""flatten(transform(items, (a, i) -> transform(
        slice(items, i + 2, size(items)), b -> struct(a AS first, b AS second))))""")
    both = recipes.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n_recipes"))
    return (both.join(single.toDF("first", "n_first"), "first").join(single.toDF("second", "n_second"), "second")
            .select("first", "second", "n_recipes",
                    (F.col("n_recipes") * F.lit(float(total)) / (F.col("n_first") * F.col("n_second"))).alias("lift")))
