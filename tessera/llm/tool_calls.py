"""Tool calls of conversations, linked to their results and written as canonical JSON.

Uses DataFrame functions only.  Calls and results meet in a hash join on conversation and call
id, so a very long conversation is spread over all tasks.  A call may name an earlier call whose
result it uses; its ``level`` is the number of calls it so depends on, and sorting by level and
turn puts every call after those it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

#: What schema_of_variant() calls the JSON values that a parameter type accepts.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}
MAX_BROADCAST_TOOLS = 10_000
MAX_ROUNDS = 64


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` from unique ``conv_id, call_id, after``.

    Each round doubles the number of steps that every call has looked back, so a chain of n
    calls takes log2(n) rounds.  Calls on a cycle, or after one, have a null level.  A call
    after an unknown one counts as a first call.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    steps = calls.withColumnRenamed("after", "up").join(known.withColumn("real", F.lit(1)), ["conv_id", "up"], "left").select(
        "conv_id", "call_id", F.when(F.col("real") == 1, F.col("up")).alias("up"), F.coalesce("real", F.lit(0)).cast("long").alias("level"))
    steps = cut_lineage(steps)
    left = steps.filter("up is not null").count()
    for _ in range(MAX_ROUNDS):
        if not left:
            break
        above = steps.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        steps = cut_lineage(steps.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        before, left = left, steps.filter("up is not null").count()
        if left == before:
            break
    return steps.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _fault(arguments: Column, parameters: Column) -> Column:
    """Why parsed ``arguments`` (a map, null if they are no JSON object) don't fit, else null."""
    declared = F.transform(parameters, lambda p: p["parameter"])
    missing = F.exists(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["parameter"]))
    unknown = F.exists(F.map_keys(arguments), lambda k: ~F.array_contains(declared, k))
    wrong = F.exists(parameters, lambda p: F.map_contains_key(arguments, p["parameter"]) & ~F.coalesce(
        F.regexp_like(F.schema_of_variant(F.try_element_at(arguments, p["parameter"])), F.concat(F.lit("^(?:"), p["kind"], F.lit(")$"))), F.lit(False)))
    return F.when(parameters.isNull(), "unknown_tool").when(arguments.isNull(), "not_an_object").when(missing, "missing_argument") \
        .when(unknown, "unknown_argument").when(wrong, "wrong_type")


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, turn, level, problem, json``: one row per distinct call.

    calls(conv_id, call_id, turn, name, arguments, after), results(conv_id, call_id, turn,
    content), schemas(name, parameter, type, required).  Of repeated calls or results of one id
    the earliest counts, ties by the other columns.  Rows without a conversation or call id are
    left out.  ``problem`` is null or the first of unknown_tool, not_an_object, missing_argument,
    unknown_argument, wrong_type, cycle, no_result.  ``json`` holds id, name, arguments and
    result with sorted keys and no white space; arguments that don't parse are null in it.
    """
    first = lambda df, *cols: df.filter("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct(*cols)).alias("c")).select("conv_id", "call_id", "c.*")
    calls = cut_lineage(first(calls, "turn", "name", "arguments", "after"))
    answers = first(results, "turn", "content").select("conv_id", "call_id", "content", F.lit(True).alias("answered"))
    kinds = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    tools = cut_lineage(schemas.groupBy("name").agg(F.collect_list(F.struct(
        "parameter", F.coalesce("required", F.lit(False)).alias("required"), kinds[F.col("type")].alias("kind"))).alias("parameters")))
    if tools.count() <= MAX_BROADCAST_TOOLS:
        tools = F.broadcast(tools)

    linked = calls.join(levels(calls.select("conv_id", "call_id", "after")), ["conv_id", "call_id"]).join(
        answers, ["conv_id", "call_id"], "left").join(tools, "name", "left")
    linked = linked.withColumn("_value", F.expr("try_parse_json(arguments)"))
    linked = linked.withColumn("_map", F.when(F.schema_of_variant("_value").startswith("OBJECT"), F.expr("try_cast(_value as map<string, variant>)")))
    problem = F.coalesce(_fault(F.col("_map"), F.col("parameters")), F.when(F.col("level").isNull(), "cycle"),
                         F.when(F.col("answered").isNull(), "no_result"))
    json = F.to_json(F.struct(F.col("_value").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")),
                     {"ignoreNullFields": "false"})
    return linked.select("conv_id", "call_id", "turn", "level", problem.alias("problem"), json.alias("json"))
