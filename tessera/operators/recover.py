"""Complete records from lists of JSON objects that are cut off, damaged or wrapped in prose."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_START = re.compile(r"\[[ \t\n\r]*(?=\{)")
COMMA = re.compile(r"[ \t\n\r]*,[ \t\n\r]*")
LIST_END = re.compile(r"[ \t\n\r]*\]")
RECIPES = "array<struct<pos int, recipe_name string, ingredients array<string>, complete boolean>>"


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


#: Numbers are checked but not kept.
DECODER = json.JSONDecoder(parse_constant=_not_json, parse_int=lambda _: 0, parse_float=lambda _: 0)


def closed_objects(text: str) -> tuple[list[tuple[int, dict]], bool] | None:
    """The objects of the first list of objects in ``text`` that end before the list does or breaks, each with
    its index, and whether the list ends; None without such a list.

    A value nested deeper than Python's parser goes counts as a break."""
    start = LIST_START.search(text)
    if not start:
        return None
    found, index, at = [], 0, start.end()
    while True:
        try:
            value, at = DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            return found, False
        if isinstance(value, dict):
            found.append((index, value))
        comma = COMMA.match(text, at)
        if not comma:
            return found, LIST_END.match(text, at) is not None
        index, at = index + 1, comma.end()


def _text(value) -> str | None:
    """Strings only.  Half of a surrogate pair, which no text can hold, becomes a replacement character."""
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def _ingredients(value) -> list[str] | None:
    if isinstance(value, str):
        return [piece for piece in (_text(p).strip(" ") for p in value.split(",")) if piece]
    return [_text(v) for v in value if isinstance(v, str)] if isinstance(value, list) else None


def _recipes(text: str | None) -> list[dict] | None:
    parsed = closed_objects(text) if text is not None else None
    return parsed and [{"pos": i, "recipe_name": _text(r.get("recipe_name")), "ingredients": _ingredients(r.get("ingredients")),
                        "complete": parsed[1]} for i, r in parsed[0]]


def recover_recipes(replies: DataFrame, key: str = "reply_id", text: str = "reply_text") -> DataFrame:
    """``key, recipes``: each reply's complete recipes; null if its text is null or holds no list of objects."""
    def recover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({key: pdf[key], "recipes": [_recipes(t) for t in pdf[text]]})

    return replies.select(key, text).mapInPandas(recover, f"{key} {replies.schema[key].dataType.simpleString()}, recipes {RECIPES}")


def without_recipes(recovered: DataFrame) -> DataFrame:
    """``key, reason`` of the replies that give no recipe: 'no_list', or 'cut_off' before the first one was complete."""
    return recovered.filter(F.col("recipes").isNull() | (F.size("recipes") == 0)).select(
        F.col(recovered.columns[0]), F.when(F.col("recipes").isNull(), "no_list").otherwise("cut_off").alias("reason"))
