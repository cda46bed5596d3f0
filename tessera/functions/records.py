"""JSON payload checks for record changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: JSON as the standard has it, and a place for text that isn't.
STRICT_JSON = {"columnNameOfCorruptRecord": "bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether the whole text is a single JSON value.  Objects may repeat a key.

    Parsers stop at the end of the first value, so text after it shows only when the value
    stands inside an object and is counted inside an array.
    """
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, bad string", STRICT_JSON)
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) == 1
    return F.coalesce(inside["bad"].isNull() & single, F.lit(False))


def payload_reason(payload: str | Column, required: list[str]) -> Column:
    """Null when ``payload`` is a JSON object holding every ``required`` key (values may be
    null); 'malformed' when it is not a JSON object; 'missing_field' otherwise.  Key names
    compare exactly, so 'ISBN' does not stand for 'isbn'."""
    p = F.col(payload) if isinstance(payload, str) else payload
    keys = F.json_object_keys(p)
    has_all = F.lit(True)
    for k in required:
        has_all = has_all & F.array_contains(keys, F.lit(k))
    return F.when(keys.isNull() | ~is_one_json_value(p), F.lit("malformed")).when(~has_all, F.lit("missing_field"))


def decode_fields(payload: str | Column, fields: list[str]) -> Column:
    """The payload's ``fields`` as a struct of strings (non-string JSON values keep their text)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    schema = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    return F.from_json(p, schema)
