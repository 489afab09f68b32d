"""JSON handling for topic values and API bodies.

Values arrive as UTF-8 bytes. Parsing is permissive: text that is not a JSON
object gives an all-null message, and a field of the wrong type becomes null
on its own while the rest of the message is kept. Bare ``NaN`` is read as a
double NaN.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level keys of a JSON object, each value kept as its raw JSON text.
_TOP_LEVEL = "map<string,string>"


def decode_utf8(value: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD and empty stays empty."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def top_level_fields(text: Column | str) -> Column:
    """Map of top-level key to raw value text; null unless the text is one JSON object.

    Empty text, cut-off JSON, arrays, HTML and other junk give null.
    """
    return F.from_json(text, _TOP_LEVEL)


# Parse result column that holds the text of input that is not one JSON object.
CORRUPT_COLUMN = "_corrupt_record"
_CORRUPT_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_COLUMN}


def probe_object(text: Column | str, string_fields=()) -> Column:
    """Parse of ``text`` that reads only ``string_fields``, each as raw text.

    A string field accepts any JSON value; the result is null for empty text.
    Nothing else of the message is built, which makes this much cheaper than
    a full parse.
    """
    ddl = ", ".join([f"`{name}` string" for name in string_fields] + [f"{CORRUPT_COLUMN} string"])
    return F.from_json(text, ddl, _CORRUPT_OPTIONS)


def one_object(text: Column | str, fields: T.StructType) -> Column:
    """The ``fields`` of text that is one JSON object and nothing else, in an array of one; null for any other text.

    The reader ignores what follows the value it reads. So the text is read as
    the only element of an array in a larger object, whose last member comes out
    only if everything before it is whole. One parse both reads and checks.
    """
    text = F.col(text) if isinstance(text, str) else text
    outer = T.StructType([T.StructField("objects", T.ArrayType(fields)), T.StructField("end", T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"objects":['), text, F.lit('],"end":true}')), outer, {"allowSingleQuotes": "false"})
    whole = lambda p: p["end"] & (F.size(p["objects"]) == 1) & p["objects"][0].isNotNull()
    # Through arrays, so that the parse stands in the plan once.
    return F.flatten(F.transform(F.array(parsed), lambda p: F.when(whole(p), p["objects"])))


_NO_FIELDS = T.StructType([T.StructField("_", T.BooleanType())])


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, false otherwise (never null)."""
    return one_object(text, _NO_FIELDS).isNotNull()


def with_top_level_key(body: Column | str, key: str, number: Column) -> Column:
    """JSON text of object ``body`` with top-level ``key`` set to the JSON number ``number``.

    When the key is absent, the member is written in front of the others and
    the rest of the text is kept byte for byte, so number spelling, bare NaN
    and white space survive. An existing key is replaced by rebuilding the
    object from its parsed members; every other key, nested value and null is
    kept. An object that cannot be rebuilt without a change (a repeated key,
    bare NaN) gets the member at its end, where it overrides the earlier one.
    Null unless ``body`` is a JSON object.
    """
    body = F.col(body) if isinstance(body, str) else body
    present = probe_object(body, [key])[key].isNotNull() | body.contains(json.dumps(key))
    member = F.concat(F.lit(json.dumps(key) + ": "), number.cast("bigint").cast("string"))
    rest = F.regexp_replace(body, r"^\s*\{", "")
    empty = body.rlike(r"^\s*\{\s*\}\s*$")
    inserted = F.concat(F.lit("{"), member, F.when(empty, F.lit("")).otherwise(F.lit(", ")), rest)
    appended = F.concat(F.regexp_replace(body, r"\}\s*$", ", "), member, F.lit("}"))
    parsed = F.when(~body.rlike("NaN|Infinity"), F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>"))
    kept = F.map_filter(parsed, lambda k, _v: k != F.lit(key))
    rebuilt = F.to_json(F.map_concat(kept, F.create_map(F.lit(key), number.cast("bigint").cast("variant"))))
    return (F.when(~is_json_object(body), F.lit(None).cast("string"))
            .when(~present | empty, inserted)
            .otherwise(F.coalesce(rebuilt, appended)))


def encode_utf8(text: Column | str) -> Column:
    """JSON text as the UTF-8 bytes a topic record carries."""
    return F.encode(text, "UTF-8")
