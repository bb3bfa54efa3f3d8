"""Lenient decoding of JSON post records into typed columns.

A raw line is kept when it holds exactly one JSON object under standard
JSON, with duplicate members keeping the last value and ``NaN`` /
``Infinity`` accepted.  A leading byte-order mark, a non-object value or
any non-whitespace after the object rejects the line.

Spark's JSON reader ignores text after the first value, so validity is
checked twice on the JVM: the line is parsed inside an object wrapper
``{"v": line}`` and counted inside an array wrapper ``[line]``.  Text after
the object breaks at least one of the two wrappers, whatever it starts with.

Members are read as ``VARIANT`` so their JSON types survive: a count of
``"12.5"`` (a string) differs from ``12.7`` (a number).  A variant can't hold
an object that repeats a member, so the author's members are read as fields,
and whether a line is valid doesn't depend on the parse that reads variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.timestamps import parse_created_at

# Strict JSON: Spark accepts single quotes unless told otherwise.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

POST_MEMBERS = ("id_str", "created_at", "text", "lang", "favorite_count", "retweet_count")

_WRAPPED_SCHEMA = (
    "v struct<" + ", ".join(f"{m}: variant" for m in POST_MEMBERS)
    + ", user: struct<screen_name: variant, location: variant>>"
)


def _object_wrapped(value: Column, schema: str = _WRAPPED_SCHEMA) -> Column:
    return F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), schema, JSON_OPTIONS)


def is_json_object(value: Column) -> Column:
    """True when ``value`` holds exactly one JSON object, whatever its members are."""
    parsed = _object_wrapped(value, "v struct<_probe: string>, _corrupt_record string")
    return F.coalesce(
        parsed["_corrupt_record"].isNull() & parsed["v"].isNotNull() & single_json_value(value), F.lit(False)
    )


def _in_array(value: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<struct<user: string>>", JSON_OPTIONS)


def single_json_value(value: Column) -> Column:
    """True when ``value`` holds no more than one JSON value (syntax checked)."""
    return F.coalesce(F.size(_in_array(value)) == 1, F.lit(False))


def variant_string(v: Column) -> Column:
    """The string held by variant ``v``; null when absent or not a JSON string."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_count(v: Column) -> Column:
    """A count member read like Python's ``int()``.

    Absent or JSON null gives 0; integers as is; floats truncated toward
    zero; booleans 1/0; strings of an optional sign and digits (surrounding
    whitespace allowed) as that integer.  Anything else, NaN and values
    outside 64 bits give null.
    """
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(0).cast("bigint")).otherwise(
        F.try_variant_get(v, "$", "bigint")
    )


def decode_post(value: Column) -> Column:
    """Struct ``(is_object, post_id, created_at, text, lang, screen_name,
    location, favorite_count, retweet_count)`` decoded from a JSON line."""
    v = _object_wrapped(value)["v"]
    # Where a later ``user`` is no object, the fields still hold those of an earlier one; its text tells.
    has_user = F.get(_in_array(value), 0)["user"].startswith("{")
    return F.struct(
        is_json_object(value).alias("is_object"),
        variant_string(v["id_str"]).alias("post_id"),
        parse_created_at(variant_string(v["created_at"])).alias("created_at"),
        variant_string(v["text"]).alias("text"),
        variant_string(v["lang"]).alias("lang"),
        F.when(has_user, variant_string(v["user"]["screen_name"])).alias("screen_name"),
        F.when(has_user, variant_string(v["user"]["location"])).alias("location"),
        variant_count(v["favorite_count"]).alias("favorite_count"),
        variant_count(v["retweet_count"]).alias("retweet_count"),
    )


def decode_wire(value: Column) -> Column:
    """Struct ``(is_object, text, created_at_text)`` of a two-field wire message."""
    v = _object_wrapped(value, "v struct<text: variant, created_at: variant>")["v"]
    return F.struct(
        is_json_object(value).alias("is_object"),
        variant_string(v["text"]).alias("text"),
        variant_string(v["created_at"]).alias("created_at"),
    )


def decode_utf8(b: Column) -> Column:
    """UTF-8 text of binary ``b``; null when ``b`` is null or not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))
