"""Codec of article messages: five string fields sent as UTF-8 JSON.

A message payload is valid UTF-8 JSON of an object with the keys title, content, url,
published_at and category. Values may be null; other JSON values are carried as their
compact JSON text. Keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FIELDS = ("title", "content", "url", "published_at", "category")

MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in MESSAGE_FIELDS])

# Reasons a payload cannot be archived, in the order they are tested.
REJECT_NOT_OBJECT = "not_json_object"
REJECT_INVALID_UTF8 = "invalid_utf8"
REJECT_MISSING_KEYS = "missing_keys"


def _text(value: Column) -> Column:
    return value.cast("string")


def decode_once(value: Column, fields=MESSAGE_FIELDS) -> Column:
    """Array of one struct of the fields, null when the payload is not exactly one UTF-8 JSON object.

    The parser stops at the end of the first value, so the payload is read as the first
    element of an array that ends with a mark of its own. Text after the object, a second
    object or a bracket that closes the array early leaves the mark out of its place.
    Expand the array with inline to have the payload parsed once for all fields.
    """
    text = _text(value)
    mark = F.hex(F.xxhash64(value))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in dict.fromkeys((*fields, "title"))])
    wrapped = F.concat(F.lit("["), text, F.lit(',{"title":"'), mark, F.lit('"}]'))
    found = F.from_json(wrapped, T.ArrayType(schema), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    read = F.struct(found.alias("found"), mark.alias("mark"), F.is_valid_utf8(text).alias("utf8"))

    def checked(r: Column) -> Column:
        whole = (F.size(r["found"]) == 2) & (F.get(r["found"], F.lit(1))["title"] == r["mark"])
        return F.when(r["utf8"] & whole, F.get(r["found"], F.lit(0)))

    return F.transform(F.array(read), checked)


def decode(value: Column) -> Column:
    """Struct of the five fields; null when the payload is not exactly one UTF-8 JSON object."""
    return F.get(decode_once(value), F.lit(0))


def is_json_object(value: Column) -> Column:
    """True when the payload is valid UTF-8 and exactly one JSON object."""
    return decode(value).isNotNull()


def decoded_fields(value: Column, fields=MESSAGE_FIELDS) -> list[Column]:
    """Decoded fields as top-level columns, in the order asked for."""
    d = decode(value)
    return [d.getField(n).alias(n) for n in fields]


def reject_reason(value: Column) -> Column:
    """Why a payload cannot be archived, or null when it can."""
    text = _text(value)
    keys = F.json_object_keys(text)
    required = F.array(*[F.lit(n) for n in MESSAGE_FIELDS])
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(REJECT_NOT_OBJECT))
        .when(~F.is_valid_utf8(text), F.lit(REJECT_INVALID_UTF8))
        .when(~is_json_object(value) | keys.isNull(), F.lit(REJECT_NOT_OBJECT))
        .when(F.size(F.array_except(required, keys)) > 0, F.lit(REJECT_MISSING_KEYS))
    )


def encode(*cols: Column) -> Column:
    """UTF-8 JSON payload of the five fields, null fields written as JSON null."""
    if not cols:
        cols = tuple(F.col(n) for n in MESSAGE_FIELDS)
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def article_id(url: Column, value: Column | None = None) -> Column:
    """Stable article key: hex SHA-256 of the URL; of the raw payload when the URL is null."""
    by_url = F.sha2(url.cast("binary"), 256)
    if value is None:
        return by_url
    return F.coalesce(by_url, F.sha2(value, 256))
