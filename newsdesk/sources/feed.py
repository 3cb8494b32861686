"""Saved replies of the news search service.

A reply body is JSON: {"status", "totalResults", "articles": [...]}. Each article carries
source{id,name}, author, title, description, url, urlToImage, publishedAt and content.
Bodies are parsed with a declared schema; a body is usable only when it is a JSON object
whose 'articles' value is an array. Every element of that array keeps its place; one that is
not an object (a number, a text, null) has only null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("title", S),
        T.StructField("content", S),
        T.StructField("url", S),
        T.StructField("publishedAt", S),
    ]
)

# Article elements as parsed from the body; the source name is kept for reporting.
_ELEMENT_SCHEMA = T.StructType(
    [T.StructField("source", T.StructType([T.StructField("name", S)]))] + list(ARTICLE_SCHEMA.fields)
)


def _read(body: Column, kind: str) -> Column:
    """[struct<articles>] of a body that is exactly one JSON object, its elements read as `kind`; else empty or null.

    The body stands first in an array that ends with a mark of its own, so text after the
    object shows. Elements are read one by one: one that is no object spoils none of the others.
    """
    mark = F.hex(F.xxhash64(body))
    wrapped = F.concat(F.lit("["), body, F.lit(',{"mark":"'), mark, F.lit('"}]'))
    schema = f"array<struct<articles:array<{kind}>,mark:string>>"
    found = F.from_json(wrapped, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(found) == 2) & F.get(found, F.lit(0)).isNotNull() & (F.get(found, F.lit(1))["mark"] == mark)
    return F.when(whole, F.slice(found, 1, 1))


def is_object(body: Column) -> Column:
    """True when the body is exactly one JSON object."""
    return _read(body, "string").isNotNull()


def article_texts(body: Column) -> Column:
    """JSON text of each element of 'articles', null for texts that hold JSON; null when the body is no object or holds no array there.

    Elements are read a second time as variants to tell such a text from an object. Variants
    know no repeated keys: in a body that repeats one, every element counts as what its text is.
    """
    texts, values = F.get(_read(body, "string"), F.lit(0))["articles"], F.get(_read(body, "variant"), F.lit(0))["articles"]
    objects = F.zip_with(texts, values, lambda text, value: F.when(F.schema_of_variant(value) != "STRING", text))
    return F.when(values.isNull(), texts).otherwise(objects)


def _element(text: Column) -> Column:
    """Struct of an article's fields, all null when the element is not an object."""
    found = F.from_json(text, _ELEMENT_SCHEMA)
    return F.struct(*[found[n].alias(n) for n in _ELEMENT_SCHEMA.names])


def parsed_articles(body: Column) -> Column:
    """array<struct<source, title, content, url, publishedAt>> for a usable body, else null."""
    return F.transform(article_texts(body), _element)


def with_articles(responses: DataFrame) -> DataFrame:
    """Add 'elements' (parsed article array, null for unusable bodies)."""
    return responses.withColumn("elements", parsed_articles(F.col("body")))


def scan(responses: DataFrame) -> DataFrame:
    """One row per response with its parsed article list and its length."""
    r = with_articles(responses)
    arts = F.transform(
        F.col("elements"),
        lambda e: F.struct(
            e["title"].alias("title"), e["content"].alias("content"), e["url"].alias("url"),
            e["publishedAt"].alias("publishedAt"),
        ),
    )
    return r.select(
        "response_id", "topic", "http_status",
        F.when(F.col("elements").isNotNull(), F.size("elements")).cast("int").alias("n_articles"),
        arts.alias("articles"),
    )


def explode_articles(responses: DataFrame, keep=("response_id",)) -> DataFrame:
    """One row per article element of every usable response, with its 0-based position."""
    r = responses.select(*keep, F.posexplode(article_texts(F.col("body"))).alias("pos", "text"))
    return r.select(*keep, "pos", _element(F.col("text")).alias("e")).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("e.source.name").alias("source_name"),
        F.col("e.title").alias("title"),
        F.col("e.content").alias("content"),
        F.col("e.url").alias("url"),
        F.col("e.publishedAt").alias("published_at"),
    )
