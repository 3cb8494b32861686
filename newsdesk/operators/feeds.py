"""Operators over saved news-search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions import messages as M
from newsdesk.functions.timeparse import parse_instant
from newsdesk.operators.topk import top_k_per_group
from newsdesk.sources import feed as FEED


def counts(topics: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses and fetched articles per search topic; topics without responses are kept.

    The response side is aggregated per topic first, so the outer join with the topic
    list is one-to-one.
    """
    r = FEED.scan(responses).groupBy("topic").agg(
        F.count(F.lit(1)).alias("responses"), F.sum(F.coalesce(F.col("n_articles"), F.lit(0))).cast("long").alias("articles")
    )
    t = topics.groupBy("topic").agg(F.bool_or("active").alias("active"))
    j = t.join(r, "topic", "full_outer")
    arts = F.coalesce(F.col("articles"), F.lit(0)).cast("long")
    return j.select(
        "topic", "active", F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
        arts.alias("articles"), (arts == 0).alias("empty"),
    )


def latest(responses: DataFrame, k: int = 10) -> DataFrame:
    """The k newest distinct article URLs per topic, newest first (ties by URL).

    Only elements whose url is a JSON string count; the url is read as a VARIANT so its
    JSON type can be checked.
    """
    e = responses.select("topic", F.explode(FEED.article_texts(F.col("body"))).alias("text"))
    e = e.select("topic", F.from_json("text", "url variant, publishedAt string").alias("e"))
    a = e.filter(F.schema_of_variant("e.url") == "STRING").select(
        "topic",
        F.variant_get("e.url", "$", "string").alias("url"),
        F.col("e.publishedAt").alias("published_at"),
    )
    per_url = (
        a.groupBy("topic", "url").agg(F.max(parse_instant(F.col("published_at"))).alias("published_ts"))
        .filter(F.col("published_ts").isNotNull())
    )
    top = top_k_per_group(per_url, ["topic"], [F.desc("published_ts"), F.asc("url")], k, salt_on="url")
    return top.select("topic", "rank", "url", "published_ts")


def health(responses: DataFrame) -> DataFrame:
    """Outcome of each response (first match wins), counted per topic."""
    body = F.col("body")
    articles = FEED.article_texts(body)
    outcome = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(body.isNull(), "no_body")
        .when(~FEED.is_object(body), "bad_json")
        .when(articles.isNull(), "no_articles")
        .when(F.size(articles) == 0, "empty")
        .otherwise("ok")
    )
    return responses.groupBy("topic", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))


def newest_urls(responses: DataFrame, first_try: int = 100) -> list[str]:
    """Distinct URLs of the newest response that lists an article with one; none if no response does.

    The newest responses are parsed first, all others only if none of those has a URL. Only
    the URLs of one response reach the driver.
    """
    order = ["requested_at", "response_id"]
    for some in (responses.orderBy(*[F.desc_nulls_last(c) for c in order]).limit(first_try), responses):
        e = some.select(*order, F.explode(FEED.article_texts(F.col("body"))).alias("text"))
        e = e.select(F.struct(*order).alias("response"), F.from_json("text", "url variant").alias("e"))
        a = e.filter(F.schema_of_variant("e.url") == "STRING").select("response", F.variant_get("e.url", "$", "string").alias("url"))
        newest = a.groupBy("response").agg(F.collect_set("url").alias("urls")).orderBy(F.desc("response")).first()
        if newest:
            return sorted(newest["urls"])
    return []


def search(responses: DataFrame, q: str, language: str = "en", columns=("response_id", "pos", "title", "url")) -> DataFrame:
    """Articles of responses in a language whose title or content contains q, ignoring case."""
    a = FEED.explode_articles(responses.filter(F.col("language") == language))
    needle = q.lower()
    hit = F.coalesce(F.lower(F.col("title")).contains(needle), F.lit(False)) | F.coalesce(
        F.lower(F.col("content")).contains(needle), F.lit(False)
    )
    return a.filter(hit).select(*columns)


def messages(responses: DataFrame) -> DataFrame:
    """One five-field article message per returned article; the feed tag is the response topic."""
    a = FEED.explode_articles(responses, keep=("response_id", "topic"))
    m = a.select("response_id", "pos", "title", "content", "url", "published_at", F.col("topic").alias("category"))
    return m.withColumn("value", M.encode())


def freshness(responses: DataFrame) -> DataFrame:
    """Per search topic: responses, the newest request, the newest readable publication time
    among the returned articles, and how many seconds the latter lags the former.

    A topic whose responses carry no readable publication time gets nulls, which flags a
    search that returns nothing current.
    """
    times = F.transform(FEED.parsed_articles(F.col("body")), lambda e: parse_instant(e["publishedAt"]))
    per_response = responses.select("topic", "requested_at", F.array_max(times).alias("newest"))
    g = per_response.groupBy("topic").agg(
        F.count(F.lit(1)).alias("responses"), F.max("requested_at").alias("last_requested_at"),
        F.max("newest").alias("newest_published_at"),
    )
    return g.withColumn(
        "lag_s", (F.unix_micros("last_requested_at") - F.unix_micros("newest_published_at")) / F.lit(1_000_000.0)
    )
