"""Jobs over saved news-search responses: scanning, search, monitoring and ingest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk import catalog as C
from newsdesk.operators import enrich as E
from newsdesk.operators import feeds as FD
from newsdesk.operators import triage as T
from newsdesk.plans.triage import critical_decisions, write_decisions
from newsdesk.session import job_dir
from newsdesk.sources import feed as FEED
from newsdesk.sources import layouts as L
from newsdesk.sources.tables import read_table

log = logging.getLogger("newsdesk.feeds")


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_responses")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved response with its parsed article list (declared schema)."""
    return FEED.scan(_responses(spark, tables_dir))


def feed_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article of every usable response, with its position."""
    return FEED.explode_articles(_responses(spark, tables_dir))


def feed_search(spark: SparkSession, tables_dir: str, q: str = "bank") -> DataFrame:
    """English articles whose title or content contains the search string."""
    return FD.search(_responses(spark, tables_dir), q)


def feed_source(
    spark: SparkSession, tables_dir: str, topic: str = "banking", q: str = "rates", language: str = "en", saved_dir: str | None = None
) -> DataFrame:
    """Articles that the responses to one search topic hold about a search string.

    saved_dir names responses already stored by topic (`layouts.store_by_topic`), of which only
    the topic's are read; without it they are stored that way first.
    """
    if saved_dir is None:
        saved_dir = job_dir(spark, "responses_by_topic")
        L.store_by_topic(_responses(spark, tables_dir), saved_dir)
    responses = L.responses_of_topic(spark, saved_dir, topic).filter(F.col("http_status") < 400)
    return FD.search(responses, q, language, ("response_id", "pos", "title", "content", "url", "published_at"))


def stored_article_lookup(spark: SparkSession, tables_dir: str, processed_dir: str | None = None) -> DataFrame:
    """How many processed rows each article of the newest feed response has, to skip known ones.

    processed_dir names processed articles already stored by URL (`layouts.store_by_url`);
    without it they are stored that way first.
    """
    if processed_dir is None:
        processed_dir = job_dir(spark, "processed_by_url")
        L.store_by_url(read_table(spark, tables_dir, "news_processed"), processed_dir)
    urls = FD.newest_urls(_responses(spark, tables_dir))
    rows = L.articles_at(spark, processed_dir, urls).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame([(u,) for u in urls], "url string")
    return listed.join(rows, "url", "left").select("url", F.coalesce("n", F.lit(0)).cast("long").alias("stored_rows"))


def feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and articles per configured search topic, flagging empty ones."""
    return FD.counts(read_table(spark, tables_dir, "feed_topics"), _responses(spark, tables_dir))


def feed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest distinct article URLs per search topic."""
    return FD.latest(_responses(spark, tables_dir), 10)


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of the news-search service per topic."""
    return FD.health(_responses(spark, tables_dir))


def feed_topic_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current each search topic's results are: newest publication time against the newest request."""
    return FD.freshness(_responses(spark, tables_dir))


def report_fetch_counts(messages: DataFrame) -> None:
    """Log the article count per topic, warning for topics that returned none.

    Only the per-topic aggregate (one row per search topic) reaches the driver.
    """
    for row in messages.groupBy("category").agg(F.count("pos").alias("n")).collect():
        if row["n"] == 0:
            log.warning("no articles fetched for topic %r", row["category"])
        else:
            log.info("fetched %d articles for topic %r", row["n"], row["category"])


def news_fetch(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Turn saved responses into five-field messages and write them to the message folder."""
    responses = _responses(spark, tables_dir)
    out = out or job_dir(spark, "messages")
    FD.messages(responses).write.parquet(out)
    written = spark.read.parquet(out)
    # Topics whose responses carried no usable article still get a (zero) count.
    counts = responses.select(F.col("topic").alias("category")).distinct().join(
        written.select("category", "pos"), "category", "left"
    )
    report_fetch_counts(counts)
    return written.select("response_id", "pos", "title", "content", "url", "published_at", "category", "value")


def end_to_end_decisions(responses: DataFrame, replies: DataFrame) -> DataFrame:
    """Feed responses -> messages -> enrichment -> triage decisions, as one plan."""
    msgs = FD.messages(responses).drop("value")
    processed = E.enrich(msgs, replies).select(
        "title", "summary", F.col("label").alias("category"), "url", "published_at"
    )
    return critical_decisions(T.routed(processed, replies, C.CRITICAL))


def news_end_to_end(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Saved feed responses through messages, enrichment and triage to stored decision rows."""
    d = end_to_end_decisions(_responses(spark, tables_dir), read_table(spark, tables_dir, "model_replies"))
    return write_decisions(d, out or job_dir(spark, "end_to_end_decisions"))
