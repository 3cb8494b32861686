"""Jobs over the raw message log (table topic_messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions import messages as M
from newsdesk.functions.text import model_input, passes_gate, sha256_hex
from newsdesk.operators import log as LOG
from newsdesk.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five article fields of every message; malformed payloads give all-null rows."""
    return LOG.decode(_log(spark, tables_dir))


def message_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message can be archived, and the reason when it cannot."""
    return LOG.validate(_log(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC day and reason, to watch incoming data quality."""
    return LOG.reject_counts(_log(spark, tables_dir))


def published_at_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's publication time as a UTC timestamp (null where unreadable)."""
    return LOG.published_times(_log(spark, tables_dir))


def publish_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late messages arrive after publication, per feed tag."""
    return LOG.lag_stats(_log(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per feed tag."""
    return LOG.lag_quantiles(_log(spark, tables_dir))


def approx_distinct_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct article URLs and exact messages per UTC day of arrival."""
    return LOG.distinct_urls_per_day(_log(spark, tables_dir))


def content_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, too-short and over-limit content per feed tag."""
    return LOG.content_profile(_log(spark, tables_dir))


def source_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct URLs per publishing host."""
    return LOG.host_counts(_log(spark, tables_dir))


def top_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty article URLs sent most often."""
    return LOG.top_urls(_log(spark, tables_dir), 20)


def article_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable article id per message, derived from its URL."""
    return LOG.identity(_log(spark, tables_dir))


def article_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first message of each article, with the number of times it was sent."""
    return LOG.first_of_each_article(_log(spark, tables_dir))


def content_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message's content is long enough to send to the model."""
    return LOG.gate(_log(spark, tables_dir))


def content_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input of each gated-in message, its length in code points and its hash."""
    d = LOG.decode(_log(spark, tables_dir), ("content",))
    x = model_input(F.col("content"))
    return d.filter(passes_gate(F.col("content"))).select(
        "msg_offset", x.alias("model_input"), F.char_length(x).cast("int").alias("n_chars"),
        sha256_hex(x).alias("input_sha256"),
    )


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived article as a five-field JSON payload, ready to republish."""
    a = read_table(spark, tables_dir, "news_articles")
    return a.select(*M.MESSAGE_FIELDS, M.encode().alias("value"))
