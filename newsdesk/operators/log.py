"""Operators over the raw message log (msg_offset, kafka_ts, value, ...).

Each takes the log as a DataFrame, so the same code runs on a stored table, a landed
message folder or a micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions import messages as M
from newsdesk.functions.dates import utc_date
from newsdesk.functions.text import MODEL_INPUT_CHARS, passes_gate, url_host
from newsdesk.functions.timeparse import parse_instant, seconds_between


def decode(log: DataFrame, fields=M.MESSAGE_FIELDS, keep=("msg_offset",)) -> DataFrame:
    """Decoded article fields per message; malformed payloads give all-null fields."""
    kept = [F.col(c).alias(f"_{c}") for c in keep]  # a kept column may have a field's name
    read = log.select(*kept, F.inline(M.decode_once(F.col("value"), fields)))
    return read.select(*[F.col(f"_{c}").alias(c) for c in keep], *fields)


def validate(log: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """valid flag and reject_reason per message."""
    reason = M.reject_reason(F.col("value"))
    return log.select(*keep, reason.isNull().alias("valid"), reason.alias("reject_reason"))


def reject_counts(log: DataFrame) -> DataFrame:
    """Rejected messages per UTC day of kafka_ts and reason, with the first offset."""
    r = log.select("msg_offset", utc_date(F.col("kafka_ts")).alias("day"), M.reject_reason(F.col("value")).alias("reject_reason"))
    return (
        r.filter(F.col("reject_reason").isNotNull())
        .groupBy("day", "reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset"))
    )


def published_times(log: DataFrame) -> DataFrame:
    """published_at text, its parsed UTC instant and whether it parsed."""
    d = decode(log, ("published_at",))
    ts = parse_instant(F.col("published_at"))
    return d.select("msg_offset", "published_at", ts.alias("published_ts"), ts.isNotNull().alias("parsed"))


def lags(log: DataFrame) -> DataFrame:
    """(category, lag_s) for messages whose publication time parses."""
    d = decode(log, ("category", "published_at"), keep=("kafka_ts",))
    ts = parse_instant(F.col("published_at"))
    return d.select("category", seconds_between(F.col("kafka_ts"), ts).alias("lag_s")).filter(
        F.col("lag_s").isNotNull()
    )


def lag_stats(log: DataFrame, late_after_s: float = 86_400.0) -> DataFrame:
    """Arrival delay per feed tag: count, mean, max, late (over a day) and ahead (negative)."""
    lag = F.col("lag_s")
    return lags(log).groupBy("category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count(F.when(lag > late_after_s, 1)).alias("late"),
        F.count(F.when(lag < 0, 1)).alias("ahead"),
    )


def lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of arrival delay per feed tag.

    percentile_approx keeps a bounded sketch per group (rank error 1/accuracy), merged
    across partitions, so a hot feed tag costs no more memory than a small one.
    """
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return (
        lags(log)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))
    )


def distinct_urls_per_day(log: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Messages and approximate distinct URLs per UTC day of arrival.

    URLs go into a DataSketches HLL sketch per day: exact list/set modes while a day has
    few URLs, then a 2^lg_config_k-register HLL (about 0.4% relative standard error at
    16). Sketches are built per partition and merged, so memory per day stays bounded.
    """
    d = decode(log, ("url",), keep=("kafka_ts",))
    return d.groupBy(utc_date(F.col("kafka_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).cast("double").alias("approx_urls"),
    )


def content_profile(log: DataFrame) -> DataFrame:
    """Per feed tag: messages, null content, gated (null included), over the input limit."""
    d = decode(log, ("content", "category"))
    c = F.col("content")
    return d.groupBy("category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(c.isNull(), 1)).alias("null_content"),
        F.count(F.when(~passes_gate(c), 1)).alias("gated"),
        F.count(F.when(F.char_length(c) > MODEL_INPUT_CHARS, 1)).alias("over_limit"),
    )


def host_counts(log: DataFrame) -> DataFrame:
    """Messages and distinct URLs per lower-cased host (null host is one group)."""
    d = decode(log, ("url",))
    return d.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("url").alias("urls")
    )


def top_urls(log: DataFrame, k: int = 20) -> DataFrame:
    """The k URLs sent most often (ties by URL), ranked 1..k.

    Counting is a partial aggregation; the ranking keeps a per-partition top k before
    one small final sort, so no partition ever holds more than k candidates.
    """
    counts = decode(log, ("url",)).filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = counts.orderBy(F.desc("messages"), F.asc("url")).limit(k)
    w = Window.orderBy(F.desc("messages"), F.asc("url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "messages")


def gate(log: DataFrame) -> DataFrame:
    """passes: whether the message's content goes to the model."""
    d = decode(log, ("content",))
    return d.select("msg_offset", passes_gate(F.col("content")).alias("passes"))


def identity(log: DataFrame) -> DataFrame:
    """article_id per message: SHA-256 of the URL, or of the payload when the URL is null."""
    d = decode(log, ("url",), keep=("msg_offset", "value"))
    return d.select("msg_offset", "url", M.article_id(F.col("url"), F.col("value")).alias("article_id"))


def first_of_each_article(log: DataFrame) -> DataFrame:
    """One row per article (URL hash): its first message and the number of messages.

    min(struct(msg_offset, ...)) is aggregated partially on the map side, so the live page
    that holds a large share of the log is reduced before the shuffle.
    """
    d = decode(log, ("url", "title", "category"), keep=("msg_offset",)).filter(F.col("url").isNotNull())
    first = F.min(F.struct("msg_offset", "url", "title", "category"))
    return (
        d.groupBy(M.article_id(F.col("url")).alias("article_id"))
        .agg(first.alias("f"), F.count(F.lit(1)).alias("occurrences"))
        .select("article_id", "f.msg_offset", "f.url", "f.title", "f.category", "occurrences")
    )


def latest_of_each_article(log: DataFrame) -> DataFrame:
    """One row per article (URL hash): its latest message (kafka_ts, then msg_offset) and a version count."""
    d = decode(log, keep=("msg_offset", "kafka_ts")).filter(F.col("url").isNotNull())
    last = F.max(F.struct("kafka_ts", "msg_offset", "url", "title", "content", "published_at", "category"))
    return (
        d.groupBy(M.article_id(F.col("url")).alias("article_id"))
        .agg(last.alias("l"), F.count(F.lit(1)).alias("versions"))
        .select(
            "article_id", "l.kafka_ts", "l.msg_offset", "l.url", "l.title", "l.content", "l.published_at",
            "l.category", "versions",
        )
    )


__all__ = [
    "decode", "validate", "reject_counts", "published_times", "lags", "lag_stats", "lag_quantiles",
    "distinct_urls_per_day", "content_profile", "host_counts", "top_urls", "gate", "identity",
    "first_of_each_article", "latest_of_each_article",
]


def missing_from_archive(log: DataFrame, archive: DataFrame) -> DataFrame:
    """The valid messages' records that the archive holds too rarely, each as often as it lacks.

    Messages count up and archive rows count down in one aggregation over the five fields,
    which treats nulls as equal and adds up repeats before the shuffle.
    """
    valid = log.filter(M.reject_reason(F.col("value")).isNull())
    sent = decode(valid, keep=()).select(*M.MESSAGE_FIELDS, F.lit(1).alias("n"))
    both = sent.unionByName(archive.select(*M.MESSAGE_FIELDS, F.lit(-1).alias("n")))
    lacking = both.groupBy(*M.MESSAGE_FIELDS).agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    # Repeated in two steps, so that no array grows with the number of copies.
    block = 10_000
    blocks = lacking.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(block).cast("long"))))
    copies = F.array_repeat(F.lit(True), F.least(F.lit(block), F.col("n") - F.col("start")).cast("int"))
    return blocks.withColumn("copy", F.explode(copies)).select("title", "content", "url", "category", "published_at")
