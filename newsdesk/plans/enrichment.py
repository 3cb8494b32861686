"""Enrichment jobs: summaries and labels from the recorded model replies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.catalog import TASK_LABEL, TASK_SUMMARY
from newsdesk.operators import enrich as E
from newsdesk.operators import log as LOG
from newsdesk.operators import model_calls as MC
from newsdesk.operators import replies as R
from newsdesk.session import job_dir, materialize, path_exists
from newsdesk.sources.tables import read_path, read_table


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "model_replies")


def _contents(spark, tables_dir):
    return LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("content",))


def summary_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded summary reply, normalized as enrichment stores it."""
    r = _replies(spark, tables_dir).filter(F.col("task") == TASK_SUMMARY)
    return r.select("request_id", "input_sha256", R.normalize_summary(F.col("reply")).alias("summary"))


def label_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded label reply, mapped onto the seven-value taxonomy."""
    r = _replies(spark, tables_dir).filter(F.col("task") == TASK_LABEL)
    return r.select("request_id", "input_sha256", R.normalize_label(F.col("reply")).alias("label"))


def reply_error_isolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per model request: the latest attempt decides, failures stay local."""
    return R.resolve(_replies(spark, tables_dir))


def enrich_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summarize and classify chat requests of each gated-in message."""
    return E.prompts(_contents(spark, tables_dir))


def summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary for every message from the recorded replies, or 'unknown'."""
    e = E.enrich(_contents(spark, tables_dir), _replies(spark, tables_dir))
    return e.select("msg_offset", "summary")


def classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A taxonomy label for every message from the recorded replies, or 'unknown'."""
    e = E.enrich(_contents(spark, tables_dir), _replies(spark, tables_dir))
    return e.select("msg_offset", F.col("label").alias("category"))


def enrich_unknown_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each message's summary and label are what they are."""
    e = E.enrich(_contents(spark, tables_dir), _replies(spark, tables_dir), reasons=True)
    return e.select("msg_offset", "summary_reason", "label_reason")


def reply_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of the log that still need a model call."""
    return E.cache_misses(_contents(spark, tables_dir), _replies(spark, tables_dir))


def backfill(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Processed rows (title, summary, category, url, published_at) for archived articles."""
    e = E.enrich(articles, replies)
    return e.select("title", "summary", F.col("label").alias("category"), "url", "published_at")


def archive_backfill_enrich(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Enrich the whole archive in one batch and store it as a processed table."""
    out = out or job_dir(spark, "processed_backfill")
    backfill(read_table(spark, tables_dir, "news_articles"), _replies(spark, tables_dir)).write.mode(
        "overwrite"
    ).parquet(out)
    return read_path(spark, out, "news_processed")


def unknown_reenrich(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fill in stored 'unknown' summaries and labels that have replies by now, as a new processed table."""
    out = out or job_dir(spark, "processed_again")
    processed, archive = (read_table(spark, tables_dir, t) for t in ("news_processed", "news_articles"))
    E.enrich_again(processed, archive, _replies(spark, tables_dir)).write.parquet(out)
    return read_path(spark, out, "news_processed")


def live_enrich(
    spark: SparkSession, tables_dir: str, client_factory, model: str, store_dir: str | None = None, **call_options
) -> DataFrame:
    """Enrich every message, asking a live model for each value without a successful recorded reply.

    client_factory makes the client on each executor; call_options are those of call_model.
    store_dir keeps the new replies (failures too) and the processed table, to which every run
    appends its articles. A later run with the same store_dir asks only for what failed.
    summary_source and label_source tell where a value comes from: 'gated' (too little
    content), 'recorded' or 'asked' in this run.
    """
    store_dir = store_dir or job_dir(spark, "live_enrichment")
    recorded = _replies(spark, tables_dir)
    if path_exists(spark, f"{store_dir}/replies"):
        earlier = spark.read.schema(recorded.schema).parquet(f"{store_dir}/replies")
        recorded = recorded.unionByName(earlier.select(recorded.columns))
    messages = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("title", "content", "url", "published_at"))

    # Inputs to ask for are found by their hashes; only the contents of those are shuffled.
    misses = materialize(E.cache_misses(messages, recorded), "reply_misses")
    hashed = E.with_model_input(messages.select("content")).filter("passes")
    waiting = hashed.join(misses.select("input_sha256").distinct(), "input_sha256", "left_semi").select("content")
    requests = MC.missing_requests(E.model_requests(waiting), misses)
    asked = MC.store_replies(MC.call_model(requests, client_factory, model, **call_options), f"{store_dir}/replies/run={uuid.uuid4().hex}")

    rows = E.attach_replies(E.with_model_input(messages), recorded)
    rows = E.attach_replies(rows, asked, {TASK_SUMMARY: "_summary_asked", TASK_LABEL: "_label_asked"})
    passes = F.col("passes")

    def chosen(old: str, new: str):
        return F.when(R.reply_ok(F.col(old)), F.col(old)).otherwise(F.col(new))

    def source(old: str):
        return F.when(~passes, "gated").when(R.reply_ok(F.col(old)), "recorded").otherwise("asked")

    enriched = rows.select(
        "msg_offset", "title",
        E.summary_value(passes, chosen(E.SUMMARY_COL, "_summary_asked")).alias("summary"),
        E.label_value(passes, chosen(E.LABEL_COL, "_label_asked")).alias("category"),
        "url", "published_at", source(E.SUMMARY_COL).alias("summary_source"), source(E.LABEL_COL).alias("label_source"),
    )
    enriched = materialize(enriched, "live_enriched")
    enriched.select("title", "summary", "category", "url", "published_at").write.mode("append").parquet(f"{store_dir}/processed")
    return enriched
