"""Streaming jobs run to completion over the stored message log.

Each job streams the files of the log table in place with availableNow, a bounded number of
files at a time, and returns what its sink holds. Outputs and checkpoints live in a fresh
run folder under the shared folder; pass base to reuse one, in which case a rerun resumes
from the checkpoint and adds only the messages of new files.

On a live topic, build the same queries from streaming.jobs over
streaming.log_stream.read_kafka with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.catalog import TASK_LABEL, TASK_SUMMARY
from newsdesk.functions.messages import MESSAGE_FIELDS
from newsdesk.operators import enrich as E
from newsdesk.operators import replies as R
from newsdesk.session import job_dir, path_exists
from newsdesk.sources.tables import SCHEMAS, read_table
from newsdesk.streaming import jobs as SJ
from newsdesk.streaming import waiting as WT
from newsdesk.streaming.log_stream import read_landed, run_available


# Files of the log in one micro-batch, so that no batch takes in the whole log.
FILES_PER_BATCH = 8


def _log(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the stored log where it lies.

    The pattern in the name lets a file stream read the table whether it is one file or a
    folder; a checkpoint remembers the files read, so later runs take in only new ones.
    """
    return read_landed(spark, f"{tables_dir}/topic_messages.parque[t]", files_per_batch)


def news_archive(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Archive the message log as a stream: valid messages to the archive, invalid ones to rejects."""
    base = base or job_dir(spark, "news_archive")
    run_available(SJ.archive(_log(spark, tables_dir), f"{base}/archive", f"{base}/rejects", f"{base}/_checkpoints/archive"))
    schema = "msg_offset bigint, " + ", ".join(f"{n} string" for n in MESSAGE_FIELDS) + ", batch_id bigint"
    return spark.read.schema(schema).parquet(f"{base}/archive").select("msg_offset", *MESSAGE_FIELDS)


def news_archive_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages of an archive run, with their reasons."""
    return spark.read.schema("msg_offset bigint, value binary, reject_reason string, batch_id bigint").parquet(
        f"{base}/rejects"
    ).drop("batch_id")


def store_reply_lookup(replies: DataFrame, path: str) -> DataFrame:
    """Resolve summary and label replies once and store them (at a new path) for stream-static joins.

    The lookup is written bucketed and sorted by input_sha256, one file per bucket, with as
    many buckets as the session's shuffle partitions. A micro-batch joined with it then
    shuffles only its own rows; the stored lookup is read in place, never re-shuffled or
    re-sorted per batch.
    """
    spark = replies.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"reply_lookup_{uuid.uuid4().hex}"
    lookup = R.lookup(replies, {TASK_SUMMARY: E.SUMMARY_COL, TASK_LABEL: E.LABEL_COL})
    (
        lookup.repartition(buckets, "input_sha256")
        .write.bucketBy(buckets, "input_sha256")
        .sortBy("input_sha256")
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def news_enrich_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stream the log, add summary and label from recorded replies, append to the processed table."""
    base = base or job_dir(spark, "news_enrich_stream")
    lookup = store_reply_lookup(read_table(spark, tables_dir, "model_replies"), f"{base}/reply_lookup/{uuid.uuid4().hex}")
    run_available(SJ.enrich(_log(spark, tables_dir), lookup, f"{base}/processed", f"{base}/_checkpoints/enrich"))
    return spark.read.parquet(f"{base}/processed").select("msg_offset", "title", "summary", "category", "url", "published_at")


def enrich_late_replies(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Enrich the stored log while replies still come in: each message waits for its own, up to a day.

    Both tables are read as streams to their ends, then the clock is set past the last
    deadline, which ends every wait. With the same base a rerun resumes and adds only
    messages that have not left yet.
    """
    base = base or job_dir(spark, "enrich_late_replies")
    clock, processed = f"{base}/clock", (f"{base}/processed", f"{base}/processed_gated")

    def set_clock(time) -> None:
        spark.createDataFrame([(time,)], "clock timestamp").coalesce(1).write.mode("append").parquet(clock)

    if not path_exists(spark, clock):
        set_clock(None)
    replies = spark.readStream.schema(SCHEMAS["model_replies"]).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(f"{tables_dir}/model_replies.parque[t]")
    ticks = spark.readStream.schema("clock timestamp").parquet(clock)
    writer = WT.enrich_when_answered(_log(spark, tables_dir), replies, ticks, processed[0], f"{base}/_checkpoints/waiting")
    run_available(writer)
    last = read_table(spark, tables_dir, "topic_messages").agg(F.max("kafka_ts")).first()[0]
    if last is not None:
        set_clock(last + WT.WAIT + timedelta(seconds=1))
        run_available(writer)
    run_available(WT.pass_gated(_log(spark, tables_dir), processed[1], f"{base}/_checkpoints/gated"))
    names = [c.split()[0] for c in WT.LEFT.split(", ")]
    stored = [spark.read.schema(WT.LEFT).parquet(path).select(*names) for path in processed]
    return stored[0].unionByName(stored[1])


def stream_throttle(
    spark: SparkSession, tables_dir: str, base: str | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Decode the log as a stream whose micro-batches hold at most max_files_per_trigger files."""
    base = base or job_dir(spark, "stream_throttle")
    run_available(SJ.decode(_log(spark, tables_dir, max_files_per_trigger), f"{base}/decoded", f"{base}/_checkpoints/decode"))
    return spark.read.parquet(f"{base}/decoded").select("msg_offset", *MESSAGE_FIELDS)


def message_rate_windows(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Messages per feed tag in hourly windows of the producer time stamp, from a stream."""
    base = base or job_dir(spark, "message_rate_windows")
    run_available(SJ.rate_windows(_log(spark, tables_dir), f"{base}/windows", f"{base}/_checkpoints/windows"))
    return SJ.latest_windows(spark, f"{base}/windows")


def stream_dedupe(
    spark: SparkSession, tables_dir: str, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Drop repeated articles from the message stream; the files of the log may come in any order of time."""
    base = base or job_dir(spark, "stream_dedupe")
    run_available(SJ.first_copies(_log(spark, tables_dir, files_per_batch), f"{base}/first_copies", f"{base}/_checkpoints/first_copies"))
    return SJ.stored_first_copies(spark, f"{base}/first_copies").select("msg_offset", "kafka_ts", "article_id", "url", "title", "category")


def topic_resume(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Second reader of the log: start at its end, then return what each later run finds new.

    The first run with a base only passes over the files that are there. Every later run adds
    the messages of new files to {base}/messages, whatever their partition, and returns them.
    The stream's checkpoint is the only position kept.
    """
    base = base or job_dir(spark, "topic_resume")
    log, out, checkpoint = _log(spark, tables_dir), f"{base}/messages", f"{base}/_checkpoints/follow"
    batches: list[int] = []
    if path_exists(spark, out):
        run_available(SJ.follow(log, out, checkpoint, batches))
    else:
        run_available(SJ.pass_over(log, checkpoint))
        # The empty store marks the first run as complete.
        spark.createDataFrame([], log.schema).write.parquet(out)
    stored = spark.read.schema(log.schema.add("batch_id", "long")).parquet(out)
    new = stored.filter(F.col("batch_id") >= min(batches)) if batches else stored.limit(0)
    return new.drop("batch_id")
