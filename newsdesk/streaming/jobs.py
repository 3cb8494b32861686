"""Streaming jobs over the message log.

Each job is a function of a streaming DataFrame (from read_landed or read_kafka) and its
output and checkpoint locations, returning a DataStreamWriter; the caller chooses the
trigger. Sinks are replay-safe: the file sink commits each micro-batch atomically through
its metadata log, and foreachBatch writers overwrite the partition of their batch id, so
a batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions import messages as M
from newsdesk.operators import enrich as E
from newsdesk.operators import log as LOG
from newsdesk.session import path_exists


def overwrite_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write a micro-batch's rows as partition batch_id=<id>, below those of other columns; a replay of the batch replaces only that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def archive(log: DataFrame, archive_dir: str, rejects_dir: str, checkpoint: str):
    """Append valid messages' five fields to the archive; send invalid ones to rejects with a reason."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(
            "msg_offset", "value", M.reject_reason(F.col("value")).alias("reject_reason"),
            *M.decoded_fields(F.col("value")),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_batch(b.filter(F.col("reject_reason").isNull()).select("msg_offset", *M.MESSAGE_FIELDS), archive_dir, batch_id)
            overwrite_batch(b.filter(F.col("reject_reason").isNotNull()).select("msg_offset", "value", "reject_reason"), rejects_dir, batch_id)
        finally:
            b.unpersist()

    return log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def enrich(log: DataFrame, reply_lookup: DataFrame, out: str, checkpoint: str):
    """Decode, summarize and label each message; append to the processed table (file sink).

    reply_lookup is a stored table of the latest reply per input hash (see
    operators.replies.lookup), joined stream-static on the hash each micro-batch.
    """
    decoded = LOG.decode(log)
    m = E.with_join_key(E.with_model_input(decoded))
    j = m.join(reply_lookup, "input_sha256", "left")
    p = F.col("passes")
    out_df = j.select(
        "msg_offset", "title",
        E.summary_value(p, F.col(E.SUMMARY_COL)).alias("summary"),
        E.label_value(p, F.col(E.LABEL_COL)).alias("category"),
        "url", "published_at",
    )
    return out_df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")


def follow(log: DataFrame, out: str, checkpoint: str, batches: list[int]):
    """Append every message to a store as it is; the ids of the micro-batches go to batches."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, out, batch_id)
        batches.append(batch_id)

    return log.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def pass_over(log: DataFrame, checkpoint: str):
    """Move a checkpoint to the log's end without reading the messages."""
    return log.writeStream.foreachBatch(lambda batch, batch_id: None).option("checkpointLocation", checkpoint)


def decode(log: DataFrame, out: str, checkpoint: str):
    """Decode every message into its five fields (file sink)."""
    return LOG.decode(log).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")


def rate_windows(log: DataFrame, out: str, checkpoint: str, window: str = "1 hour"):
    """Messages per feed tag in tumbling windows of kafka_ts, kept whole (no watermark).

    Window state is one count per (window, feed tag), so it grows with time span and tag
    count, not with message volume. Each micro-batch stores the new counts of the windows it
    changed under its batch id (latest_windows reads the newest of each), so a restart neither
    loses nor doubles them and late messages land in their own window.
    """
    d = LOG.decode(log, ("category",), keep=("kafka_ts",))
    counts = d.groupBy(F.window("kafka_ts", window).alias("w"), "category").agg(F.count(F.lit(1)).alias("messages"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch.select(F.col("w.start").alias("window_start"), "category", "messages"), out, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def latest_windows(spark, out: str) -> DataFrame:
    """The newest count that rate_windows stored of each window and feed tag."""
    stored = spark.read.schema("window_start timestamp, category string, messages long, batch_id long").parquet(out)
    return stored.groupBy("window_start", "category").agg(F.max_by("messages", "batch_id").alias("messages"))


def _articles(log: DataFrame) -> DataFrame:
    d = LOG.decode(log, ("url", "title", "category"), keep=("msg_offset", "kafka_ts", "value"))
    return d.select(
        "msg_offset", "kafka_ts", M.article_id(F.col("url"), F.col("value")).alias("article_id"), "url", "title", "category"
    ).filter(F.col("article_id").isNotNull())


def first_copies(log: DataFrame, out: str, checkpoint: str):
    """Keep the first copy of every article by kafka_ts, in whatever order and batches the copies arrive.

    Each micro-batch is joined with the articles stored so far and adds those that are new or
    earlier than the stored copy (stored_first_copies reads the earliest of each). No message is
    too late, and what a long log needs lies in the store, not in memory.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _stored_articles(batch.sparkSession, out).filter(F.col("batch_id") < batch_id) if path_exists(batch.sparkSession, out) else None
        first = _earliest(batch)
        if earlier is not None:
            seen = earlier.groupBy("article_id").agg(F.min(F.struct("kafka_ts", "msg_offset")).alias("seen"))
            first = first.join(seen, "article_id", "left").filter(F.col("seen").isNull() | (F.struct("kafka_ts", "msg_offset") < F.col("seen")))
        overwrite_batch(first.drop("seen"), out, batch_id)

    return _articles(log).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _earliest(articles: DataFrame) -> DataFrame:
    first = F.min(F.struct("kafka_ts", "msg_offset", "url", "title", "category")).alias("first")
    return articles.groupBy("article_id").agg(first).select("article_id", "first.*")


def _stored_articles(spark, out: str) -> DataFrame:
    schema = "article_id string, kafka_ts timestamp, msg_offset long, url string, title string, category string, batch_id long"
    return spark.read.schema(schema).parquet(out)


def stored_first_copies(spark, out: str) -> DataFrame:
    """The first copy of each article that first_copies stored."""
    return _earliest(_stored_articles(spark, out))


def dedupe(log: DataFrame, out: str, checkpoint: str, delay: str = "3 days"):
    """Drop repeated articles by article id, keeping state only within a watermark on kafka_ts.

    A repeat arriving more than `delay` after the watermark has passed its first copy is
    treated as new; messages later than the watermark itself are dropped by the stream. It suits
    a live topic, which arrives nearly in time order; first_copies takes any order.
    """
    deduped = _articles(log).withWatermark("kafka_ts", delay).dropDuplicatesWithinWatermark(["article_id"])
    return deduped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
