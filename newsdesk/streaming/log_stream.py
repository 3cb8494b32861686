"""Streaming readers of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.sources.tables import SCHEMAS


def read_landed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of log files from its first file; optionally bound each micro-batch."""
    r = spark.readStream.schema(SCHEMAS["topic_messages"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic from Kafka in the message-log layout.

    Needs the Kafka connector on the classpath. starting_offsets applies only when the
    query's checkpoint holds no position: 'earliest' replays the topic, 'latest' starts
    at its end.
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("kafka_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("kafka_ts"),
    )


def run_available(writer):
    """Start a stream writer, process everything available now, wait for the end; return the query."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
