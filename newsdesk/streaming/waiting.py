"""Enrich messages as soon as their model replies are in, and no later than a deadline.

Messages and replies are two streams without a common order, and either may be read ahead of
the other. A third stream carries the clock: an entry says up to which time both have been
read. Only such an entry ends waits, so no message or reply ever counts as late, and a wait
ends only when nothing can change its outcome.

Whatever waits lies in a stored table, so an entry of the clock costs one join of the waiting
messages with the first good replies. A message is dropped from the table once it has left; of
the replies, all stay, for messages that are read later.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import TASK_LABEL, TASK_SUMMARY, UNKNOWN
from newsdesk.operators import enrich as E
from newsdesk.operators import log as LOG
from newsdesk.operators import replies as R
from newsdesk.streaming.jobs import overwrite_batch

WAIT = dt.timedelta(days=1)
LEFT = "msg_offset bigint, title string, summary string, category string, url string, published_at string, left_at timestamp"
_MESSAGE = ("input_sha256", "id", "at", "title", "url", "published_at")
_STORED = (
    "input_sha256 string, id bigint, at bigint, title string, url string, published_at string, task string, value string, "
    "clock timestamp, kind string, batch_id bigint"
)


def _events(log: DataFrame, replies: DataFrame, clock: DataFrame) -> DataFrame:
    """All three streams in one layout, with times in microseconds; only clock entries have a clock."""
    gated_in = E.with_model_input(LOG.decode(log, keep=("msg_offset", "kafka_ts"))).filter("passes")
    messages = gated_in.select(
        F.lit("message").alias("kind"), "input_sha256", F.col("msg_offset").alias("id"), F.unix_micros("kafka_ts").alias("at"), "title", "url", "published_at",
    )
    value = F.when(F.col("task") == TASK_SUMMARY, R.normalize_summary(F.col("reply"))).otherwise(R.normalize_label(F.col("reply")))
    answers = replies.filter(F.col("task").isin(TASK_SUMMARY, TASK_LABEL) & F.col("error").isNull()).select(
        F.lit("reply").alias("kind"), "input_sha256", F.col("request_id").alias("id"), F.unix_micros("replied_at").alias("at"), "task", value.alias("value"),
    )
    ticks = clock.select(F.lit("clock").alias("kind"), "clock")
    return messages.unionByName(answers, allowMissingColumns=True).unionByName(ticks, allowMissingColumns=True)


def _outcomes(messages: DataFrame, replies: DataFrame, wait: dt.timedelta) -> DataFrame:
    """When each message leaves by the replies known so far, and with which summary and label."""
    tasks = (TASK_SUMMARY, TASK_LABEL)
    first = [F.min(F.when(F.col("task") == t, F.struct("at", "id", "value"))).alias(f"first_{t}") for t in tasks]
    known = replies.groupBy("input_sha256").agg(*first)
    deadline = F.col("at") + F.lit(wait // dt.timedelta(microseconds=1))
    summary, label = (F.when(F.col(f"first_{t}.at") <= deadline, F.col(f"first_{t}")) for t in tasks)
    answered = summary.isNotNull() & label.isNotNull()
    return messages.join(known, "input_sha256", "left").select(
        *_MESSAGE,
        F.coalesce(summary["value"], F.lit(UNKNOWN)).alias("summary"), F.coalesce(label["value"], F.lit(UNKNOWN)).alias("category"),
        F.when(answered, F.greatest("at", summary["at"], label["at"])).otherwise(deadline).alias("left_at"),
    )


def enrich_when_answered(log: DataFrame, replies: DataFrame, clock: DataFrame, out: str, checkpoint: str, wait: dt.timedelta = WAIT):
    """Append each message whose content goes to the model to a table once, when its wait ends.

    clock: a stream of timestamps up to which the log and the replies have been read. A
    micro-batch adds its messages, replies and clock entries to the table of waits, inside the
    checkpoint. One with a clock entry then stores the messages that leave, those that still
    wait, and last a mark. Messages before the newest mark are never read again; the files of
    those that this writer has stored are deleted.
    """
    spark, waits = log.sparkSession, f"{checkpoint}/waits"  # this session splits skewed joins, the stream's copy of it does not
    own: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, waits, batch_id, "kind")
        own.append(f"{waits}/kind=message/batch_id={batch_id}")
        stored = spark.read.schema(_STORED).parquet(waits)
        kind, number = F.col("kind"), F.col("batch_id")
        marked, time = stored.filter(kind.isin("mark", "clock")).agg(
            F.max(F.when(kind == "mark", number)), F.unix_micros(F.max(F.when(number == batch_id, F.col("clock"))))
        ).first()
        if time is None or marked == batch_id:
            return
        last = -1 if marked is None else marked
        waiting = stored.filter(((kind == "message") & (number > last)) | ((kind == "waiting") & (number == last)))
        outcomes = _outcomes(waiting.select(*_MESSAGE).dropDuplicates(["input_sha256", "id"]), stored.filter(kind == "reply"), wait)
        outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            left = outcomes.filter(F.col("left_at") <= time).select(
                F.col("id").alias("msg_offset"), "title", "summary", "category", "url", "published_at", F.timestamp_micros("left_at").alias("left_at")
            )
            overwrite_batch(left, out, batch_id)
            still = outcomes.filter(F.col("left_at") > time).select(F.lit("waiting").alias("kind"), *_MESSAGE)
            overwrite_batch(still, waits, batch_id, "kind")
        finally:
            outcomes.unpersist()
        overwrite_batch(spark.range(1).select(F.lit("mark").alias("kind"), "id"), waits, batch_id, "kind")
        for path in own:
            _delete(spark, path)
        own[:] = [f"{waits}/kind=waiting/batch_id={batch_id}"]

    return _events(log, replies, clock).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _delete(spark, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def pass_gated(log: DataFrame, out: str, checkpoint: str):
    """Append the messages whose content never goes to the model; they wait for nothing."""
    decoded = E.with_model_input(LOG.decode(log, keep=("msg_offset", "kafka_ts"))).filter("not passes")
    unknown = F.lit(UNKNOWN)
    rows = decoded.select("msg_offset", "title", unknown.alias("summary"), unknown.alias("category"), "url", "published_at", F.col("kafka_ts").alias("left_at"))
    return rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
