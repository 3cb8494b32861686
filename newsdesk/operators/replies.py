"""Recorded model replies: resolution of retries and per-value error isolation.

model_replies may hold several rows per (task, input hash): a failure then a retry, or two
successes. The reply that counts is the latest one (replied_at, then request_id). A
request fails when it has no row or its chosen row carries an error; a failure only
affects the value it was asked for.

Resolution is a grouped max over a struct, which Spark aggregates partially on the map
side, so a hot input hash never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import TAXONOMY, UNKNOWN
from newsdesk.functions.text import strip_ws


def _latest(pred: Column | None = None) -> Column:
    s = F.struct("replied_at", "request_id", "reply", "error")
    return F.max(s if pred is None else F.when(pred, s))


def resolve(replies: DataFrame) -> DataFrame:
    """One row per (task, input_sha256): the chosen request, its outcome and the attempt count."""
    r = replies.groupBy("task", "input_sha256").agg(_latest().alias("r"), F.count(F.lit(1)).alias("attempts"))
    return r.select(
        "task", "input_sha256",
        F.col("r.request_id").alias("request_id"),
        F.when(F.col("r.error").isNotNull(), "failed").otherwise("ok").alias("outcome"),
        F.col("r.reply").alias("reply"),
        F.col("r.error").alias("error"),
        "attempts",
    )


def lookup(replies: DataFrame, tasks: dict[str, str]) -> DataFrame:
    """One row per input hash with the latest reply struct of each task.

    tasks maps a task name to the output column holding struct<replied_at, request_id,
    reply, error> (null when the task has no reply for that input).
    """
    r = replies.select("task", "input_sha256", "replied_at", "request_id", "reply", "error").filter(
        F.col("task").isin(list(tasks))
    )
    return r.groupBy("input_sha256").agg(*[_latest(F.col("task") == t).alias(c) for t, c in tasks.items()])


def reply_ok(r: Column) -> Column:
    """True when a reply exists and carries no error."""
    return r.isNotNull() & r.getField("error").isNull()


def reply_text(r: Column) -> Column:
    """Reply text of a successful call, null otherwise."""
    return F.when(reply_ok(r), r.getField("reply"))


def normalize_summary(reply: Column) -> Column:
    """Stripped reply, case kept; 'unknown' when null or blank."""
    s = strip_ws(reply)
    return F.when(F.coalesce(s, F.lit("")) != "", s).otherwise(F.lit(UNKNOWN))


def normalize_label(reply: Column) -> Column:
    """Stripped, lower-cased reply when it is in the taxonomy, else 'unknown'."""
    s = F.lower(strip_ws(reply))
    return F.when(s.isin(*TAXONOMY), s).otherwise(F.lit(UNKNOWN))
