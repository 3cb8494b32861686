"""Operational reports: model-call health and how quickly articles are triaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.dates import utc_date
from newsdesk.functions.timeparse import seconds_between
from newsdesk.operators import log as LOG
from newsdesk.sources.tables import read_table


def model_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model calls per UTC day, task and model: calls, failures, distinct inputs and retried inputs.

    A retried input is one with more than one call that day; failures are calls with an
    error. Inputs are counted once per group through a partial aggregation on
    (day, task, model, input) before the final count.
    """
    r = read_table(spark, tables_dir, "model_replies").withColumn("day", utc_date(F.col("replied_at")))
    per_input = r.groupBy("day", "task", "model", "input_sha256").agg(
        F.count(F.lit(1)).alias("calls"), F.count("error").alias("failures")
    )
    return per_input.groupBy("day", "task", "model").agg(
        F.sum("calls").alias("calls"),
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("inputs"),
        F.count(F.when(F.col("calls") > 1, 1)).alias("retried_inputs"),
    )


def decision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from an article's first arrival in the message log to its first logged decision, per category.

    Articles are matched by article_id (SHA-256 of the URL). Both sides are reduced to one
    row per article before the join, so an article repeated many times in the log joins
    once. Decisions of articles never seen in the log are not counted.
    """
    first_seen = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("url",), keep=("kafka_ts",)).filter(
        F.col("url").isNotNull()
    ).groupBy(F.sha2(F.col("url").cast("binary"), 256).alias("article_id")).agg(F.min("kafka_ts").alias("arrived_at"))
    decided = read_table(spark, tables_dir, "decision_log").groupBy("article_id", "category").agg(
        F.min("decided_at").alias("decided_at")
    )
    lat = decided.join(first_seen, "article_id").select(
        "category", seconds_between(F.col("decided_at"), F.col("arrived_at")).alias("latency_s")
    )
    return lat.groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.count(F.when(F.col("latency_s") < 0, 1)).alias("decided_before_arrival"),
    )
