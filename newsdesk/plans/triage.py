"""Triage jobs: filters, routing, decision tables and action queues.

Jobs read the processed table with the label filter in the scan (an equality on a plain
column, so it is pushed into the Parquet reader), attach the recorded routing replies
and either return the rows or store them: decisions partitioned by category and action,
and one folder per action queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk import catalog as C
from newsdesk.functions.dates import utc_date
from newsdesk.operators import model_calls as MC
from newsdesk.operators import triage as T
from newsdesk.session import job_dir, path_exists
from newsdesk.sources.tables import read_table

DECISION_COLUMNS = ("article_id", "title", "url", "category", "action", "severity", "status", "error")
QUEUE_COLUMNS = ("article_id", "title", "url", "severity", "status")


def _processed(spark: SparkSession, tables_dir: str, *categories: str) -> DataFrame:
    p = read_table(spark, tables_dir, "news_processed")
    if len(categories) == 1:
        return p.filter(F.col("category") == categories[0])
    return p.filter(F.col("category").isin(*categories))


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "model_replies")


def banking_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed articles labeled exactly 'banking'."""
    return _processed(spark, tables_dir, C.BANKING)


def terrorism_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed articles labeled exactly 'terrorism'."""
    return _processed(spark, tables_dir, C.TERRORISM)


def triage_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical processed articles narrowed to the fields triage uses."""
    return _processed(spark, tables_dir, *C.CRITICAL).select("title", "summary", "url", "category")


def triage_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing request of each critical article (analyst preamble for terrorism)."""
    return T.prompts(_processed(spark, tables_dir, *C.CRITICAL))


def _routed(spark, tables_dir, *categories):
    return T.routed(_processed(spark, tables_dir, *categories), _replies(spark, tables_dir), categories)


def route_banking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of banking actions chosen for each banking article."""
    return T.route(_routed(spark, tables_dir, C.BANKING), C.BANKING)


def route_terrorism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of terrorism actions chosen for each terrorism article."""
    return T.route(_routed(spark, tables_dir, C.TERRORISM), C.TERRORISM)


def missing_title_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error results of each action for critical articles without a title."""
    return T.missing_title_errors(_processed(spark, tables_dir, *C.CRITICAL))


def action_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged decisions resolved against the action catalog."""
    return T.dispatch(read_table(spark, tables_dir, "decision_log"))


def decision_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage health per UTC day and category: decisions, articles, failures, unknown actions."""
    d = read_table(spark, tables_dir, "decision_log")
    names = [a.name for a in C.ACTIONS] + [C.NO_ACTION]
    a = F.col("action")
    return d.groupBy(utc_date(F.col("decided_at")).alias("day"), "category").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_distinct("article_id").alias("articles"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.count(F.when(a.isNotNull() & ~a.isin(*names), 1)).alias("unknown_action"),
    )


def write_decisions(decisions: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Store decisions partitioned by category and action (one folder per queue); return them.

    The output folder must be new unless mode is 'append'; nothing is deleted.
    """
    decisions.write.mode(mode).partitionBy("category", "action").parquet(out)
    spark = decisions.sparkSession
    schema = "article_id string, title string, url string, severity string, status string, error string, category string, action string"
    return spark.read.schema(schema).option("basePath", out).parquet(out).select(*DECISION_COLUMNS)


def _triage(spark, tables_dir, category, out):
    d = T.decisions(_routed(spark, tables_dir, category), category)
    return write_decisions(d, out or job_dir(spark, f"{category}_decisions"))


def banking_triage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decision rows for banking articles, stored partitioned by category and action."""
    return _triage(spark, tables_dir, C.BANKING, out)


def terrorism_triage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decision rows for terrorism articles, stored partitioned by category and action."""
    return _triage(spark, tables_dir, C.TERRORISM, out)


def critical_decisions(routed: DataFrame) -> DataFrame:
    """Decisions of both critical categories from one routed frame, in a single pass."""
    return T.decisions(routed, None)


def critical_triage(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Banking and terrorism triage in one pass over the processed table; one queue folder per action."""
    routed = _routed(spark, tables_dir, *C.CRITICAL)
    return write_decisions(critical_decisions(routed), out or job_dir(spark, "critical_decisions"))


def _queue(spark, tables_dir, action_name, out):
    a = C.action(action_name)
    q = T.queue(_routed(spark, tables_dir, a.category), action_name)
    out = out or job_dir(spark, f"queue_{action_name}")
    q.write.parquet(out)
    return spark.read.parquet(out).select(*QUEUE_COLUMNS)


def fraud_alert_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Banking articles whose routing reply chose trigger_fraud_alert, stored in their own folder."""
    return _queue(spark, tables_dir, "trigger_fraud_alert", out)


def rate_change_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Banking articles whose routing reply chose analyze_rate_change, stored in their own folder."""
    return _queue(spark, tables_dir, "analyze_rate_change", out)


def risk_team_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Banking articles whose routing reply chose forward_to_risk_team, stored in their own folder."""
    return _queue(spark, tables_dir, "forward_to_risk_team", out)


def monitoring_team_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Banking articles whose routing reply chose forward_to_monitoring_team, stored in their own folder."""
    return _queue(spark, tables_dir, "forward_to_monitoring_team", out)


def emergency_alert_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Terrorism articles whose routing reply chose trigger_emergency_alert, stored in their own folder."""
    return _queue(spark, tables_dir, "trigger_emergency_alert", out)


def security_ops_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Terrorism articles whose routing reply chose forward_to_security_ops, stored in their own folder."""
    return _queue(spark, tables_dir, "forward_to_security_ops", out)


def gov_review_queue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Terrorism articles flagged for government review (chosen, or a blank reply), stored in their own folder."""
    return _queue(spark, tables_dir, "flag_for_gov_review", out)


def new_decisions(processed: DataFrame, replies: DataFrame, decision_log: DataFrame) -> DataFrame:
    """Decisions for critical articles that the decision log has not seen yet.

    Articles are keyed by the SHA-256 of their URL; an article without one gets a URN made
    from its other columns in its place, so it is triaged once as well. Exact replays of a
    processed row are triaged once. The anti-join against the log shuffles both sides on
    article_id; the log side is reduced to its distinct ids first.
    """
    seen = decision_log.select("article_id").distinct()
    own = F.sha2(F.to_json(F.struct("title", "summary", "category", "published_at")).cast("binary"), 256)
    todo = (
        processed.filter(F.col("category").isin(*C.CRITICAL))
        .dropDuplicates(["title", "summary", "category", "url", "published_at"])
        .withColumn("url", F.coalesce("url", F.concat(F.lit("urn:article:"), own)))
        .withColumn("_id", F.sha2(F.col("url").cast("binary"), 256))
        .join(seen.withColumnRenamed("article_id", "_id"), "_id", "left_anti")
        .drop("_id")
    )
    return critical_decisions(T.routed(todo, replies, C.CRITICAL))


def log_new_decisions(processed: DataFrame, replies: DataFrame, log: DataFrame, log_dir: str) -> DataFrame:
    """Append the decisions that neither log nor log_dir has yet to log_dir; return them."""
    spark = log.sparkSession
    if path_exists(spark, log_dir):
        log = log.unionByName(spark.read.schema(log.schema).parquet(log_dir))
    base = log.agg(F.max("decision_id")).first()[0] or 0
    new = new_decisions(processed, replies, log)
    rows = new.filter(F.coalesce("error", F.lit("")) != "model_error").select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("decision_id"), "article_id",
        F.current_timestamp().alias("decided_at"), "category", "action", "severity", "status", "error",
    )
    rows.write.mode("append").parquet(log_dir)
    return spark.read.schema(log.schema).parquet(log_dir).filter(F.col("decision_id") > base)


def incremental_triage(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Triage only critical articles without a logged decision and append them to the log.

    The log is the stored decision_log table plus the rows earlier runs appended to
    log_dir. New rows get ids above the log's largest id and the run's time stamp. Articles
    whose model call failed or is missing are not logged, so the next run tries them again.
    """
    return log_new_decisions(
        read_table(spark, tables_dir, "news_processed"), _replies(spark, tables_dir), read_table(spark, tables_dir, "decision_log"),
        log_dir or job_dir(spark, "decision_log"),
    )


def routing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat requests still needed to route critical articles."""
    return T.routing_requests(_processed(spark, tables_dir, *C.CRITICAL), _replies(spark, tables_dir))


def queue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action queue, the articles queued and those still waiting for a decision."""
    return T.backlog(_processed(spark, tables_dir, *C.CRITICAL), _replies(spark, tables_dir), read_table(spark, tables_dir, "decision_log"))


def live_triage(
    spark: SparkSession, tables_dir: str, client_factory, model: str, base: str | None = None, concurrency: int = 4
) -> DataFrame:
    """Ask a live model to route the articles that have no successful reply, then store the decisions.

    client_factory makes a `messages -> str` callable on each executor. Replies are appended to
    {base}/replies and decisions to {base}/decisions, so a rerun with the same base calls only
    for what failed or is new. Returns the decisions this run added.
    """
    base = base or job_dir(spark, "live_triage")
    processed, replies, log = (read_table(spark, tables_dir, t) for t in ("news_processed", "model_replies", "decision_log"))
    if path_exists(spark, f"{base}/replies"):
        replies = replies.unionByName(spark.read.schema(replies.schema).parquet(f"{base}/replies"))
    calls = MC.call_model(T.routing_requests(processed, replies), client_factory, model, concurrency)
    replies = read_table(spark, tables_dir, "model_replies").unionByName(MC.store_replies(calls, f"{base}/replies"))
    return log_new_decisions(processed, replies, log, f"{base}/decisions")
