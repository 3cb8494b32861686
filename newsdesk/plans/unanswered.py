"""Jobs for articles that the language model has given no usable reply: label, route and summarize them anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk import catalog as C
from newsdesk.functions.text import sha256_hex
from newsdesk.operators import learned as L
from newsdesk.operators import sentences as S
from newsdesk.operators import themes as TH
from newsdesk.operators import triage as T
from newsdesk.plans.triage import write_decisions
from newsdesk.session import job_dir, materialize
from newsdesk.sources.tables import read_table


def label_without_reply(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Label archived articles without a label reply; held-out answered ones show how far to trust it.

    The labels of the open articles are stored in the folder `out`.
    """
    found = materialize(L.label_open(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "model_replies")), "open_labels")
    found.filter("recorded is null").drop("recorded").write.parquet(out or job_dir(spark, "learned_labels"))
    return found


def open_decisions(processed: DataFrame, routed: DataFrame) -> DataFrame:
    """Decision rows of the open articles among routed ones, in the layout of all decisions."""
    chosen = F.collect_list(F.when(F.col("chosen"), F.col("action"))).alias("items")  # at most the category's actions
    actions = routed.filter("recorded is null").groupBy("category", "input_sha256").agg(chosen)
    x = T.route_input(F.col("title"), F.col("summary"))
    articles = processed.filter(F.col("category").isin(*C.CRITICAL)).select("title", "url", "category", sha256_hex(x).alias("input_sha256")).distinct()
    named = articles.join(actions, ["category", "input_sha256"]).withColumn("article_id", sha256_hex(F.col("url")))
    return T.decisions(named.withColumn("failed", F.lit(False)))


def route_without_reply(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Route critical articles without a routing reply as recorded replies teach.

    Stores the open articles' decisions in {base}/decisions, and precision and recall per
    action, measured on held-out answered articles, in {base}/quality.
    """
    base = base or job_dir(spark, "learned_routes")
    processed = read_table(spark, tables_dir, "news_processed")
    routed = materialize(L.route_open(processed, read_table(spark, tables_dir, "model_replies")), "learned_routes")
    L.routing_quality(routed).write.parquet(f"{base}/quality")
    write_decisions(open_decisions(processed, routed), f"{base}/decisions")
    return routed


def summarize_without_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize archived articles without a summary reply by their most central sentences."""
    return S.summarize_open(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "model_replies"))


def category_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the articles labeled 'unknown' into themes with telling words, as proposals for new labels."""
    texts = TH.unlabeled_texts(read_table(spark, tables_dir, "news_processed"), read_table(spark, tables_dir, "news_articles"))
    return TH.discover(texts)
