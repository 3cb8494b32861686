"""Jobs that check what is stored and watch what changes: repairs, facts, credibility, volumes and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.catalog import TERRORISM, UNKNOWN
from newsdesk.functions.text import model_input, strip_ws
from newsdesk.operators import credibility as CR
from newsdesk.operators import log as LOG
from newsdesk.operators import surges as SU
from newsdesk.operators.replies import normalize_label, normalize_summary
from newsdesk.session import job_dir, materialize
from newsdesk.sources.tables import read_table


def processed_cleanup(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Repair the processed table: each row once, with labels of the taxonomy only.

    Writes {base}/processed and, for rows that name no article, {base}/rejects.
    """
    base = base or job_dir(spark, "processed_cleanup")
    rows = read_table(spark, tables_dir, "news_processed")
    named = F.coalesce("title", "url", "published_at").isNotNull()
    rows.filter(~named).write.parquet(f"{base}/rejects")
    fixed = rows.filter(named).select(
        "title", normalize_summary(F.col("summary")).alias("summary"), normalize_label(F.col("category")).alias("category"), "url", "published_at"
    )
    fixed.distinct().write.parquet(f"{base}/processed")
    return spark.read.schema(rows.schema).parquet(f"{base}/processed")


def summary_fact_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers that a summary gives and its article does not, and the share of its words that the article has.

    Words and numbers of summaries and articles meet by url and word, so neither a long
    article nor one stored many times weighs on a single row.
    """
    text = F.lower(strip_ws(F.col("summary")))
    summaries = read_table(spark, tables_dir, "news_processed").filter((text != "") & (text != UNKNOWN)).select("url", "summary").distinct()
    sources = read_table(spark, tables_dir, "news_articles").filter("url is not null and content is not null").select("url", model_input(F.col("content")).alias("text"))

    def terms(c):
        numbers = F.regexp_extract_all(c, F.lit("[0-9]+"), F.lit(0))
        return F.array_distinct(F.concat(numbers, F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), F.lit(0))))

    checked = materialize(summaries.join(sources.select("url").distinct(), "url", "left_semi"), "checked_summaries")
    told = checked.select("url", "summary", F.explode_outer(terms(F.col("summary"))).alias("term"))
    given = sources.join(checked.select("url").distinct(), "url", "left_semi").distinct().select("url", F.explode(terms(F.col("text"))).alias("term"))
    is_number = F.rlike("term", F.lit("^[0-9]"))
    joined = told.join(given.distinct().withColumn("given", F.lit(True)), ["url", "term"], "left")
    missing = F.array_sort(F.collect_list(F.when(is_number & F.col("given").isNull(), F.col("term"))))
    words = F.count_if(~is_number)
    return joined.groupBy("url", "summary").agg(
        missing.alias("unsupported_numbers"), F.try_divide(F.count_if(~is_number & F.col("given")), words).alias("coverage")
    )


def unconfirmed_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Credibility of every terrorism headline; the reliability of each host is stored in the folder `out`."""
    sent = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("title", "url"), keep=())
    reports, reliability = CR.rate(CR.carried(sent))
    reliability.write.parquet(out or job_dir(spark, "host_reliability"))
    labeled = read_table(spark, tables_dir, "news_processed").filter(F.col("category") == TERRORISM).select("url").distinct()
    wanted = CR.carried(sent.join(labeled, "url", "left_semi")).select("report")
    return reports.join(wanted, "report", "left_semi")


def topic_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the message volume of a feed tag jumps to a new level and stays there."""
    return SU.volume_shifts(read_table(spark, tables_dir, "topic_messages"))


def emergency_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that burst in terrorism news, with the first and last hour of each burst."""
    return SU.bursts(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "news_processed"), TERRORISM)
