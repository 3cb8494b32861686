"""Reports over the archive (news_articles) and processed (news_processed) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.dates import utc_date
from newsdesk.functions.timeparse import parse_instant

PROCESSED_COLUMNS = ("title", "summary", "category", "url", "published_at")


def tag_label_agreement(articles: DataFrame, processed: DataFrame) -> DataFrame:
    """Distinct URLs per (feed tag, label), joining archive and processed rows on URL.

    Both sides are reduced to distinct (url, category) pairs before the join, so a URL
    repeated many times in either table joins as a handful of rows.
    """
    tags = articles.filter(F.col("url").isNotNull()).select("url", F.col("category").alias("feed_tag")).distinct()
    labels = processed.filter(F.col("url").isNotNull()).select("url", F.col("category").alias("label")).distinct()
    return tags.join(labels, "url").groupBy("feed_tag", "label").agg(F.count(F.lit(1)).alias("urls"))


def label_volumes_daily(processed: DataFrame) -> DataFrame:
    """Rows and distinct URLs per UTC publication day and stored label."""
    day = utc_date(parse_instant(F.col("published_at")))
    return processed.groupBy(day.alias("day"), "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls")
    )


def processing_gap(articles: DataFrame, processed: DataFrame) -> DataFrame:
    """Archived URLs missing from the processed table, with their row count and first title."""
    per_url = articles.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("archived_rows"), F.min("title").alias("first_title")
    )
    done = processed.filter(F.col("url").isNotNull()).select("url").distinct()
    return per_url.join(done, "url", "left_anti")


def replay_duplicates(processed: DataFrame) -> DataFrame:
    """Processed rows written more than once (equal in all five columns, nulls equal)."""
    return (
        processed.groupBy(*PROCESSED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def label_share_weekly(processed: DataFrame) -> DataFrame:
    """Rows per stored label and ISO week (Monday, UTC) of publication, with the label's share of the week.

    Rows whose publication time does not parse form the null week. Shares are computed
    over the small (week, label) aggregate, not over the rows.
    """
    day = utc_date(parse_instant(F.col("published_at")))
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    counts = processed.groupBy(week.alias("week"), "category").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("week"))
    return counts.withColumn("share", F.col("rows") / total)
