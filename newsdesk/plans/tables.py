"""Jobs reporting on the archive and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import tables as TB
from newsdesk.sources.tables import read_table


def tag_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of feed tags against enrichment labels, counted in distinct URLs."""
    return TB.tag_label_agreement(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "news_processed"))


def label_volumes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed articles per publication day and label."""
    return TB.label_volumes_daily(read_table(spark, tables_dir, "news_processed"))


def archive_processing_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived article URLs that never reached the processed table."""
    return TB.processing_gap(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "news_processed"))


def processed_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows that were written more than once by replays."""
    return TB.replay_duplicates(read_table(spark, tables_dir, "news_processed"))


def label_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each stored label per ISO week of publication, to see topic drift in enrichment."""
    return TB.label_share_weekly(read_table(spark, tables_dir, "news_processed"))
