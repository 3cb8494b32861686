"""Copies of stored tables laid out so that a lookup reads few of their rows.

Feed responses are kept in one folder per search topic. Processed articles are sorted by URL,
with a Bloom filter of the URLs in every row group, so a lookup of some URLs opens only the
row groups that can hold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.sources.tables import SCHEMAS

ROW_GROUP_BYTES = 16 << 20


def _folder(topic: Column) -> Column:
    """Folder name of a topic: a hash, as topics are free text that a path may not hold."""
    return F.hex(F.xxhash64(topic))


def store_by_topic(responses: DataFrame, path: str) -> None:
    """Append feed responses to a table with a folder per topic; a topic with many is split over tasks."""
    responses.withColumn("topic_folder", _folder(F.col("topic"))).hint("rebalance", "topic_folder").write.mode("append").partitionBy("topic_folder").parquet(path)


def responses_of_topic(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The responses to exactly one search topic; those of other topics are not read."""
    schema = T.StructType([*SCHEMAS["feed_responses"].fields, T.StructField("topic_folder", T.StringType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.filter((F.col("topic_folder") == _folder(F.lit(topic))) & (F.col("topic") == topic)).drop("topic_folder")


def store_by_url(processed: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store processed articles sorted by URL. Rows of one URL may spread over files, so a popular one is no task's burden."""
    numbered = processed.withColumn("_row", F.monotonically_increasing_id())
    placed = numbered.repartitionByRange("url", "_row").sortWithinPartitions("url").drop("_row")
    options = {"parquet.bloom.filter.enabled#url": "true", "parquet.block.size": str(row_group_bytes)}
    placed.write.options(**options).parquet(path)


def articles_at(spark: SparkSession, path: str, urls: list[str]) -> DataFrame:
    """Processed articles with one of the given URLs, compared as exact strings."""
    return spark.read.schema(SCHEMAS["news_processed"]).parquet(path).filter(F.col("url").isin(urls))
