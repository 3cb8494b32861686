"""Declared schemas of the stored tables and their readers.

Tables are read with their declared schema, so a file written by another tool can not
change a job's types, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsdesk.session import table_path

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    # Search strings the feed fetcher is run with.
    "feed_topics": _schema(("topic_id", L), ("topic", S), ("language", S), ("active", B), ("added_at", TS)),
    # Entities of interest for the monitoring action.
    "watchlist": _schema(
        ("entity_id", L), ("entity_name", S), ("aliases", T.ArrayType(S)), ("kind", S), ("active", B), ("added_at", TS)
    ),
    # One saved reply of the news search service per request.
    "feed_responses": _schema(
        ("response_id", L), ("topic", S), ("language", S), ("requested_at", TS), ("http_status", I), ("body", S)
    ),
    # The raw message log of the article topic.
    "topic_messages": _schema(
        ("msg_offset", L), ("kafka_partition", I), ("topic", S), ("msg_key", T.BinaryType()), ("value", T.BinaryType()),
        ("kafka_ts", TS),
    ),
    # Archived messages; category is the feed tag.
    "news_articles": _schema(("title", S), ("content", S), ("url", S), ("category", S), ("published_at", S)),
    # Enriched articles; category is the predicted label.
    "news_processed": _schema(("title", S), ("summary", S), ("category", S), ("url", S), ("published_at", S)),
    # Recorded replies of the language model, keyed by task and input hash.
    "model_replies": _schema(
        ("request_id", L), ("task", S), ("model", S), ("input_sha256", S), ("reply", S), ("error", S), ("replied_at", TS)
    ),
    # Decisions of earlier triage runs.
    "decision_log": _schema(
        ("decision_id", L), ("article_id", S), ("decided_at", TS), ("category", S), ("action", S), ("severity", S),
        ("status", S), ("error", S),
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table of a known layout from an explicit location."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
