"""Jobs that keep state between runs: the decision log and the article table."""

import datetime as dt
import json

from pyspark.sql import functions as F

from newsdesk.plans import articles as A
from newsdesk.plans import triage as TP
from newsdesk.sources.tables import SCHEMAS, read_table
from tests.conftest import tables


def test_incremental_triage_decides_each_article_once(spark, scratch):
    d = tables("sf0.01")
    log_dir = f"{scratch}/decisions"
    first = TP.incremental_triage(spark, d, log_dir)
    seen = {r.article_id for r in read_table(spark, d, "decision_log").select("article_id").collect()}
    new_ids = {r.article_id for r in first.select("article_id").collect()}
    assert first.count() > 0 and not (new_ids & seen)
    assert first.filter(F.col("article_id").isNull()).count() == 0
    ids = [r.decision_id for r in first.select("decision_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > max(r.decision_id for r in read_table(spark, d, "decision_log").collect())
    assert TP.incremental_triage(spark, d, log_dir).count() == 0


def test_article_table_upsert_is_idempotent_and_split_free(spark, scratch):
    log = spark.read.parquet(f"{tables('sf0.001')}/topic_messages.parquet")
    cut = sorted(r.msg_offset for r in log.select("msg_offset").collect())[60]
    A.upsert_articles(log.filter(F.col("msg_offset") <= cut), f"{scratch}/split")
    split = A.upsert_articles(log, f"{scratch}/split")
    whole = A.upsert_articles(log, f"{scratch}/whole")
    again = A.upsert_articles(log, f"{scratch}/whole")
    cols = list(A.ARTICLE_COLUMNS)

    def rows(df):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    assert rows(split) == rows(whole) == rows(again)


def test_upsert_keeps_a_position_for_every_partition(spark, scratch):
    # A log made up for the test, whose partitions number their messages on their own.
    def message(partition, offset, url, title):
        value = bytearray(json.dumps({"title": title, "url": url}).encode())
        return (offset, partition, "latest_news", None, value, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=offset))

    first = [message(0, 900, "a", "a1"), message(0, 901, "b", "b1"), message(1, 3, "a", "old"), message(None, 5, "d", "d1")]
    later = [message(1, 4, "c", "c1"), message(2, 1, "b", "older"), message(0, 902, "a", "a2"), message(None, 6, "d", "d2")]
    log = lambda rows: spark.createDataFrame(rows, SCHEMAS["topic_messages"])
    A.upsert_articles(log(first), f"{scratch}/t")
    A.upsert_articles(log(first + later), f"{scratch}/t")
    got = {(r.url, r.title, r.versions) for r in A.upsert_articles(log(first + later), f"{scratch}/t").collect()}
    assert got == {("a", "a2", 3), ("b", "b1", 2), ("c", "c1", 1), ("d", "d2", 2)}
    assert A.upsert_articles(log([]), f"{scratch}/empty").collect() == []
