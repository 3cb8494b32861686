"""Lookups in tables laid out by topic and by URL read only what can match."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from newsdesk.operators import feeds as FD
from newsdesk.plans.feeds import feed_source, stored_article_lookup
from newsdesk.sources import layouts as L
from newsdesk.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def response(number, topic, articles, status=200, language="en", hours=0):
    return (number, topic, language, T0 + dt.timedelta(hours=hours), status, json.dumps({"articles": articles}))


def test_other_topics_are_not_read(spark, scratch):
    # Responses made up for the test.
    about = {"title": "Interest RATES rise", "content": None, "url": "u", "publishedAt": "p"}
    topics = ["banking", "Banking", " banking", "", None, "a/b=c%"]
    rows = [response(i, t, [{"title": 1}, "rates", about]) for i, t in enumerate(topics)]
    rows += [response(10, "banking", [about], status=500), response(11, "banking", [about], language=None), response(12, "banking", [about], status=None)]
    saved = f"{scratch}/saved"
    L.store_by_topic(spark.createDataFrame(rows, SCHEMAS["feed_responses"]), saved)
    for topic, number in (("", 3), ("a/b=c%", 5), (" banking", 2)):
        assert [r.response_id for r in feed_source(spark, scratch, topic, saved_dir=saved).collect()] == [number]
    # Files that can't be read stand in all folders but the topic's own.
    own = spark.range(1).select(F.hex(F.xxhash64(F.lit("banking")))).first()[0]
    for folder in os.listdir(saved):
        if folder.startswith("topic_folder=") and not folder.endswith(own):
            with open(f"{saved}/{folder}/part-broken.parquet", "w") as f:
                f.write("not a table")
    assert [tuple(r) for r in feed_source(spark, scratch, saved_dir=saved).collect()] == [(0, 2, "Interest RATES rise", None, "u", "p")]


def rows_read(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_lookup_skips_row_groups(spark, scratch):
    n = 200_000
    url = F.concat(F.lit("http://a.example/"), F.sha1(F.col("id").cast("string")))
    rows = spark.range(n).select(F.sha2(url, 256).alias("title"), F.lit("s").alias("summary"), F.lit("banking").alias("category"), url.alias("url"), F.lit(None).cast("string").alias("published_at"))
    L.store_by_url(rows, f"{scratch}/by_url", row_group_bytes=1 << 20)
    wanted = [r.url for r in rows.limit(2).collect()]
    found = L.articles_at(spark, f"{scratch}/by_url", wanted)
    assert found.count() == 2 and 0 < rows_read(found) < n / 4
    # No row group's smallest and largest URL rule this one out, its Bloom filter does.
    assert rows_read(L.articles_at(spark, f"{scratch}/by_url", ["http://a.example/8" + "0" * 39])) == 0


def test_newest_response_with_a_url(spark, scratch):
    listed = [{"url": "u1"}, {"url": "u1"}, {"url": "U1"}, {"url": 5}, {"title": "x"}, "u9"]
    rows = [response(1, "a", listed, hours=2), response(2, "a", listed[:1], hours=2), response(3, None, listed, status=500, language=None, hours=5)]
    rows += [response(10 + i, "a", [{"url": None}, {"url": 7}], hours=9) for i in range(5)]
    responses = spark.createDataFrame(rows, SCHEMAS["feed_responses"])
    assert FD.newest_urls(responses) == FD.newest_urls(responses, first_try=2) == ["U1", "u1"]
    assert FD.newest_urls(responses.filter("response_id < 3")) == ["u1"] and FD.newest_urls(responses.filter("response_id > 9")) == []
    responses.write.parquet(f"{scratch}/feed_responses.parquet")
    processed = [("t", "s", "c", u, None) for u in ("u1", "u1", "u1/", None)]
    spark.createDataFrame(processed, SCHEMAS["news_processed"]).write.parquet(f"{scratch}/news_processed.parquet")
    assert {tuple(r) for r in stored_article_lookup(spark, scratch).collect()} == {("u1", 2), ("U1", 0)}
