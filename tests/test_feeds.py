"""Saved search responses built here: scanning, health, counts and the newest URLs per topic."""

import datetime as dt
import json

from newsdesk.operators import feeds as FD
from newsdesk.sources import feed as FEED

T0 = dt.datetime(2026, 3, 1)


def _art(url, ts, title="t"):
    return {"source": {"id": None, "name": "S"}, "title": title, "url": url, "publishedAt": ts, "content": "c"}


def _responses(spark):
    # Search responses made up for the test, including a truncated body and error replies.
    bodies = [
        (1, "bank", "en", 200, json.dumps({"status": "ok", "articles": [_art("u1", "2026-03-02T10:00:00Z"), _art(12, "2026-03-03T10:00:00Z"),
                                                                          _art("u2", "2026-03-02T12:00:00+02:00", title=7)]})),
        (2, "bank", "en", 200, json.dumps({"status": "ok", "articles": [_art("u1", "2026-03-04T00:00:00.5Z"), _art("u3", "yesterday")]})),
        (3, "bank", None, 200, json.dumps({"status": "ok", "articles": []})),
        (4, "chips", "en", 500, json.dumps({"status": "error", "message": "down"})),
        (5, "chips", "en", 200, '{"status": "ok", "articles": [{"title": "cut'),
        (6, "chips", "en", 200, None),
        (7, "chips", "en", 200, json.dumps({"status": "ok"})),
    ]
    return spark.createDataFrame(
        [(i, t, lang, st, T0, b) for i, t, lang, st, b in bodies],
        "response_id long, topic string, language string, http_status int, requested_at timestamp, body string",
    )


def test_scan_and_explode(spark):
    r = _responses(spark)
    n = {x.response_id: x.n_articles for x in FEED.scan(r).collect()}
    assert n == {1: 3, 2: 2, 3: 0, 4: None, 5: None, 6: None, 7: None}
    rows = {(x.response_id, x.pos): (x.title, x.url) for x in FEED.explode_articles(r).collect()}
    assert rows[(1, 1)] == ("t", "12") and rows[(1, 2)] == ("7", "u2") and len(rows) == 5


def test_health_and_counts(spark):
    r = _responses(spark)
    h = {(x.topic, x.outcome): x.responses for x in FD.health(r).collect()}
    assert h == {("bank", "ok"): 2, ("bank", "empty"): 1, ("chips", "http_error"): 1, ("chips", "bad_json"): 1,
                 ("chips", "no_body"): 1, ("chips", "no_articles"): 1}
    topics = spark.createDataFrame([(1, "bank", True), (2, "idle", False)], "topic_id long, topic string, active boolean")
    c = {x.topic: (x.active, x.responses, x.articles, x.empty) for x in FD.counts(topics, r).collect()}
    assert c == {"bank": (True, 3, 5, False), "idle": (False, 0, 0, True), "chips": (None, 4, 0, True)}


def test_odd_elements_keep_their_place_and_spoil_no_article(spark):
    # Reply bodies made up for the test: mixed arrays, a repeated key, a text in place of the array.
    good = json.dumps(_art("u1", "2026-03-02T10:00:00Z", title="bank"))
    bodies = [f'{{"articles": [5, "text", null, {good}, {{"url": "u2", "url": "u2", "publishedAt": "2026-03-01T00:00:00Z"}}]}}',
              '{"articles": "[1,2]"}', '{"articles": []} trailing']
    r = spark.createDataFrame([(i, "t", "en", 200, T0, b) for i, b in enumerate(bodies)], _responses(spark).schema)
    assert {x.response_id: x.n_articles for x in FEED.scan(r).collect()} == {0: 5, 1: None, 2: None}
    assert {x.pos: x.url for x in FEED.explode_articles(r).collect()} == {0: None, 1: None, 2: None, 3: "u1", 4: "u2"}
    assert [x.pos for x in FD.search(r, "bank").collect()] == [3]
    assert [x.url for x in FD.latest(r).orderBy("rank").collect()] == ["u1", "u2"]
    assert {x.outcome: x.responses for x in FD.health(r).collect()} == {"ok": 1, "no_articles": 1, "bad_json": 1}
    messages = FD.messages(r).collect()
    assert len(messages) == 5 and json.loads(messages[0].value) == dict.fromkeys(("title", "content", "url", "published_at")) | {"category": "t"}


def test_text_elements_and_text_after_the_body_are_no_articles(spark):
    # Reply bodies made up for the test.
    bodies = ['{"articles": ["{\\"title\\": \\"x\\"}", {"title": "y"}]}', '{"articles": [{"title": "z"}]}] junk', '{"articles": [{"title": NaN}]}']
    r = spark.createDataFrame([(i, "t", "en", 200, T0, b) for i, b in enumerate(bodies)], _responses(spark).schema)
    assert {(x.response_id, x.pos, x.title) for x in FEED.explode_articles(r).collect()} == {(0, 0, None), (0, 1, "y")}


def test_latest_keeps_string_urls_and_their_newest_time(spark):
    got = [(x.topic, x.rank, x.url) for x in FD.latest(_responses(spark), 10).orderBy("topic", "rank").collect()]
    # u1 seen twice: its newest time wins; the numeric url and the unreadable time drop out
    assert got == [("bank", 1, "u1"), ("bank", 2, "u2")]
