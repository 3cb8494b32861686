"""Whole jobs on small stored tables written here, with the rows expected of them spelled out."""

import datetime as dt
import hashlib
import json
import re

import pytest

from newsdesk import catalog as C
from newsdesk.functions.timeparse import parse_instant
from newsdesk.plans import articles as A
from newsdesk.plans import feeds as FP
from newsdesk.plans import triage as TP
from newsdesk.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)
CONTENT = "The central bank raised its rate. " * 3


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def store(spark, scratch):
    """Write rows as a stored table of the scratch folder; tables not written are empty."""

    def write(**tables):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def _reply(i, task, text, reply, error=None):
    return (i, task, "m", _sha(text), reply, error, T0 + dt.timedelta(minutes=i))


def _response(i, topic, *articles):
    return (i, topic, "en", T0, 200, json.dumps({"articles": list(articles)}))


def _message(offset, day, **fields):
    body = {"title": None, "content": None, "url": None, "published_at": None, "category": "latest"} | fields
    return (offset, 0, "latest_news", None, json.dumps(body).encode(), T0 + dt.timedelta(days=day))


def test_fetched_articles_become_messages(spark, store, caplog):
    # Search responses made up for the test.
    d = store(feed_responses=[_response(1, " Bank ", {"title": "a", "url": 5}, 7), _response(2, "idle")])
    with caplog.at_level("INFO", logger="newsdesk.feeds"):
        rows = sorted(FP.news_fetch(spark, d).collect(), key=lambda r: r.pos)
    assert [(r.response_id, r.pos, r.title, r.url, r.category) for r in rows] == [(1, 0, "a", "5", " Bank "), (1, 1, None, None, " Bank ")]
    assert json.loads(rows[0].value) == {"title": "a", "content": None, "url": "5", "published_at": None, "category": " Bank "}
    assert [r.levelname for r in caplog.records if "idle" in r.getMessage()] == ["WARNING"]


def test_responses_end_as_decisions(spark, store):
    # Articles and model replies made up for the test.
    d = store(
        feed_responses=[_response(1, "x", {"title": "Rates", "url": "u1", "content": CONTENT}, {"title": "Match", "url": "u2", "content": "short"})],
        model_replies=[_reply(1, "summary", CONTENT, "Rates rose."), _reply(2, "label", CONTENT, "banking"),
                       _reply(3, "banking_route", "Rates\nRates rose.", "Analyze_Rate_Change, forward_to_risk_team")],
    )
    got = {(r.article_id, r.action, r.error) for r in FP.news_end_to_end(spark, d).collect()}
    assert got == {(_sha("u1"), "analyze_rate_change", None), (_sha("u1"), "forward_to_risk_team", None)}


def test_a_live_model_decides_what_no_reply_routed(spark, store):
    # Articles and the answering model are made up for the test.
    d = store(
        news_processed=[("Rates", "Up.", C.BANKING, "u1", None), ("Rates", "Up.", C.BANKING, "u1", None), ("Blast", "Loud.", C.TERRORISM, None, None),
                        ("Loan", "Given.", C.BANKING, "u3", None), ("Goal", "Scored.", "sports", "u4", None)],
        model_replies=[_reply(1, "banking_route", "Rates\nUp.", None, "timeout"), _reply(2, "banking_route", "Loan\nGiven.", "")],
    )
    requests = {r.task: r for r in TP.routing_requests(spark, d).collect()}
    assert {t: (r.articles, r.input_sha256) for t, r in requests.items()} == {
        "banking_route": (2, _sha("Rates\nUp.")), "terrorism_route": (1, _sha("Blast\nLoud."))}
    for category, task in C.ROUTE_TASK.items():
        system, user = requests[task].messages
        assert all(a.name in system.content for a in C.actions_of(category)) and (system.role, user.role) == ("system", "user")
    assert requests["terrorism_route"].messages[1].content == "Blast\nLoud."

    def client(fail):
        def answer(messages):
            if fail and messages[1]["content"].startswith("Blast"):
                raise TimeoutError
            return "trigger_fraud_alert" if "trigger_fraud_alert" in messages[0]["content"] else "forward_to_security_ops"

        return lambda: answer

    base = f"{d}/live"
    first = {(r.action, r.error) for r in TP.live_triage(spark, d, client(True), "m", base).collect()}
    assert first == {("trigger_fraud_alert", None), ("no_action", None)}
    assert [r.action for r in TP.live_triage(spark, d, client(False), "m", base).collect()] == ["forward_to_security_ops"]
    assert TP.live_triage(spark, d, client(False), "m", base).count() == 0


def test_backlog_counts_what_waits(spark, store):
    d = store(
        news_processed=[("a", "s", C.BANKING, "u1", None), ("b", "s", C.BANKING, "u2", None), ("c", "s", C.TERRORISM, None, None)],
        model_replies=[_reply(1, "banking_route", "a\ns", "trigger_fraud_alert"), _reply(2, "banking_route", "b\ns", "trigger_fraud_alert"),
                       _reply(3, "terrorism_route", "c\ns", " ")],
        decision_log=[(1, _sha("u1"), T0 + dt.timedelta(hours=1), C.BANKING, "trigger_fraud_alert", None, None, None)],
    )
    rows = {r.action: (r.queued, r.waiting) for r in TP.queue_backlog(spark, d).collect()}
    assert len(rows) == 7 and rows["trigger_fraud_alert"] == (2, 1) and rows["flag_for_gov_review"] == (1, 1)
    assert rows["forward_to_risk_team"] == (0, 0)


def test_recovered_messages_are_appended_once(spark, store):
    d = store(
        topic_messages=[_message(0, 0, title="a"), _message(1, 0, title="a"), _message(2, 0, title="b"), _message(3, 0, title="a"),
                        (4, 0, "latest_news", None, b"{}", T0)],
        news_articles=[("a", None, None, "latest", None), ("gone", None, None, "latest", None)],
    )
    assert sorted(r.title for r in A.archive_recover(spark, d, f"{d}/added").collect()) == ["a", "a", "b"]
    assert A.archive_recover(spark, d, f"{d}/added").count() == 0


def test_brief_ranks_articles_by_their_messages(spark, store):
    d = store(
        topic_messages=[_message(0, 0, url="u1"), _message(1, 0, url="u2"), _message(2, 0, url="u2"), _message(3, 1, url="u1"), _message(4, 1, url="u9")],
        news_processed=[("t1", "unknown", "sports", "u1", None), ("t1", "Told", "sports", "u1", None), ("t2", "S2", "sports", "u2", None),
                        ("t2", "S2", "unknown", "u2", None)],
    )
    got = sorted((r.day.day, r.category, r["rank"], r.url, r.messages, r.summary) for r in A.daily_brief(spark, d).collect())
    assert got == [(1, "sports", 1, "u2", 2, "S2"), (1, "sports", 2, "u1", 1, "Told"), (2, "sports", 1, "u1", 1, "Told")]


def test_trends_compare_with_the_week_before(spark, store):
    d = store(topic_messages=[_message(i, i, title="rain rain", url=f"u{i}") for i in range(8)]
              + [_message(8, 7, content="Storm 7", url="u8"), _message(9, 7, title="storm", url="u8"), _message(10, 7, title="STORM")])
    got = [(r.day.day, r["rank"], r.word, r.articles, r.baseline) for r in A.trending_terms(spark, d).orderBy("rank").collect()]
    assert got == [(8, 1, "storm", 2, 0.0), (8, 2, "rain", 1, 1.0)]


def test_only_changed_texts_are_compared_word_by_word(spark, store):
    day = T0 + dt.timedelta(days=8)
    # Made up: one article sent twice as it is, one whose text changes, and two without a URL.
    sent = [("u1", "storm Storm"), ("u1", "storm Storm"), ("u2", "storm"), ("u2", "STORM rain"), (None, "storm"), (None, "storm")]
    values = [(0, T0, {"title": "calm"})] + [(i, day, {"url": u, "title": t}) for i, (u, t) in enumerate(sent, 1)]
    d = store(topic_messages=[(i, 0, "latest_news", None, json.dumps(v).encode(), at) for i, at, v in values])
    found = A.trending_terms(spark, d)
    assert [(r.word, r.articles) for r in found.orderBy("rank").collect()] == [("storm", 4), ("rain", 1)]
    # Words are kept together with their article only where the first and last text of the day differ.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_article = [i for i, line in enumerate(plan) if re.search(r"Aggregate \[day#\d+, article#\d+, word#\d+\]", line)]
    assert by_article and all(re.search(r"Filter .*NOT \(_we0#\d+ = _we1#\d+\)", "".join(plan[i : i + 5])) for i in by_article)


def test_search_ranks_rarer_words_higher(spark, store):
    d = store(
        news_articles=[("rate cut", "bank", "u1", None, None), ("bank", "bank news", "u2", None, None), ("bank", "bank news", "u0", None, None),
                       ("goal", None, "u3", None, None)],
        feed_topics=[(1, "Bank RATE", "en", False, T0), (2, "nothing", "en", True, T0)],
    )
    assert [(r.topic_id, r["rank"], r.url) for r in A.archive_search(spark, d).orderBy("rank").collect()] == [(1, 1, "u1"), (1, 2, "u0"), (1, 3, "u2")]


def test_offsets_of_any_size_give_the_instant(spark):
    texts = ["2026-03-01T00:00:00+18:30", "2026-03-01T00:00:00.25-23:00", "2026-03-01T00:00:00Z", "2026-13-01T00:00:00Z", "2026-03-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    hours = [r.h for r in rows.selectExpr("t").select(((parse_instant(rows.t).cast("double") - 1772323200) / 3600).alias("h")).collect()]
    assert hours == [-18.5, 23 + 0.25 / 3600, 0.0, None, None]
