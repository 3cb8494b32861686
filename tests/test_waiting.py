"""Messages wait for late replies and leave once, also after a restart; all messages and replies are made up here."""

import datetime as dt
import hashlib
import json

import pytest

from newsdesk.plans import streams
from newsdesk.session import table_path
from newsdesk.sources.tables import SCHEMAS
from newsdesk.streaming import waiting as WT
from newsdesk.streaming.log_stream import read_landed, run_available

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture
def states(spark):
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    yield
    spark.conf.set(store, before)


def _content(name):
    return f"{name} " * 20


def _add(spark, path, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)


def _message(offset, name, at):
    return (offset, 0, "latest_news", None, json.dumps({"title": name, "content": _content(name)}).encode(), at)


def _replies(name, number, at):
    key = hashlib.sha256(_content(name).encode()).hexdigest()
    return [(number, "summary", "m", key, f"about {name}", None, at), (number + 1, "label", "m", key, "SPORTS", None, at)]


def test_waits_end_by_reply_or_deadline_across_restarts(spark, scratch, states):
    log, replies, clock, out = (f"{scratch}/{n}" for n in ("log", "replies", "clock", "out"))

    def run(time):
        spark.createDataFrame([(time,)], "clock timestamp").coalesce(1).write.mode("append").parquet(clock)
        ticks = spark.readStream.schema("clock timestamp").parquet(clock)
        answers = spark.readStream.schema(SCHEMAS["model_replies"]).parquet(replies)
        run_available(WT.enrich_when_answered(read_landed(spark, log), answers, ticks, out, f"{scratch}/checkpoint"))
        rows = spark.read.schema(WT.LEFT).parquet(out).collect()
        assert len(rows) == len({r.msg_offset for r in rows})
        return {r.msg_offset: (r.summary, r.category, r.left_at) for r in rows}

    _add(spark, log, "topic_messages", [_message(1, "early", T0), _message(2, "late", T0), _message(3, "never", T0)])
    _add(spark, replies, "model_replies", _replies("early", 10, T0 + HOUR))
    early = {1: ("about early", "sports", T0 + HOUR)}
    assert run(T0 + 2 * HOUR) == early
    # A reply in time, and one a minute past the deadline.
    _add(spark, replies, "model_replies", _replies("late", 20, T0 + 5 * HOUR) + _replies("never", 30, T0 + 24 * HOUR + dt.timedelta(minutes=1)))
    late = early | {2: ("about late", "sports", T0 + 5 * HOUR)}
    assert run(T0 + 6 * HOUR) == late
    # A message that was read long after it was sent still gets its reply.
    _add(spark, log, "topic_messages", [_message(4, "early", T0 - 3 * HOUR)])
    assert run(T0 + 30 * HOUR) == late | {3: ("unknown", "unknown", T0 + 24 * HOUR), 4: early[1]}


def test_a_rerun_adds_only_new_messages(spark, scratch):
    log, replies = table_path(scratch, "topic_messages"), table_path(scratch, "model_replies")
    _add(spark, log, "topic_messages", [_message(1, "a", T0), (2, 0, "latest_news", None, b"{bad", T0)])
    _add(spark, replies, "model_replies", _replies("a", 1, T0))
    first = {tuple(r) for r in streams.enrich_late_replies(spark, scratch, f"{scratch}/run").collect()}
    _add(spark, log, "topic_messages", [_message(3, "b", T0 + HOUR)])
    second = [tuple(r) for r in streams.enrich_late_replies(spark, scratch, f"{scratch}/run").collect()]
    assert {r[0] for r in first} == {1, 2} and first < set(second) and len(second) == 3


def test_a_rerun_reads_all_replies_before_waits_end(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    log, replies = table_path(scratch, "topic_messages"), table_path(scratch, "model_replies")
    _add(spark, log, "topic_messages", [_message(1, "alpha", T0)])
    _add(spark, replies, "model_replies", _replies("alpha", 1, T0))
    streams.enrich_late_replies(spark, scratch, f"{scratch}/run")
    # Sent before the clock of the first run; its replies come in the last of several files.
    _add(spark, log, "topic_messages", [_message(2, "beta", T0 - 2 * HOUR)])
    for name, number in (("gamma", 10), ("delta", 20), ("beta", 30)):
        _add(spark, replies, "model_replies", _replies(name, number, T0))
    rows = {r.msg_offset: r.summary for r in streams.enrich_late_replies(spark, scratch, f"{scratch}/run").collect()}
    assert rows == {1: "about alpha", 2: "about beta"}
    # Nothing waits any more, so no message is kept.
    kept = spark.read.parquet(f"{scratch}/run/_checkpoints/waiting/waits")
    assert kept.filter("kind in ('message', 'waiting')").count() == 0
