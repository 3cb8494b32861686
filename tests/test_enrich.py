"""Gate, truncation, reply normalization and enrichment on rows built here."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsdesk.functions.text import WHITESPACE, model_input, passes_gate
from newsdesk.operators import enrich as E
from newsdesk.operators import replies as R
from newsdesk.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


def _sha(x):
    return hashlib.sha256(x.encode()).hexdigest()


def test_gate_and_truncation_boundaries(spark):
    cases = [
        (None, False, None),
        ("", False, None),
        (" " * 60, False, None),
        ("a" * 49, False, None),
        ("\t\n" + "a" * 49 + " ", False, None),
        ("a" * 50, True, "a" * 50),
        ("a" * 3001, True, "a" * 3000),
        ("😀" * 3001, True, "😀" * 3000),
        (" " * 3000 + "a" * 50, True, " " * 3000),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, content string")
    got = {r.i: (r.p, r.x) for r in df.select("i", passes_gate(F.col("content")).alias("p"),
                                              F.when(passes_gate(F.col("content")), model_input(F.col("content"))).alias("x")).collect()}
    for i, (_, p, x) in enumerate(cases):
        assert got[i] == (p, x), cases[i][0][:20] if cases[i][0] else cases[i][0]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + ["a", "b", "é", "😀"]), max_size=80), min_size=1, max_size=10))
def test_gate_agrees_with_python_strip(spark, contents):
    df = spark.createDataFrame([(c,) for c in contents], "content string")
    got = [r.p for r in df.select(passes_gate(F.col("content")).alias("p")).collect()]
    assert got == [len(c.strip()) >= 50 for c in contents]


def test_reply_normalization(spark):
    replies = [" Banking\n", "Banking.", "politics", "Unknown", "   ", None]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    out = df.select(R.normalize_summary(F.col("reply")).alias("s"), R.normalize_label(F.col("reply")).alias("l")).collect()
    assert [(r.s, r.l) for r in out] == [
        ("Banking", "banking"), ("Banking.", "unknown"), ("politics", "unknown"), ("Unknown", "unknown"),
        ("unknown", "unknown"), ("unknown", "unknown"),
    ]


def _replies(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, task string, model string, input_sha256 string, reply string, error string, replied_at timestamp"
    )


def test_latest_reply_wins_and_failures_stay_local(spark):
    # Model replies and errors are made up for the test.
    ok, fail, retry = "x" * 60, "y" * 60, "z" * 60
    replies = _replies(spark, [
        (1, "summary", "m", _sha(ok), "An ok summary.", None, T0),
        (2, "label", "m", _sha(ok), " Sports ", None, T0),
        # a success followed by a later failure: the failure counts
        (3, "summary", "m", _sha(fail), "early", None, T0),
        (4, "summary", "m", _sha(fail), None, "timeout", T0 + dt.timedelta(hours=1)),
        (5, "label", "m", _sha(fail), "pharma", None, T0),
        # a failure then a retry with the same time: the larger request id wins
        (6, "label", "m", _sha(retry), None, "boom", T0),
        (7, "label", "m", _sha(retry), "technology", None, T0),
    ])
    msgs = spark.createDataFrame([(0, ok), (1, fail), (2, retry), (3, "short"), (4, "w" * 60)], "msg_offset long, content string")
    out = {r.msg_offset: (r.summary, r.label, r.summary_reason, r.label_reason)
           for r in E.enrich(msgs, replies, reasons=True).collect()}
    assert out[0] == ("An ok summary.", "sports", "ok", "ok")
    assert out[1] == ("unknown", "pharma", "failed", "ok")
    assert out[2] == ("unknown", "technology", "failed", "ok")
    assert out[3] == ("unknown", "unknown", "gated", "gated")
    assert out[4] == ("unknown", "unknown", "failed", "failed")
    res = {(r.task, r.input_sha256): (r.request_id, r.outcome, r.attempts) for r in R.resolve(replies).collect()}
    assert res[("summary", _sha(fail))] == (4, "failed", 2)
    assert res[("label", _sha(retry))] == (7, "ok", 2)


def test_enrichment_keeps_every_row(spark):
    msgs = spark.createDataFrame([(i, None if i % 3 == 0 else "c" * (40 + i)) for i in range(30)], "msg_offset long, content string")
    replies = _replies(spark, [(1, "summary", "m", _sha("c" * 55), "s", None, T0)])
    assert E.enrich(msgs, replies).count() == 30


def test_gated_rows_do_not_share_a_join_key(spark):
    rows = E.with_join_key(E.with_model_input(spark.range(500).selectExpr("id", "cast(null as string) as content")))
    assert rows.select("input_sha256").distinct().count() == 500
    tasks = rows.repartition(8, "input_sha256").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 150


def test_unknown_rows_are_filled_in_once_replies_exist(spark):
    x = "c" * 60
    h = hashlib.sha256(x.encode()).hexdigest()
    replies = spark.createDataFrame([(1, "summary", "m", h, " New ", None, T0), (2, "label", "m", h, "Sports", None, T0)], SCHEMAS["model_replies"])
    archive = spark.createDataFrame([("t", x, "u", "latest", None), ("t", "short", "u", "latest", None), (None, x, None, "latest", None)],
                                    SCHEMAS["news_articles"])
    stored = spark.createDataFrame(
        [("t", "unknown", "unknown", "u", None), ("t", "Old", "unknown", "u", None), ("t", "Old", "pharma", "u", None),
         (None, "unknown", "unknown", None, None), ("other", "unknown", "banking", "u", None)], SCHEMAS["news_processed"])
    once = E.enrich_again(stored, archive, replies)
    got = sorted((r.title or "", r.summary, r.category) for r in once.collect())
    assert got == [("", "unknown", "unknown"), ("other", "unknown", "banking"), ("t", "New", "sports"), ("t", "Old", "pharma"), ("t", "Old", "sports")]
    assert sorted(map(str, E.enrich_again(once, archive, replies).collect())) == sorted(map(str, once.collect()))


def test_gated_rows_need_no_model_call(spark):
    msgs = spark.createDataFrame([(0, "short"), (1, None), (2, "q" * 80)], "msg_offset long, content string")
    replies = _replies(spark, [(1, "label", "m", _sha("q" * 80), "sports", None, T0)])
    miss = {(r.task, r.input_sha256): r.messages for r in E.cache_misses(msgs, replies).collect()}
    assert miss == {("summary", _sha("q" * 80)): 1}
