"""Live model calls through a scripted client: errors stay per request, gated rows cost no call."""

import hashlib
import json
import time
from datetime import datetime

from pyspark.sql import functions as F

from newsdesk.operators import enrich as E
from newsdesk.operators import model_calls as MC
from newsdesk.plans import enrichment
from newsdesk.sources.tables import SCHEMAS


class ScriptedClient:
    """A stand-in model made up for the test: answers from the last user message."""

    def __call__(self, messages):
        text = messages[-1]["content"]
        if "boom" in text:
            raise TimeoutError("no answer")
        return "  Sports\n" if messages[0]["content"] == E.LABEL_INSTRUCTION else f" summary of {len(text)} chars "


def make_client():
    return ScriptedClient()


def test_missing_replies_are_called_once_and_errors_stay_local(spark, scratch):
    msgs = spark.createDataFrame(
        [(0, "a" * 60), (1, "a" * 60), (2, "boom" * 20), (3, "short"), (4, None)], "msg_offset long, content string"
    )
    no_replies = spark.createDataFrame([], SCHEMAS["model_replies"])
    misses = E.cache_misses(msgs, no_replies)
    requests = MC.missing_requests(E.model_requests(msgs), misses)
    assert requests.count() == 4  # two distinct gated-in inputs, two tasks each
    stored = MC.store_replies(MC.call_model(requests, make_client, "scripted", concurrency=2), f"{scratch}/replies")
    rows = {(r.task, r.error is None) for r in stored.collect()}
    assert rows == {("summary", True), ("label", True), ("summary", False), ("label", False)}
    out = {r.msg_offset: (r.summary, r.label) for r in E.enrich(msgs, stored).collect()}
    assert out[0] == ("summary of 60 chars", "sports") and out[1] == out[0]
    assert out[2] == ("unknown", "unknown") and out[3] == ("unknown", "unknown") and out[4] == ("unknown", "unknown")
    # Reply times are the instants of the calls, whatever the session time zone.
    skew = F.abs(F.unix_micros("replied_at") - F.unix_micros(F.current_timestamp()))
    assert stored.filter(skew < 3_600_000_000).count() == 4


def test_a_call_that_hangs_or_fails_once_affects_one_value(spark):
    def client():
        seen = set()

        def answer(messages):
            text = messages[-1]["content"]
            first = text not in seen
            seen.add(text)
            if text == "hangs":
                time.sleep(20)
            if text == "late" and first:
                raise ConnectionError("try again")
            return None if text == "nothing" else f"re: {text}"

        return answer

    texts = ["hangs", "fine", "late", "nothing"]
    rows = [("summary", t, [{"role": "user", "content": t}]) for t in texts]
    requests = spark.createDataFrame(rows, "task string, input_sha256 string, messages array<struct<role:string,content:string>>").coalesce(1)
    start = time.time()
    calls = MC.call_model(requests, client, "m", time_limit=0.5, attempts=2, pause=0.01).collect()
    assert time.time() - start < 18
    assert {r.input_sha256: (r.reply, r.error) for r in calls} == {
        "hangs": (None, "TimeoutError: no answer within 0.5 s"), "fine": ("re: fine", None), "late": ("re: late", None),
        "nothing": (None, "TypeError: the reply is NoneType, not text"),
    }


def test_live_enrichment_asks_for_what_is_missing_only(spark, scratch):
    # Articles and replies made up for the test.
    known, failed, new, broken = ("known " * 20, "failed " * 20, "new " * 20, "boom " * 20)
    contents = [known, failed, new, new, broken, "short", None]
    payload = lambda i, c: json.dumps({"title": f"t{i}", "content": c, "url": f"u{i}", "published_at": None, "category": "x"})
    log = [(i, 0, "latest_news", None, bytearray(payload(i, c).encode()), None) for i, c in enumerate(contents)]
    log.append((7, 0, "latest_news", None, bytearray(b"not json"), None))
    spark.createDataFrame(log, SCHEMAS["topic_messages"]).write.parquet(f"{scratch}/topic_messages.parquet")
    sha = lambda c: hashlib.sha256(c.encode()).hexdigest()
    replies = [
        (1, "summary", "m", sha(known), " Old summary ", None, datetime(2026, 3, 1)), (2, "label", "m", sha(known), "Banking", None, datetime(2026, 3, 1)),
        (3, "summary", "m", sha(failed), None, "down", datetime(2026, 3, 2)), (4, "label", "m", sha(failed), "politics", None, datetime(2026, 3, 1)),
    ]
    spark.createDataFrame(replies, SCHEMAS["model_replies"]).write.parquet(f"{scratch}/model_replies.parquet")

    def run():
        rows = enrichment.live_enrich(spark, scratch, make_client, "scripted", f"{scratch}/store", attempts=1).collect()
        stored = spark.read.parquet(f"{scratch}/store/replies").groupBy("run").count().collect()
        return {r.msg_offset: tuple(r)[1:] for r in rows}, sorted(r["count"] for r in stored)

    rows, asked = run()
    gated = ("unknown", "unknown")
    assert asked == [5]  # the failed summary, and both values of two new contents
    assert rows == {
        0: ("t0", "Old summary", "banking", "u0", None, "recorded", "recorded"),
        1: ("t1", f"summary of {len(failed)} chars", "unknown", "u1", None, "asked", "recorded"),
        2: ("t2", f"summary of {len(new)} chars", "sports", "u2", None, "asked", "asked"),
        3: ("t3", f"summary of {len(new)} chars", "sports", "u3", None, "asked", "asked"),
        4: ("t4", *gated, "u4", None, "asked", "asked"),
        5: ("t5", *gated, "u5", None, "gated", "gated"), 6: ("t6", *gated, "u6", None, "gated", "gated"), 7: (None, *gated, None, None, "gated", "gated"),
    }
    again, asked = run()
    assert asked == [2, 5]  # only the two calls that failed
    assert [r[1:3] for r in again.values()] == [rows[k][1:3] for k in again]
    assert spark.read.parquet(f"{scratch}/store/processed").count() == 16
