"""Streaming jobs: bounded micro-batches, restarts and replays lose or repeat nothing."""

import datetime as dt
import glob
import json
import os

from newsdesk.operators import log as LOG
from newsdesk.operators import replies as R
from newsdesk.catalog import TASK_LABEL, TASK_SUMMARY
from newsdesk.operators import enrich as E
from newsdesk.sources.tables import SCHEMAS
from newsdesk.plans import streams as ST
from newsdesk.streaming import jobs as SJ
from newsdesk.streaming.log_stream import read_landed, run_available

T0 = dt.datetime(2026, 3, 1)


def _msg(i, **kw):
    body = {"title": f"t{i}", "content": "c" * (40 + i), "url": f"https://x.example/{i % 7}", "published_at": None, "category": "latest"}
    body.update(kw)
    return json.dumps(body).encode()


def _log(spark, start, n, bad_every=5):
    # Messages are made up for the test; every bad_every-th payload is deliberately broken JSON.
    rows = []
    for i in range(start, start + n):
        value = b"{bad" if i % bad_every == 0 else _msg(i)
        rows.append((i, i % 3, "latest_news", None, value, T0 + dt.timedelta(minutes=37 * i)))
    return spark.createDataFrame(rows, SCHEMAS["topic_messages"])


def _land_file(spark, folder, start, n):
    _log(spark, start, n).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bounded_batches_equal_batch_decode_and_restart_adds_only_new(spark, scratch):
    folder, out, ck = f"{scratch}/log", f"{scratch}/decoded", f"{scratch}/ck"
    for k in range(3):
        _land_file(spark, folder, 10 * k, 10)
    q = run_available(SJ.decode(read_landed(spark, folder, max_files_per_trigger=1), out, ck))
    assert sum(1 for p in q.recentProgress if p["numInputRows"] > 0) == 3
    whole = LOG.decode(spark.read.parquet(folder))
    assert _rows(spark.read.parquet(out)) == _rows(whole)
    _land_file(spark, folder, 30, 10)
    run_available(SJ.decode(read_landed(spark, folder, max_files_per_trigger=1), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == 40 and _rows(got) == _rows(LOG.decode(spark.read.parquet(folder)))


def _drop_last_commit(ck):
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_archive_replays_a_batch_without_duplicates(spark, scratch):
    folder = f"{scratch}/log"
    for k in range(2):
        _land_file(spark, folder, 10 * k, 10)
    args = (f"{scratch}/archive", f"{scratch}/rejects", f"{scratch}/ck")
    run_available(SJ.archive(read_landed(spark, folder, 1), *args))
    # The sink wrote the last batch but its commit was lost: a restart runs it again.
    _drop_last_commit(args[2])
    run_available(SJ.archive(read_landed(spark, folder, 1), *args))
    archive = spark.read.parquet(args[0])
    rejects = spark.read.parquet(args[1])
    assert archive.count() == 16 and rejects.count() == 4
    offsets = [r.msg_offset for r in archive.select("msg_offset").collect() + rejects.select("msg_offset").collect()]
    assert sorted(offsets) == list(range(20))
    assert set(r.reject_reason for r in rejects.collect()) == {"not_json_object"}


def test_enrich_stream_equals_batch_enrichment_after_replay(spark, scratch):
    folder = f"{scratch}/log"
    for k in range(2):
        _land_file(spark, folder, 10 * k, 10)
    import hashlib

    x = "c" * 56
    replies = spark.createDataFrame(
        [(1, TASK_SUMMARY, "m", hashlib.sha256(x.encode()).hexdigest(), " A summary ", None, T0),
         (2, TASK_LABEL, "m", hashlib.sha256(x.encode()).hexdigest(), "Sports", None, T0)],
        SCHEMAS["model_replies"],
    )
    lookup_path = f"{scratch}/lookup"
    R.lookup(replies, {TASK_SUMMARY: E.SUMMARY_COL, TASK_LABEL: E.LABEL_COL}).write.parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)
    out, ck = f"{scratch}/processed", f"{scratch}/ck"
    run_available(SJ.enrich(read_landed(spark, folder, 1), lookup, out, ck))
    _drop_last_commit(ck)
    run_available(SJ.enrich(read_landed(spark, folder, 1), lookup, out, ck))
    got = spark.read.parquet(out)
    batch = E.enrich(LOG.decode(spark.read.parquet(folder)), replies).select(
        "msg_offset", "title", "summary", "label", "url", "published_at")
    assert _rows(got.select("msg_offset", "title", "summary", "category", "url", "published_at")) == _rows(batch)
    assert got.filter("summary = 'A summary'").count() == 1


def test_rate_windows_survive_restart(spark, scratch):
    folder, out, ck = f"{scratch}/log", f"{scratch}/w", f"{scratch}/ck"
    _land_file(spark, folder, 0, 10)
    run_available(SJ.rate_windows(read_landed(spark, folder, 1), out, ck))
    _land_file(spark, folder, 10, 10)
    run_available(SJ.rate_windows(read_landed(spark, folder, 1), out, ck))
    got = SJ.latest_windows(spark, out)
    assert sum(r.messages for r in got.collect()) == 20


def test_resume_starts_at_the_end_then_returns_only_new_messages(spark, scratch):
    folder, base = f"{scratch}/topic_messages.parquet", f"{scratch}/reader"

    def add(rows):
        df = spark.createDataFrame([(o, p, "latest_news", None, _msg(o), T0) for o, p in rows], SCHEMAS["topic_messages"])
        df.coalesce(1).write.mode("append").parquet(folder)

    def run():
        return sorted(r.msg_offset for r in ST.topic_resume(spark, scratch, base).collect())

    add([])
    assert run() == []  # an empty log still sets the starting point
    add([(0, 0), (1, 1)])
    assert run() == [0, 1]
    add([(2, 0), (3, 2)])  # partition 2 is new, partition 1 silent
    assert run() == [2, 3]
    add([(4, 1)])
    assert run() == [4] and run() == []


def test_resume_passes_over_what_the_log_holds_at_first(spark, scratch):
    _land_file(spark, f"{scratch}/topic_messages.parquet", 0, 5)
    assert ST.topic_resume(spark, scratch, f"{scratch}/reader").count() == 0
    _land_file(spark, f"{scratch}/topic_messages.parquet", 5, 3)
    assert ST.topic_resume(spark, scratch, f"{scratch}/reader").count() == 3


def test_stream_dedupe_gives_the_same_articles_in_batches_of_any_order(spark, scratch):
    for start in (400, 0, 200):  # the newest file is read first
        _land_file(spark, f"{scratch}/topic_messages.parquet", start, 6)
    by_file = ST.stream_dedupe(spark, scratch, f"{scratch}/by_file", files_per_batch=1)
    at_once = ST.stream_dedupe(spark, scratch, f"{scratch}/at_once")
    assert _rows(by_file) == _rows(at_once)
    urls = [r.url for r in by_file.collect()]
    assert len(urls) == len(set(urls)) == 8 and by_file.filter("msg_offset < 6").count() == 5


def test_stream_dedupe_drops_repeats_within_the_watermark(spark, scratch):
    folder, out, ck = f"{scratch}/log", f"{scratch}/dedup", f"{scratch}/ck"

    def batch(rows):
        df = spark.createDataFrame(
            [(o, 0, "latest_news", None, _msg(o, url=u), T0 + dt.timedelta(hours=h)) for o, u, h in rows],
            SCHEMAS["topic_messages"],
        )
        df.coalesce(1).write.mode("append").parquet(folder)

    batch([(0, "https://a.example/1", 0), (1, "https://a.example/1", 1), (2, "https://a.example/2", 2)])
    batch([(3, "https://a.example/1", 5), (4, "https://a.example/3", 300)])
    # The watermark passed article 1 during this batch, whose end evicts its state ...
    batch([(5, "https://a.example/4", 350)])
    # ... so a later repeat of it counts as new.
    batch([(6, "https://a.example/1", 400)])
    run_available(SJ.dedupe(read_landed(spark, folder, 1), out, ck, delay="1 day"))
    got = sorted((r.msg_offset, r.url) for r in spark.read.parquet(out).collect())
    assert got == [(0, "https://a.example/1"), (2, "https://a.example/2"), (4, "https://a.example/3"),
                   (5, "https://a.example/4"), (6, "https://a.example/1")]
