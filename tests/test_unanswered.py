"""Labels, routes, summaries and themes for articles without a model reply, on articles made up here."""

import datetime as dt
import hashlib
import random
import re

from pyspark.sql import functions as F

from newsdesk.operators import learned as L
from newsdesk.operators import sentences as S
from newsdesk.operators import themes as TH
from newsdesk.plans import unanswered as U

T0 = dt.datetime(2026, 3, 1)
REPLIES = "request_id long, task string, model string, input_sha256 string, reply string, error string, replied_at timestamp"
PROCESSED = "title string, summary string, category string, url string, published_at string"
# Words made up for the test: each topic has its own, all share the others.
TOPIC_WORDS = {
    "sports": "match coach league goal", "banking": "loan deposit lender rates", "pharma": "trial vaccine dose patients",
}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _text(rng, topic, own=6, n=16):
    shared = [f"word{i}" for i in range(80)]
    words = rng.choices(TOPIC_WORDS[topic].split(), k=own) + rng.choices(shared, k=n)
    rng.shuffle(words)
    return " ".join(words)


def test_labels_are_learned_and_their_confidence_holds(spark):
    rng = random.Random(1)
    topics = list(TOPIC_WORDS)
    told = [(_text(rng, t := rng.choice(topics), own=rng.choice([0, 1, 6])), t) for _ in range(900)]
    texts = [x for x, _ in told] + ["too short", None, "open " + _text(rng, "sports")]
    articles = spark.createDataFrame([(t, "x") for t in texts], "content string, category string")
    # A quarter of the replies abstain, whatever the text says.
    rows = [(i, "label", "m", _sha(x), rng.choice([t.upper(), t, f" {t} ", "unknown"]), None, T0) for i, (x, t) in enumerate(told)]
    rows += [(5000, "label", "m", _sha(texts[-1]), None, "timeout", T0)]
    got = L.label_open(articles, spark.createDataFrame(rows, REPLIES)).collect()
    open_rows, held = [r for r in got if r.recorded is None], [r for r in got if r.recorded is not None]
    assert [(r.input_sha256, r.predicted, r.category) for r in open_rows] == [(_sha(texts[-1]), "sports", "sports")]
    assert {r.input_sha256 for r in held} == {_sha(x) for x, _ in told if _sha(x)[0] in "012"}
    assert all((r.category == "unknown") == (r.confidence < 0.5) for r in got)
    for low in (0.0, 0.5, 0.7):
        some = [r for r in held if low <= r.confidence < low + (0.5 if low == 0 else 0.2)]
        if some:
            right = sum(r.predicted == r.recorded for r in some) / len(some)
            assert abs(right - sum(r.confidence for r in some) / len(some)) < 0.05 + len(some) ** -0.5
    telling = {_sha(x): t for x, t in told if set(x.split()) & set(TOPIC_WORDS[t].split())}
    known = [r for r in held if r.input_sha256 in telling]
    assert sum(r.predicted == telling[r.input_sha256] for r in known) > 0.9 * len(known) > 80


def test_nothing_learned_without_replies(spark):
    articles = spark.createDataFrame([("some words " * 10,)], "content string")
    none = spark.createDataFrame([], REPLIES)
    assert [(r.confidence, r.category) for r in L.label_open(articles, none).collect()] == [(0.0, "unknown")]
    processed = spark.createDataFrame([("t", "s", "banking", "u", None)], PROCESSED)
    assert {(r.recorded, r.score) for r in L.route_open(processed, none).collect()} == {(None, 0.0)}


def test_routes_are_learned_per_action(spark):
    rng = random.Random(2)
    signs = {"trigger_fraud_alert": "scam", "analyze_rate_change": "hike", "forward_to_risk_team": "default"}
    rows, replies = [], []
    for i in range(700):
        chosen = [a for a in signs if rng.random() < 0.3]
        words = [signs[a] for a in chosen] + [f"word{rng.randrange(60)}" for _ in range(8)]
        rng.shuffle(words)
        rows.append((f"headline {i}", " ".join(words), "banking", f"u{i}", None))
        if i % 10:
            replies.append((i, "banking_route", "m", _sha(f"headline {i}\n{rows[-1][1]}"), ", ".join(a.upper() for a in chosen), None, T0))
    processed = spark.createDataFrame(rows + [(None, "scam", "sports", "x", None)], PROCESSED)
    routed = L.route_open(processed, spark.createDataFrame(replies, REPLIES)).cache()
    assert routed.filter("recorded is null").count() == 70 * 4
    quality = {r.action: r for r in L.routing_quality(routed).collect()}
    for action in signs:
        assert quality[action].precision > 0.8 and quality[action].recall > 0.8
    decided = U.open_decisions(processed, routed).collect()
    scams = {r[3] for r in rows[::10] if "scam" in r[1]}
    named = {r.url for r in decided if r.action == "trigger_fraud_alert"}
    assert len(scams ^ named) <= 3 and {r.severity for r in decided if r.url in named and r.action == "trigger_fraud_alert"} == {"WARNING"}


def _plain_summary(text):
    seen = []
    for part in re.findall(r"(?s).*?[.!?]+(?=\s|\Z)", text):
        if part.strip() not in seen:
            seen.append(part.strip())
    worded = [(s, set(re.findall(r"[^\W_]+", s.lower()))) for s in seen]
    worded = [x for x in worded if x[1]]
    rated = sorted((-round(sum(len(w & v) / len(w | v) for j, (_, v) in enumerate(worded) if j != i), 9), i) for i, (_, w) in enumerate(worded))
    return " ".join(worded[i][0] for i in sorted(i for _, i in rated[:3])) or "unknown"


def test_summaries_equal_a_plain_version(spark):
    rng = random.Random(3)
    words = "bank rates rose again Über 3.5 e.g. naïve the a city?! Council".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "! ", ".\n", "... "]) for _ in range(60)) for _ in range(60)]
    texts += ["no end mark at all, " * 5, "!!! ... ??? " * 6, "One sentence that is repeated here. " * 3, "é" * 3005 + ". Cut off."]
    articles = spark.createDataFrame([(t,) for t in texts * 2], "content string")
    replies = [(1, "summary", "m", _sha(texts[0]), "fine", None, T0), (2, "summary", "m", _sha(texts[1]), None, "down", T0)]
    got = {r.input_sha256: r.summary for r in S.summarize_open(articles, spark.createDataFrame(replies, REPLIES)).collect()}
    assert got == {_sha(t[:3000]): _plain_summary(t[:3000]) for t in texts[1:]}


def test_planted_themes_are_found_again(spark):
    rng = random.Random(4)
    rows = [(f"{topic}-{i}", None, _text(rng, topic, own=10)) for topic in TOPIC_WORDS for i in range(60)]
    rows += [(f"copy-{i}", None, rows[0][2]) for i in range(40)]
    got = TH.discover(spark.createDataFrame(rows, "url string, title string, text string"), themes=3).collect()
    assert len(got) == len(rows)
    for topic, words in TOPIC_WORDS.items():
        themes = [r for r in got if r.url.startswith(topic)]
        main = max({r.theme for r in themes}, key=lambda t: sum(r.theme == t for r in themes))
        assert sum(r.theme == main for r in themes) > 54
        assert set(words.split()) <= set(next(r.words for r in themes if r.theme == main))


def test_only_articles_without_any_label_are_grouped(spark):
    processed = spark.createDataFrame([("a", "unknown", "unknown", "u1", None), ("b", "s", "unknown", "u2", None), ("b", "s", "sports", "u2", None), ("c", "s", "unknown", None, None)], PROCESSED)
    archive = spark.createDataFrame([("a", "the content", "u1", "x", None)], "title string, content string, url string, category string, published_at string")
    assert [tuple(r) for r in TH.unlabeled_texts(processed, archive).collect()] == [("u1", "a", "a the content")]
    assert TH.discover(TH.unlabeled_texts(processed, archive).filter(F.lit(False))).collect() == []
