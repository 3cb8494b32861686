"""Routing replies into actions, decisions and queues, on rows built here."""

import datetime as dt
import hashlib
from collections import Counter

from newsdesk import catalog as C
from newsdesk.operators import triage as T

T0 = dt.datetime(2026, 3, 1)


def _sha(x):
    return hashlib.sha256(x.encode()).hexdigest()


def _x(title, summary):
    return (title or "") + "\n" + summary


def _frames(spark, articles, replies):
    p = spark.createDataFrame(articles, "title string, summary string, category string, url string, published_at string")
    r = spark.createDataFrame(
        replies, "request_id long, task string, model string, input_sha256 string, reply string, error string, replied_at timestamp"
    )
    return p, r


def test_banking_decisions_cover_every_case(spark):
    # Articles and routing replies are made up for the test.
    arts = [
        ("Fraud", "s1", "banking", "u1", None),
        (None, "s2", "banking", "u2", None),           # null title: error results
        ("Odd", "s3", "banking", "u3", None),          # invalid item next to a valid one
        ("Blank", "s4", "banking", "u4", None),        # empty reply: no_action
        ("Fail", "s5", "banking", "u5", None),         # failed call
        ("Label", "s6", "Banking", "u6", None),        # not exactly banking: excluded
        ("Fraud", "s1", "banking", "u1", None),        # a replayed row gives repeated output
    ]
    reps = [
        (1, "banking_route", "m", _sha(_x("Fraud", "s1")), " TRIGGER_FRAUD_ALERT , trigger_fraud_alert", None, T0),
        (2, "banking_route", "m", _sha(_x(None, "s2")), "analyze_rate_change", None, T0),
        (3, "banking_route", "m", _sha(_x("Odd", "s3")), "forward_to_risk_team, launch_rockets", None, T0),
        (4, "banking_route", "m", _sha(_x("Blank", "s4")), " , ", None, T0),
        (5, "banking_route", "m", _sha(_x("Fail", "s5")), None, "rate limited", T0),
    ]
    p, r = _frames(spark, arts, reps)
    routed = T.routed(p, r, C.BANKING)
    got = Counter((d.url, d.action, d.severity, d.status, d.error) for d in T.decisions(routed, C.BANKING).collect())
    assert got == Counter([
        ("u1", "trigger_fraud_alert", "WARNING", "Fraud alert triggered.", None),
        ("u1", "trigger_fraud_alert", "WARNING", "Fraud alert triggered.", None),
        ("u2", "analyze_rate_change", "ERROR", "Error: Could not analyze rate change due to missing information.", "missing_title"),
        ("u3", "forward_to_risk_team", "INFO", "Escalated to risk team.", None),
        ("u3", None, None, None, "invalid_action"),
        ("u4", "no_action", None, None, None),
        ("u5", None, None, None, "model_error"),
    ])
    route = {(x.url, tuple(x.actions), x.outcome) for x in T.route(routed, C.BANKING).collect()}
    assert route == {("u1", ("trigger_fraud_alert",), "ok"), ("u2", ("analyze_rate_change",), "ok"),
                     ("u3", ("forward_to_risk_team",), "invalid"), ("u4", (), "none"), ("u5", (), "failed")}


def test_terrorism_blank_reply_is_flagged_for_review(spark):
    arts = [("Quiet", "unknown", "terrorism", "t1", None), (None, "unknown", "terrorism", "t2", None)]
    reps = [(1, "terrorism_route", "m", _sha(_x("Quiet", "unknown")), "", None, T0),
            (2, "terrorism_route", "m", _sha(_x(None, "unknown")), "forward_to_security_ops", None, T0)]
    p, r = _frames(spark, arts, reps)
    routed = T.routed(p, r, C.TERRORISM)
    q = {(x.url, x.severity, x.status) for x in T.queue(routed, "flag_for_gov_review").collect()}
    assert q == {("t1", "INFO", "Flagged for manual government review.")}
    d = {(x.url, x.action, x.error) for x in T.decisions(routed, C.TERRORISM).collect()}
    assert d == {("t1", "flag_for_gov_review", None), ("t2", "forward_to_security_ops", "missing_title")}


def test_missing_title_errors_and_dispatch(spark):
    p, _ = _frames(spark, [(None, "s", "terrorism", "u", None), (None, "s", "sports", "v", None)], [])
    rows = {(x.action, x.status) for x in T.missing_title_errors(p).collect()}
    assert rows == {(a.name, a.error_status) for a in C.actions_of(C.TERRORISM)}
    log = spark.createDataFrame(
        [(1, "banking", "trigger_fraud_alert"), (2, "terrorism", "trigger_fraud_alert"), (3, "banking", None)],
        "decision_id long, category string, action string",
    )
    got = {(x.decision_id, x.known, x.catalog_severity) for x in T.dispatch(log).collect()}
    assert got == {(1, True, "WARNING"), (2, False, None), (3, False, None)}


def test_one_pass_triage_equals_both_categories(spark):
    import os

    from newsdesk.plans import triage as TP
    from tests.conftest import DATA, tables

    d = os.path.join(DATA, "odd") if os.path.isdir(os.path.join(DATA, "odd")) else tables("sf0.01")
    p = TP._processed(spark, d, *C.CRITICAL)
    r = spark.read.parquet(os.path.join(d, "model_replies.parquet"))
    both = Counter(tuple(x) for x in TP.critical_decisions(T.routed(p, r, C.CRITICAL)).collect())
    parts = Counter()
    for c in C.CRITICAL:
        parts.update(tuple(x) for x in T.decisions(T.routed(p, r, c), c).collect())
    assert both == parts and sum(both.values()) > 0


def test_routing_prompts_carry_title_summary_and_preamble(spark):
    p, _ = _frames(spark, [("Bank fined", "A summary.", "banking", "u1", None), (None, "Blast.", "terrorism", "u2", None),
                           ("Match", "Goal.", "sports", "u3", None)], [])
    rows = {r.url: r for r in T.prompts(p).collect()}
    assert set(rows) == {"u1", "u2"}
    assert rows["u1"].model_input == "Bank fined\nA summary." and rows["u2"].model_input == "\nBlast."
    assert "Bank fined" in rows["u1"].prompt and "A summary." in rows["u1"].prompt
    assert "threat analyst" in rows["u2"].messages[0].content and "threat analyst" not in rows["u1"].messages[0].content
    assert all(a.name in rows["u2"].messages[0].content for a in C.actions_of(C.TERRORISM))
