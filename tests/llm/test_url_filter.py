import re

import pytest

from newsdesk.llm import url_filter

URLS = [
    None, "", "no scheme", "http://", "https://Sub.Example.ORG/es/1?q=/x", "http://example.org/en/17#top", "http://example.org",
    "http://example.org/", "http://notexample.org/es/", "http://a.com/fr/", "http://a.com/de/1", "http://a.net/de/", "http://x.com?u=http://y.org/es/",
    "http://İ.com/fr/\n?", "HTTP://ORG/es/", "//a.org/x", "http://a.com:80/fr/",
]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in url_filter.DEFAULT_RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1] if fits else None, max(fits)[2] if fits else None


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("a.net", True)], "host string, good boolean")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or "allow")


def test_few_pages_are_shrunk_towards_the_domain(spark):
    seen = [("bad.spam.net", False)] * 300 + [("b.spam.net", False)] * 200 + [("c.spam.net", False)] * 100
    seen += [(f"h{i}.good.net", True) for i in range(200) for _ in range(3)] + [("one.good.net", False), (None, None)]
    outcomes = spark.createDataFrame(seen, "host string, good boolean")
    hosts = spark.createDataFrame([("new.spam.net",), ("new.good.net",), ("one.good.net",)], "host string")
    got = {r.host: r for r in url_filter.reputations(outcomes, hosts).collect()}
    assert got["bad.spam.net"].upper < 0.05
    assert got["new.spam.net"].share < 0.2 < 0.8 < got["new.good.net"].share
    assert got["one.good.net"].upper > 0.5  # one bad page is no proof
    assert all(0 <= r.lower <= r.share <= r.upper <= 1 for r in got.values())


def test_blocked_by_reputation(spark):
    pages = spark.createDataFrame([(1, "http://bad.spam.net/x"), (2, "http://ok.site.net/x")], "page_id long, url string")
    seen = [("bad.spam.net", False)] * 50 + [("ok.site.net", True)] * 50
    judged = url_filter.judge_urls(pages, spark.createDataFrame(seen, "host string, good boolean"))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, spark.createDataFrame([], "host string, good boolean")).collect() == []


@pytest.mark.parametrize("host,domain", [("a.b.example.com", "example.com"), ("a.b.co.uk", "b.co.uk"), ("com", "com"), ("", "")])
def test_registered_domain(spark, host, domain):
    rows = spark.createDataFrame([(host,)], "host string")
    assert rows.select(url_filter.registered_domain(rows.host)).first()[0] == domain
