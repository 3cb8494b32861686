"""Article operators against brute-force versions on rows built here, and held-out accuracy."""

import random
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from newsdesk.operators import graph as G
from newsdesk.operators import mentions as MN
from newsdesk.operators import similarity as SIM
from newsdesk.operators.topk import top_k_per_group
from newsdesk.plans import articles as A
from tests.conftest import tables

WS = "".join(chr(c) for c in range(0x3100) if chr(c).strip() == "")


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain (many rounds of propagation) plus random links and isolated nodes
    edges = [(nodes[i], f"k{i}") for i in range(40)] + [(nodes[i + 1], f"k{i}") for i in range(40)]
    edges += [(rnd.choice(nodes[50:100]), f"r{rnd.randrange(30)}") for _ in range(60)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in edges:
        by_key[k].append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.label for r in G.components(nd, ed).collect()}
    assert got == want


def _brute_pairs(docs, threshold):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\W_]+", t.lower())
        if len(w) >= 5:
            sets[i] = {" ".join(w[j:j + 5]) for j in range(len(w) - 4)}
    out = {}
    ids = sorted(sets)
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            x, y = sets[ids[a]], sets[ids[b]]
            s = len(x & y) / len(x | y)
            if s >= threshold:
                out[(ids[a], ids[b])] = s
    return out


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choice(vocab) for _ in range(200)) for _ in range(6)]
    docs = []
    for k, b in enumerate(base):
        docs.append((f"a{k}", b))
        docs.append((f"b{k}", b))                                    # exact copy
        words = b.split()
        words[100] = "CHANGED"
        docs.append((f"c{k}", " ".join(words)))                      # one word changed: similarity ~0.95
        docs.append((f"d{k}", " ".join(words[:120])))                # a prefix: low similarity
    docs.append(("e0", "too short text"))
    got = {(r.url_a, r.url_b): r.similarity for r in SIM.near_duplicates(
        spark.createDataFrame(docs, "url string, text string"), "url", "text").collect()}
    want = _brute_pairs(docs, 0.9)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_near_duplicates_take_long_texts_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(SIM, "WORDS_AT_ONCE", 1)
    a = " ".join(f"w{i}" for i in range(200))
    docs = [("a", a), ("b", a + " End"), ("c", a.upper()), ("d", "four words are few"), ("e", None)]
    got = SIM.near_duplicates(spark.createDataFrame(docs, "url string, text string").coalesce(1), "url", "text").collect()
    assert {(r.url_a, r.url_b, r.similarity) for r in got} == {("a", "b", 196 / 197), ("a", "c", 1.0), ("b", "c", 196 / 197)}


def test_mentions_match_python_regex(spark):
    # Entities and texts are made up for the test.
    wl = spark.createDataFrame(
        [(1, "Acme Corp ", ["ACME", "", None], "org", True), (2, "Lumière Bank", ["Lumiere"], "org", True),
         (3, "A+B (Holdings)", None, "org", True), (4, "Ghost Ltd", [], "org", False), (5, "Zed", [], "person", True)],
        "entity_id long, entity_name string, aliases array<string>, kind string, active boolean",
    )
    texts = [(0, "acme corp rallied", None), (1, "The ACME-led deal", "x"), (2, "Lumiere Bankers", "lumière bank said"),
             (3, None, "shares of a+b (holdings) fell"), (4, "acmecorp", "zed's move; zeds"), (5, "Ghost Ltd", "nothing")]
    t = spark.createDataFrame(texts, "msg_offset long, title string, content string")
    got = {(r.msg_offset, r.entity_id): r.matched_term for r in MN.mentions(t, wl).collect()}
    want = {}
    for off, title, content in texts:
        for eid, name, aliases, active in [(1, "Acme Corp ", ["ACME", "", None], True), (2, "Lumière Bank", ["Lumiere"], True),
                                           (3, "A+B (Holdings)", None, True), (4, "Ghost Ltd", [], False), (5, "Zed", [], True)]:
            if not active:
                continue
            for term in [name] + list(aliases or []):
                if term is None or not term.strip(WS):
                    continue
                term = term.strip(WS)
                pat = r"(?<![^\W_])" + re.escape(term.lower()) + r"(?![^\W_])"
                if any(x is not None and re.search(pat, x.lower()) for x in (title, content)):
                    want[(off, eid)] = term
                    break
    assert got == want
    assert got[(1, 1)] == "ACME" and got[(2, 2)] == "Lumière Bank" and (4, 1) not in got


def test_terms_without_letters_are_mentioned_too(spark):
    # Entities and texts are made up for the test.
    wl = spark.createDataFrame([(1, "$$", ["Foo"], "org", True), (2, "+++", None, "org", True)],
                               "entity_id long, entity_name string, aliases array<string>, kind string, active boolean")
    t = spark.createDataFrame([(0, "foo pays $$ now", None), (1, "a$$b", "(+++)"), (2, "a $ b", "foo")],
                              "msg_offset long, title string, content string")
    got = {(r.msg_offset, r.entity_id): r.matched_term for r in MN.mentions(t, wl).collect()}
    assert got == {(0, 1): "$$", (1, 2): "+++", (2, 1): "Foo"}


def test_top_k_per_group_matches_pandas(spark):
    rnd = random.Random(1)
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randrange(5)}", f"u{i}", rnd.randrange(20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, u string, v long")
    got = {(r.g, r.rank): r.u for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("u")], 10, "u", buckets=8).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "u", "v"]).sort_values(["g", "v", "u"], ascending=[True, False, True])
    want = {}
    for g, part in pdf.groupby("g"):
        for rank, u in enumerate(part["u"].head(10), start=1):
            want[(g, rank)] = u
    assert got == want


def test_latest_version_merge_does_not_depend_on_the_split(spark):
    log = spark.read.parquet(f"{tables('sf0.001')}/topic_messages.parquet")
    whole = A.merge_latest(None, log, None)
    cut = sorted(r.msg_offset for r in log.select("msg_offset").collect())[len(log.collect()) // 2]
    first = A.merge_latest(None, log.filter(F.col("msg_offset") <= cut), None)
    both = A.merge_latest(first, log, cut)
    again = A.merge_latest(both, log, max(r.msg_offset for r in log.select("msg_offset").collect()))
    cols = list(A.ARTICLE_COLUMNS)

    def key(df):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    assert key(whole) == key(both) == key(again)


def test_classifier_held_out_accuracy(spark):
    r = A.label_classifier(spark, tables("sf0.1")).toPandas()
    assert len(r) > 100
    assert (r.label == r.predicted).mean() >= 0.8
