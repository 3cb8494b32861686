import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from newsdesk.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k=10):
    """Score every document for every item."""
    terms = [(i, Counter(TERM.findall((t or "").translate(FOLD)))) for i, t in docs]
    sizes = [sum(own.values()) for _, own in terms]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, own in terms for t in own)
    out = {}
    for item, text in items:
        found = []
        for (doc, own), n in zip(terms, sizes):
            m = 10 + (90 * n * n_docs) // max(total, 1)
            score = 0
            for t in set(TERM.findall((text or "").translate(FOLD))) & own.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * ((1000000000 * own[t]) // (1000 * own[t] + 8 * m))
            if score > 0:
                found.append((-score, doc))
        out.update({(item, r): (doc, -score) for r, (score, doc) in enumerate(sorted(found)[:k], 1)})
    return out


@pytest.mark.parametrize("postings, items_at_once", [(1_000_000, 2_000), (700, 4)])
def test_the_best_documents_are_those_of_a_full_scan(spark, monkeypatch, postings, items_at_once):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(300)]
    docs += [(1000 + i, "W1, w2; É w999999x") for i in range(30)] + [(2000, None), (2001, ""), (2002, "-- .."), (2003, "é w2" * 900)]
    items = [(i, " ".join(rng.choices(words, k=15))) for i in range(12)] + [(50, "É w999999x É"), (51, None), (52, "nowhere"), (53, "?")]
    got = ranked_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == plain_search(docs, items)
    assert [r.doc_id for r in sorted(got) if r.item_id == 50] == list(range(1000, 1010))


def test_lists_are_read_only_as_far_as_needed(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 4)
    doc = np.tile(np.arange(10_000), 2)
    impact = np.where(doc < 10, 1000 - doc, 1)
    lists = ranked_search.ImpactLists(np.repeat([0, 1], 10_000), doc, impact, 2, 10_000)
    read = []
    monkeypatch.setattr(ranked_search.np, "unique", lambda x, unique=np.unique: read.append(len(x)) or unique(x))
    docs, scores = lists.best(np.array([0, 1]), 10)
    assert docs.tolist() == list(range(10)) and scores[0] == 2000 and sum(read) < 200


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "a"), (8, "c"), (9, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "c")], "item_id long, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, None), (None, 2, 7), (None, 3, 7), (1, 1, 8), (1, 2, None), (1, 3, 7), (1, 4, 7)], key=str)
    assert ranked_search.search(docs.limit(0), items).collect() == ranked_search.search(docs, items.limit(0)).collect() == []
