import random
import re

import pytest

from newsdesk.llm import near_duplicates
from newsdesk.llm.components import components


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(texts, k, percent=80):
    sets = {i: shingles(t, k) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, k):
    rng = random.Random(k)
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "É one", 6: "é one", 7: "a a a a a a", 8: "a a", 9: "one\ttwo", 10: "One  two"}
    for _ in range(60):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(50)) for _ in range(rng.randrange(20, 300))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, len(base) // 40, len(base) // 8])):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, n_shingles long")
    got = near_duplicates.group_near_duplicates(docs, shingle_words=k).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(texts, k)


def test_near_copies_whose_table_groups_all_have_other_ends(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    # Texts 80 and 81 share 90 %. All others hold parts of both, but are not similar to any text.
    texts = {n: " ".join(rng.sample(words[:270], 190)) for n in range(162)} | {80: " ".join(words), 81: " ".join(words[:270])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.group_near_duplicates(docs, shingle_words=1).collect()}
    assert got == brute_force(texts, 1) and got[81][1] == 80


def test_many_copies_and_odd_keys(spark):
    rows = [(i, "the same old words again and again") for i in range(500)] + [(None, "alone in here"), (3, "another text of three"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert sum(r.kept for r in got if r.component_id == 0) == 1
    assert near_duplicates.group_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = list(range(0, 600, 3))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (1, 4), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {n: 0 for n in chain} | {1: 1, 4: 1}
