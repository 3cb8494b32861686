import os
import re

import numpy as np
from pyspark.sql import functions as F

from newsdesk.llm import quality

# Texts made up to show each count, among them the odd ones: null, empty, blank, one long word.
TEXTS = [
    None, "", " \n\t", "one", "a b c d e a b c d e", "a b c d e a b c d", "line one\nline one\n\n \n \nline one",
    "Été ÀB été #1 *|* <b>", "x " * 3000, "w" * 100_000, "a b c d e f " * 4, "same\nsame \nsame", "\x1c\x85 a\xa0b",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    fives = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, f in enumerate(fives) if fives.count(f) > 1 for j in range(5)} if len(words) < 200 else set(range(len(words)))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "stats long, text string")
    rows = quality.with_statistics(docs, into="found").select("stats", "found.*").collect()
    assert {r.stats: tuple(r[1:6]) for r in rows} == {i: by_hand(t) for i, t in enumerate(TEXTS)}


def test_rules_separate_held_out_rows():
    rng = np.random.default_rng(3)
    n = 3000
    a, b = rng.random(n), rng.random(n)
    bad = ((a > 0.8) & (b < 0.5)) | (a < 0.05)
    rules = quality.learn_rules({"a": a[:2000], "b": b[:2000]}, bad[:2000])
    found = np.zeros(1000, bool)
    for rule in rules:
        found |= quality._covered(rule, {"a": a[2000:], "b": b[2000:]}, 1000)
    assert (found == bad[2000:]).mean() > 0.97


def test_no_rules_without_both_kinds():
    x = {"a": np.arange(50.0)}
    assert quality.learn_rules(x, np.zeros(50, bool)) == []
    assert quality.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    rules = quality.rules_from_labels(docs, labels.filter(~held))
    judged = quality.judge(docs.join(labels.filter(held), "doc_id"), rules).filter("not base_failed")
    judged = judged.groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in judged}
    assert n.get((1, False), 0) <= 0.01 * n[1, True]
    assert n.get((0, True), 0) <= 0.1 * n[0, False]


def test_labels_may_be_missing(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    rules = quality.rules_from_labels(docs, labels)
    assert rules == []
    assert {r.doc_id: r.kept for r in quality.judge(docs, rules).collect()} == {1: True, 2: False}
