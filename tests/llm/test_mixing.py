import numpy as np
from pyspark.sql import functions as F

from newsdesk.llm import mixing


def water_level(sizes, weights, cap):
    """Share the total by weight and give what is over the cap to the others, again and again."""
    target, open_ = {}, dict(sizes)
    rest = float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: rest * weights[s] / total for s in open_}
        over = [s for s in open_ if share[s] > cap * sizes[s] + 1e-9]
        if not over:
            return target | share
        for s in over:
            target[s] = cap * sizes[s]
            rest -= target[s]
            del open_[s]
    return target


def test_targets(spark):
    rng = np.random.default_rng(1)
    for sizes in ([5, 0, 10_000, 7, 90], rng.integers(0, 10_000, 40).tolist(), [0, 0], [12]):
        rows = spark.createDataFrame([(f"s{i:02}", int(n)) for i, n in enumerate(sizes)], "source string, source_size long")
        got = {r.source: r.target for r in mixing.targets(mixing.cyclic_weights(rows, "source")).collect()}
        names = {f"s{i:02}": int(n) for i, n in enumerate(sizes)}
        want = water_level(names, {s: i % 3 + 1.0 for i, s in enumerate(sorted(names))}, 3)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def test_settling_keeps_the_expected_words():
    rng = np.random.default_rng(2)
    for _ in range(200):
        sizes = sorted(rng.integers(0, 500, 60).tolist(), reverse=True)
        share = float(rng.random())
        taken, held, left = mixing.settle([(s, share, float(r)) for s, r in zip(sizes, rng.random(60))])
        words = sum(s * t for i, (s, t) in enumerate(zip(sizes, taken)) if i != held)
        words += left * sizes[held] if held is not None else 0
        assert abs(words - share * sum(sizes)) < 1e-6


def corpus(spark, n=6000):
    size = 1 + F.pmod(F.xxhash64("id"), F.lit(60))
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.concat(F.lit("s"), F.col("id") % 7))
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("w "), size.cast("int")).alias("text"), F.lit("x").alias("size"))


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)  # several levels of blocks
    units = mixing.word_counts(corpus(spark))
    rows = mixing.plan_copies(units, "doc_id", "source").collect()
    assert len(rows) == 6000 and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
    assert sorted(rows) == sorted(mixing.plan_copies(units, "doc_id", "source").collect())


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = corpus(spark, 300)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    plan = {r.doc_id: r.copies for r in mixing.plan_copies(mixing.word_counts(docs), "doc_id", "source").collect()}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {k: c for k, c in plan.items() if c}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a", None), (2, None, "x y"), (None, "b", ""), (3, "a", "one"), (3, "a", "one")], "doc_id long, source string, text string"
    )
    rows = mixing.plan_copies(mixing.word_counts(docs), "doc_id", "source").collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == [(0, 0), (1, 0), (2, 2), (3, 2)]
    assert mixing.mix(docs.limit(0)).collect() == []
