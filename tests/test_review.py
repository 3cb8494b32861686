"""Segmentations, bursts and credibilities against plain versions, and repairs of stored rows, on data made up here."""

import itertools
import math
import random

import numpy as np
import pytest

from newsdesk.operators import credibility as CR
from newsdesk.operators import surges as SU
from newsdesk.plans import review as RV
from newsdesk.session import table_path


def _cheapest_cuts(counts):
    """Try every set of cuts."""
    y, n = 2 * np.sqrt(np.array(counts) + 3 / 8), len(counts)
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(y, cuts)
            options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * math.log(n) * k, k, cuts))
    least = min(o[0] for o in options)
    return list(min((o for o in options if o[0] <= least + 1e-9), key=lambda o: o[1:])[2])


def test_levels_equal_those_of_all_segmentations():
    rng = random.Random(1)
    series = [[rng.choice([0, 1, 5, 30, 31]) for _ in range(rng.randrange(1, 11))] for _ in range(60)]
    series += [[0] * 5 + [40] * 5, [3] * 9, [0, 40, 0, 40, 0], [9]]
    for counts in series:
        assert SU.level_starts(np.array(counts, float)) == _cheapest_cuts(counts), counts


def test_planted_jumps_are_found_on_the_right_day():
    rng = np.random.default_rng(2)
    counts = np.concatenate([rng.poisson(20, 100), rng.poisson(60, 80), rng.poisson(20, 120)])
    assert SU.level_starts(counts) == [100, 180]
    assert SU.level_starts(rng.poisson(20, 300)) == []


def test_bursts_equal_those_of_all_assignments():
    rng = random.Random(3)
    for _ in range(150):
        per_hour = np.array([rng.choice([0, 1, 3, 8]) for _ in range(rng.randrange(2, 10))])
        word = [rng.randint(0, n) if rng.random() < 0.6 else 0 for n in per_hour.tolist()]
        share = sum(word) / max(1, per_hour.sum())
        if not 0 < share < 0.5:
            continue

        def cost(states):
            total = 0.0
            for i, (burst, d, r) in enumerate(zip(states, per_hour.tolist(), word)):
                q = 2 * share if burst else share
                total -= r * math.log(q) + (d - r) * math.log(1 - q)
                total += math.log(len(word)) * (burst and not (i and states[i - 1]))
            return total

        options = [(cost(s), sum(s)) for s in itertools.product([0, 1], repeat=len(word))]
        least = min(o[0] for o in options)
        hours = [i for i, r in enumerate(word) if r]
        runs = SU.burst_runs(hours, [word[i] for i in hours], per_hour, share)
        states = [int(any(a <= i <= b for a, b, _ in runs)) for i in range(len(word))]
        assert cost(states) == pytest.approx(least) and sum(states) == min(n for c, n in options if c <= least + 1e-9)
        assert all(n == sum(word[a : b + 1]) for a, b, n in runs)


def test_credibility_equals_a_plain_version_and_finds_lone_hosts(spark):
    rng = random.Random(4)
    pairs = {(f"host{rng.randrange(8)}", f"report {i}") for i in range(60) for _ in range(4)} | {("rumours", f"only here {i}") for i in range(9)}
    trust = {h: 0.9 for h, _ in pairs}
    while True:
        errs = {r: math.prod(1 - trust[h] for h, x in pairs if x == r) for _, r in pairs}
        credible = {r: 1 / (1 + p**0.3) for r, p in errs.items()}
        now = {h: np.mean([credible[r] for x, r in pairs if x == h]) for h in trust}
        done, trust = all(abs(now[h] - trust[h]) <= 1e-9 for h in trust), now
        if done:
            break
    reports, hosts = CR.rate(spark.createDataFrame(sorted(pairs), "host string, report string"))
    assert {r.report: r.credibility for r in reports.collect()} == pytest.approx(credible, abs=1e-7)
    rated = {r.host: r.reliability for r in hosts.collect()}
    assert rated == pytest.approx(trust, abs=1e-7) and min(rated, key=rated.get) == "rumours"


def test_cleanup_repairs_rows_once(spark, scratch):
    # Rows made up for the test, with the faults that replays leave.
    rows = [("t", " s ", " BANKING", "u", None), ("t", "s", "banking", "u", None), ("t", "　", "Terrorism.", None, None), (None, "s", "sports", None, None)]
    spark.createDataFrame(rows, "title string, summary string, category string, url string, published_at string").write.parquet(table_path(scratch, "news_processed"))
    got = {tuple(r) for r in RV.processed_cleanup(spark, scratch, f"{scratch}/run").collect()}
    assert got == {("t", "s", "banking", "u", None), ("t", "unknown", "unknown", None, None)}
    assert spark.read.parquet(f"{scratch}/run/rejects").count() == 1
