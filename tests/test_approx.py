"""Approximate reports against exact values computed from the same rows."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from newsdesk.functions.dates import utc_date
from newsdesk.operators import log as LOG
from newsdesk.plans import messages as PM
from newsdesk.sources.tables import read_table
from tests.conftest import tables


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_lag_quantiles_are_within_one_percent_in_rank(spark, sf):
    d = tables(sf)
    lags = {}
    for r in LOG.lags(read_table(spark, d, "topic_messages")).collect():
        lags.setdefault(r.category, []).append(r.lag_s)
    for r in PM.approx_lag_quantiles(spark, d).collect():
        xs = sorted(lags[r.category])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            target = max(1, math.ceil(p * n))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_urls_per_day_within_two_percent(spark, sf):
    log = read_table(spark, tables(sf), "topic_messages")
    dec = LOG.decode(log, ("url",), keep=("kafka_ts",))
    exact = {r.day: (r.m, r.n) for r in dec.groupBy(utc_date(F.col("kafka_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("m"), F.count_distinct("url").alias("n")).collect()}
    got = {r.day: (r.messages, r.approx_urls) for r in PM.approx_distinct_articles(spark, tables(sf)).collect()}
    assert set(got) == set(exact)
    for day, (m, n) in exact.items():
        assert got[day][0] == m and abs(got[day][1] - n) <= 0.02 * max(n, 1)
