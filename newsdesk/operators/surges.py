"""Changes over time: days on which a tag's volume moves to a new level, and hours in which a word bursts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.functions.dates import utc_date
from newsdesk.operators import log as LOG
from newsdesk.session import materialize

EQUAL = 1e-9  # costs closer than this count as the same


def level_starts(counts: np.ndarray) -> list[int]:
    """Where new levels begin in a daily series, by the cheapest segmentation.

    Counts are made equally noisy at all heights by a square root. A level costs the squared
    differences from its mean, each new one 3 ln(days) more. Of equal costs fewer levels win,
    then the earlier first cut. From the last day back, each day keeps the best way to its
    right; an end that loses to the best by more than a new level costs can never win again.
    """
    n = len(counts)
    y = 2 * np.sqrt(counts + 3 / 8)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y - y.mean(), (y - y.mean()) ** 2))
    penalty = 3 * math.log(n)
    best, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        level = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        cost, more = level + best[ends] + penalty * (ends < n), cuts[ends] + (ends < n)
        i = min(np.flatnonzero(cost <= cost.min() + EQUAL), key=lambda i: (more[i], ends[i]))
        best[start], cuts[start], following[start] = cost[i], more[i], ends[i]
        ends = np.append(ends[cost <= cost[i] + penalty + 2 * EQUAL], start)
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def volume_shifts(log: DataFrame) -> DataFrame:
    """(category, day, before, after) for each day on which a feed tag's daily messages move to a new level.

    A tag's series has one number per day of the whole log, so it fits in a task however many messages it counts.
    """
    daily = LOG.decode(log, ("category",), keep=("kafka_ts",)).groupBy("category", utc_date(F.col("kafka_ts")).alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    daily = materialize(daily, "daily_messages")
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(first, last)
        counts = np.zeros(len(days))
        counts[(pd.to_datetime(rows["day"]) - days[0]).dt.days] = rows["messages"]
        starts = [0, *level_starts(counts), len(days)]
        means = [counts[a:b].mean() for a, b in zip(starts, starts[1:])]
        found = [(rows["category"].iloc[0], days[a].date(), x, y) for a, x, y in zip(starts[1:], means, means[1:])]
        return pd.DataFrame(found, columns=["category", "day", "before", "after"])

    return daily.groupBy("category").applyInPandas(shifts, "category string, day date, before double, after double")


def burst_runs(hours: list[int], articles: list[int], per_hour: np.ndarray, share: float) -> list[tuple[int, int, int]]:
    """(first hour, last hour, articles) of each burst of a word, from the hours that have it.

    In every hour a word is calm, with its usual share of the articles, or bursts with twice
    that share; to start a burst costs ln(hours). The cheapest assignment wins, and of equal
    ones that with the fewest burst hours. Hours without the word only weigh on a burst that
    spans them, so they are passed in one step.
    """
    known, quiet = math.log(2), math.log((1 - 2 * share) / (1 - share))
    passed = np.concatenate([[0], np.cumsum(per_hour)])
    start_cost = math.log(len(per_hour))
    # Gain over all-calm so far, negated burst hours, and the bursts as a chain from the last one.
    calm, burst, before = (0.0, 0, None), None, None
    for hour, n in zip(hours, articles):
        gain = n * known + (int(per_hour[hour]) - n) * quiet
        options = [(calm[0] - start_cost + gain, calm[1] - 1, (hour, hour, n, calm[2]))]
        if burst:
            first, _, so_far, rest = burst[2]
            gap = float(passed[hour] - passed[before + 1]) * quiet
            options.append((burst[0] + gap + gain, burst[1] - (hour - before), (first, hour, so_far + n, rest)))
        burst, before = _better(options), hour
        calm = _better([calm, burst])
    runs, chain = [], calm[2]
    while chain:
        runs.append(chain[:3])
        chain = chain[3]
    return runs[::-1]


def _better(options: list[tuple]) -> tuple:
    top = max(o[0] for o in options)
    return max((o for o in options if o[0] >= top - EQUAL), key=lambda o: o[1])


def bursts(log: DataFrame, processed: DataFrame, label: str) -> DataFrame:
    """(word, start_hour, end_hour, articles) for each burst of a word in the news of a label.

    An article counts once, in the hour of its first message, with the words of that one.
    """
    sent = LOG.decode(log, ("title", "content", "url"), keep=("kafka_ts", "msg_offset")).filter("url is not null")
    labeled = processed.filter((F.col("category") == label) & F.col("url").isNotNull()).select("url").distinct()
    first = F.min_by(F.struct("kafka_ts", "title", "content"), F.struct("kafka_ts", "msg_offset")).alias("first")
    articles = materialize(sent.join(labeled, "url", "left_semi").groupBy("url").agg(first).select("first.*"), "first_messages")
    hour = F.floor(F.unix_timestamp("kafka_ts") / 3600).alias("hour")
    counts = {r.hour: r.n for r in articles.groupBy(hour).agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per hour
    begin = min(counts, default=0)
    per_hour = np.array([counts.get(h, 0) for h in range(begin, max(counts, default=0) + 1)])
    total = max(1, int(per_hour.sum()))

    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" ", "title", "content")), F.lit(r"\p{L}+"), F.lit(0)))
    used = articles.select((hour - begin).cast("int").alias("hour"), F.explode(words).alias("word")).groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per hour of the log.
    series = used.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("series"), F.sum("n").alias("n")).filter(2 * F.col("n") < total)

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "end", "articles")])))
    def found(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in column:
            yield part.map(lambda s: burst_runs([e["hour"] for e in s], [e["n"] for e in s], per_hour, sum(e["n"] for e in s) / total))

    runs = series.select("word", F.inline(found("series")))
    return runs.select(
        "word", F.timestamp_seconds((F.col("start") + begin) * 3600).alias("start_hour"),
        F.timestamp_seconds((F.col("end") + begin) * 3600).alias("end_hour"), "articles",
    )
