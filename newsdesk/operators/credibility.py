"""How far to trust reports and the hosts that carry them, each judged by the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import strip_ws, url_host
from newsdesk.session import materialize

START, DAMPING, STABLE = 0.9, 0.3, 1e-9


def carried(messages: DataFrame) -> DataFrame:
    """Distinct (host, report) of (title, url) rows; a report is a headline without regard to case and outer white space."""
    named = messages.select(url_host(F.col("url")).alias("host"), F.lower(strip_ws(F.col("title"))).alias("report"))
    return named.filter("host is not null and report != ''").distinct()


def rate(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((report, hosts, credibility), (host, reliability)) of distinct (host, report) rows.

    A report is the more credible the less likely it is that all its hosts err; a host's
    reliability is the mean credibility of its reports. Both are computed in turn until no
    reliability changes. Reports carried by the same hosts are as credible as each other, so
    rounds run on sets of hosts, told by hashes that are summed up before the shuffle.
    """
    pairs = materialize(pairs, "carried_reports")
    same_hosts = [F.sum(F.xxhash64("host", F.lit(i)).cast("decimal(38,0)")).alias(f"set_{i}") for i in (0, 1)]
    reports = materialize(pairs.groupBy("report").agg(F.count(F.lit(1)).alias("hosts"), *same_hosts), "host_sets")
    members = pairs.join(reports, "report").groupBy("set_0", "set_1", "host").agg(F.count(F.lit(1)).alias("reports"))
    members = materialize(members, "host_set_members")
    reliability = materialize(members.select("host").distinct().withColumn("reliability", F.lit(START)), "reliability")
    while True:
        errs = F.exp(DAMPING * F.sum(F.log(1 - F.col("reliability"))))
        credible = members.join(reliability, "host").groupBy("set_0", "set_1").agg((1 / (1 + errs)).alias("credibility"))
        credible = materialize(credible, "credibility")
        mean = F.sum(F.col("credibility") * F.col("reports")) / F.sum("reports")
        now = members.join(credible, ["set_0", "set_1"]).groupBy("host").agg(mean.alias("now"))
        now = materialize(now.join(reliability, "host"), "reliability")
        moved = now.filter(F.abs(F.col("now") - F.col("reliability")) > STABLE)
        reliability = now.select("host", F.col("now").alias("reliability"))
        if moved.isEmpty():
            return reports.join(credible, ["set_0", "set_1"]).select("report", "hosts", "credibility"), reliability
