"""URL filter: explicit rules first, then the reputation of the host.

Pages with a known outcome (kept or thrown away by an earlier, dearer check) say how good a
host is. Few pages say little, so each host's share of good pages is shrunk towards that of
its registered domain, the domain's towards its suffix, and the suffix's towards all pages.
At each level the hosts below are taken as draws from a beta distribution whose strength is
fitted to how much they differ (empirical Bayes). A host is blocked if even the upper bound
of its posterior share lies below the asked minimum. A host never seen inherits its parent.

Counts are grouped sums, so a host with a third of all pages costs no more than others, and
only one row per host is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.columns import read_columns, small_side
from newsdesk.session import materialize

# Second-level labels under which names are registered in two-letter country domains.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")

DEFAULT_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? # or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The last two labels of the host, or three below a shared second level such as co.uk."""
    ending, below = F.substring_index(host, ".", -1), F.substring_index(F.substring_index(host, ".", -2), ".", 1)
    shared = (F.length(ending) == 2) & below.isin(*SHARED_SECOND_LEVELS)
    return F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    A rule such as example.org/en/ fits the host and its subdomains where the path starts
    with the rule's path. The rules become one conditional expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        name, start = rule[: rule.index("/")].lower(), rule[rule.index("/") :]
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(children: DataFrame) -> float:
    """Strength of the beta prior of rows with n pages, good ones among them, and their parent's share.

    Compares how far shares lie from the parent's with what chance alone gives (moments of
    the beta-binomial); between 1, when hosts tell everything, and 10,000, when nothing.
    """
    spread = F.col("parent") * (1 - F.col("parent"))
    excess = F.pow(F.col("good") - F.col("n") * F.col("parent"), 2) / spread - F.col("n")
    over, pairs = children.filter("n > 0").agg(F.sum(excess), F.sum(F.col("n") * (F.col("n") - 1.0))).first()
    likeness = over / pairs if over and pairs and over > 0 else 0.0
    return min(10_000.0, max(1.0, 1 / likeness - 1 if likeness > 1e-4 else 10_000.0))


def reputations(outcomes: DataFrame, hosts: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Posterior share of good pages of every host: share, and the lower and upper bound.

    outcomes: host and good (boolean, null left out); hosts: the hosts to rate, which may be
    without outcomes. The bounds lie `deviations` standard deviations from the mean.
    """
    unseen = hosts.select("host", F.lit(0).alias("one"), F.lit(0).alias("good"))
    seen = outcomes.filter("good is not null").select("host", F.lit(1).alias("one"), F.col("good").cast("int").alias("good"))
    counted = seen.unionByName(unseen).groupBy("host").agg(F.sum("one").alias("n"), F.sum("good").alias("good"))
    rated = counted.select("host", registered_domain(F.col("host")).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"), "n", "good")
    rated = materialize(rated, "host_outcomes")
    total = rated.agg((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).first()[0]

    def shrunk(level: DataFrame) -> DataFrame:
        strength = _strength(level)
        return level.withColumn("a", F.col("good") + F.lit(strength) * F.col("parent")).withColumn(
            "b", F.col("n") - F.col("good") + F.lit(strength) * (1 - F.col("parent"))
        ).withColumn("share", F.col("a") / (F.col("a") + F.col("b")))

    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = shrunk(rated.groupBy("suffix").agg(*sums).withColumn("parent", F.lit(total)))
    domains = rated.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", F.col("share").alias("parent")), "suffix")
    domains = shrunk(domains)
    last = shrunk(rated.join(domains.select("domain", F.col("share").alias("parent")), "domain"))
    size = F.col("a") + F.col("b")
    deviation = F.lit(deviations) * F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1)))
    return last.select(
        "host", "n", "share", F.greatest(F.col("share") - deviation, F.lit(0.0)).alias("lower"),
        F.least(F.col("share") + deviation, F.lit(1.0)).alias("upper"),
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = DEFAULT_RULES, min_share: float = 0.5
) -> DataFrame:
    """Add host, path, rule, verdict and the host's posterior share and bounds to each page.

    A page that no rule fits is blocked if its host's upper bound is below min_share. Urls
    that are null or without :// have an empty host, which is rated like any other. Columns
    of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "share", "lower", "upper")
    named = pages.drop(*(c for c in added if c != url)).withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rated = materialize(reputations(outcomes, named.select("host").distinct()).drop("n"), "host_reputations")
    judged = named.join(small_side(rated), "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("upper") < min_share, "block").otherwise("allow")
    judged = judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), by_host)})
    return judged.select(*[c for c in named.columns if c not in ("host", "path")], *added)


def page_outcomes(pages: DataFrame, html: str = "html", url: str = "url", min_words: int = 50) -> DataFrame:
    """Host and good for each page: good if at least min_words words stand outside markup, scripts and styles."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return pages.select(host_of(F.col(url)).alias("host"), (words >= min_words).alias("good"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the default rules and by what its host's pages turned out to hold."""
    outcomes = page_outcomes(read_columns(spark, tables_dir, "pages", "url", "html"))
    return judge_urls(read_columns(spark, tables_dir, "pages", "page_id", "url"), outcomes)
