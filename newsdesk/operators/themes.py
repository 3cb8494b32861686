"""Themes among articles that fit no label, found by clustering their words."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import UNKNOWN
from newsdesk.functions.text import WORD_PATTERN, model_input, sha256_hex
from newsdesk.operators.learned import with_features
from newsdesk.operators.topk import top_k_per_group
from newsdesk.session import materialize


def unlabeled_texts(processed: DataFrame, archive: DataFrame) -> DataFrame:
    """(url, title, text) per url whose articles are all labeled 'unknown'; text adds the summary and the archived content."""
    known = F.bool_or(F.col("category") != UNKNOWN).alias("known")
    open_urls = processed.filter(F.col("url").isNotNull()).groupBy("url").agg(known, F.max("title").alias("title"), F.max("summary").alias("summary"))
    contents = archive.filter(F.col("url").isNotNull()).groupBy("url").agg(F.max(model_input(F.col("content"))).alias("content"))
    summary = F.when(F.lower("summary") != UNKNOWN, F.col("summary"))
    joined = open_urls.filter(~F.col("known")).join(contents, "url", "left")
    return joined.select("url", "title", F.concat_ws(" ", "title", summary, "content").alias("text")).filter(F.rlike("text", F.lit(WORD_PATTERN)))


def discover(articles: DataFrame, themes: int = 12, least: int = 5, telling: int = 8, seed: int = 1) -> DataFrame:
    """(theme, articles, words, url, title) of (url, title, text) rows, grouped into up to `themes` themes.

    Bisecting k-means splits the articles by the directions of their word weights; groups of
    fewer than `least` articles are not split further. A theme's telling words occur in a far
    larger share of its articles than of all. Articles with equal texts count once, so a page
    sent again and again makes no theme of its own. Themes are numbered by size.
    """
    named = materialize(articles.withColumn("input_sha256", sha256_hex(F.col("text"))), "unlabeled")
    texts = named.groupBy("input_sha256").agg(F.first("text").alias("text"))
    if texts.isEmpty():
        return named.select(F.lit(0).alias("theme"), F.lit(0).cast("long").alias("articles"), F.array().cast("array<string>").alias("words"), "url", "title")
    unit = Normalizer(inputCol="features", outputCol="direction").transform(with_features(texts, "text"))
    split = BisectingKMeans(k=themes, featuresCol="direction", predictionCol="cluster", minDivisibleClusterSize=float(least), seed=seed)
    placed = materialize(split.fit(unit).transform(unit).select("input_sha256", "cluster"), "theme_members")

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    used = texts.join(placed, "input_sha256").select("cluster", F.explode(words).alias("word")).groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("n"))
    used = materialize(used, "theme_words")
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    total = placed.count()
    everywhere = used.groupBy("word").agg(F.sum("n").alias("all"))
    gain = F.col("n") * F.log(F.col("n") * total / (F.col("size") * F.col("all")))
    rated = used.join(everywhere, "word").join(F.broadcast(sizes), "cluster").withColumn("gain", gain)  # one row per theme
    best = top_k_per_group(rated, ["cluster"], [F.desc("gain"), F.asc("word")], telling, salt_on="word")
    told = best.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("ranked"))  # `telling` words each

    counts = named.join(placed, "input_sha256").groupBy("cluster").agg(F.count(F.lit(1)).alias("articles"))
    order = {r.cluster: i for i, r in enumerate(counts.orderBy(F.desc("articles"), "cluster").collect(), 1)}  # one row per theme
    number = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[F.col("cluster")]
    about = counts.join(told, "cluster", "left").select("cluster", number.alias("theme"), "articles", F.col("ranked.word").alias("words"))
    return named.join(placed, "input_sha256").join(F.broadcast(about), "cluster").select("theme", "articles", "words", "url", "title")
