"""What readers and editors look for: the day's most repeated articles, surging words, past news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.catalog import LABELS, UNKNOWN
from newsdesk.functions.dates import utc_date
from newsdesk.functions.text import WORD_PATTERN
from newsdesk.operators import log as LOG
from newsdesk.operators.topk import top_k_per_group
from newsdesk.session import materialize


def daily_brief(log: DataFrame, processed: DataFrame, k: int = 10) -> DataFrame:
    """The k most repeated articles per UTC day and label, with a title and summary.

    A row with a real summary is preferred for the text shown. Both sides are reduced to
    one row per url (and day, or label) before they meet, so a url sent very often does not
    weigh on the join.
    """
    sent = LOG.decode(log, ("url",), keep=("kafka_ts",)).filter(F.col("url").isNotNull())
    per_day = sent.groupBy(utc_date(F.col("kafka_ts")).alias("day"), "url").agg(F.count(F.lit(1)).alias("messages"))
    told = F.lower("summary") != UNKNOWN
    texts = (
        processed.filter(F.col("url").isNotNull() & F.col("category").isin(*LABELS))
        .groupBy("url", "category")
        .agg(F.max(F.struct(told.alias("told"), "summary", "title")).alias("t"))
    )
    top = top_k_per_group(per_day.join(texts, "url"), ["day", "category"], [F.desc("messages"), F.asc("url")], k, salt_on="url")
    return top.select("day", "category", "rank", "url", "messages", F.col("t.title").alias("title"), F.col("t.summary").alias("summary"))


def trending_terms(log: DataFrame, k: int = 20) -> DataFrame:
    """The k words per UTC day that surge most against the seven days before.

    A word counts once per article (url) and day, however often the article is sent; a
    message without url is an article of its own. surge is the rise over the daily mean of
    the week before, in units of the square root of that mean plus one. The log's first
    seven days have no full week before them and give no rows.
    """
    d = LOG.decode(log, ("title", "content", "url"), keep=("msg_offset", "kafka_ts"))
    article = F.when(F.col("url").isNotNull(), F.sha2(F.col("url").cast("binary"), 256)).otherwise(F.col("msg_offset").cast("string"))
    sent = d.select(utc_date(F.col("kafka_ts")).alias("day"), article.alias("article"), F.concat_ws("\n", "title", "content").alias("text"))
    # Repeats of a text are dropped while it is whole. Only the words of articles whose text
    # changes within a day are then compared one by one; all others are counted as they are read.
    texts = Window.partitionBy("day", "article").orderBy("text")
    whole_day = texts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sent = sent.withColumn("before", F.lag("text").over(texts)).withColumn("changes", F.first("text").over(whole_day) != F.last("text").over(whole_day))
    sent = sent.filter(F.col("before").isNull() | (F.col("before") != F.col("text")))
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
    words = F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")
    steady = sent.filter(~F.col("changes")).select("day", words)
    changed = sent.filter("changes").select("day", "article", words).distinct().select("day", "word")
    daily = steady.unionByName(changed).groupBy("day", "word").agg(F.count(F.lit(1)).alias("articles"))
    number = F.unix_date("day")
    week = Window.partitionBy("word").orderBy(number).rangeBetween(-7, -1)
    first_day = log.agg(utc_date(F.min("kafka_ts")).alias("first_day"))
    baseline = F.coalesce(F.sum("articles").over(week), F.lit(0)) / F.lit(7.0)
    surge = (F.col("articles") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)
    scored = daily.withColumn("baseline", baseline).withColumn("surge", surge)
    # One row holds the first day, so joining it to every word costs nothing.
    late = scored.join(F.broadcast(first_day), F.col("day") >= F.date_add("first_day", 7)).drop("first_day")
    top = top_k_per_group(late, ["day"], [F.desc("surge"), F.asc("word")], k, salt_on="word")
    return top.select("day", "rank", "word", "articles", "baseline", "surge")


def archive_search(articles: DataFrame, topics: DataFrame, k: int = 10) -> DataFrame:
    """The k archived articles most relevant to each search topic, by BM25 (k1 = 1.2, b = 0.75).

    Only words that some topic asks for leave the scan of the texts. Articles that tie on
    score are ordered by url, title and content, nulls last.
    """
    found = F.regexp_extract_all(F.concat_ws("\n", "title", "content"), F.lit(WORD_PATTERN), 0)
    key = F.sha2(F.to_json(F.struct("title", "content", "url")).cast("binary"), 256)
    docs = articles.select("title", "content", "url").distinct().withColumn("doc", key).withColumn("words", found)
    docs = materialize(docs.withColumn("length", F.size("words")), "archive_words")
    total = docs.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("length").alias("mean_length")).first()

    asked = topics.select("topic_id", F.explode(F.regexp_extract_all("topic", F.lit(WORD_PATTERN), 0)).alias("word"))
    asked = asked.select("topic_id", F.lower("word").alias("word")).distinct()
    seen = docs.select("doc", "length", F.explode("words").alias("word")).withColumn("word", F.lower("word"))
    counts = materialize(
        seen.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word", "doc", "length")
        .agg(F.count(F.lit(1)).alias("f")), "archive_word_counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(1 + (total["n_docs"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damping = 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(total["mean_length"]))
    parts = counts.join(asked.join(spread, "word"), "word").select(
        "topic_id", "doc", "word", (rarity * 2.2 * F.col("f") / (F.col("f") + damping)).alias("part")
    )
    # Summed in the order of the words, so that equal articles get equal scores.
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("word", "part"))), lambda p: p["part"])
    hits = parts.groupBy("topic_id", "doc").agg(F.aggregate(in_order, F.lit(0.0), lambda s, p: s + p).alias("score"))
    # Texts are fetched only for the articles that can still make the list, ties included.
    best = top_k_per_group(hits, ["topic_id"], [F.desc("score"), F.asc("doc")], k, salt_on="doc")
    least = best.groupBy("topic_id").agg(F.min("score").alias("least"))
    close = hits.join(least, "topic_id").filter(F.col("score") >= F.col("least")).drop("least")
    order = [F.desc("score"), F.asc_nulls_last("url"), F.asc_nulls_last("title"), F.asc_nulls_last("content")]
    top = top_k_per_group(close.join(docs.drop("words", "length"), "doc"), ["topic_id"], order, k, salt_on="doc")
    return top.select("topic_id", "rank", "url", "title", "score")
