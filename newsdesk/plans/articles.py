"""Jobs that relate articles to each other: versions, stories, near-copies, mentions, topics."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.text import strip_ws
from newsdesk.operators import classifier as CL
from newsdesk.operators import graph as G
from newsdesk.operators import log as LOG
from newsdesk.operators import mentions as MN
from newsdesk.operators import misspellings as MS
from newsdesk.operators import reading as RD
from newsdesk.operators import similarity as SIM
from newsdesk.session import job_dir, materialize, path_exists
from newsdesk.sources.tables import read_table

ARTICLE_COLUMNS = ("article_id", "msg_offset", "url", "title", "content", "published_at", "category", "versions")


def merge_latest(table: DataFrame | None, log: DataFrame, merged_through: int | None) -> DataFrame:
    """Upsert messages after merged_through into an article table (latest version wins).

    The table keeps kafka_ts of each article's latest message; merging takes the greater
    (kafka_ts, msg_offset) per article and adds the version counts, so merging a log in
    any offset-ordered split gives the same table as merging it whole, and messages at or
    below merged_through are never counted twice.
    """
    if merged_through is not None:
        log = log.filter(F.col("msg_offset") > F.lit(merged_through))
    new = LOG.latest_of_each_article(log)
    if table is None:
        return new
    both = table.select(*new.columns).unionByName(new)
    last = F.max(F.struct("kafka_ts", "msg_offset", "url", "title", "content", "published_at", "category"))
    return both.groupBy("article_id").agg(last.alias("l"), F.sum("versions").alias("versions")).select(
        "article_id", "l.kafka_ts", "l.msg_offset", "l.url", "l.title", "l.content", "l.published_at", "l.category",
        "versions",
    )


def _beyond(positions: dict[int, int]) -> Column:
    """True for messages after the position of their partition; all messages of an unknown partition are."""
    entries = [F.lit(x) for pair in positions.items() for x in pair]
    at = F.try_element_at(F.create_map(*entries), F.coalesce("kafka_partition", F.lit(-1))) if entries else F.lit(None)
    return at.isNull() | (F.col("msg_offset") > at)


def upsert_articles(log: DataFrame, table_dir: str) -> DataFrame:
    """Merge a log into the article table at table_dir and return the new table.

    Each merge writes a new snapshot: the articles, and the highest offset merged of every
    partition of the log, as some partitions run behind others. Readers use the newest
    complete snapshot, so a failed merge leaves the previous table intact and nothing is
    ever deleted.
    """
    spark = log.sparkSession
    snaps = f"{table_dir}/snapshots"
    table, merged, number = None, {}, 0
    if path_exists(spark, snaps):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(snaps)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
        done = [n for n in names if path_exists(spark, f"{snaps}/{n}/articles/_SUCCESS")]
        if done:
            number = int(done[-1].split("-")[0])
            table = spark.read.parquet(f"{snaps}/{done[-1]}/articles")
            merged = {r[0]: r[1] for r in spark.read.parquet(f"{snaps}/{done[-1]}/positions").collect()}
    # One row per partition. Messages that arrive after this are left to the next merge.
    partition = F.coalesce("kafka_partition", F.lit(-1)).alias("kafka_partition")
    ends = {r[0]: r[1] for r in log.filter(_beyond(merged)).groupBy(partition).agg(F.max("msg_offset")).collect()}
    if not ends and table is not None:
        return table
    out = f"{snaps}/{number + 1:020d}-{uuid.uuid4().hex}"
    reached = merged | ends
    spark.createDataFrame(list(reached.items()), "kafka_partition int, msg_offset long").coalesce(1).write.parquet(f"{out}/positions")
    merge_latest(table, log.filter(_beyond(merged) & ~_beyond(reached)), None).write.parquet(f"{out}/articles")
    return spark.read.parquet(f"{out}/articles")


def article_latest_version(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The latest version of each article by URL, upserted from the message log into an article table."""
    t = upsert_articles(read_table(spark, tables_dir, "topic_messages"), table_dir or job_dir(spark, "articles"))
    return t.select(*ARTICLE_COLUMNS)


def story_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs grouped into stories: linked through shared normalized headlines, transitively."""
    d = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("title", "url")).filter(F.col("url").isNotNull())
    t = F.lower(strip_ws(F.col("title")))
    # One row per (url, headline) pair, stored once: it gives both the nodes and the links.
    pairs = materialize(d.select(F.col("url").alias("node"), t.alias("key")).distinct(), "story_pairs")
    edges = pairs.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    labels = G.components(pairs.select("node"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("url"), F.col("label").alias("group_id"), "group_size")


def near_duplicate_articles(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of archived article URLs whose contents are nearly the same text."""
    a = read_table(spark, tables_dir, "news_articles").filter(F.col("url").isNotNull() & F.col("content").isNotNull())
    docs = a.groupBy("url").agg(F.min("content").alias("text"))
    return SIM.near_duplicates(docs, "url", "text", threshold=threshold)


def watchlist_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose title or content names an active watchlist entity."""
    texts = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("title", "content"))
    return MN.mentions(texts, read_table(spark, tables_dir, "watchlist"))


def watchlist_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that name an active watchlist entity only in misspelled form."""
    texts = LOG.decode(read_table(spark, tables_dir, "topic_messages"), ("title", "content"))
    return MS.misspelled_mentions(texts, read_table(spark, tables_dir, "watchlist"))


def label_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a topic classifier on processed articles and label the held-out ones."""
    ex = materialize(CL.examples(read_table(spark, tables_dir, "news_processed")), "labeled_examples")
    held = CL.is_held_out(F.col("url"))
    model = CL.train(ex.filter(~held))
    scored = CL.predict(model, ex.filter(held))
    return scored.select("url", F.col("category").alias("label"), "predicted")


def daily_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated articles of each day and label, with title and summary."""
    return RD.daily_brief(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "news_processed"))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words of each day that surge most against the week before."""
    return RD.trending_terms(read_table(spark, tables_dir, "topic_messages"))


def archive_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten archived articles most relevant to each configured search topic."""
    return RD.archive_search(read_table(spark, tables_dir, "news_articles"), read_table(spark, tables_dir, "feed_topics"))


def archive_recover(spark: SparkSession, tables_dir: str, added_dir: str | None = None) -> DataFrame:
    """Append the valid messages that the archive lacks; return the rows of this run.

    The archive is the stored table plus the rows earlier runs appended to added_dir.
    """
    added_dir = added_dir or job_dir(spark, "recovered_articles")
    archive = read_table(spark, tables_dir, "news_articles")
    schema = archive.schema.add("run", "string")
    if path_exists(spark, added_dir):
        archive = archive.unionByName(spark.read.schema(schema).parquet(added_dir).drop("run"))
    run = uuid.uuid4().hex
    missing = LOG.missing_from_archive(read_table(spark, tables_dir, "topic_messages"), archive)
    missing.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(added_dir)
    return spark.read.schema(schema).parquet(added_dir).filter(F.col("run") == run).drop("run")
