"""Prepare a corpus of documents for training, in five stages.

Quality rules throw out junk; one document of each group of near copies stays; passages that
stand elsewhere already are cut out; the sources are mixed to target shares of words; the
texts become token ids. Every stage takes and returns a table of documents, stored before the
next stage reads it, so a lost executor or a restart costs one stage at most.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")  # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm import mixing, near_duplicates, passages, quality, tokens
from newsdesk.llm.columns import read_columns, small_side
from newsdesk.session import materialize, table_path


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the rules learned from the labelled ones among them."""
    rules = quality.rules_from_labels(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))
    return quality.passing(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    groups = near_duplicates.group_near_duplicates(docs)
    dropped = materialize(groups.filter("not kept").select("doc_id"), "near_duplicates")
    return docs.join(small_side(dropped), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that an earlier document has; a text may end up empty."""
    text = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    cut = passages.without_repeats(docs, whole_characters=True).withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of words."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the texts by packed token ids and their number."""
    coded = tokens.encode(docs).drop("text", "token_starts")
    return coded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages; each result is a Parquet table in the shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
