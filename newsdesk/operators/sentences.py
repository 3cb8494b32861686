"""Summaries made of an article's own sentences, for articles that no model has summarized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import TASK_SUMMARY, UNKNOWN
from newsdesk.functions.text import WHITESPACE, WORD_PATTERN, strip_ws
from newsdesk.operators import enrich as E
from newsdesk.operators import replies as R

# Up to a run of full stops, question or exclamation marks that white space or the end follows.
SENTENCE = rf"(?s).*?[.!?]+(?=[{WHITESPACE}]|\z)"


def sentences(text: Column) -> Column:
    """Distinct stripped sentences with their distinct lower-cased words, in order; what follows the last one is left out."""
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)), strip_ws))
    worded = F.transform(
        found, lambda s: F.struct(s.alias("text"), F.array_distinct(F.regexp_extract_all(F.lower(s), F.lit(WORD_PATTERN), F.lit(0))).alias("words"))
    )
    return F.filter(worded, lambda s: F.size(s["words"]) > 0)


def central_sentences(found: Column, most: int = 3) -> Column:
    """The sentences that share most words with the others, joined in the order of the text.

    A sentence's centrality sums, over all others, the words shared divided by the words in
    either. An article's input is short, so its sentences are compared inside its own row.
    """

    def overlap(a: Column, b: Column) -> Column:
        shared = F.size(F.array_intersect(a["words"], b["words"]))
        return shared / (F.size(a["words"]) + F.size(b["words"]) - shared)

    def centrality(s: Column) -> Column:
        return F.aggregate(found, F.lit(0.0), lambda total, other: total + overlap(s, other)) - 1  # less its overlap with itself

    # Equal centralities differ in their last digits by the order of adding.
    rated = F.transform(found, lambda s, i: F.struct((-F.round(centrality(s), 9)).alias("less"), i.alias("place"), s["text"].alias("text")))
    chosen = F.transform(F.slice(F.array_sort(rated), 1, most), lambda s: F.struct(s["place"], s["text"].alias("text")))
    return F.array_join(F.transform(F.array_sort(chosen), lambda s: s["text"]), " ")


def summarize_open(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """(input_sha256, summary) of each distinct model input without a successful latest summary reply."""
    inputs = E.with_model_input(articles.select("content")).filter("passes").groupBy("input_sha256").agg(F.first("model_input").alias("text"))
    answered = R.resolve(replies.filter(F.col("task") == TASK_SUMMARY)).filter("outcome = 'ok'").select("input_sha256")
    # Expanding one sentence list per row has it computed once.
    found = inputs.join(answered, "input_sha256", "left_anti").select("input_sha256", F.explode(F.array(sentences(F.col("text")))).alias("found"))
    summary = F.nullif(central_sentences(F.col("found")), F.lit(""))
    return found.select("input_sha256", F.coalesce(summary, F.lit(UNKNOWN)).alias("summary"))
