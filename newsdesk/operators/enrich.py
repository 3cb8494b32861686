"""Enrichment: a summary and a topic label for every article.

Order of work per article: the gate (short or missing content skips the model), the cut
to the model's input size, the model (recorded replies, looked up by the SHA-256 of the
input), then normalization. Gated and failed values become 'unknown'; the row is kept.

The reply lookup is a shuffle join on the input hash. Both sides grow with the data, so
nothing is broadcast unless Spark measures it small. Gated rows, which have no hash, are
spread over all tasks. Popular articles repeat the same
content many times; adaptive execution splits such skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import LABELS, TASK_LABEL, TASK_SUMMARY, UNKNOWN, TAXONOMY
from newsdesk.functions.text import model_input, passes_gate, sha256_hex, strip_ws
from newsdesk.operators import replies as R

SUMMARY_COL = "_summary_reply"
LABEL_COL = "_label_reply"

# Instructions sent with the content. The label instruction names the taxonomy.
SUMMARY_INSTRUCTION = (
    "Your reply is shown to readers in place of the article: say what happened, to whom, where and when, "
    "in at most three sentences, adding nothing that the text does not say. "
    "Reply unknown when too little of the text is left to tell."
)
LABEL_INSTRUCTION = (
    "File the article in one of these folders: " + ", ".join(LABELS) + ". Your whole reply is the folder's name, "
    "or unknown when more speaks against every folder than for it."
)
INSTRUCTIONS = {TASK_SUMMARY: SUMMARY_INSTRUCTION, TASK_LABEL: LABEL_INSTRUCTION}


def with_model_input(df: DataFrame, content: str = "content") -> DataFrame:
    """Add passes (gate), model_input and input_sha256; both are null for gated rows."""
    c = F.col(content)
    ok = passes_gate(c)
    x = F.when(ok, model_input(c))
    return df.withColumn("passes", ok).withColumn("model_input", x).withColumn("input_sha256", sha256_hex(x))


def attach_replies(df: DataFrame, replies: DataFrame, tasks: dict[str, str] | None = None) -> DataFrame:
    """Left-join the latest reply of each task onto rows carrying input_sha256."""
    tasks = tasks or {TASK_SUMMARY: SUMMARY_COL, TASK_LABEL: LABEL_COL}
    return with_join_key(df).join(R.lookup(replies, tasks), "input_sha256", "left")


def with_join_key(df: DataFrame) -> DataFrame:
    """Replace a null input_sha256 by a number made from the row, which no reply's hash equals.

    Gated rows have no input; with null as their common key, a join would send them all to
    one task.
    """
    own = F.xxhash64(*[c for c in df.columns if c not in ("input_sha256", "model_input")]).cast("string")
    return df.withColumn("input_sha256", F.coalesce("input_sha256", own))


def summary_value(passes: Column, reply: Column) -> Column:
    return F.when(passes, R.normalize_summary(R.reply_text(reply))).otherwise(F.lit(UNKNOWN))


def label_value(passes: Column, reply: Column) -> Column:
    return F.when(passes, R.normalize_label(R.reply_text(reply))).otherwise(F.lit(UNKNOWN))


def summary_reason(passes: Column, reply: Column) -> Column:
    """Why the summary is what it is: gated, failed, empty, abstained or ok."""
    r = F.coalesce(strip_ws(R.reply_text(reply)), F.lit(""))
    return (
        F.when(~passes, "gated")
        .when(~R.reply_ok(reply), "failed")
        .when(r == "", "empty")
        .when(F.lower(r) == UNKNOWN, "abstained")
        .otherwise("ok")
    )


def label_reason(passes: Column, reply: Column) -> Column:
    """Why the label is what it is: gated, failed, abstained, invalid or ok."""
    r = F.lower(F.coalesce(strip_ws(R.reply_text(reply)), F.lit("")))
    return (
        F.when(~passes, "gated")
        .when(~R.reply_ok(reply), "failed")
        .when(r == UNKNOWN, "abstained")
        .when(~r.isin(*TAXONOMY), "invalid")
        .otherwise("ok")
    )


def enrich(df: DataFrame, replies: DataFrame, content: str = "content", reasons: bool = False) -> DataFrame:
    """Add summary and label to every row; content and helper columns are dropped.

    The input keeps all its other columns, so a message's feed tag can be replaced by the
    label with a later select.
    """
    m = attach_replies(with_model_input(df, content), replies)
    p, s, lab = F.col("passes"), F.col(SUMMARY_COL), F.col(LABEL_COL)
    out = m.withColumn("summary", summary_value(p, s)).withColumn("label", label_value(p, lab))
    if reasons:
        out = out.withColumn("summary_reason", summary_reason(p, s)).withColumn("label_reason", label_reason(p, lab))
    return out.drop(content, "passes", "model_input", "input_sha256", SUMMARY_COL, LABEL_COL)


def prompts(df: DataFrame, content: str = "content", keep=("msg_offset",)) -> DataFrame:
    """Two chat requests (summary, label) per row whose content passes the gate."""
    m = with_model_input(df, content).filter("passes")

    def chat(task: str) -> Column:
        return F.struct(
            F.lit(task).alias("task"),
            F.array(
                F.struct(F.lit("system").alias("role"), F.lit(INSTRUCTIONS[task]).alias("content")),
                F.struct(F.lit("user").alias("role"), F.col("model_input").alias("content")),
            ).alias("messages"),
        )

    return m.select(*keep, F.explode(F.array(chat(TASK_SUMMARY), chat(TASK_LABEL))).alias("p")).select(
        *keep, "p.task", "p.messages"
    )


def cache_misses(df: DataFrame, replies: DataFrame, content: str = "content") -> DataFrame:
    """Model inputs of gated-in rows that have no successful latest reply, per task.

    Rows are first reduced to one per distinct input (a partial aggregation), so the
    join with the resolved replies is one-to-one on (task, input hash).
    """
    inputs = (
        with_model_input(df, content)
        .filter("passes")
        .groupBy("input_sha256")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("task", F.explode(F.array(F.lit(TASK_SUMMARY), F.lit(TASK_LABEL))))
    )
    resolved = R.resolve(replies.filter(F.col("task").isin(TASK_SUMMARY, TASK_LABEL))).select(
        "task", "input_sha256", "outcome"
    )
    j = inputs.join(resolved, ["task", "input_sha256"], "left")
    return j.filter(F.col("outcome").isNull() | (F.col("outcome") == "failed")).select(
        "task", "input_sha256", "messages"
    )


def model_requests(df: DataFrame, content: str = "content") -> DataFrame:
    """(task, input_sha256, messages): one chat request per distinct gated-in input and task.

    Repeats of one content collapse in a partial aggregation, so each input is sent once.
    """
    m = with_model_input(df, content).filter("passes").groupBy("input_sha256").agg(F.first("model_input").alias("x"))

    def chat(task: str) -> Column:
        return F.struct(
            F.lit(task).alias("task"),
            F.array(
                F.struct(F.lit("system").alias("role"), F.lit(INSTRUCTIONS[task]).alias("content")),
                F.struct(F.lit("user").alias("role"), F.col("x").alias("content")),
            ).alias("messages"),
        )

    return m.select("input_sha256", F.explode(F.array(chat(TASK_SUMMARY), chat(TASK_LABEL))).alias("p")).select(
        "p.task", "input_sha256", "p.messages"
    )


def enrich_again(processed: DataFrame, archive: DataFrame, replies: DataFrame) -> DataFrame:
    """Processed rows whose 'unknown' summary or label is filled in where replies exist by now.

    The content comes from the archived article of the same title, url and time (the smallest
    that passes the gate, if several do). Known values never change, and every row stays.
    """
    key = ("title", "url", "published_at")
    named = F.coalesce(*key).isNotNull()
    open_row = F.coalesce((F.col("summary") == UNKNOWN) | (F.col("category") == UNKNOWN), F.lit(False)) & named
    contents = archive.filter(named & passes_gate(F.col("content"))).groupBy(*key).agg(F.min("content").alias("content"))
    a, b = processed.filter(open_row).alias("a"), contents.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
    found = a.join(b, same, "left").select(
        *[f"a.{c}" for c in key], F.col("a.summary").alias("old_summary"), F.col("a.category").alias("old_label"), "b.content"
    )
    again = enrich(found, replies).select(
        "title",
        F.when(F.col("old_summary") == UNKNOWN, F.col("summary")).otherwise(F.col("old_summary")).alias("summary"),
        F.when(F.col("old_label") == UNKNOWN, F.col("label")).otherwise(F.col("old_label")).alias("category"),
        "url", "published_at",
    )
    return processed.filter(~open_row).select(again.columns).unionByName(again)
