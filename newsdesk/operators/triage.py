"""Triage of critical articles: routing replies become actions, decisions and queues.

For an article labeled banking or terrorism, the routing model is asked which catalog
actions to take. Its input is the title (empty when null), a newline and the summary; the
recorded reply is looked up by that input's SHA-256. A reply is a comma-separated list
of action names: items are stripped, lower-cased, de-duplicated and checked against the
category's catalog. Every step is a column expression or a join; no article data goes to
the driver, and the catalog is a literal map (seven entries), so it needs no join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk import catalog as C
from newsdesk.functions.text import sha256_hex, strip_ws
from newsdesk.operators import replies as R

ROUTE_COL = "_route_reply"

# Instruction for the routing model, per category; the terrorism one adds an analyst preamble.
ROUTE_PREAMBLE = {
    C.BANKING: "Sort this item of banking news into the bank's work queues.",
    C.TERRORISM: "As the threat analyst on duty, sort this report into the queues of those who can act on it.",
}


def _map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def _actions(category: str) -> list[str]:
    return [a.name for a in C.actions_of(category)]


def _severity(name: Column) -> Column:
    return _map((a.name, a.severity) for a in C.ACTIONS)[name]


def _status(name: Column) -> Column:
    return _map((a.name, a.status) for a in C.ACTIONS)[name]


def _error_status(name: Column) -> Column:
    return _map((a.name, a.error_status) for a in C.ACTIONS)[name]


def route_input(title: Column, summary: Column) -> Column:
    """Model input of the routing request: title (empty if null), newline, summary."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit("\n"), summary)


def route_instruction(category: str) -> str:
    lines = [f"- {a.name}: {a.description}" for a in C.actions_of(category)]
    return (
        ROUTE_PREAMBLE[category]
        + " Decide which of the following actions to take for the article. Answer with the names of all"
        + " actions that apply, separated by commas, and nothing else.\n"
        + "\n".join(lines)
    )


def _task(category: Column) -> Column:
    """Name of the routing task of a critical category."""
    return _map(C.ROUTE_TASK.items())[category]


def routing_requests(processed: DataFrame, replies: DataFrame) -> DataFrame:
    """(task, input_sha256, articles, messages): routing requests without a successful latest reply.

    Articles with the same title and summary share one request. A reply without text counts
    as an answer; only a missing reply or one with an error asks for another call.
    """
    critical = processed.filter(F.col("category").isin(*C.CRITICAL))
    x = route_input(F.col("title"), F.col("summary"))
    inputs = critical.select(_task(F.col("category")).alias("task"), x.alias("x")).groupBy("task", "x").agg(
        F.count(F.lit(1)).alias("articles")
    ).withColumn("input_sha256", sha256_hex(F.col("x")))
    answered = R.resolve(replies.filter(F.col("task").isin(*C.ROUTE_TASK.values()))).filter("outcome = 'ok'")
    instruction = _map((task, route_instruction(c)) for c, task in C.ROUTE_TASK.items())[F.col("task")]
    messages = F.array(
        F.struct(F.lit("system").alias("role"), instruction.alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("x").alias("content")),
    )
    return inputs.join(answered.select("task", "input_sha256"), ["task", "input_sha256"], "left_anti").select(
        "task", "input_sha256", "articles", messages.alias("messages")
    )


def backlog(processed: DataFrame, replies: DataFrame, decision_log: DataFrame) -> DataFrame:
    """Per action queue: articles queued, those no later decision took up, and since when the oldest waits.

    An article is queued when its latest routing reply chose the action. It is known by its url,
    or by title and summary when it has none; the latter stay waiting, as decisions name urls.
    """
    r = routed(processed, replies, C.CRITICAL)
    default = F.when(F.col("category") == C.TERRORISM, F.array(F.lit(C.TERRORISM_DEFAULT_ACTION)))
    chosen = F.when(F.size("items") == 0, default).otherwise(F.filter("items", _in_catalog(None)))
    nameless = F.when(F.col("url").isNull(), F.struct("title", "summary"))
    queued = (
        r.filter(~F.col("failed"))
        .select("category", "article_id", nameless.alias("nameless"), "replied_at", F.explode(chosen).alias("action"))
        .groupBy("category", "action", "article_id", "nameless")
        .agg(F.max("replied_at").alias("queued_at"))
    )
    decided = decision_log.groupBy("article_id", "action").agg(F.max("decided_at").alias("decided_at"))
    waits = F.col("decided_at").isNull() | (F.col("decided_at") <= F.col("queued_at"))
    counts = queued.join(decided, ["article_id", "action"], "left").groupBy("category", "action").agg(
        F.count(F.lit(1)).alias("queued"), F.count(F.when(waits, 1)).alias("waiting"),
        F.min(F.when(waits, F.col("queued_at"))).alias("oldest_waiting"),
    )
    queues = processed.sparkSession.createDataFrame([(a.category, a.name) for a in C.ACTIONS], "category string, action string")
    return queues.join(counts, ["category", "action"], "left").select(
        "category", "action", F.coalesce("queued", F.lit(0)).cast("long").alias("queued"),
        F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting"), "oldest_waiting",
    )


def prompts(df: DataFrame) -> DataFrame:
    """Request text for the action-choosing model, per critical article.

    Keeps title, url and category, adds article_id, task, model_input (the text whose hash
    keys recorded routing replies), input_sha256, prompt (the rendered request) and messages.
    """
    cat = F.col("category")
    instruction = F.when(cat == C.BANKING, F.lit(route_instruction(C.BANKING))).otherwise(
        F.lit(route_instruction(C.TERRORISM))
    )
    x = route_input(F.col("title"), F.col("summary"))
    body = F.concat(
        F.lit("Headline\n"), F.coalesce(F.col("title"), F.lit("")),
        F.lit("\n\nWhat is reported\n"), F.coalesce(F.col("summary"), F.lit("")),
    )
    return df.filter(cat.isin(*C.CRITICAL)).select(
        sha256_hex(F.col("url")).alias("article_id"), "title", "url", "category",
        _task(cat).alias("task"), x.alias("model_input"), sha256_hex(x).alias("input_sha256"),
        F.concat(instruction, F.lit("\n\n"), body).alias("prompt"),
        F.array(
            F.struct(F.lit("system").alias("role"), instruction.alias("content")),
            F.struct(F.lit("user").alias("role"), body.alias("content")),
        ).alias("messages"),
    )


def reply_items(reply: Column) -> Column:
    """Distinct stripped, lower-cased, non-empty names in a comma-separated reply."""
    return F.array_distinct(F.filter(F.transform(F.split(reply, ","), lambda i: F.lower(strip_ws(i))), lambda i: i != ""))


def routed(articles: DataFrame, replies: DataFrame, categories=C.CRITICAL) -> DataFrame:
    """Attach the routing reply to critical articles (one join for all categories).

    Adds article_id, failed (no reply or an error), replied_at and items (distinct stripped,
    lower-cased, non-empty names in the reply; empty for a failed call). Rows of other
    categories are dropped.
    """
    categories = (categories,) if isinstance(categories, str) else tuple(categories)
    x = route_input(F.col("title"), F.col("summary"))
    df = (
        articles.filter(F.col("category").isin(*categories))
        .withColumn("input_sha256", sha256_hex(x))
        .withColumn("article_id", sha256_hex(F.col("url")))
    )
    cols = {C.ROUTE_TASK[c]: f"{ROUTE_COL}_{c}" for c in categories}
    df = df.join(R.lookup(replies, cols), "input_sha256", "left")
    r = F.col(cols[C.ROUTE_TASK[categories[0]]])
    for c in categories[1:]:
        r = F.when(F.col("category") == c, F.col(cols[C.ROUTE_TASK[c]])).otherwise(r)
    items = reply_items(R.reply_text(r))
    empty = F.array().cast("array<string>")
    return (
        df.withColumn("failed", ~R.reply_ok(r))
        .withColumn("replied_at", r["replied_at"])
        .withColumn("items", F.when(R.reply_ok(r), F.coalesce(items, empty)).otherwise(empty))
        .drop(*cols.values(), "input_sha256")
    )


def _in_catalog(category: str | None):
    """Item test against one category's catalog, or against the row's own category when None."""
    if category is not None:
        names = _actions(category)
        return lambda i: i.isin(*names)
    banking, terrorism = _actions(C.BANKING), _actions(C.TERRORISM)
    return lambda i: F.when(F.col("category") == C.BANKING, i.isin(*banking)).otherwise(i.isin(*terrorism))


def route(routed_df: DataFrame, category: str) -> DataFrame:
    """Chosen catalog actions (sorted) and an outcome: failed, invalid, none or ok."""
    items = F.col("items")
    known = _in_catalog(category)
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.exists(items, lambda i: ~known(i)), "invalid")
        .when(F.size(items) == 0, "none")
        .otherwise("ok")
    )
    return routed_df.select(
        "article_id", "title", "url", F.array_sort(F.filter(items, known)).alias("actions"), outcome.alias("outcome")
    )


_DECISION = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("action", "severity", "status", "error")]
)


def _action_row(name: Column, title: Column) -> Column:
    missing = title.isNull()
    return F.struct(
        name.alias("action"),
        F.when(missing, F.lit(C.MISSING_TITLE_SEVERITY)).otherwise(_severity(name)).alias("severity"),
        F.when(missing, _error_status(name)).otherwise(_status(name)).alias("status"),
        F.when(missing, F.lit(C.ERROR_MISSING_TITLE)).alias("error"),
    )


def _plain_row(action=None, error=None) -> Column:
    return F.struct(
        F.lit(action).cast("string").alias("action"), F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("string").alias("status"), F.lit(error).cast("string").alias("error"),
    )


def decisions(routed_df: DataFrame, category: str | None = None) -> DataFrame:
    """Decision rows: one per chosen catalog action of each article.

    Names outside the catalog add one row with error invalid_action; a failed call gives
    one row with error model_error; no names gives no_action for banking and a review
    flag for terrorism. A null title turns each action row into its error result. With
    category None, each row is checked against its own category's catalog, so both
    critical categories come out of one pass.
    """
    items, title = F.col("items"), F.col("title")
    known = _in_catalog(category)
    empty = F.array().cast(T.ArrayType(_DECISION))
    chosen = F.transform(F.filter(items, known), lambda a: _action_row(a, title))
    invalid = F.when(F.exists(items, lambda i: ~known(i)), F.array(_plain_row(error=C.ERROR_INVALID_ACTION))).otherwise(empty)
    banking_nothing = _plain_row(action=C.NO_ACTION)
    terrorism_nothing = _action_row(F.lit(C.TERRORISM_DEFAULT_ACTION), title)
    if category == C.BANKING:
        nothing = banking_nothing
    elif category == C.TERRORISM:
        nothing = terrorism_nothing
    else:
        nothing = F.when(F.col("category") == C.BANKING, banking_nothing).otherwise(terrorism_nothing)
    none_chosen = F.when(F.size(items) == 0, F.array(nothing)).otherwise(empty)
    rows = F.when(F.col("failed"), F.array(_plain_row(error=C.ERROR_MODEL))).otherwise(
        F.concat(chosen, invalid, none_chosen)
    )
    return routed_df.select("article_id", "title", "url", "category", F.explode(rows).alias("d")).select(
        "article_id", "title", "url", "category", "d.action", "d.severity", "d.status", "d.error"
    )


def queue(routed_df: DataFrame, action_name: str) -> DataFrame:
    """Articles whose successful routing reply chose the action (a review flag also takes blank replies)."""
    a = C.action(action_name)
    chosen = F.array_contains(F.col("items"), action_name)
    if action_name == C.TERRORISM_DEFAULT_ACTION:
        chosen = chosen | (F.size("items") == 0)
    title = F.col("title")
    return routed_df.filter(~F.col("failed") & chosen).select(
        "article_id", "title", "url",
        F.when(title.isNull(), F.lit(C.MISSING_TITLE_SEVERITY)).otherwise(F.lit(a.severity)).alias("severity"),
        F.when(title.isNull(), F.lit(a.error_status)).otherwise(F.lit(a.status)).alias("status"),
    )


def missing_title_errors(articles: DataFrame) -> DataFrame:
    """Error result of every action of its category, for critical articles without a title."""
    cat = F.col("category")
    names = F.when(cat == C.BANKING, F.array(*map(F.lit, _actions(C.BANKING)))).otherwise(
        F.array(*map(F.lit, _actions(C.TERRORISM)))
    )
    rows = articles.filter(F.col("title").isNull() & cat.isin(*C.CRITICAL)).select(
        "url", "category", F.explode(names).alias("action")
    )
    return rows.select(
        "url", "category", "action", F.lit(C.MISSING_TITLE_SEVERITY).alias("severity"),
        _error_status(F.col("action")).alias("status"),
    )


def dispatch(decisions_df: DataFrame) -> DataFrame:
    """Resolve logged (category, action) pairs against the catalog."""
    key = F.concat_ws("\u0000", F.col("category"), F.col("action"))
    sev = _map((f"{a.category}\u0000{a.name}", a.severity) for a in C.ACTIONS)
    st = _map((f"{a.category}\u0000{a.name}", a.status) for a in C.ACTIONS)
    known = F.col("action").isNotNull() & F.coalesce(F.map_contains_key(sev, key), F.lit(False))
    return decisions_df.select(
        "decision_id", "category", "action", known.alias("known"),
        F.when(known, sev[key]).alias("catalog_severity"), F.when(known, st[key]).alias("catalog_status"),
    )
