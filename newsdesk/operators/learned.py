"""Models learned from recorded replies, for articles that have none: labels and actions.

Words become hashed TF-IDF features, once for all models. Naive Bayes ranks an article's
classes by the difference of their log-scores; such a margin says little about how often
the model is right. Isotonic regression on answered articles that the model was not fitted
to turns margins into probabilities that hold. Everything is learned in Spark, and only
models, whose size does not depend on the number of articles, are held in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk import catalog as C
from newsdesk.functions.text import WORD_PATTERN, sha256_hex
from newsdesk.operators import enrich as E
from newsdesk.operators import replies as R
from newsdesk.operators.triage import reply_items, route_input
from newsdesk.session import materialize

FEATURES = 1 << 16
# Answered articles by the first digit of their input's hash: those that test a model, and those that calibrate it.
HELD_OUT = "012"
CALIBRATION = "3456"


def _starts_with(digits: str) -> Column:
    return F.substring("input_sha256", 1, 1).isin(*digits)


def with_features(rows: DataFrame, text: str) -> DataFrame:
    """Replace a text column by the features of its words; the result is stored."""
    words = RegexTokenizer(inputCol=text, outputCol="_words", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    steps = [words, HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES), IDF(inputCol="_counts", outputCol="features")]
    found = Pipeline(stages=steps).fit(rows).transform(rows)
    return materialize(found.drop(text, "_words", "_counts"), "features")


def with_log_scores(rows: DataFrame, label: Column, fitted: Column) -> DataFrame:
    """Add log_scores, one per class, by naive Bayes on the rows where fitted is true; label is the class number there.

    Without rows to fit, log_scores is empty.
    """
    known = rows.filter(fitted).select("features", label.cast("double").alias("label"))
    if known.isEmpty():
        return rows.withColumn("log_scores", F.array().cast("array<double>"))
    model = NaiveBayes(smoothing=0.1, predictionCol="_class", probabilityCol="_shares", rawPredictionCol="_logs").fit(known)
    return model.transform(rows).withColumn("log_scores", vector_to_array("_logs")).drop("_class", "_shares", "_logs")


def with_probability(rows: DataFrame, margin: str, hit: Column, calibrating: Column, into: str) -> DataFrame:
    """Add how likely hit is at a row's margin, as the calibrating rows show; 0 if there are none."""
    known = rows.filter(calibrating).select(margin, hit.cast("double").alias("hit"))
    if known.isEmpty():
        return rows.withColumn(into, F.lit(0.0))
    return IsotonicRegression(featuresCol=margin, labelCol="hit", predictionCol=into).fit(known).transform(rows)


def label_open(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """(input_sha256, recorded, predicted, confidence, category) of open and of held-out model inputs.

    Open inputs have no successful latest label reply; recorded is null for them. confidence
    is the probability that the model would have replied with the predicted topic; below one
    half the category is 'unknown'.
    """
    inputs = E.with_model_input(articles.select("content")).filter("passes").groupBy("input_sha256").agg(F.first("model_input").alias("text"))
    last = R.lookup(replies, {C.TASK_LABEL: "r"})
    reply = F.col("r")
    read = inputs.join(last, "input_sha256", "left").select(
        "input_sha256", "text", F.when(R.reply_ok(reply), R.normalize_label(reply["reply"])).alias("recorded")
    )
    rows = with_features(read, "text")
    fits = F.col("recorded").isin(*C.LABELS) & ~_starts_with(HELD_OUT + CALIBRATION)
    # A topic without examples would take the articles whose words nobody has seen.
    topics = sorted(r.recorded for r in rows.filter(fits).select("recorded").distinct().collect()) or [C.LABELS[0]]
    names = F.array(*map(F.lit, topics))
    scored = with_log_scores(rows, F.array_position(names, F.col("recorded")) - 1, fits)
    ordered = F.sort_array("log_scores", asc=False)
    best = F.array_position("log_scores", F.get(ordered, F.lit(0))) - 1
    scored = scored.select(
        "input_sha256", "recorded", F.coalesce(F.get(names, best.cast("int")), F.lit(topics[0])).alias("predicted"),
        F.coalesce(F.get(ordered, F.lit(0)) - F.get(ordered, F.lit(1)), F.lit(0.0)).alias("margin"),
    )
    calibrating = F.col("recorded").isNotNull() & _starts_with(CALIBRATION)
    rated = with_probability(scored, "margin", F.col("predicted") == F.col("recorded"), calibrating, "confidence")
    return rated.filter(F.col("recorded").isNull() | _starts_with(HELD_OUT)).select(
        "input_sha256", "recorded", "predicted", "confidence",
        F.when(F.col("confidence") >= 0.5, F.col("predicted")).otherwise(C.UNKNOWN).alias("category"),
    )


def best_threshold(rated: DataFrame, always_margin: float = 0.02) -> float:
    """The score, in hundredths, from which choosing has the best F1 on (score, recorded) rows.

    Choosing always is kept unless a threshold beats its F1 by always_margin.
    """
    steps = rated.groupBy(F.floor(100 * F.col("score")).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.count_if("recorded").alias("hits"))
    counts = {r.step: (r.n, r.hits) for r in steps.collect()}  # at most 101 rows
    wanted, n, hits, f1 = sum(h for _, h in counts.values()), 0, 0, {}
    for step in sorted(counts, reverse=True):
        n, hits = n + counts[step][0], hits + counts[step][1]
        f1[step] = 2 * hits / (n + wanted)
    best = max(f1, key=lambda s: (f1[s], -s), default=0)
    return best / 100 if f1 and f1[best] > f1[min(f1)] + always_margin else 0.0


def route_open(processed: DataFrame, replies: DataFrame) -> DataFrame:
    """(category, input_sha256, action, recorded, score, chosen) of open and of held-out critical articles.

    One row per action of the article's category. Open articles have no successful latest
    routing reply; recorded is null for them, else whether the reply names the action. score
    is the probability that it would; chosen: score reaches the action's own threshold.
    """
    x = route_input(F.col("title"), F.col("summary"))
    articles = processed.filter(F.col("category").isin(*C.CRITICAL)).select("category", x.alias("text")).distinct()
    rows = with_features(articles.withColumn("input_sha256", sha256_hex(F.col("text"))), "text")
    found = []
    for category in C.CRITICAL:
        reply = F.col("r")
        own = rows.filter(F.col("category") == category).join(R.lookup(replies, {C.ROUTE_TASK[category]: "r"}), "input_sha256", "left")
        own = own.withColumn("answered", R.reply_ok(reply)).withColumn("items", F.when(R.reply_ok(reply), reply_items(reply["reply"]))).drop("r")
        own = materialize(own, "routed_features")
        for action in C.actions_of(category):
            recorded = F.when(F.col("answered"), F.coalesce(F.array_contains("items", action.name), F.lit(False)))
            asked = own.withColumn("recorded", recorded)
            scored = with_log_scores(asked, recorded, F.col("answered") & ~_starts_with(HELD_OUT + CALIBRATION))
            margin = F.get("log_scores", F.lit(1)) - F.get("log_scores", F.lit(0))
            scored = scored.withColumn("margin", F.coalesce(margin, F.lit(0.0)))
            calibrating = F.col("answered") & _starts_with(CALIBRATION)
            rated = with_probability(scored, "margin", F.col("recorded"), calibrating, "score")
            threshold = best_threshold(rated.filter(calibrating))
            found.append(rated.filter(~F.col("answered") | _starts_with(HELD_OUT)).select(
                "category", "input_sha256", F.lit(action.name).alias("action"), "recorded", "score", (F.col("score") >= threshold).alias("chosen")
            ))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def routing_quality(routed: DataFrame) -> DataFrame:
    """Precision, recall and share of wanted choices per action over held-out articles."""
    held_out = routed.filter(F.col("recorded").isNotNull())
    right = F.count_if(F.col("chosen") & F.col("recorded"))
    return held_out.groupBy("category", "action").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("recorded").alias("wanted"), F.count_if("chosen").alias("chosen"),
        F.try_divide(right, F.count_if("chosen")).alias("precision"), F.try_divide(right, F.count_if("recorded")).alias("recall"),
    )
