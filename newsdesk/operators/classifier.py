"""A topic classifier trained on enriched articles (Spark ML).

Features are hashed term frequencies of the title and summary words, weighted by inverse
document frequency; the model is naive Bayes, which trains in a single aggregation pass
over the examples and predicts row by row without a shuffle. The variant (multinomial or
complement) and the smoothing are chosen on a validation split of the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.catalog import LABELS
from newsdesk.functions.text import WORD_PATTERN, sha256_hex
from newsdesk.session import materialize


def examples(processed: DataFrame) -> DataFrame:
    """Distinct labeled articles with a URL and one of the six topic labels."""
    return (
        processed.filter(F.col("url").isNotNull() & F.col("category").isin(*LABELS))
        .select("title", "summary", "category", "url")
        .distinct()
    )


def is_held_out(url) -> F.Column:
    """Held-out split by URL hash: hashes starting with '0' or '1' (one eighth)."""
    return F.substring(sha256_hex(url), 1, 1).isin("0", "1")


def train(train_df: DataFrame, num_features: int = 1 << 18, seed: int = 7) -> PipelineModel:
    """Fit tokenizer, hashed TF-IDF, label index and naive Bayes on (title, summary, category).

    Features are computed once and stored; model type and smoothing are then picked by
    accuracy on a fixed 20% validation split of the training rows (settings fitted in
    parallel), and the chosen setting is refit on all of them.
    """
    text = train_df.withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit(""))))
    featurize = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            StringIndexer(inputCol="category", outputCol="label_idx", handleInvalid="skip"),
        ]
    ).fit(text)
    feats = materialize(featurize.transform(text).select("features", "label_idx"), "classifier_features")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", predictionCol="pred_idx")
    grid = (
        ParamGridBuilder().addGrid(nb.modelType, ["multinomial", "complement"]).addGrid(nb.smoothing, [0.1, 0.3, 1.0]).build()
    )
    evaluator = MulticlassClassificationEvaluator(labelCol="label_idx", predictionCol="pred_idx", metricName="accuracy")
    search = TrainValidationSplit(estimator=nb, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=seed,
                                  parallelism=len(grid))
    best = search.fit(feats).bestModel
    labels = featurize.stages[3].labels
    return PipelineModel(
        stages=featurize.stages + [best, IndexToString(inputCol="pred_idx", outputCol="predicted", labels=labels)]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add 'predicted' (a topic label) to rows with title and summary."""
    text = df.withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit(""))))
    # The label indexer is only needed for training; rows are scored without it.
    stages = [s for i, s in enumerate(model.stages) if i != 3]
    out = PipelineModel(stages=stages).transform(text)
    return out.drop("text", "tokens", "tf", "features", "rawPrediction", "probability", "pred_idx")
