"""A sentiment model learned from labelled posts, as a Spark ML pipeline that can be saved and loaded.

Words and symbols such as emoji are hashed to features, and a logistic regression
over them gives the three class probabilities. Training runs on all posts at once;
only the weights, whose number is fixed, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.config import SENTIMENT_CLASSES
from opinion_pulse.functions.sentiment import largest_class
from opinion_pulse.operators.stored import normalize_posts

#: Words of letters and digits, and single symbols.
TOKENS = r"[\p{L}\p{M}\p{Nd}]+|\p{So}"
FEATURES = 1 << 18
#: Posts are summed up in blocks of this size. Each costs a pass over all weights, so small ones would cost more than the posts.
BLOCK_MB = 16

Scorer = Callable[[DataFrame], DataFrame]


def labelled_posts(stored: DataFrame) -> DataFrame:
    """``text``, ``event_time`` and ``sentiment`` of stored posts that have all three, with a known label."""
    posts = normalize_posts(stored, keep=("text",))
    known = (F.col("text") != "") & F.col("event_time").isNotNull() & F.col("sentiment").isin(*SENTIMENT_CLASSES)
    return posts.where(known).select("text", "event_time", "sentiment")


def train_model(posts: DataFrame, features: int = FEATURES, penalty: float = 1e-3) -> PipelineModel:
    """Learn from ``text`` and ``sentiment``; rows with other labels than the three are left out.

    There must be at least one row. A class without posts gets a probability near 0.
    """
    classes = {"ml_attr": {"type": "nominal", "vals": list(SENTIMENT_CLASSES)}}
    number = F.array_position(F.array(*map(F.lit, SENTIMENT_CLASSES)), F.col("sentiment")) - 1
    rows = posts.where(F.col("text").isNotNull() & F.col("sentiment").isin(*SENTIMENT_CLASSES)).select(
        F.col("text").alias("_text"), number.cast("double").alias("_class", metadata=classes)
    )
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKENS, gaps=False),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True),
            LogisticRegression(
                featuresCol="_features", labelCol="_class", probabilityCol="_odds", rawPredictionCol="_raw", predictionCol="_guess",
                family="multinomial", regParam=penalty, maxIter=60, maxBlockSizeInMB=BLOCK_MB,
            ),
        ]
    ).fit(rows)


def with_full_weights(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """The same regression with its zero weights stored too.

    Without them a text is compared with every word of the model; with them its
    own words are looked up, however many the model has learned.
    """
    own = model._java_obj
    kind = SparkContext._active_spark_context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    full = kind(model.uid, own.coefficientMatrix().toDense(), own.interceptVector(), model.numClasses, True)
    full = model._copyValues(LogisticRegressionModel(full))
    full._transfer_params_to_java()
    return full


def model_scorer(model: PipelineModel) -> Scorer:
    """A function that adds ``sentiment, p_positive, p_negative, p_neutral`` of ``text``; null for null texts."""
    model = PipelineModel([with_full_weights(s) if isinstance(s, LogisticRegressionModel) else s for s in model.stages])

    def score(posts: DataFrame) -> DataFrame:
        # The posts are packed, so that their columns may have any names.
        packed = posts.select(F.struct("*").alias("_post"), F.coalesce("text", F.lit("")).alias("_text"))
        there = F.col("_post.text").isNotNull()
        odds = F.when(there, vector_to_array("_odds"))
        scored = model.transform(packed).select("_post", *(odds[i].alias(f"p_{c}") for i, c in enumerate(SENTIMENT_CLASSES)))
        label = F.when(there, largest_class(*(F.col(f"p_{c}") for c in SENTIMENT_CLASSES)))
        return scored.select("_post.*", label.alias("sentiment"), *(f"p_{c}" for c in SENTIMENT_CLASSES))

    return score


def load_scorer(path: str) -> Scorer:
    """The scorer of a saved model; a model that cannot be read stops the job."""
    return model_scorer(PipelineModel.load(path))


def confusion(posts: DataFrame, score: Scorer) -> DataFrame:
    """For each stored and each predicted label the number of posts, and all posts of the stored one: nine rows."""
    labels = F.array(*map(F.lit, SENTIMENT_CLASSES))
    grid = posts.sparkSession.range(1).select(F.explode(labels).alias("actual")).select("actual", F.explode(labels).alias("predicted"))
    scored = score(posts.select("text", F.col("sentiment").alias("actual")))
    counts = scored.groupBy("actual", F.col("sentiment").alias("predicted")).agg(F.count("*").alias("posts"))
    filled = grid.join(counts, ["actual", "predicted"], "left").fillna(0, ["posts"])
    totals = counts.groupBy("actual").agg(F.sum("posts").alias("actual_posts"))
    return filled.join(totals, "actual", "left").fillna(0, ["actual_posts"]).select("actual", "predicted", "posts", "actual_posts")
