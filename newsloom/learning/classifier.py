"""A naive Bayes topic classifier whose model is stored as a table, so the vocabulary can scale with the data.

Training is one aggregation and prediction is one join. Counts are normalized by topic size before smoothing,
which prevents large topics from dominating on texts made up of rare words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import tokens
from newsloom.operators.joins import skew_join
from newsloom.operators.prompts import model_input
from newsloom.operators.taxonomy import filter_in_taxonomy
from newsloom.session import checkpoint
from newsloom.settings import DEFAULTS, Settings

SMOOTHING = 8.0

# Sentinel token added to every article; its weights are the topic priors. Real tokens are never empty.
_PRIOR_TOKEN = ""
# Weights are fixed-point integers (millionths), so sums do not depend on the order of addition.
_SCALE = 1_000_000


def train(
    articles: DataFrame, topic_labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on articles whose topic is in the taxonomy and return the model as ``(token, topic, weight)`` rows."""
    labelled = filter_in_taxonomy(articles, topic_labels)
    counts = checkpoint(
        _extract_features(labelled, "topic", settings).groupBy("topic", "token").count()
    )
    token_counts = counts.filter(F.col("token") != _PRIOR_TOKEN)
    topic_sizes = token_counts.groupBy("topic").agg(F.sum("count").alias("size"))
    scaled_count = (
        F.col("count") / F.col("size") * token_counts.agg(F.sum("count")).scalar()
    )
    weight = F.log1p(scaled_count / SMOOTHING).alias("weight")
    weights = skew_join(token_counts, topic_sizes, ["topic"]).select(
        "token", "topic", weight
    )
    topics = topic_labels.select("topic").distinct()
    priors = topics.join(
        counts.filter(F.col("token") == _PRIOR_TOKEN), "topic", "left"
    ).select(
        F.lit(_PRIOR_TOKEN).alias("token"),
        "topic",
        F.log1p(F.zeroifnull("count")).alias("weight"),
    )
    return weights.unionByName(priors).withColumn(
        "weight", (F.col("weight") * _SCALE).cast("long")
    )


def predict(
    articles: DataFrame, model: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``predicted_topic`` and ``confidence``, the softmax probability of that topic."""
    grouped = skew_join(
        _extract_features(articles, "article_id", settings), model, ["token"]
    ).groupBy("article_id", "topic")
    best = F.array_max("scores")
    odds = F.transform("scores", lambda x: F.exp((x["score"] - best["score"]) / _SCALE))
    confidence = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    predictions = (
        grouped.agg(F.sum("weight").alias("score"))
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_list(F.struct("score", "topic"))).alias("scores"))
        .select(
            "article_id",
            best["topic"].alias("predicted_topic"),
            confidence.alias("confidence"),
        )
    )
    return articles.join(predictions, "article_id", "left")


def accuracy_per_topic(predictions: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Return the article count and prediction accuracy for each actual ``topic`` in the taxonomy."""
    is_correct = (F.col("predicted_topic") == F.col("topic")).cast("int")
    return (
        filter_in_taxonomy(predictions, topic_labels)
        .groupBy("topic")
        .agg(F.count("*").alias("articles"), F.avg(is_correct).alias("accuracy"))
    )


def _extract_features(
    articles: DataFrame, key_col: str, settings: Settings
) -> DataFrame:
    distinct_tokens = F.array_distinct(
        F.coalesce(tokens(model_input("content", settings)), F.array())
    )
    return articles.select(
        key_col, F.explode(F.array_append(distinct_tokens, _PRIOR_TOKEN)).alias("token")
    )
