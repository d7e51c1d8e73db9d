"""Entry points for the learning jobs. Each reads a directory of input tables and saves any artifacts to a new store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.learning import classifier, dictionaries
from newsloom.learning.forecast import forecast_week
from newsloom.learning.holdout import first_test_day, split_at_day
from newsloom.learning.tagger import NameTagger, with_is_new
from newsloom.learning.themes import discover_themes, with_dominant_theme
from newsloom.operators.taxonomy import MAX_TOPICS
from newsloom.session import collect_bounded
from newsloom.sources.inputs import Inputs
from newsloom.sources.store import Store

log = logging.getLogger(__name__)


def learn_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 most discriminative tokens per topic and save them as a table that can replace ``topic_terms``."""
    inputs = Inputs(spark, data_dir)
    terms = dictionaries.find_discriminative_terms(
        inputs.read("warehouse_articles", spread=True), inputs.read("topic_labels")
    )
    return Store.scratch(spark).save_result("topic_terms", terms)


def learn_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring model-extracted names that are missing from the gazetteer, and save the extended gazetteer."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    name_terms = inputs.read("name_terms")
    new_names = store.save_result(
        "new_names",
        dictionaries.find_missing_names(inputs.read("warehouse_articles"), name_terms),
    )
    store.save_result(
        "name_terms", dictionaries.extend_gazetteer(name_terms, new_names)
    )
    return new_names


def learn_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for the last week's articles with a classifier trained on the earlier ones."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    labels = inputs.read("topic_labels")
    test_day = first_test_day(inputs.read("warehouse_articles"))
    train_df, test_df = split_at_day(
        inputs.read("warehouse_articles", spread=True), test_day
    )
    model = store.save_result("topic_classifier", classifier.train(train_df, labels))
    predictions = store.save_result(
        "topic_predictions",
        classifier.predict(test_df, model).select(
            "article_id", "topic", "predicted_topic", "confidence"
        ),
    )
    report = store.save_result(
        "topic_accuracy", classifier.accuracy_per_topic(predictions, labels)
    )
    for row in collect_bounded(report, MAX_TOPICS, "topics"):
        log.info(
            "%s: %.1f%% of %d articles right",
            row.topic,
            100 * row.accuracy,
            row.articles,
        )
    return predictions.select(
        "article_id",
        F.col("topic").alias("stored_topic"),
        "predicted_topic",
        "confidence",
    )


def learn_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last week, returning actual and forecast daily volume per topic."""
    inputs = Inputs(spark, data_dir)
    articles = inputs.read("warehouse_articles")
    return forecast_week(
        articles, inputs.read("topic_labels"), first_test_day(articles)
    )


def learn_name_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on the warehouse and extract places and entities from raw articles, flagging new names."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    NameTagger.train(inputs.read("warehouse_articles", spread=True)).save(store)
    names = NameTagger.load(store).tag(inputs.read("raw_articles", spread=True))
    return with_is_new(names, inputs.read("warehouse_articles"))


def learn_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse article's mixture of 24 discovered themes and the top words of its dominant theme."""
    themes, mixtures = discover_themes(
        Inputs(spark, data_dir).read("warehouse_articles", spread=True)
    )
    return with_dominant_theme(
        mixtures, Store.scratch(spark).save_result("themes", themes)
    )
