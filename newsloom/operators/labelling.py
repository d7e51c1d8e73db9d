"""Labelling strategies that reduce model calls: label reuse, dictionary fallback and topic repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest, phrase
from newsloom.operators.dictionary import with_dictionary_labels, with_dictionary_topic
from newsloom.operators.inference import ModelLabeller
from newsloom.operators.joins import skew_join
from newsloom.operators.prompts import model_input
from newsloom.operators.ranking import first_per_group
from newsloom.operators.replies import OK
from newsloom.records import LABEL_FIELDS, UNCLASSIFIED
from newsloom.session import spool
from newsloom.settings import DEFAULTS, Settings


def plan_model_calls(
    articles: DataFrame, warehouse: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a labelling ``action`` to each cleaned article, deduplicating model calls by prompt.

    ``reuse`` copies the labels of the latest fully labelled warehouse row with the same prompt. If there is none,
    the article with the smallest id for that prompt calls the model (``ask``) and the others ``wait`` for its result.
    ``from_id`` identifies the row that supplies the labels.
    """
    prompt_hash = digest(model_input("content", settings)).alias("prompt")
    requests = articles.select(prompt_hash, "article_id")
    existing_labels = warehouse.filter(F.col("entities").isNotNull()).select(
        prompt_hash, "ingest_ts", F.col("article_id").alias("known_id"), *LABEL_FIELDS
    )
    label_sources = first_per_group(
        existing_labels.unionByName(
            requests.withColumnRenamed("article_id", "asking_id"),
            allowMissingColumns=True,
        ),
        ["prompt"],
        [F.desc_nulls_last("ingest_ts"), F.desc("known_id"), "asking_id"],
    )
    action = (
        F.when(F.col("known_id").isNotNull(), "reuse")
        .when(F.col("asking_id") == F.col("article_id"), "ask")
        .otherwise("wait")
    )
    return skew_join(requests, label_sources, ["prompt"], "left").select(
        "article_id",
        action.alias("action"),
        F.coalesce("known_id", "asking_id").alias("from_id"),
        *LABEL_FIELDS
    )


def label_with_fallback(
    articles: DataFrame,
    labeller: ModelLabeller,
    vocabulary: DataFrame,
    gazetteer: DataFrame,
) -> DataFrame:
    """Label each cleaned article, taking all three labels from the dictionary if there is no valid model reply."""
    is_valid = F.col("outcome") == OK
    results = spool(
        labeller.with_labels(articles).select(
            "article_id",
            "outcome",
            *LABEL_FIELDS,
            F.when(~is_valid, F.col("content")).alias("content")
        )
    )
    fallback = with_dictionary_labels(
        results.filter(~is_valid).drop(*LABEL_FIELDS),
        vocabulary,
        gazetteer,
        labeller.settings,
    )
    backend = F.when(is_valid, "model").otherwise("dictionary")
    return (
        results.filter(is_valid)
        .unionByName(fallback)
        .select(
            "article_id",
            backend.alias("backend"),
            F.col("outcome").alias("model_outcome"),
            *LABEL_FIELDS
        )
    )


def repair_topics(
    articles: DataFrame,
    topic_labels: DataFrame,
    vocabulary: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return articles whose ``old_topic`` is outside the taxonomy, with a new ``topic`` and the ``repair`` method.

    The method is ``spelling`` if the normalized old topic matches a label or its gloss, ``dictionary`` if the
    content matches topic terms, and ``unclassified`` otherwise.
    """
    labels = topic_labels.select(F.col("topic").alias("old_topic"))
    unmatched = skew_join(
        articles.drop("topic", "repair"), labels, ["old_topic"], "left_anti"
    )
    spelling_lookup = (
        topic_labels.withColumn(
            "spelling", F.explode(F.array(phrase("topic"), phrase("gloss")))
        )
        .filter(F.col("spelling") != "")
        .groupBy("spelling")
        .agg(F.min_by("topic", "topic_id").alias("respelled"))
    )
    classified = with_dictionary_topic(unmatched, vocabulary, settings).withColumn(
        "spelling", phrase("old_topic")
    )
    repair_method = (
        F.when(F.col("respelled").isNotNull(), "spelling")
        .when(F.col("hits") > 0, "dictionary")
        .otherwise(UNCLASSIFIED)
    )
    return (
        skew_join(classified, spelling_lookup, ["spelling"], "left")
        .withColumns(
            {"topic": F.coalesce("respelled", "topic"), "repair": repair_method}
        )
        .drop("spelling", "respelled", "topic_id", "hits")
    )
