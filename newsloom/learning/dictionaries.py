"""Term tables for the offline labeller, learned from model-labelled articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.functions.text import digest, phrase, tokens
from newsloom.operators.joins import skew_join
from newsloom.operators.names import listed_names
from newsloom.operators.prompts import model_input
from newsloom.operators.ranking import top_per_group
from newsloom.operators.taxonomy import filter_in_taxonomy
from newsloom.settings import DEFAULTS, Settings


def find_discriminative_terms(
    articles: DataFrame,
    topic_labels: DataFrame,
    top_n: int = 50,
    min_articles: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``top_n`` tokens for each topic label, ranked by smoothed odds ratio."""
    labelled = filter_in_taxonomy(articles, topic_labels)
    topic_sizes = labelled.groupBy("topic").agg(F.count("*").alias("topic_size"))
    topic_freq = F.col("articles")
    topic_size = F.col("topic_size")
    rest_freq = F.sum(topic_freq).over(Window.partitionBy("term")) - topic_freq
    rest_size = topic_sizes.agg(F.sum("topic_size")).scalar() - topic_size
    odds_ratio = ((topic_freq + 0.5) * (rest_size - rest_freq + 0.5)) / (
        (topic_size - topic_freq + 0.5) * (rest_freq + 0.5)
    )
    candidates = (
        labelled.select(
            "topic",
            F.explode(F.array_distinct(tokens(model_input("content", settings)))).alias(
                "term"
            ),
        )
        .groupBy("topic", "term")
        .agg(F.count("*").alias("articles"))
        .transform(skew_join, topic_sizes, ["topic"])
        .withColumn("odds_ratio", odds_ratio)
        .filter((topic_freq >= min_articles) & (F.col("odds_ratio") > 1))
    )
    top_terms = top_per_group(
        candidates, ["topic"], [F.desc("odds_ratio"), "term"], top_n
    )
    return top_terms.join(topic_labels, "topic").select(
        "topic_id", "rank_no", "term", "articles", "odds_ratio"
    )


def find_missing_names(
    articles: DataFrame, name_terms: DataFrame, min_sources: int = 2, min_texts: int = 3
) -> DataFrame:
    """Return model-extracted names that are missing from the gazetteer and meet the source and text thresholds.

    Duplicate texts count once. A name's ``kind`` is chosen by majority vote across texts; ties go to ``place``.
    """
    is_place = F.col("kind") == "place"
    place_count = F.col("as_place")
    entity_count = F.col("as_entity")
    return (
        listed_names(articles.withColumn("text", digest("content")), "source", "text")
        .withColumn("term", once(phrase("name")))
        .filter(F.col("term") != "")
        .transform(
            skew_join,
            name_terms.select(phrase("term").alias("term")),
            ["term"],
            "left_anti",
        )
        .groupBy("term")
        .agg(
            F.count_distinct("source").alias("sources"),
            F.count_distinct("text").alias("texts"),
            F.count_distinct(F.when(is_place, F.col("text"))).alias("as_place"),
            F.count_distinct(F.when(~is_place, F.col("text"))).alias("as_entity"),
        )
        .filter((F.col("sources") >= min_sources) & (F.col("texts") >= min_texts))
        .select(
            "term",
            F.when(place_count >= entity_count, "place")
            .otherwise("entity")
            .alias("kind"),
            "sources",
            "texts",
            (F.greatest(place_count, entity_count) / F.col("texts")).alias(
                "kind_share"
            ),
        )
    )


def extend_gazetteer(name_terms: DataFrame, new_names: DataFrame) -> DataFrame:
    """Append the new names to ``name_terms``, using each term as its own ``full_name``."""
    return name_terms.unionByName(
        new_names.select("term", "kind", F.col("term").alias("full_name"))
    )
