"""Data quality reports for landed and loaded articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.functions.text import phrase, word_count
from newsloom.operators.cleaning import clean_field
from newsloom.operators.joins import skew_join
from newsloom.operators.names import listed_names
from newsloom.operators.prompts import model_input
from newsloom.operators.taxonomy import with_in_taxonomy
from newsloom.records import PLACEHOLDERS, RAW_FIELDS
from newsloom.session import checkpoint
from newsloom.settings import DEFAULTS, Settings


def cleaning_impact(articles: DataFrame) -> DataFrame:
    """Count landed articles by cleaned source, field and the effect cleaning has on that field."""

    def classify_effect(field: str) -> Column:
        return (
            F.when(F.col("url").isNull(), "dropped")
            .when(
                F.col(field).isNull(),
                "filled" if field in PLACEHOLDERS else "still_null",
            )
            .when(F.trim(field) == "", "empty")
            .when(F.col(field).startswith(" ") | F.col(field).endswith(" "), "trimmed")
            .otherwise("unchanged")
        )

    effects = F.array(
        *(
            F.struct(F.lit(c).alias("field_name"), classify_effect(c).alias("effect"))
            for c in RAW_FIELDS
        )
    )
    return (
        articles.select(clean_field("source").alias("source"), F.inline(effects))
        .groupBy("source", "field_name", "effect")
        .agg(F.count("*").alias("articles"))
    )


def audit_warehouse(articles: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Count each source's loaded articles with placeholders, empty fields, incorrect word counts or suspect labels."""
    quality_checks = {
        "placeholders": (F.col("title") == PLACEHOLDERS["title"])
        | (F.col("content") == PLACEHOLDERS["content"]),
        "empty_content": F.col("content") == "",
        "empty_url": F.col("url") == "",
        "wrong_word_count": F.col("word_count") != word_count("content"),
        "off_taxonomy": ~F.col("in_taxonomy"),
        "null_entities": F.col("entities").isNull(),
    }
    url = F.nullif("url", F.lit(""))
    return (
        with_in_taxonomy(articles, topic_labels)
        .groupBy("source")
        .agg(
            F.count("*").alias("articles"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
            (F.count(url) - F.count_distinct(url)).alias("repeated_urls"),
        )
    )


def control_totals(articles: DataFrame) -> DataFrame:
    """Compute control totals per ``day`` and source so downstream consumers can verify that an export is complete."""
    text_bytes = sum(
        F.octet_length(name).cast("long") for name in (*RAW_FIELDS, "topic")
    )
    name_count = sum(
        F.coalesce(F.array_size(name), F.lit(0))
        for name in ("geolocations", "entities")
    )
    return articles.groupBy("day", "source").agg(
        F.count("*").alias("articles"),
        F.sum("word_count").alias("words"),
        F.sum(text_bytes).alias("text_bytes"),
        F.sum(name_count).alias("listed_names"),
        F.count_if(F.col("entities").isNull()).alias("null_entities"),
    )


def stage_outcomes(loaded: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count each source's loaded and rejected ``records`` by pipeline stage and rejection reason."""
    outcomes = loaded.selectExpr(
        "source", "'load' AS stage", "'loaded' AS outcome"
    ).unionByName(rejects.selectExpr("source", "stage", "reason AS outcome"))
    counts = outcomes.groupBy("source", "stage", "outcome").agg(
        F.count("*").alias("records")
    )
    return counts.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy("source"))
    )


def ungrounded_names(articles: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return names extracted by the model that do not appear in its input text after normalization.

    Uses substring matching because Arabic attaches prepositions and conjunctions as prefixes.
    """
    normalized = articles.withColumn(
        "text", once(phrase(model_input("content", settings)))
    )
    return (
        listed_names(normalized, "article_id", "text")
        .filter(~F.col("text").contains(phrase("name")))
        .select("article_id", "kind", F.col("name").alias("listed_name"))
    )


def spelling_variants(articles: DataFrame) -> DataFrame:
    """Map each stored name to its ``preferred`` spelling, the most frequent one with the same normalized form."""
    spellings = checkpoint(
        listed_names(articles)
        .groupBy("kind", F.col("name").alias("spelling"))
        .agg(F.count("*").alias("articles"))
        .withColumn("folded", once(phrase("spelling")))
        .filter(F.col("folded") != "")
    )
    preferred = spellings.groupBy("kind", "folded").agg(
        F.min_by("spelling", F.struct(-F.col("articles"), "spelling")).alias(
            "preferred"
        )
    )
    return skew_join(spellings, preferred, ["kind", "folded"]).select(
        "kind", "spelling", "folded", "articles", "preferred"
    )
