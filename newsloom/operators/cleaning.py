"""Clean raw articles into processed articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import word_count
from newsloom.records import PLACEHOLDERS, RAW_FIELDS


def clean_field(field: str) -> Column:
    """Replace null with the field's placeholder, if it has one, and trim spaces. Other whitespace is preserved."""
    return F.trim(
        F.coalesce(field, F.lit(PLACEHOLDERS[field]))
        if field in PLACEHOLDERS
        else field
    )


def with_cleaned_fields(articles: DataFrame) -> DataFrame:
    """Clean the six raw fields and add ``word_count`` and ``processed``. Idempotent."""
    return articles.withColumns(
        {field: clean_field(field) for field in RAW_FIELDS}
    ).withColumns({"word_count": word_count("content"), "processed": F.lit(True)})


def clean(articles: DataFrame) -> DataFrame:
    """Drop articles with a null URL and clean the rest. Articles with an empty URL are kept."""
    return with_cleaned_fields(articles.filter(F.col("url").isNotNull()))


def with_empty_url_key(articles: DataFrame) -> DataFrame:
    """Add ``solo_id``, so that grouping by it and ``url`` never merges articles with an empty URL."""
    return articles.withColumn(
        "solo_id", F.when(F.col("url") == "", F.col("article_id"))
    )
