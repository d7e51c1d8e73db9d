"""Dictionary-based labelling from tables of topic terms and of place and entity names.

Both tables are combined into one dictionary of token phrases, which is joined to the phrases in the texts and can be
any size. Article bodies are never shuffled for matching; only the matches are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.functions.text import tokens
from newsloom.operators.joins import skew_join
from newsloom.operators.prompts import model_input
from newsloom.records import NAME_COLUMNS, UNCLASSIFIED
from newsloom.settings import DEFAULTS, Settings

TOPIC_KIND = "topic"

# First tokens of terms are hashed into this many buckets, which bounds the broadcast table for any dictionary size.
_START_BUCKETS = 1 << 18


def build_topic_vocabulary(
    topic_terms: DataFrame, topic_labels: DataFrame
) -> DataFrame:
    """Return distinct ``(topic_id, topic, token)`` rows for the single-token terms of labelled topics."""
    return (
        topic_terms.withColumn("tokens", once(tokens("term")))
        .filter(F.array_size("tokens") == 1)
        .join(topic_labels, "topic_id")
        .select("topic_id", "topic", F.col("tokens")[0].alias("token"))
        .distinct()
    )


def build_gazetteer(name_terms: DataFrame) -> DataFrame:
    """Return distinct ``(phrase, length, kind, name)`` rows for the terms that have at least one token."""
    return (
        name_terms.filter(F.col("kind").isin(*NAME_COLUMNS))
        .withColumn("tokens", once(tokens("term")))
        .filter(F.array_size("tokens") > 0)
        .select(
            F.array_join("tokens", " ").alias("phrase"),
            F.array_size("tokens").alias("length"),
            "kind",
            F.col("full_name").alias("name"),
        )
        .distinct()
    )


def find_phrases(
    articles: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all matches, including nested and overlapping ones: ``article_id``, ``start`` token index and the entry.

    A candidate phrase is built only where a term of that length could begin with the current token.
    """

    def hash_bucket(token: Column) -> Column:
        return F.pmod(F.xxhash64(token), F.lit(_START_BUCKETS)).alias("bucket")

    lengths_by_bucket = dictionary.groupBy(
        hash_bucket(F.substring_index("phrase", " ", 1))
    ).agg(F.collect_set("length").alias("lengths"))
    candidates = (
        articles.select(
            "article_id", once(tokens(model_input("content", settings))).alias("tokens")
        )
        .select("*", F.posexplode("tokens").alias("start", "token"))
        .select("*", hash_bucket(F.col("token")))
        .join(F.broadcast(lengths_by_bucket), "bucket")
        .select("article_id", "tokens", "start", F.explode("lengths").alias("length"))
        .withColumn(
            "phrase",
            once(F.array_join(F.slice("tokens", F.col("start") + 1, "length"), " ")),
        )
        .drop("tokens")
    )
    return skew_join(candidates, dictionary, ["phrase", "length"])


def count_topic_hits(
    articles: DataFrame, vocabulary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``(article_id, topic_id, topic, hits)`` for each topic whose terms occur in the article."""
    occurrences = articles.select(
        "article_id", F.explode(tokens(model_input("content", settings))).alias("token")
    )
    hits = skew_join(occurrences, vocabulary, ["token"])
    return hits.groupBy("article_id", "topic_id", "topic").agg(
        F.count("*").cast("int").alias("hits")
    )


def with_dictionary_topic(
    articles: DataFrame, vocabulary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``topic_id``, ``topic`` and ``hits`` for the topic with the most hits, breaking ties by lowest id."""
    top_topics = (
        count_topic_hits(articles, vocabulary, settings)
        .groupBy("article_id")
        .agg(
            F.min_by(
                F.struct("topic_id", "topic", "hits"),
                F.struct(-F.col("hits"), "topic_id"),
            ).alias("best")
        )
        .select("article_id", "best.*")
    )
    return articles.join(top_topics, "article_id", "left").fillna(
        {"topic": UNCLASSIFIED, "hits": 0}
    )


def count_name_mentions(
    articles: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``first_token`` and ``mentions`` per article, ``kind`` and ``name`` from :func:`build_gazetteer`.

    Mentions are deduplicated by end position, so a full name and its last word as an alias count once.
    """
    end_positions = F.collect_set(F.col("start") + F.col("length"))
    matches = find_phrases(articles, gazetteer, settings).groupBy(
        "article_id", "kind", "name"
    )
    return matches.agg(
        F.min("start").alias("first_token"), F.size(end_positions).alias("mentions")
    )


def with_dictionary_names(
    articles: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``geolocations`` and ``entities``: distinct names from :func:`build_gazetteer`, ordered by first mention."""
    name_lists = (
        find_phrases(articles, gazetteer, settings)
        .groupBy("article_id")
        .agg(*_name_list_columns())
    )
    return _fill_null_name_lists(articles.join(name_lists, "article_id", "left"))


def with_dictionary_labels(
    articles: DataFrame,
    vocabulary: DataFrame,
    gazetteer: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``topic``, ``geolocations`` and ``entities``, tokenising each text only once."""
    topic_entries = vocabulary.select(
        F.col("token").alias("phrase"),
        F.lit(1).alias("length"),
        F.lit(TOPIC_KIND).alias("kind"),
        F.col("topic").alias("name"),
        "topic_id",
    )
    topic_rank = F.when(
        F.col("kind") == TOPIC_KIND, F.struct(-F.col("hits"), "topic_id")
    )
    labels = (
        find_phrases(
            articles,
            topic_entries.unionByName(gazetteer, allowMissingColumns=True),
            settings,
        )
        .groupBy("article_id", "kind", "name", "topic_id")
        .agg(F.min("start").alias("start"), F.count("*").alias("hits"))
        .groupBy("article_id")
        .agg(F.min_by("name", topic_rank).alias("topic"), *_name_list_columns())
    )
    return _fill_null_name_lists(articles.join(labels, "article_id", "left")).fillna(
        {"topic": UNCLASSIFIED}
    )


def _name_list_columns() -> list[Column]:
    def collect_by_first_mention(kind: str) -> Column:
        matches = F.collect_list(
            F.when(F.col("kind") == kind, F.struct("start", "name"))
        )
        return F.array_distinct(F.sort_array(matches)["name"])

    return [
        collect_by_first_mention(kind).alias(column)
        for kind, column in NAME_COLUMNS.items()
    ]


def _fill_null_name_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: F.coalesce(column, F.array()) for column in NAME_COLUMNS.values()}
    )
