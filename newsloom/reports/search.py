"""Ranked full-text search with BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.functions.text import tokens
from newsloom.operators.joins import skew_join
from newsloom.operators.ranking import top_per_group
from newsloom.session import checkpoint, spool

SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Sentinel appended to every article so the same pass also computes corpus statistics. Real tokens are never empty.
_ALL_ARTICLES_TOKEN = ""


def search(
    articles: DataFrame, query_terms: DataFrame, query_key: str, top_k: int = 20
) -> DataFrame:
    """Return the top articles per query, scored on full content. Queries are distinct ``(query_key, token)`` rows."""
    postings = checkpoint(_postings(articles, query_terms))
    per_token = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.avg("length").alias("mean_length")
    )
    token_stats = spool(per_token)
    corpus_stats = token_stats.filter(F.col("token") == _ALL_ARTICLES_TOKEN)
    corpus_size, mean_length = (
        corpus_stats.select(name).scalar() for name in ("holders", "mean_length")
    )

    idf = F.log(1 + (corpus_size - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = query_terms.join(token_stats, "token").select(
        query_key, "token", idf.alias("rarity"), mean_length.alias("mean_length")
    )
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    )
    term_score = (
        F.col("rarity")
        * (SATURATION + 1)
        * F.col("frequency")
        / (F.col("frequency") + length_norm)
    )
    matches = skew_join(postings, weights, ["token"])
    scores = matches.groupBy(query_key, "article_id").agg(
        F.sum(term_score).alias("score")
    )
    # Floating-point sums depend on row order. Round the scores so that this noise does not break ties.
    top_articles = top_per_group(
        scores, [query_key], [F.round("score", 9).desc(), "article_id"], top_k
    )
    return top_articles.select(query_key, "rank_no", "article_id", "score")


def _postings(articles: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each query token per article, with the article's ``length`` in tokens."""
    sentinel = articles.sparkSession.range(1).select(
        F.lit(_ALL_ARTICLES_TOKEN).alias("token")
    )
    occurrences = articles.withColumn("tokens", once(tokens("content"))).select(
        "article_id",
        F.size("tokens").alias("length"),
        F.explode(F.array_append("tokens", _ALL_ARTICLES_TOKEN)).alias("token"),
    )
    matches = skew_join(
        occurrences,
        query_terms.select("token").unionByName(sentinel),
        ["token"],
        "left_semi",
    )
    return matches.groupBy("article_id", "length", "token").agg(
        F.count("*").alias("frequency")
    )
