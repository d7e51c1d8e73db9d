"""Set similarity join for articles from different sources that mention nearly the same places and entities.

Candidates come from prefix signatures (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). With names
sorted by ascending frequency, the first two names shared by similar sets fall in both prefixes, so only sets
that share such a pair are compared. Frequent names alone therefore generate no candidates, unlike MinHash on
sets this small, and there are no false negatives. Identical sets are deduplicated before comparison.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest, distinct_names
from newsloom.operators.joins import skew_join
from newsloom.operators.names import sort_names_by_frequency
from newsloom.session import spool, repartition_by_output_size

MIN_NAMES = 3
MIN_SIMILARITY = Fraction(7, 10)

# Larger sets would generate too many prefix pairs, so they use single-name signatures instead.
_MAX_NAMES_FOR_PAIRS = 40
_TILE_ARTICLES = 512


def related_articles(
    articles: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return ``(article_a, article_b, similarity)`` where the names' Jaccard similarity is >= ``min_similarity``."""
    names = F.sort_array(
        F.array_union(distinct_names("geolocations"), distinct_names("entities"))
    )
    article_sets = spool(
        articles.select("article_id", "source", names.alias("names"))
        .filter(F.size("names") >= MIN_NAMES)
        .withColumn("set_id", digest(F.to_json("names")))
    )
    only_source = F.when(F.min("source") == F.max("source"), F.min("source")).alias(
        "only_source"
    )
    sets = spool(
        sort_names_by_frequency(
            article_sets.groupBy("set_id", "names").agg(only_source)
        )
    )
    self_pairs = sets.filter(F.isnull("only_source")).selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )
    return _expand_to_article_pairs(
        _find_similar_sets(sets, min_similarity).unionByName(self_pairs),
        article_sets.drop("names"),
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    pairs = _generate_candidate_pairs(sets, threshold)
    for side in "ab":
        pairs = skew_join(
            pairs,
            sets.select("set_id", "names").toDF(f"set_{side}", f"names_{side}"),
            [f"set_{side}"],
        )
    intersection_size = F.size(F.array_intersect("names_a", "names_b"))
    union_size = F.size("names_a") + F.size("names_b") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "set_a", "set_b", (intersection_size / union_size).alias("similarity")
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct pairs of sets that share a signature, with the smaller set as ``set_a``.

    The overlap is a larger fraction of the smaller set, so that set needs fewer signatures.
    Sources are joined before sets, so large groups of near-duplicates within one source are never paired.
    """
    smaller = _signatures(
        sets, "a", 2 * threshold / (1 + threshold), pairs_up_to=_MAX_NAMES_FOR_PAIRS
    )
    larger = _signatures(
        sets, "b", threshold, pairs_up_to=int(_MAX_NAMES_FOR_PAIRS / threshold)
    )
    return (
        skew_join(
            larger, smaller.select("signature", "source_a").distinct(), ["signature"]
        )
        .filter("source_a != source_b OR size(source_a) = 0")
        .transform(skew_join, smaller, ["signature", "source_a"])
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(f"size_a * {threshold.denominator} >= size_b * {threshold.numerator}")
        .select("set_a", "set_b")
        .distinct()
    )


def _signatures(
    sets: DataFrame, side: str, min_overlap_ratio: Fraction, pairs_up_to: int
) -> DataFrame:
    """Generate prefix signatures that match a set to every set sharing at least ``min_overlap_ratio`` of its names."""
    prefix_ratio = 1 - min_overlap_ratio
    prefix_length = F.expr(
        f"int(size(names) * {prefix_ratio.numerator} div {prefix_ratio.denominator}) + 1"
    )
    prefix_names = sets.select(
        "*", F.posexplode(F.slice("names", 1, prefix_length)).alias("position", "first")
    )
    following_names = F.slice(
        "names", F.col("position") + 2, prefix_length - F.col("position")
    )
    name_pairs = prefix_names.filter(F.size("names") <= pairs_up_to).withColumn(
        "second", F.explode(following_names)
    )
    single_names = prefix_names.filter(F.size("names") > _MAX_NAMES_FOR_PAIRS)
    return name_pairs.unionByName(single_names, allowMissingColumns=True).selectExpr(
        "xxhash64(first, second) AS signature",
        f"set_id AS set_{side}",
        f"size(names) AS size_{side}",
        f"if(only_source IS NULL, array(), array(only_source)) AS source_{side}",
    )


def _expand_to_article_pairs(set_pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Explode set pairs into article pairs.

    Each set's articles are grouped by source into bounded-size tiles. This avoids pairing duplicates within one
    source and distributes the output of a heavily duplicated set across many tasks.
    """
    keys = ["set_id", "source"]
    hot_keys = (
        articles.groupBy(*keys)
        .agg(F.ceil(F.count("*") / _TILE_ARTICLES).alias("tiles"))
        .filter("tiles > 1")
    )
    tiles = spool(
        skew_join(articles, hot_keys, keys, "left")
        .groupBy(*keys, F.pmod(F.xxhash64("article_id"), "tiles"))
        .agg(F.collect_list("article_id").alias("ids"))
        .select(*keys, "ids")
    )
    for side in "ab":
        set_pairs = skew_join(
            set_pairs,
            tiles.toDF(f"set_{side}", f"source_{side}", f"ids_{side}"),
            [f"set_{side}"],
        )
    cross_source_pairs = set_pairs.filter(
        "if(set_a = set_b, source_a < source_b, source_a != source_b)"
    )
    return (
        repartition_by_output_size(
            cross_source_pairs.select("ids_a", "ids_b", "similarity"),
            F.size("ids_a") * F.size("ids_b"),
        )
        .withColumn("one", F.explode("ids_a"))
        .withColumn("other", F.explode("ids_b"))
        .selectExpr(
            "least(one, other) AS article_a",
            "greatest(one, other) AS article_b",
            "similarity",
        )
    )
