"""A blocked Bloom filter of loaded URLs, stored as a table so that it can exceed a single machine's memory.

All bits for a URL are in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building therefore takes one aggregation and probing one join, at about three bytes per URL.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join

# These two values give a false positive rate of about 0.2%.
URLS_PER_WORD = 3
BITS_PER_URL = 7


def build_url_bloom_filter(articles: DataFrame) -> DataFrame:
    """Build the filter with one row per non-zero word: ``word_no``, ``bits`` and the total number of ``words``."""
    urls = articles.select("url").filter(F.col("url") != "")
    num_words = urls.agg(F.approx_count_distinct("url")).first()[0] // URLS_PER_WORD + 1
    return (
        urls.withColumn("words", F.lit(num_words).cast("long"))
        .groupBy("words", _word_index().alias("word_no"))
        .agg(F.bit_or(_bit_mask()).alias("bits"))
    )


def with_maybe_seen(articles: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_seen`` column. There are no false negatives, so false means that the URL is definitely new."""
    with_size = articles.withColumn(
        "words", bloom_filter.select("words").limit(1).scalar()
    )
    probes = skew_join(
        with_size.withColumn("word_no", _word_index()),
        bloom_filter.drop("words"),
        ["word_no"],
        "left",
    )
    return probes.select(
        *articles.columns,
        F.col("bits")
        .bitwiseAND(_bit_mask())
        .eqNullSafe(_bit_mask())
        .alias("maybe_seen")
    )


def _word_index() -> Column:
    return F.pmod(F.xxhash64("url"), "words")


def _bit_mask() -> Column:
    url_hash = F.xxhash64(F.lit("bits"), "url")
    positions = (
        F.shiftright(url_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_URL)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
