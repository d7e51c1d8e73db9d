"""Explode and aggregate the place and entity arrays of articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import distinct_names
from newsloom.operators.joins import skew_join
from newsloom.records import NAME_COLUMNS
from newsloom.session import repartition_by_output_size

NAMES_PER_TILE = 128


def entity_mentions(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per article and distinct non-empty ``entity``, with the given article columns."""
    return articles.select(
        *columns, F.explode(distinct_names("entities")).alias("entity")
    )


def place_mentions(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per article and distinct non-empty ``place``, with the given article columns."""
    return articles.select(
        *columns, F.explode(distinct_names("geolocations")).alias("place")
    )


def listed_names(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per article, ``kind`` (place or entity) and distinct non-empty ``name``."""
    name_arrays = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(column).alias("names"))
            for kind, column in NAME_COLUMNS.items()
        )
    )
    by_kind = articles.select(*columns, F.inline(name_arrays))
    return by_kind.withColumn("name", F.explode(distinct_names("names"))).drop("names")


def sort_names_by_frequency(df: DataFrame, min_lists: int = 1) -> DataFrame:
    """Sort each distinct row's ``names`` by ascending frequency, dropping names in fewer than ``min_lists`` rows."""
    group_keys = [column for column in df.columns if column != "names"]
    mentions = df.select(*group_keys, F.explode("names").alias("name"))
    frequencies = mentions.groupBy("name").count().filter(F.col("count") >= min_lists)
    sorted_names = F.sort_array(F.collect_list(F.struct("count", "name")))["name"]
    return (
        skew_join(mentions, frequencies, ["name"])
        .groupBy(*group_keys)
        .agg(sorted_names.alias("names"))
    )


def count_entity_pairs(
    mentions: DataFrame, tile_names: int = NAMES_PER_TILE
) -> DataFrame:
    """Count the articles in which each entity pair co-occurs as ``together``, with ``entity_a < entity_b``.

    ``mentions`` must have distinct ``(article_id, entity)`` rows, prefiltered by the caller to the relevant
    entities. Each article's entities are split into tiles, and identical tile pairs are aggregated and then
    repartitioned by output size. No tile pair explodes into more than ``tile_names ** 2`` rows, regardless of
    how many entities an article has.
    """
    entity_arrays = mentions.groupBy("article_id").agg(
        F.sort_array(F.collect_list("entity")).alias("names")
    )

    def explode_tile_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("names"), F.lit(tile_names)))

    tile_pairs = (
        entity_arrays.filter(F.size("names") > 1)
        .withColumn("start_a", explode_tile_starts(F.lit(1)))
        .withColumn("start_b", explode_tile_starts(F.col("start_a")))
        .groupBy(
            *(
                F.slice("names", f"start_{side}", tile_names).alias(f"tile_{side}")
                for side in "ab"
            )
        )
        .count()
    )
    return (
        repartition_by_output_size(tile_pairs, F.size("tile_a") * F.size("tile_b"))
        .withColumn("entity_a", F.explode("tile_a"))
        .withColumn("entity_b", F.explode("tile_b"))
        .filter(F.col("entity_a") < F.col("entity_b"))
        .groupBy("entity_a", "entity_b")
        .agg(F.sum("count").alias("together"))
    )
