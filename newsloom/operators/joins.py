"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, letting Spark split hot keys across tasks.

    No join hint is used, so Spark broadcasts a side only if it is under the session's broadcast threshold. Otherwise
    adaptive query execution splits skewed partitions, but only when both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. Joining to a per-key aggregate, or grouping by
    the key afterwards, silently disables this. The redundant hash key prevents both cases, because no
    other step is partitioned by it; as the leading sort key it also avoids most string comparisons.
    """
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} must have the same type on both sides, or equal values would hash differently"
            )
    key_hash = F.xxhash64(*keys)
    hashed_left = left.withColumn(_KEY_HASH_COLUMN, key_hash)
    hashed_right = right.withColumn(_KEY_HASH_COLUMN, key_hash)
    return hashed_left.join(hashed_right, [_KEY_HASH_COLUMN, *keys], how).drop(
        _KEY_HASH_COLUMN
    )
