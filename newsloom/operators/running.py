"""Skew-resistant running aggregates and previous-row (lag) lookups.

A window partitioned by the group key would sort all rows of a hot key in a single task. Instead, rows are
range-partitioned by (keys, sort columns) into evenly sized slices. Each slice is scanned independently,
starting from a seed row that aggregates the group's earlier slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import checkpoint

_SLICE = "_slice"
_SEED = "_seed"

# An aggregate function that can merge its own partial results (max, min or sum), and its input expression.
Measure = tuple[Callable[[str], Column], Column]


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows for :func:`with_running_aggregates`, checkpointing because the boundaries are sampled."""
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def with_running_aggregates(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add each measure aggregated over all preceding rows in the group; null for the group's first row.

    To get the previous row, take the max of a struct that starts with the ``order_by`` columns. The result
    keeps its slice ids, so it can be filtered and passed in again.
    """

    def aggregate_preceding(
        *partition_cols: str, sort_cols: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()
        }

    with_measures = partitioned.withColumns(
        {name: value for name, (_, value) in measures.items()}
    )
    seeds = (
        with_measures.groupBy(_SLICE, *keys)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .withColumns(
            {_SEED: F.row_number().over(Window.partitionBy(*keys).orderBy(_SLICE)) > 1}
            | aggregate_preceding(*keys, sort_cols=[_SLICE])
        )
        .filter(_SEED)
    )
    return (
        with_measures.withColumn(_SEED, F.lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(_SLICE, *keys, sort_cols=[F.desc(_SEED), *order_by])
        )
        .filter(~F.col(_SEED))
        .drop(_SEED)
    )
