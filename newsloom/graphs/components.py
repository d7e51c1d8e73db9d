"""Connected components in a logarithmic number of iterations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating large-star and
small-star steps redirect every edge towards the smallest node until each component is a star. Between
iterations, each task also resolves components within its partition, which removes most edges early. A component
is never collected in one place, and a high-degree node's edges are split like those of any other skewed key.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.session import spool

# Number of Arrow batches of edges that a task resolves at once, which bounds its memory use.
_BATCHES_PER_CHUNK = 400


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges given as two bigint columns. ``root`` is the component's smallest node.

    Roots have no row of their own, so a node that is missing from the result is its own root.
    """
    parents_df = _resolve_local_components(
        edges_df.toDF("node", "root").filter(F.col("node") != F.col("root"))
    )
    while not _is_star_forest(parents_df):
        parents_df = _resolve_local_components(
            _small_star(spool(_large_star(parents_df)))
        )
    return parents_df


def with_component(
    df: DataFrame, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Replace the ``node`` column with ``output_col``, which holds the root of the node's component."""
    joined_df = skew_join(df, components_df, ["node"], "left")
    return joined_df.withColumn(output_col, F.coalesce("root", "node")).drop(
        "node", "root"
    )


def local_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory. ``edges`` has shape ``(2, num_edges)``."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return skew_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_join(edges_df, min_neighbours_df, ["node"])
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with one outgoing edge and no incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, upwards, from_below)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg((F.sum("upwards") + F.max("from_below")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _resolve_local_components(edges_df: DataFrame) -> DataFrame:
    return spool(
        edges_df.hint("rebalance", "root").mapInArrow(
            _resolve_batches, "node bigint, root bigint"
        )
    )


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        roots = nodes[local_component_roots(endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
