"""Exact top-k inner product search over a materialized, sharded M-tree index.

Vectors are hash-partitioned into shards, with one tree per shard. The hash includes the id, so duplicate vectors cause
no skew. Queries are partitioned into blocks. Each task searches one tree for one block, which bounds its memory
regardless of the input data, and emits at most ``k`` matches per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from newsloom.llm import batches
from newsloom.llm.mtree import TreeEntries, MTree, bulk_load
from newsloom.operators.ranking import top_per_group
from newsloom.session import spool


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any component is null or non-finite."""
    return F.when(
        _is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def build_index(
    vectors: DataFrame, shard_size: int = 8192, page_size: int = 512
) -> DataFrame:
    """Build one M-tree per ``shard`` from ``(vec_id, vector)`` rows and return the materialized tree entries.

    Integer vectors are scored as 64-bit integers and all others as doubles. Shorter vectors are zero-padded. Rows with
    a null id, a null vector, or a null or non-finite component are dropped, and identical rows are deduplicated.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    valid_vectors = _select_valid_vectors(vectors, _element_type(vectors))
    sharded = valid_vectors.withColumn(
        "shard", _hash_bucket(math.ceil(valid_vectors.count() / shard_size))
    ).distinct()

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        entries = bulk_load(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_size
        )
        num_entries, dim = entries.vector.shape
        vector_lists = batches.as_lists(
            entries.vector.ravel(), np.arange(num_entries + 1) * dim
        )
        return pa.table(
            {
                "shard": pa.repeat(key[0], num_entries),
                **entries._replace(vector=vector_lists)._asdict(),
            }
        )

    schema = "shard long, page long, child long, radius double, parent_distance double, vec_id long, vector array<{}>"
    return spool(
        sharded.groupBy("shard").applyInArrow(
            build_tree, schema.format(_element_type(vectors))
        )
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_size: int = 512,
) -> DataFrame:
    """Return the top ``k`` matches for each ``(vec_id, vector)`` query as ``(query_id, rank, vec_id, score)``.

    Ties are broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns all of them. Invalid
    queries are dropped as in :func:`build_index`; queries that share an id are deduplicated by keeping the vector
    that sorts first.
    """
    element_type = _element_type(index)
    valid_queries = spool(
        _select_valid_vectors(queries, element_type)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(valid_queries.count() / block_size), 1)

    def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
        if not entries.num_rows or not block.num_rows:
            score_type = pa.int64() if element_type == "long" else pa.float64()
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            ).empty_table()
        entries = entries.sort_by("page")
        vectors = _to_matrix(entries["vector"])
        query_ids = block["vec_id"].to_numpy()
        tree = MTree(
            TreeEntries(
                *(entries[name].to_numpy() for name in TreeEntries._fields[:-1]),
                vectors,
            )
        )
        results = [
            tree.search(query, k, query_id if exclude_own_id else None)
            for query_id, query in zip(
                query_ids, _to_matrix(block["vector"], vectors.shape[1]), strict=True
            )
        ]
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, [len(matches.ids) for matches in results]
                ),
                "vec_id": np.concatenate([matches.ids for matches in results]),
                "score": np.concatenate([matches.scores for matches in results]),
            }
        )

    trees = index.withColumn("block", _explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    query_blocks = valid_queries.withColumn(
        "block", _hash_bucket(num_blocks)
    ).withColumn("shard", _explode_range(num_shards))
    candidates = trees.cogroup(query_blocks.groupBy("shard", "block")).applyInArrow(
        search_shard, f"query_id long, vec_id long, score {element_type}"
    )
    top_matches = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_matches.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & _is_finite(F.col("vector"))
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )


def _is_finite(vector: Column) -> Column:
    # Spark orders NaN above infinity, so it fails this comparison too.
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _element_type(vectors: DataFrame) -> str:
    return (
        "long"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(num_buckets, 1)))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim`` (default: the longest vector's length)."""
    values, offsets = batches.flatten_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), dim or 0)), values.dtype)
    matrix[batches.row_indices(offsets), batches.ranges(0, lengths)] = values
    return matrix[:, :dim]
