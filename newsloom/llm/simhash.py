"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies need only one entry. They are then partitioned into bounded-size
shards such that every pair within the distance threshold shares a shard. Tasks search their shards with a Gray-order
index and emit one edge per fingerprint rather than all pairs. Connected components then merges groups across shards.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.graphs.components import (
    connected_components,
    local_component_roots,
    with_component,
)
from newsloom.llm import batches
from newsloom.llm.columns import (
    ascii_lower,
    let,
    pack,
    map_sliding_windows,
    unpack,
    sanitized_text,
    split_words,
)
from newsloom.llm.gray_index import build_index
from newsloom.operators.joins import skew_join
from newsloom.operators.ranking import first_per_group
from newsloom.session import spool

_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Results are exact for any ``shard_size``. Null texts and texts with no words get
    fingerprint 0 and are matched normally. Rows with a null id are also matched, but ``component_id`` is null only if
    every id in the group is null. Rows that share an id are connected only through their texts.
    """
    fingerprints = spool(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    groups = _group_fingerprints(fingerprints, "doc_id", max_distance, shard_size)
    min_ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    component_ids = skew_join(groups, min_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row hashes.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = spool(
        with_fingerprint(
            docs.select(row_key.alias("identity"), "text"), shingle_words
        ).drop("text")
    )
    groups = _group_fingerprints(fingerprints, "identity", max_distance, shard_size)
    # A string join key needs no cast, so the join reuses the existing partitioning and texts are shuffled only once.
    retained_keys = groups.groupBy("group").agg(
        F.to_json(F.min("first")).alias("identity")
    )
    tiebreaker = F.xxhash64(F.col("input").dropFields("text").cast("string"))
    deduplicated = first_per_group(
        pack(docs, identity=F.to_json(row_key)), ["identity"], [tiebreaker]
    )
    return unpack(deduplicated.join(retained_keys, "identity", "left_semi"))


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, whose bits are those set in more than half of the text's XXH64 word shingle hashes.

    Only ASCII letters are lowercased. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        hashes = map_sliding_windows(
            words,
            shingle_words,
            lambda shingle, _: F.xxhash64(F.concat_ws(" ", *shingle)),
        )
        is_short = F.size(words).between(1, shingle_words - 1)
        return F.when(
            is_short, F.array(F.xxhash64(F.array_join(words, " ")))
        ).otherwise(hashes)

    shingle_hashes = let(split_words(ascii_lower(sanitized_text())), hash_shingles)
    return batches.with_computed_columns(
        docs, shingle_hashes, _majority_bits, "fingerprint long", _HASH_BATCH_SIZE
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(node, root)`` edges that give the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    shards = (
        _assign_shards(distinct_fingerprints, max_distance + 1, shard_size)
        .groupBy("mask", "pattern")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return shards.select("members").mapInArrow(
        partial(_spanning_edges, max_distance), "node long, root long"
    )


def _group_fingerprints(
    fingerprints: DataFrame, order_col: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(fingerprint, first, group)`` per distinct fingerprint, where ``first`` is its minimum ``order_col``."""
    distinct_fingerprints = spool(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, shard_size
        )
    )
    return with_component(
        distinct_fingerprints.withColumn("node", F.col("fingerprint")),
        components,
        "group",
    )


def _assign_shards(
    distinct_fingerprints: DataFrame, num_masks: int, shard_size: int
) -> DataFrame:
    """Return ``(mask, pattern, fingerprint)`` rows, where each shard is keyed by a bit mask and the masked value.

    Two fingerprints that differ in fewer than ``num_masks`` bits match under at least one of ``num_masks`` disjoint
    masks. The initial masks are just wide enough for uniformly distributed fingerprints. Oversized shards are split
    again using masks over all bits that vary within the shard, so each iteration removes a fixed fraction of them.
    """

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
        return exploded.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    mask_width = min(
        (2 * distinct_fingerprints.count() // shard_size).bit_length() or 1,
        _FINGERPRINT_BITS // num_masks,
    )
    members = apply_masks(
        distinct_fingerprints,
        _disjoint_masks(
            F.shiftleft(
                F.lit(-1).cast("long"), _FINGERPRINT_BITS - mask_width * num_masks
            ),
            num_masks,
        ),
    )
    finalized_shards = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        shard_stats = members.groupBy("mask", "pattern").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_shards = spool(
            shard_stats.filter(
                (F.col("size") > shard_size) & (F.bit_count("varying") >= num_masks)
            ).drop("size")
        )
        if oversized_shards.isEmpty():
            return reduce(DataFrame.unionByName, finalized_shards, members)
        refined_masks = F.transform(
            _disjoint_masks(F.col("varying"), num_masks),
            lambda submask: submask.bitwiseOR(F.col("mask")),
        )
        splits = oversized_shards.select(
            "mask", "pattern", refined_masks.alias("finer")
        )
        members_with_splits = spool(
            skew_join(members, splits, ["mask", "pattern"], "left")
        )
        finalized_shards.append(
            members_with_splits.filter(F.col("finer").isNull()).drop("finer")
        )
        members = apply_masks(members_with_splits, F.col("finer"))


def _disjoint_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` masks."""
    all_bits = F.expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _majority_bits(hash_lists: pa.Array) -> tuple[np.ndarray]:
    hashes, offsets = batches.flatten_lists(hash_lists)
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for bit in range(_FINGERPRINT_BITS):
        votes = batches.reduce_per_row(hashes >> bit & 1, offsets)
        fingerprints |= (2 * votes > np.diff(offsets)).astype(np.int64) << bit
    return (fingerprints,)


def _spanning_edges(
    max_distance: int, shard_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in shard_batches:
        for shards in batches.iter_slices(batch["members"], 1 << 14):
            fingerprints, offsets = batches.flatten_lists(shards)
            index = build_index(fingerprints.view(np.uint64), offsets)
            roots = np.arange(len(fingerprints))
            for edges in index.links(max_distance):
                edges = roots[edges]
                if (crosses_components := edges[0] != edges[1]).any():
                    roots = local_component_roots(
                        edges[:, crosses_components], len(roots)
                    )[roots]
            nodes = index.fingerprints.view(np.int64)
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, roots, nodes)
            needs_edge = min_nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[needs_edge], "root": min_nodes[roots][needs_edge]}
            )
