import random

import numpy as np
import pytest
import xxhash

from newsloom.llm.gray_index import build_index, gray_rank
from newsloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    lowercase_words,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, collect_sorted_rows


def fingerprint(text):
    words = lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        (2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes))
        << bit
        for bit in range(64)
    )
    return int(np.uint64(bits).view(np.int64))


def find_pairs_within_distance(fingerprints, max_distance=3):
    unsigned = np.array(fingerprints).view(np.uint64)
    within_distance = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return [(a, b) for a, b in np.argwhere(within_distance).tolist() if a > b]


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def generate_clustered_fingerprints(seed):
    """Generate fingerprints forming one dense cluster, several small clusters and isolated outliers."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64)] * 500 + [
        rng.getrandbits(64) for _ in range(30)
    ] * 10
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres
    }
    return np.array(
        [*clustered, *(rng.getrandbits(64) for _ in range(300)), 0, 2**64 - 1],
        np.uint64,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    originals = [generate_prose(rng, 400) for _ in range(8)]
    texts = [
        *originals,
        *(f"{text.upper()} {i}" for text in originals[:4] for i in range(6)),
        *originals[:1] * 20,
    ]
    rows = [{"doc_id": 500 - i, "text": text} for i, text in enumerate(texts)]
    return [*edge_case_rows(), *rows, {"doc_id": None, "text": "alone"}]


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(0, 1 << 64, 100, dtype=np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_each_same_shard_pair_within_distance_once(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    index = build_index(fingerprints, np.array([0, 1, 3, 40, len(fingerprints)]))
    actual_pairs = sorted(
        pair
        for endpoints in index.links(distance)
        for pair in zip(*endpoints.tolist(), strict=True)
    )
    assert actual_pairs == [
        (a, b)
        for a, b in find_pairs_within_distance(index.fingerprints, distance)
        if index.shards[a] == index.shards[b]
    ]


def test_splitting_oversized_shards_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(1).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = connected_components(
        fingerprints,
        [
            (fingerprints[a], fingerprints[b])
            for a, b in find_pairs_within_distance(fingerprints)
        ],
    )
    assert (
        connected_components(
            fingerprints,
            collect_sorted_rows(
                build_fingerprint_edges(fingerprints_df, max_distance=3, shard_size=150)
            ),
        )
        == expected
    )


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    fingerprints = [fingerprint(row["text"]) for row in corpus]
    expected = []
    groups = connected_components(
        range(len(corpus)), find_pairs_within_distance(fingerprints)
    )
    assert len(groups) < len(set(fingerprints))
    for group in groups:
        min_doc_id = min(
            (corpus[i]["doc_id"] for i in group if corpus[i]["doc_id"] is not None),
            default=None,
        )
        expected += [(corpus[i]["doc_id"], fingerprints[i], min_doc_id) for i in group]
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, corpus), ["fingerprint", "node"])
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, corpus, unhelpful
):
    docs = with_conflicting_columns(
        documents(spark, corpus), ["fingerprint", "identity", "rank_no"]
    )
    deduplicated_df = drop_near_duplicates(docs)
    groups = connected_components(
        range(len(corpus)),
        find_pairs_within_distance([fingerprint(row["text"]) for row in corpus]),
    )
    assert deduplicated_df.columns == docs.columns
    assert "Exchange" not in get_executed_plan(deduplicated_df).split("Window")[0]
    doc_ids_per_group = (
        {corpus[i]["doc_id"] for i in group} - {None} for group in groups
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(min(doc_ids, default=None),) for doc_ids in doc_ids_per_group],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
