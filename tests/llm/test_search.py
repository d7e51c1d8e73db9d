import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsloom.llm.mtree import NO_CHILD, MTree, bulk_load
from newsloom.llm.search import build_index, quantize, search_top_k
from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_sorted_rows


def brute_force(vectors, query_ids, k):
    matches = []
    for query_id in query_ids:
        candidates = [
            (
                -sum(a * b for a, b in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("page_size", [2, 7, 64])
def test_mtree_search_is_exact_with_ties_duplicates_and_varying_norms(page_size):
    rng = np.random.default_rng(page_size)
    vectors = rng.integers(-3, 4, (300, 3)) * rng.integers(0, 4, (300, 1))
    vectors[::3] = vectors[0]
    tree = MTree(bulk_load(np.arange(300), vectors, page_size))
    for query_id, rank, vec_id, score in brute_force(
        dict(enumerate(vectors.tolist())), range(40), 5
    ):
        matches = tree.search(vectors[query_id], 5, query_id)
        assert (matches.ids[rank - 1], matches.scores[rank - 1]) == (vec_id, score)


def test_mtree_respects_page_size_and_prunes_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.normal(size=(40, 16)), 100, axis=0)
        + rng.normal(size=(4000, 16)) / 20
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = bulk_load(np.arange(4000), vectors, 48)
    assert np.bincount(entries.page).max() <= 48
    assert sorted(entries.vec_id[entries.child == NO_CHILD]) == list(range(4000))
    for query in vectors[::400]:
        matches = MTree(entries).search(query, 5)
        assert matches.ids.tolist() == np.argsort(-(vectors @ query))[:5].tolist()
        assert matches.products_computed < 400


def test_sharded_block_search_matches_brute_force_and_skips_invalid_rows(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(2).uniform(-0.02, 0.02, (90, 4)).tolist())
    )
    valid_vectors |= {90: [], 91: [0.5], 92: [0.1] * 6} | dict.fromkeys(
        range(93, 130), valid_vectors[0]
    )
    invalid_rows = [
        (200, None),
        (210, [None]),
        (220, [math.nan]),
        (230, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows],
        "vec_id long, embedding array<double>",
    )
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantize(F.col("embedding"), 256)),
        ["score", "shard", "rank"],
    )
    index = build_index(vectors_df, shard_size=40, page_size=4)
    matches_df = search_top_k(
        index, vectors_df.filter("vec_id % 10 < 3"), 5, block_size=16
    )
    quantized_vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_rows(matches_df) == brute_force(
        quantized_vectors, [vec_id for vec_id in valid_vectors if vec_id % 10 < 3], 5
    )


def test_few_or_no_candidates(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5]), (2, [-2.0])], "vec_id long, vector array<float>"
    )
    assert collect_sorted_rows(
        search_top_k(build_index(vectors_df), vectors_df, 5)
    ) == [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]
    assert search_top_k(build_index(vectors_df.limit(0)), vectors_df, 5).isEmpty()
    assert search_top_k(build_index(vectors_df), vectors_df.limit(0), 5).isEmpty()
