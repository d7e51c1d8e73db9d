import math
import random
from collections import Counter, defaultdict

import pytest

from newsloom.llm.mixing import (
    allocate_capped_targets,
    apply_mix_plan,
    plan_mix,
    assign_cyclic_weights,
    with_copies,
    with_size,
)
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
    words,
)
from tests.support.frames import collect_sorted_rows

RESULT_COLUMNS = ["source_size", "target", "rate", "copies", "taken"]
WEIGHTS = {"hot": 1, "mid": 4, None: 2, "tiny": 5, "blank": 3}


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900 + ["mid"] * 400 + [None] * 300 + ["tiny"] * 5 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        rows[0],
        (None, "mid", 70),
        (2000, "mid", 0),
        (2001, "blank", 0),
        (2002, "hot", 20_000),
    ]
    return (
        spark.createDataFrame(
            rows + edge_cases, "doc_id long, source string, size long"
        )
        .coalesce(2)
        .cache()
    )


@pytest.fixture(scope="module")
def plan(sized):
    return plan_mix(with_conflicting_columns(sized, ["rate", "tilt"]), WEIGHTS)


def test_excess_allocation_is_redistributed_until_no_source_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 9}, 1000, 3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets({"a": 1}, {"a": -1}, 1, 3)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [{"source": name} for name in (None, "b", "😀", "B", "\uffee", "b", "")]
    )
    assert assign_cyclic_weights(docs, (5, 2, 1)) == {
        "": 5,
        "B": 2,
        "b": 1,
        "\uffee": 5,
        "😀": 2,
        None: 1,
    }


def test_rates_use_one_exponential_tilt_per_source_and_copies_meet_targets(sized, plan):
    docs = with_conflicting_columns(sized, ["rate", "tilt", "planned"])
    rows_by_source = defaultdict(list)
    for row in assert_rows_preserved(with_copies(docs, plan), docs, RESULT_COLUMNS):
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        target = rows[0]["target"]
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= 0.02 * target
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if row["size"] and 1e-200 < row["rate"] < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    copies = {
        name: {row["copies"] for row in rows_by_source[name]}
        for name in ("tiny", "unwanted", "blank")
    }
    assert copies == {"tiny": {3}, "unwanted": {0}, "blank": {0}}


def test_mix_replicates_rows_without_shuffle_or_python_udf(spark, sized, plan):
    expected_counts = Counter()
    for doc_id, copies in collect_sorted_rows(
        with_copies(sized, plan), "doc_id", "copies"
    ):
        expected_counts[doc_id,] += copies
    assert (
        Counter(collect_sorted_rows(apply_mix_plan(sized, plan), "doc_id"))
        == expected_counts
    )
    executed_plan = get_executed_plan(
        apply_mix_plan(with_size(documents(spark, ["a"])), plan)
    )
    assert not any(
        node in executed_plan for node in ("hashpartitioning", "Python", "Arrow")
    )


def test_mix_plan_is_independent_of_partitioning(sized, plan):
    assert set(plan_mix(sized.repartition(5), WEIGHTS).sources) == set(plan.sources)


def test_size_equals_word_count_for_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), ["size"])
    assert all(
        row["size"] == len(words(row["text"]))
        for row in assert_rows_preserved(with_size(docs), docs, ["size"])
    )


def test_empty_table(sized):
    assert with_copies(sized.limit(0), plan_mix(sized.limit(0), WEIGHTS)).isEmpty()
