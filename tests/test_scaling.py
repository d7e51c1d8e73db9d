"""Tests for the query plan properties required to run at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from newsloom.operators import queries
from newsloom.operators.feeds import validate_items
from newsloom.operators.inference import ModelLabeller
from newsloom.operators.joins import skew_join
from newsloom.operators.names import count_entity_pairs
from newsloom.operators.prompts import prompt_sha256
from newsloom.operators.ranking import latest_article_per_group
from newsloom.operators.replies import parse_replies
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.operators.validation import accepted
from newsloom.plans.consume import Consumer
from newsloom.plans.polls import unfinished_polls
from newsloom.plans.process import processed_records
from newsloom.reports.queries import coverage_rollup, warehouse_quality_audit
from newsloom.session import repartition_by_output_size
from newsloom.sketches.estimates import frequent_entities, length_quantiles
from newsloom.sources.inputs import Inputs
from newsloom.sources.model_service import RecordedModel
from newsloom.sources.warehouse import load_articles, register_warehouse
from newsloom.streaming.runner import run_stream
from tests.support.frames import (
    add_input_file,
    at,
    configured,
    collect_sorted_rows,
    table,
)
from tests.support.replies import make_model_call_row, reply

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_parsing_avoids_shuffles_python_udfs_and_reparsing_in_filters(inputs, plan):
    items_df = validate_items(inputs.read("feed_responses"))
    replies_df = parse_replies(inputs.read("model_responses"))
    for df, filtered_df in (
        (items_df, accepted(items_df).filter("url != ''")),
        (replies_df, replies_df.filter("outcome = 'ok'")),
    ):
        plan_text = plan(filtered_df)
        assert "Exchange" not in plan_text
        assert "Python" not in plan_text
        assert 0 < plan_text.count("from_json") == plan(df).count("from_json") <= 6


def test_processing_decodes_once_without_shuffle_and_pushes_down_topic_filter(
    inputs, plan
):
    plan_text = plan(
        accepted(processed_records(inputs.read("topic_messages"), inputs.registry()))
    )
    assert "Exchange" not in plan_text
    assert plan_text.count("ArrowEvalPython") == 1
    assert "EqualTo(topic_name,news_raw)" in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(spark, inputs, plan):
    assert "PushedFilters: [IsNotNull(url)]" in plan(
        queries.clean_articles(spark, inputs.folder)
    )
    assert "content" not in plan(coverage_rollup(spark, inputs.folder))
    assert "image" not in plan(warehouse_quality_audit(spark, inputs.folder))


def test_latest_article_applies_window_group_limit_before_shuffle(inputs, plan):
    _, before_shuffle = plan(
        latest_article_per_group(inputs.read("warehouse_articles"), ["url"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, hot_rows, plan, how):
    totals_df = hot_rows.groupBy("key").count().filter("key % 2 = 0")
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        skew_join_df, plain_join_df = (
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
            for joined_df in (
                skew_join(hot_rows, totals_df, ["key"], how),
                hot_rows.join(totals_df, "key", how),
            )
        )
        assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())
        assert "skew=true" in plan(skew_join_df)
        assert "skew=true" not in plan(plain_join_df)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_adaptive_execution_is_enabled_in_micro_batches(inputs, store):
    aqe_settings = []

    def record_aqe_setting(batch_df, label):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_stream(
        inputs.stream("topic_labels"), record_aqe_setting, store.progress("probe")
    )
    assert aqe_settings == ["true"]


def test_running_aggregates_split_skewed_group_across_range_partitions(spark, hot_rows):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        partitioned_df = range_partition_rows(hot_rows, ["key"], ["id"])
        aggregated_df = with_running_aggregates(
            partitioned_df,
            ["key"],
            ["id"],
            {"before": (F.sum, F.lit(1)), "last": (F.max, F.col("id"))},
        )
        expected = [(3 * n, n or None, 3 * n - 3 if n else None) for n in range(20_000)]
        assert (
            collect_sorted_rows(aggregated_df.filter("key = 0"), "id", "before", "last")
            == expected
        )
        assert aggregated_df.filter("key != 0 AND before IS NOT NULL").isEmpty()
        assert max(
            collect_sorted_rows(partitioned_df.groupBy("_slice").count(), "count")
        ) < (6_000,)


def test_partition_count_scales_with_output_size(spark):
    tiles_df = spark.range(100)
    partition_counts = [
        repartition_by_output_size(tiles_df, F.lit(num_pairs)).rdd.getNumPartitions()
        for num_pairs in (1, 4_000_000, 12_000_000)
    ]
    assert partition_counts == [1, 100, 300]


@pytest.mark.parametrize("estimate", [length_quantiles, frequent_entities])
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    inputs, plan, estimate
):
    plan_text = plan(estimate(inputs.read("warehouse_articles")))
    assert (
        plan_text.count("Coalesce"),
        plan_text.count("Exchange"),
        plan_text.count("title"),
    ) == (0, 2, 0)


def test_finished_polls_are_filtered_out_before_parsing(spark, inputs, store, plan):
    responses_df = inputs.read("feed_responses")
    with unfinished_polls(responses_df.filter("poll_id % 2 = 0"), store, "job", 30):
        pass
    with unfinished_polls(responses_df, store, "job", 30) as pending:
        assert collect_sorted_rows(pending.responses, "poll_id") == collect_sorted_rows(
            responses_df.filter("poll_id % 2 = 1"), "poll_id"
        )
        _, before_parsing = plan(validate_items(pending.responses)).split("LeftSemi")
        assert "from_json" not in before_parsing
        assert "GreaterThanOrEqual(fetched_at" in before_parsing


def test_call_log_is_semi_joined_before_ranking(inputs, plan):
    calls_df = inputs.read("model_responses")
    (replies_df,) = RecordedModel(calls_df).answer(
        calls_df.select("prompt_sha256").distinct().limit(3)
    )
    after_join, before_join = plan(replies_df).split("LeftSemi")
    assert ("Window" in after_join, "Window" in before_join) == (True, False)


def test_resumed_consumer_pushes_down_offset_bounds_with_many_partitions(
    spark, store, tmp_path, plan
):
    committed_offsets = {
        partition: partition % 3 + 1
        for partition in range(200)
        if partition not in (0, 77)
    }
    positions = [
        (partition, offset) for partition in range(-1, 202) for offset in range(4)
    ]
    base_row = {"group_name": "g", "topic_name": "t"}
    add_input_file(
        tmp_path,
        "topic_messages",
        [base_row | {"partition_no": p, "msg_offset": n} for p, n in positions],
    )
    commits = [
        base_row | {"partition_no": p, "next_offset": n}
        for p, n in committed_offsets.items()
    ]
    consumer = Consumer("g", "t", table(spark, "consumer_offsets", commits), store)
    with patch.object(
        consumer.output, "append", wraps=consumer.output.append
    ) as append_spy:
        consumed_df = consumer.poll(Inputs(spark, str(tmp_path)).read("topic_messages"))
    assert "GreaterThanOrEqual(msg_offset,1)" in plan(append_spy.call_args.args[0])
    assert collect_sorted_rows(consumed_df, "partition_no", "msg_offset") == [
        (p, n) for p, n in positions if n >= committed_offsets.get(p, 0)
    ]


def test_ingest_day_filter_prunes_partitions(spark, store, plan):
    warehouse = store.table("articles")
    for hours in ([0, 23, 24], [], [-1, 30]):
        df = table(
            spark, "raw_articles", [{"ingest_ts": at(hours=hour)} for hour in hours]
        )
        load_articles(warehouse, df.drop("article_id"))
    register_warehouse(warehouse, "articles")
    one_day_df = spark.sql(
        "SELECT ingest_ts FROM articles WHERE ingest_day = DATE '2025-02-04'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ingest_day#\d+ = 2025-02-04", plan(one_day_df)
    )
    assert collect_sorted_rows(one_day_df) == [(at(hours=24),), (at(hours=30),)]


def test_load_writes_one_file_per_small_day_partition_regardless_of_input_partitioning(
    spark, store
):
    warehouse = store.table("articles")
    df = spark.range(120, numPartitions=12).selectExpr(
        "id", "timestamp_seconds(id % 3 * 86400) AS ingest_ts"
    )
    load_articles(warehouse, df)
    assert len(warehouse.read().inputFiles()) == 3
    assert collect_sorted_rows(
        warehouse.read(), "id", "ingest_ts"
    ) == collect_sorted_rows(df)


def test_load_splits_large_day_partition_across_tasks(spark, store, hot_rows):
    warehouse = store.table("articles")
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        load_articles(warehouse, hot_rows.withColumn("ingest_ts", F.lit(at())))
    assert len(warehouse.read().inputFiles()) == 8
    assert warehouse.read().select("article_id").distinct().count() == 60_000


def test_cached_and_new_replies_are_parsed_once_per_run(spark, store):
    # The replies in this test are synthetic.
    calls_df = table(
        spark,
        "model_responses",
        [make_model_call_row(text, reply(text)) for text in "abcd"],
    )
    labeller = ModelLabeller(RecordedModel(calls_df), store)
    articles_df = table(spark, "raw_articles", [{"content": text} for text in "abcd"])
    labeller.with_labels(articles_df.filter("content < 'd'"))
    with patch(
        "newsloom.operators.inference.parse_replies", wraps=parse_replies
    ) as parse_spy:
        labelled_df = labeller.with_labels(articles_df, "later")
    assert collect_sorted_rows(labelled_df, "content", "topic") == [
        (text, text) for text in "abcd"
    ]
    assert sum(call.args[0].count() for call in parse_spy.call_args_list) == 4


def test_lookup_reads_only_matching_batches_and_latest_batch(spark, store):
    replies_table = store.table("replies")
    for key in range(4):
        replies_table.append(
            spark.range(key, key + 1, numPartitions=1).withColumn("body", F.lit("text"))
        )
    matched_df = replies_table.lookup(spark.range(1, 2))
    assert (collect_sorted_rows(matched_df), len(matched_df.inputFiles())) == (
        [(1, "text")],
        2,
    )


def test_entity_pair_counts_are_independent_of_tile_size(spark):
    mentions_df = spark.range(1, 12).selectExpr(
        "id AS article_id", "explode(sequence(1, id)) AS entity"
    )
    expected = [(a, b, 12 - b) for a in range(1, 12) for b in range(a + 1, 12)]
    assert (
        collect_sorted_rows(count_entity_pairs(mentions_df, tile_names=3))
        == collect_sorted_rows(count_entity_pairs(mentions_df))
        == expected
    )
