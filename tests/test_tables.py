from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from newsloom.session import collect_bounded, scratch_folder, shared_folder
from newsloom.sources.json_arrays import read_json_arrays, write_json_arrays
from newsloom.sources.kafka import from_kafka_rows, to_kafka_rows
from newsloom.sources.tables import AggregateTable, KeyedTable
from newsloom.sources.warehouse import load_articles
from tests.support.frames import at, configured, collect_sorted_rows, table
from tests.support.fuzzing import strict_loads
from tests.support.stops import stopped_at


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value long")


def test_append_is_idempotent_per_batch_label(spark, store):
    target = store.table("t")
    for value, label in enumerate(["a-1", "a-1", "1"]):
        target.append(pairs(spark, ("k", value)), label)
    assert collect_sorted_rows(target.read()) == [("k", 0), ("k", 2)]


def test_uncommitted_write_is_not_visible(spark, store):
    target = store.table("t")
    target.append(pairs(spark, ("a", 1)))
    with stopped_at(target):
        target.append(pairs(spark, ("b", 2)))
    assert (
        collect_sorted_rows(target.read())
        == collect_sorted_rows(spark.read.parquet(target.folder.path), "key", "value")
        == [("a", 1)]
    )


def test_schema_evolution_adds_columns_by_name_and_rejects_type_changes(spark, store):
    target = store.table("t")
    target.append(pairs(spark, ("a", 1)))
    target.append(
        spark.createDataFrame([(["x"], "b")], "names array<string>, key string")
    )
    assert collect_sorted_rows(target.read()) == [("a", 1, None), ("b", None, ["x"])]
    with pytest.raises(TypeError, match="value"):
        target.append(spark.createDataFrame([("1",)], "value string"))


@pytest.mark.parametrize("max_batches", [3, 48])
def test_merge_upserts_rows_across_snapshots(spark, store, max_batches):
    target = KeyedTable(store.table("t"), ["key"], max_batches)
    expected = {}
    for value, keys in enumerate(["abc", "b", "bd", "a", "", "be"]):
        target.merge(pairs(spark, *((key, value) for key in keys)), f"merge-{value}")
        target.merge(pairs(spark, ("a", -1)), "merge-0")
        expected |= dict.fromkeys(keys, value)
        assert collect_sorted_rows(target.read()) == sorted(expected.items())


def test_snapshots_do_not_double_count_rows(spark, store):
    target = AggregateTable(
        store.table("t"),
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        3,
    )
    for _ in range(6):
        target.merge(pairs(spark, ("a", 1), ("a", 10)))
    assert collect_sorted_rows(target.read()) == [("a", 66)]


def test_log_positions_and_article_ids_are_unique_and_increase_across_batches(
    spark, store
):
    for start in (0, 100):
        df = spark.range(start, start + 100, numPartitions=4).withColumn(
            "msg_value", F.lit(b"")
        )
        store.log("topic").append(df, ["id"])
        load_articles(store.table("t"), df.withColumn("ingest_ts", F.lit(at())))
    positions = [
        row[1:]
        for row in collect_sorted_rows(
            store.log("topic").read(), "origin_id", "msg_offset", "partition_no"
        )
    ]
    article_ids = [
        row[1:]
        for row in collect_sorted_rows(store.table("t").read(), "id", "article_id")
    ]
    for keys in (positions, article_ids):
        assert len(set(keys)) == 200
        assert max(keys[:100])[0] < min(keys[100:])[0]


def test_json_round_trip_preserves_values_and_limits_rows_per_file(spark, tmp_path):
    texts = [
        '"quoted" \\',
        "line\nbreak\r\x00\x85",
        "😀",
        " ",
        "2025-02-05",
        "NaN",
        "x" * 3000,
    ]
    entity_lists = [None, [], [None, ""]]
    rows = [
        {
            "content": text,
            "date": text,
            "entities": entities,
            "ingest_ts": at(days=len(text) % 2),
        }
        for text in texts
        for entities in entity_lists
    ]
    articles_df = table(spark, "warehouse_articles", rows)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_json_arrays(articles_df.coalesce(1), str(tmp_path / "out"))

    assert collect_sorted_rows(
        read_json_arrays(spark, str(tmp_path / "out")).drop("day")
    ) == collect_sorted_rows(articles_df.drop("ingest_ts"))
    json_arrays = [
        strict_loads(path.read_text())
        for path in tmp_path.glob("out/day=2025-02-0[34]/part-*")
    ]
    assert max(map(len, json_arrays)) == 4
    assert sum(map(len, json_arrays)) == len(rows)


def test_kafka_column_mapping_round_trips(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_rows(
        spark.createDataFrame([(None, b"v", "t", 1, 2, at())], kafka_schema)
    )
    assert messages_df.dtypes == table(spark, "topic_messages", []).dtypes
    assert collect_sorted_rows(to_kafka_rows(messages_df), "topic", "key", "value") == [
        ("t", None, b"v")
    ]


def test_scratch_folder_is_under_configured_shared_folder():
    mock_spark = Mock(**{"conf.get.return_value": "hdfs://shared/jobs/"})
    assert scratch_folder(mock_spark).startswith("hdfs://shared/jobs/newsloom-")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
