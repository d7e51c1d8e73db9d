"""Tests for file compaction and catalog registration of day-partitioned tables."""

from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest

from newsloom.cli import main
from newsloom.plans.named_warehouse import NamedWarehouse
from newsloom.plans.queries import warehouse_merge_files
from newsloom.sources.daily import RowCountError
from newsloom.sources.store import Store
from newsloom.sources.tables import new_batch_label
from tests.support.frames import (
    add_input_file,
    at,
    read_rows,
    collect_sorted_rows,
    table,
)
from tests.support.plain_avro import (
    ANALYZED_SCHEMA_V2,
    ANALYZED_SCHEMA_V1,
    SCHEMA_VERSIONS,
    message,
)
from tests.support.stops import stopped_at


def articles(spark, day_offsets_by_id):
    rows = [
        {"article_id": article_id, "ingest_ts": at(days=offset)}
        for article_id, offset in day_offsets_by_id.items()
    ]
    return table(spark, "warehouse_articles", rows).coalesce(1)


def get_daily_file_counts(warehouse):
    return [
        file_count
        for _, file_count in collect_sorted_rows(
            warehouse.table.file_counts(), "day", "files"
        )
    ]


@pytest.fixture
def warehouse(store):
    return NamedWarehouse(f"t_{new_batch_label()}", store)


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.load_history(articles(spark, {1: 0, 2: 1}).drop("entities"))
    warehouse.load_history(articles(spark, {3: 0}))
    return warehouse


def test_compaction_preserves_daily_totals(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in read_rows(data_dir, "warehouse_articles"):
        rows_by_day[row["ingest_ts"].date()].append(row)
    daily_stats = collect_sorted_rows(warehouse_merge_files(spark, data_dir))
    assert [row[0] for row in daily_stats] == sorted(rows_by_day)
    for (
        day,
        run_count,
        row_count,
        word_count,
        content_bytes,
        null_entities,
        files_before,
        files_after,
        size_bytes,
    ) in daily_stats:
        rows = rows_by_day[day]
        assert (
            run_count
            == files_before
            == len({row["ingest_ts"].timestamp() // 1800 for row in rows})
        )
        assert (row_count, word_count) == (
            len(rows),
            sum(row["word_count"] for row in rows),
        )
        assert content_bytes == sum(len(row["content"].encode()) for row in rows)
        assert null_entities == sum(row["entities"] is None for row in rows)
        assert files_after == 1 < size_bytes


def test_compacting_empty_warehouse_returns_no_rows(spark, tmp_path):
    add_input_file(tmp_path, "warehouse_articles", [])
    assert warehouse_merge_files(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_compaction_preserves_rows_and_allows_later_appends(
    spark, loaded, after_commit
):
    with stopped_at(loaded.table.merges, after_commit):
        loaded.merge_files()
    assert [loaded.merge_files(), loaded.merge_files()] == [0 if after_commit else 1, 0]
    assert get_daily_file_counts(loaded) == [1, 1]

    loaded.load_history(articles(spark, {3: 0, 4: 0}))
    assert get_daily_file_counts(loaded) == [2, 1]
    for df in (
        spark.table(loaded.name),
        loaded.table.read(),
        loaded.table.loads.read(),
    ):
        assert collect_sorted_rows(df, "article_id", "entities") == [
            (1, None),
            (2, None),
            (3, []),
            (4, []),
        ]
    assert spark.read.parquet(loaded.table.loads.folder.path).count() == 4


def test_compaction_aborts_on_row_count_mismatch(loaded):
    original_append = loaded.table.merges.append

    def append_with_missing_row(df, *args, **kwargs):
        original_append(df.filter("article_id > 1"), *args, **kwargs)

    with patch.object(
        loaded.table.merges, "append", append_with_missing_row
    ), pytest.raises(RowCountError):
        loaded.merge_files()
    assert get_daily_file_counts(loaded) == [2, 1]


def test_large_partition_is_compacted_into_multiple_files(spark, warehouse):
    df = spark.range(4000, numPartitions=40).selectExpr(
        "sha2(string(id), 256) AS text", "DATE'2025-02-03' AS day"
    )
    warehouse.table.append(df)
    assert [warehouse.table.merge_files(64 << 10) for _ in range(2)] == [1, 0]
    ((file_count, size_bytes),) = collect_sorted_rows(
        warehouse.table.file_counts(), "files", "bytes"
    )
    assert 1 < file_count <= 1 + size_bytes / (32 << 10)
    assert collect_sorted_rows(warehouse.table.read()) == collect_sorted_rows(df)


def test_day_filter_prunes_other_partitions(spark, loaded):
    # Corrupt the first day's files so the query fails if it scans that partition.
    for file in Path(loaded.table.loads.folder.path).glob("*/day=2025-02-03/part-*"):
        file.write_bytes(b"not Parquet")
    assert collect_sorted_rows(
        spark.sql(f"SELECT article_id FROM {loaded.name} WHERE day = '2025-02-04'")
    ) == [(2,)]


def test_rejects_table_name_registered_at_another_location(spark, store, loaded):
    with pytest.raises(ValueError, match="another table"):
        NamedWarehouse(loaded.name, Store(spark, store.path("other"))).load_history(
            articles(spark, {})
        )


def test_retrying_interrupted_load_writes_each_message_exactly_once(
    spark, registry, warehouse
):
    messages = [
        message(ANALYZED_SCHEMA_V1),
        message(ANALYZED_SCHEMA_V2),
        message(ANALYZED_SCHEMA_V2, msg_value=None),
    ]
    with stopped_at(warehouse.table.loads, after_commit=True):
        warehouse.load_topic(table(spark, "topic_messages", messages), registry)
    warehouse.load_topic(table(spark, "topic_messages", messages), registry)
    assert collect_sorted_rows(
        spark.table(warehouse.name), "msg_offset", "entities"
    ) == [(1, None), (2, [])]
    assert collect_sorted_rows(warehouse.quarantine.read(), "msg_offset", "reason") == [
        (3, "null_value")
    ]


def test_cli_loads_compacts_and_reregisters_table_dropped_from_catalog(
    spark, store, tmp_path, capsys
):
    add_input_file(tmp_path, "schema_versions", SCHEMA_VERSIONS)
    add_input_file(tmp_path, "warehouse_articles", [{}])
    add_input_file(tmp_path, "topic_messages", [message(ANALYZED_SCHEMA_V2)])
    table_name = f"t_{new_batch_label()}"
    path_args = ["--inputs", str(tmp_path), "--store", store.root]
    main(["load-named", table_name, "--history", "--from-table", *path_args])
    main(["merge-files", "--named", table_name, *path_args])
    assert "1 days merged" in capsys.readouterr().out
    spark.sql(f"DROP TABLE {table_name}")
    main(
        [
            "sql",
            f"SELECT concat(count(entities), ' rows') FROM {table_name}",
            "--named",
            table_name,
            *path_args,
        ]
    )
    assert "|2 rows" in capsys.readouterr().out
