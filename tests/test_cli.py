import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newsloom.cli import STREAM_JOB_TOPICS, main
from newsloom.records import ANALYZED_FIELDS
from newsloom.settings import Settings
from newsloom.sources.store import Store
from newsloom.sources.warehouse import WAREHOUSE_TABLE, MixedOriginKeysError
from tests.support.frames import collect_sorted_rows


@pytest.fixture
def command(spark, store, data_root):
    def run_command(line, target_store=store):
        main(
            [
                *line.split(),
                "--inputs",
                str(data_root / "sf0.001"),
                "--store",
                target_store.root,
            ]
        )

    return run_command


def test_stages_chained_through_topics_match_fused_pipeline(
    spark, store, command, capsys
):
    fused_store = Store(spark, store.path("fused"))
    command("run --recorded --item-limit 5", fused_store)
    for line in (
        "ingest --item-limit 5",
        "process --stream",
        "analyze --recorded",
        "load",
    ):
        command(line)
    loaded_rows = collect_sorted_rows(
        store.table(WAREHOUSE_TABLE).read(), *ANALYZED_FIELDS
    )
    assert loaded_rows
    assert loaded_rows == collect_sorted_rows(
        fused_store.table(WAREHOUSE_TABLE).read(), *ANALYZED_FIELDS
    )

    for line, target_store in (
        ("run --recorded", store),
        ("load --from-table", fused_store),
    ):
        with pytest.raises(MixedOriginKeysError):
            command(line, target_store)
    for target_store in (store, fused_store):
        command("retry --recorded", target_store)
        main(
            [
                "sql",
                "SELECT concat(count(*), ' rows') FROM warehouse_articles",
                "--store",
                target_store.root,
            ]
        )
        assert f"|{len(loaded_rows)} rows" in capsys.readouterr().out

    main(["query", "coverage_rollup", "--store", store.root])
    assert collect_sorted_rows(
        store.result("coverage_rollup").filter("depth = 0"), "articles"
    ) == [(len(loaded_rows),)]
    main(["watch", "entity_spells", "--store", store.root])
    assert not store.table("entity_spells").read().isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "fetch --recorded",
        "run --recorded --stream",
        "backfill --recorded --first 2025-01-20 --last 2025-02-10T12:00+03:00",
        "process --from-table",
        "ingest-whole",
        "check",
        "label-offline",
        "publish",
        "republish",
        "migrate",
        "consume --from-table",
        "upsert --from-table",
        "relabel",
        "export {store}/json",
        *(f"watch {job.NAME}" for job in STREAM_JOB_TOPICS),
    ],
)
def test_each_command_writes_rows_to_the_store(store, command, line):
    command(line.format(store=store.root))
    output_dirs = [Path(store.root, name) for name in ("tables", "topics", "json")]
    stored_count = sum(
        pq.read_metadata(file).num_rows
        for output_dir in output_dirs
        for file in output_dir.rglob("part-*.parquet")
    )
    exported_count = sum(
        len(json.loads(file.read_bytes())) for file in output_dirs[-1].rglob("part-*")
    )
    assert stored_count + exported_count > 0


def test_live_commands_report_missing_config(command, monkeypatch):
    monkeypatch.delenv("NEWSLOOM_FEED_KEY", raising=False)
    with pytest.raises(SystemExit, match="NEWSLOOM_FEED_KEY"):
        command("fetch")
    with pytest.raises(SystemExit, match="model_url"):
        command("analyze")
    with pytest.raises(SystemExit, match="--kafka"):
        command("forward news_raw")


def test_settings_are_loaded_from_toml_and_validated(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('raw_topic = "incoming"\nitem_limit = 5')
    assert Settings.from_toml(str(path)) == Settings(raw_topic="incoming", item_limit=5)
    for invalid_config in ("item_limt = 5", "item_limit = 0"):
        path.write_text(invalid_config)
        with pytest.raises(ValueError, match="item_lim"):
            Settings.from_toml(str(path))
