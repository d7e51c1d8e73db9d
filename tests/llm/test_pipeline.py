import random
from collections import Counter

import pytest

import corpus_pipeline
from newsloom.session import spool
from tests.llm.support import (
    documents,
    generate_junk_text,
    labels,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_rows

RESULT_NAMES = [
    "kept",
    "score",
    "predicted",
    "fingerprint",
    "size",
    "copies",
    "decoded",
]


def write_tables(spark, directory, doc_rows, label_rows):
    documents(spark, doc_rows).write.parquet(str(directory / "documents.parquet"))
    labels(spark, "quality", label_rows).write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        {"text": generate_prose(rng), "source": "ab"[i % 2]} for i in range(200)
    ]
    rejected_by_rules = [generate_junk_text(rng) for _ in range(40)] + [
        "too short",
        None,
    ]
    # These texts have normal vocabulary, so only their line structure marks them as low quality.
    rejected_by_classifier = ["\n".join(generate_prose(rng).split()) for _ in range(40)]
    duplicates = [row | {"text": row["text"].capitalize()} for row in clean_rows[:10]]
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id in range(282)]
    input_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + rejected_by_rules + rejected_by_classifier + duplicates,
        label_rows,
    )
    rows = collect_dicts(corpus_pipeline.run(spark, input_dir))

    assert {row["doc_id"] for row in rows} <= set(range(200))
    assert {row["doc_id"] for row in rows} >= set(range(0, 200, 2))
    assert Counter(row["source"] for row in rows) == {
        "a": round(200 * 5 / 7),
        "b": round(200 * 2 / 7),
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    input_dir = write_tables(spark, tmp_path, [], [(4, 1), (4, None), (99, 1)])
    rows = [*edge_case_rows(), {"doc_id": 99, "text": generate_prose(random.Random(1))}]
    docs = spool(with_conflicting_columns(documents(spark, rows), RESULT_NAMES))
    result_df = spool(stage(spark, docs, input_dir))
    assert set(collect_sorted_rows(result_df, *RESULT_NAMES)) == {
        ("extra",) * len(RESULT_NAMES)
    }
    if name == "bpe_encoding":
        assert collect_sorted_rows(result_df, "round_trip") == [(True,)] * len(rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result_df)) <= set(collect_sorted_rows(docs))


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
