"""Test the corpus queries on the sample tables against reference SQL and held-out labels."""

import hashlib
import os
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsloom.llm import queries
from newsloom.llm.bpe import DEFAULT_VOCABULARY_FILE
from newsloom.llm.cli import main
from newsloom.llm.definitions import load_duckdb_sql
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_rows,
)


@pytest.fixture
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


def checksum(doc_id):
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.nearest_embeddings, "nearest_embeddings"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.source_mix, "source_targets"),
        (queries.url_verdicts, "url_rules"),
        (queries.quality_verdicts, "junk_counts"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, definition):
    doc_ids = [row["doc_id"] for row in read_rows(corpus_dir, "documents")]
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        connection.register(
            "id_checksums",
            pa.table({"doc_id": doc_ids, "crc32": list(map(checksum, doc_ids))}),
        )
        expected = connection.sql(load_duckdb_sql(definition)).to_arrow_table()
    assert_same_rows(
        query(spark, corpus_dir).select(expected.column_names),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize(
    ("query", "table", "label", "answer", "fold", "folds", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 1, 3, 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", 0, 5, 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", 1, 3, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, corpus_dir, query, table, label, answer, fold, folds, accuracy
):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(corpus_dir, table)}
    rows = collect_dicts(query(spark, corpus_dir))
    assert len(rows) == len(read_rows(corpus_dir, "documents"))
    assert all(
        row["held_out"] == (checksum(row["doc_id"]) % folds == fold)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    is_correct = [
        row[answer] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_token_digests_match_reference_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
    )
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_digests(spark, corpus_dir), expected)


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(
        [
            "document_languages",
            "--inputs",
            corpus_dir,
            "--output",
            str(tmp_path / "languages.parquet"),
        ]
    )
    assert len(read_rows(tmp_path, "languages")) == len(
        read_rows(corpus_dir, "documents")
    )


def test_duplicates_share_a_group_and_fingerprints_are_hexadecimal(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    rows = collect_sorted_rows(queries.simhash_groups(spark, corpus_dir))
    assert [doc_id for doc_id, *_ in rows] == sorted(texts)
    assert all(
        fingerprint == f"{int(fingerprint, 16):016x}" and group_id <= doc_id
        for doc_id, fingerprint, group_id in rows
    )
    assert (
        len({(texts[doc_id], group_id) for doc_id, _, group_id in rows})
        == len(set(texts.values()))
        < len(texts)
    )
