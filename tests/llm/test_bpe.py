import os
import random
import string
import struct
from itertools import pairwise, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm.bpe import (
    DEFAULT_VOCABULARY_FILE,
    Vocabulary,
    with_decoded_text,
    with_token_ids,
)
from tests.llm.support import (
    assert_rows_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted_rows

PIECES = [
    *"asetrvmldS'' \n\t1é字😀.!\x00\x1c\x85\u00a0\u0301²",
    "'ll",
    "'re",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder):
    return Tokenizer.from_file(str(folder / DEFAULT_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def assert_encoding_matches_reference(reference, vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
        | st.text(max_size=20),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, vocabulary, texts):
    assert_encoding_matches_reference(library, vocabulary, texts)


def test_encodes_long_words_and_repeated_characters(library, vocabulary):
    rng = random.Random(1)
    runs = [
        character * length
        for character in "a0=. 字"
        for length in (2, 3, 5, 33, 255, 256, 257, 3000)
    ]
    random_words = [
        "".join(rng.choices(string.ascii_letters, k=length))
        for length in (40, 256, 20_000)
    ]
    short_words = ["".join(letters) for letters in product("aelst", repeat=5)]
    assert_encoding_matches_reference(
        library, vocabulary, runs + random_words + short_words
    )


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(library, vocabulary):
    left, right = np.random.default_rng(1).integers(0, 3000, (2, 5000))
    concatenated = [
        library.id_to_token(a) + library.id_to_token(b)
        for a, b in zip(left, right, strict=True)
    ]
    merged = [
        [token.id for token in library.model.tokenize(word)] for word in concatenated
    ]
    expected = [ids == [a, b] for ids, a, b in zip(merged, left, right, strict=True)]
    assert not all(expected)
    assert vocabulary.merges.compatible(left, right).tolist() == expected


def test_applies_merges_only_to_words_with_invalid_candidate_tokens(vocabulary):
    with patch.object(
        vocabulary.merges, "apply", wraps=vocabulary.merges.apply
    ) as apply_spy:
        vocabulary.encode(pa.array(["plain words and thinedtion"]))
    data, starts, ends, _ = apply_spy.call_args.args
    assert [
        data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
    ] == [b" thinedtion"]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, library, vocabulary, packed):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), ["token_ids", "decoded"]
    )
    decoded = with_decoded_text(with_token_ids(docs, vocabulary, packed), vocabulary)
    for row in assert_rows_preserved(
        decoded, docs, ["token_ids", "n_tokens", "decoded"]
    ):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["decoded"]) == (len(ids), row["text"] or "")


def test_decoding_invalid_ids_matches_reference(spark, library, vocabulary):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [(0, truncated_ids), (1, [64, None, -1, 10**6, 50256]), (2, None)]
    decoded = with_decoded_text(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded, "id", "decoded") == [
        (0, library.decode(truncated_ids)),
        (1, "a<|endoftext|>"),
        (2, ""),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert with_decoded_text(
        with_token_ids(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(folder / "word_bpe_49k.json"))
