import random

import pytest

from newsloom.llm.language_id import fit_language_profiles, with_language
from tests.llm.support import (
    SYLLABLES,
    assert_rows_preserved,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        {"text": generate_prose(rng, 200, lang), "lang": lang}
        for lang in [*SYLLABLES] * 20
    ]
    edge_cases = [
        {"text": "no language"},
        {"lang": "aa"},
        {"text": "123", "lang": "digits"},
    ]
    return fit_language_profiles(documents(spark, rows + edge_cases))


def test_detects_language_of_held_out_text_regardless_of_length_case_or_label(
    spark, profiles
):
    rng = random.Random(2)
    rows = [
        {
            "text": convert_case(generate_prose(rng, length, lang)),
            "source": lang,
            "lang": "aa",
        }
        for lang in SYLLABLES
        for length in (3, 30, 5000)
        for convert_case in (str.upper, str.lower)
    ]
    assert profiles.languages == [*SYLLABLES]
    for row in collect_dicts(with_language(documents(spark, rows), profiles)):
        assert (row["lang_pred"], row["score"], row["languages"]) == (
            row["source"],
            1.0,
            [(row["source"], 1.0)],
        )


def test_mixed_text_proportions_match_letter_counts_and_penalty_limits_languages(
    spark, profiles
):
    rng = random.Random(3)
    segments = {
        "aa": generate_prose(rng, 150, "aa"),
        "cc": generate_prose(rng, 80, "cc"),
        "bb": generate_prose(rng, 400, "bb"),
    }
    letter_counts = {
        lang: sum(map(str.isalpha, text)) for lang, text in segments.items()
    }
    docs = documents(spark, [" ".join(segments.values())])
    (row,) = collect_dicts(with_language(docs, profiles))
    expected_proportions = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    assert dict(row["languages"]) == pytest.approx(expected_proportions, abs=0.02)
    assert (row["lang_pred"], row["score"]) == ("bb", dict(row["languages"])["bb"])
    assert collect_sorted_rows(
        with_language(docs, profiles, penalty=1e6), "lang_pred", "score"
    ) == [("bb", 1.0)]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), "\u0301", "字"]), ["score", "lang_pred"]
    )
    for row in assert_rows_preserved(
        with_language(docs, profiles), docs, ["lang_pred", "score", "languages"]
    ):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES
            assert 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_handles_empty_training_data_and_empty_input(spark, profiles):
    untrained = fit_language_profiles(documents(spark, []))
    assert collect_sorted_rows(
        with_language(documents(spark, ["word"]), untrained), "lang_pred", "score"
    ) == [("und", 0)]
    assert with_language(documents(spark, []), profiles).isEmpty()
