"""Quality classifier using gradient-boosted trees on vocabulary- and language-independent text statistics."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm import batches
from newsloom.llm.boosting import BoostingParams, Forest
from newsloom.llm.columns import sanitized_text
from newsloom.llm.samples import sample_labelled_docs

STATISTICS = (
    "characters",
    "words",
    "lower_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "space_share",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "words_starting_with_letter",
    "words_ending_in_punctuation",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_triple_share",
    "words_per_line",
    "distinct_line_share",
)
_CHARACTER_CLASSES = _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
# Common sentence punctuation in Latin, Arabic and East Asian scripts.
_PUNCTUATION_MARKS = ".,;:?'\"()-’“”«»،؛؟。、，"
_SHORT_WORD_LENGTH = 3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for ``labels.quality`` on at most ``max_examples`` labelled documents.

    Features are computed on the executors, so the texts are never collected to the driver. With no labels, every
    score is 0.5; if all labels are the same, every score is close to that label.
    """
    examples = with_statistics(
        sample_labelled_docs(docs, labels, "quality", max_examples)
    )
    training_data = examples.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack([training_data[name].to_numpy() for name in STATISTICS])
    return boosting.fit(features, training_data["label"].to_numpy())


def with_quality_score(
    docs: DataFrame, forest: Forest, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability that the full text is high quality) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts are scored with all-zero features. Does not shuffle.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = forest.probabilities(_compute_statistics(texts).T)
        return scores, (scores >= threshold).astype(np.int32)

    return batches.with_computed_columns(
        docs, sanitized_text(), score_batch, "score double, predicted int"
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the classifier's feature columns, listed in :data:`STATISTICS`."""
    return batches.with_computed_columns(
        docs,
        sanitized_text(),
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    code_points, offsets = batches.code_points(texts)
    char_classes = batches.map_characters(code_points, _classify_character, np.uint8)
    words = batches.runs(char_classes != _SPACE, offsets)
    lines = batches.runs(code_points != ord("\n"), offsets)
    char_count = np.diff(offsets)
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)
    word_lengths = words.ends - words.starts
    positions = batches.ranges(0, word_count)
    hashes = batches.hash_spans(code_points, words)
    lag1_hashes = np.roll(hashes, 1) * (positions >= 1)
    lag2_hashes = np.roll(hashes, 2) * (positions >= 2)
    trigram_hashes = batches.mix64(
        (lag2_hashes * batches.GOLDEN_GAMMA + lag1_hashes) * batches.GOLDEN_GAMMA
        + hashes
    )
    distinct_word_count, top_word_count = _distinct_and_max_counts(
        hashes, words.offsets
    )
    class_counts = np.bincount(
        batches.row_indices(offsets) * len(_CHARACTER_CLASSES) + char_classes,
        minlength=len(texts) * len(_CHARACTER_CLASSES),
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return batches.reduce_per_row(values, words.offsets) / np.maximum(word_count, 1)

    return np.stack(
        [
            char_count,
            word_count,
            *(
                class_counts.reshape(-1, len(_CHARACTER_CLASSES)).T
                / np.maximum(char_count, 1)
            ),
            average_over_words(word_lengths),
            batches.reduce_per_row(word_lengths, words.offsets, np.maximum),
            average_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            average_over_words(char_classes[words.starts] <= _UPPER),
            average_over_words(char_classes[words.ends - 1] == _PUNCTUATION),
            distinct_word_count / np.maximum(word_count, 1),
            top_word_count / np.maximum(word_count, 1),
            average_over_words(hashes == lag1_hashes),
            _distinct_and_max_counts(trigram_hashes, words.offsets)[0]
            / np.maximum(word_count, 1),
            word_count / np.maximum(line_count, 1),
            _distinct_and_max_counts(
                batches.hash_spans(code_points, lines), lines.offsets
            )[0]
            / np.maximum(line_count, 1),
        ]
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct hash count and highest hash frequency, using a single sort by (row, hash)."""
    keys, counts = np.unique(
        batches.row_indices(offsets).view(np.uint64) << 44 | hashes >> 20,
        return_counts=True,
    )
    distinct_counts = np.bincount(
        (keys >> 44).view(np.int64), minlength=len(offsets) - 1
    )
    return distinct_counts, batches.reduce_per_row(
        counts, batches.lengths_to_offsets(distinct_counts), np.maximum
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION_MARKS:
        return _PUNCTUATION
    if character.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )
