"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on texts with labelled spans. When only document labels are available, :func:`with_weak_label_spans`
derives the spans. Tokens are case-insensitive runs of letters and digits, and offsets are zero-based, end-exclusive
code point positions. Each token has two features, the whole word and its stem (the first five characters), so the
model generalises across forms of a word. Scoring takes a single pass with no shuffle.
"""

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm import batches
from newsloom.llm.boosting import sigmoid
from newsloom.llm.chain_crf import ChainCrf, fit_crf
from newsloom.llm.columns import let, map_sliding_windows, sanitized_text, split_words
from newsloom.llm.samples import sample_by_hash, sample_labelled_docs
from newsloom.operators.ranking import first_per_group, top_per_group
from newsloom.session import spool

_SPANS_SCHEMA = "spans array<struct<start int, end int, probability double>>"
_SHINGLE_WORDS = 5
_STEM_CHARACTERS = 5
_WINDOW_TOKENS = 16
_TEXT_BATCH_SIZE = 100
# Added to the token count when computing density, so one borderline word does not flag a very short text.
_DENSITY_SMOOTHING = 50
# Prior weights: a text with no toxic tokens scores as clean, and one high-confidence token scores as toxic.
_PRIOR_CALIBRATION = (-4.0, 6.0, 1.0)


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic weights that map the sum of its squared marginals to a document score."""

    crf: ChainCrf
    calibration: np.ndarray


def fit_from_document_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``, using at most ``max_examples`` labelled documents.

    Texts are deduplicated by the MinHash of their shingles, which removes exact duplicates and most near-duplicates.
    """

    def min_hash(words: Column) -> Column:
        return F.array_min(
            map_sliding_windows(
                words, _SHINGLE_WORDS, lambda shingle, _: F.xxhash64(*shingle)
            )
        )

    dedup_key = F.coalesce(
        let(split_words(sanitized_text()), min_hash), F.xxhash64("text")
    )
    sample = sample_labelled_docs(docs, labels, "toxic", max_examples).select(
        "text", "label", dedup_key.alias("family")
    )
    return fit_toxicity(
        with_weak_label_spans(
            spool(first_per_group(sample, ["family", "label"], ["text"]))
        )
    )


def with_weak_label_spans(
    examples: DataFrame,
    min_toxic_share: float = 0.6,
    words_per_text: int = 8,
    max_words: int = 100_000,
) -> DataFrame:
    """Add weakly labelled ``spans`` to ``(text, label)``, marking the words that predict toxicity in texts labelled 1.

    A word is a candidate if at least ``min_toxic_share`` of the texts containing it are toxic and the association is
    significant after correcting for multiple tests. Each toxic text contributes only its top ``words_per_text``
    candidates, so a passage shared by several toxic texts does not get all of its rare words flagged. Stems are also
    tested, counted once per distinct form in a text, to catch toxic words whose individual forms are all rare.
    """
    tokenized = batches.with_computed_columns(
        examples, sanitized_text(), _distinct_words_and_stems, "words array<long>"
    )
    occurrences = tokenized.select(
        F.xxhash64("text").alias("example"), "label", F.explode("words").alias("word")
    )
    counts = spool(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("texts")
        )
    )
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    toxic_total, overall_total, n_tests = counts.agg(
        F.sum(n_toxic), F.sum(n_texts), F.count_if(n_texts > 2)
    ).first()
    base_rate = ((toxic_total or 0) + 1) / ((overall_total or 0) + 2)
    log_likelihood_ratio = n_toxic * F.log(
        n_toxic / n_texts / base_rate
    ) + F.zeroifnull(
        (n_texts - n_toxic) * F.log((1 - n_toxic / n_texts) / (1 - base_rate))
    )
    candidates = counts.where(
        (n_toxic >= min_toxic_share * n_texts)
        & (log_likelihood_ratio >= math.log(n_tests + 1))
    )
    order_by = [F.desc(n_toxic / (n_texts + 2)), "word"]
    matches = occurrences.where("label = 1").join(
        F.broadcast(candidates.orderBy(*order_by).limit(max_words)), "word"
    )
    top_matches = top_per_group(
        matches.distinct(), ["example"], order_by, words_per_text
    )
    toxic_words = top_matches.select("word").distinct().toArrow()["word"].to_numpy()

    def find_spans(texts: pa.Array) -> tuple[pa.Array]:
        tokens, spans, offsets = _tokenize(texts)
        return (
            _extract_toxic_spans(
                np.isin(tokens, toxic_words).any(axis=0).astype(float), spans, offsets
            ),
        )

    return batches.with_computed_columns(
        examples,
        F.when(F.col("label") == 1, sanitized_text()).otherwise(""),
        find_spans,
        _SPANS_SCHEMA,
    )


def fit_toxicity(
    examples: DataFrame, max_windows: int = 10_000, max_calibration_texts: int = 30_000
) -> ToxicityModel:
    """Fit a model on ``(text, label, spans)``, where ``spans`` is an array of structs with ``start`` and ``end``.

    Executors split the texts into tagged windows of 16 tokens. The CRF is fitted on at most ``max_windows`` windows
    with a toxic token and as many without, and the document score on at most ``max_calibration_texts`` texts, all
    sampled by hash. If there are no toxic examples, the model classifies every text as clean.
    """
    labelled = examples.select(sanitized_text().alias("text"), "label", "spans")
    windows = _build_tagged_windows(labelled)
    strata = [
        windows.where(F.array_contains("tags", True) == is_toxic)
        for is_toxic in (True, False)
    ]
    sample = pa.concat_tables(
        sample_by_hash(stratum, ["words", "tags"], max_windows).toArrow()
        for stratum in strata
    )
    (words, offsets), (stems, _), (tags, _) = (
        batches.flatten_lists(column.combine_chunks()) for column in sample.columns
    )
    crf = fit_crf(np.stack([words, stems]), tags, offsets)

    def compute_features(texts: pa.Array) -> np.ndarray:
        tokens, spans, _ = _tokenize(texts)
        return _calibration_features(
            crf.marginals(tokens, spans.offsets), spans.offsets
        )

    featurized = batches.with_computed_columns(
        labelled,
        F.col("text"),
        compute_features,
        "one double, amount double, density double",
    )
    feature_rows = spool(
        featurized.select(
            F.xxhash64("text").alias("example"), "label", "one", "amount", "density"
        )
    )
    sample = sample_by_hash(
        feature_rows.where("label IN (0, 1)"),
        ["example", "label"],
        max_calibration_texts,
    ).toArrow()
    _, labels, *features = (column.to_numpy() for column in sample.columns)
    return ToxicityModel(crf, _calibrate(np.stack(features), labels))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and the toxic ``spans``.

    A span is a run of tokens with a toxic probability of at least 0.5, and its ``probability`` is their maximum. A null
    text or one with no tokens gets no spans and the baseline score.
    """

    def score_texts(texts: pa.Array) -> tuple:
        tokens, spans, offsets = _tokenize(texts)
        marginals = model.crf.marginals(tokens, spans.offsets)
        scores = sigmoid(
            model.calibration @ _calibration_features(marginals, spans.offsets)
        )
        return (
            scores,
            (scores >= threshold).astype(np.int32),
            _extract_toxic_spans(marginals, spans, offsets),
        )

    return batches.with_computed_columns(
        docs,
        sanitized_text(),
        score_texts,
        f"score double, predicted int, {_SPANS_SCHEMA}",
    )


def _build_tagged_windows(labelled: DataFrame) -> DataFrame:
    """Return a materialized table of ``(words, stems, tags)``. A token is tagged if a span overlaps it."""

    def split_batches(
        example_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in example_batches:
            for offset in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
                yield _split_into_windows(batch.slice(offset, _TEXT_BATCH_SIZE))

    valid_spans = F.coalesce(
        F.filter("spans", lambda span: span["start"] < span["end"]), F.array()
    )
    span_bounds = labelled.select(
        "text", valid_spans["start"].alias("starts"), valid_spans["end"].alias("ends")
    )
    return spool(
        span_bounds.mapInArrow(
            split_batches, "words array<long>, stems array<long>, tags array<boolean>"
        )
    )


def _split_into_windows(examples: pa.RecordBatch) -> pa.RecordBatch:
    (words, stems), token_spans, offsets = _tokenize(examples["text"])
    (starts, span_offsets), (ends, _) = batches.flatten_lists(
        examples["starts"]
    ), batches.flatten_lists(examples["ends"])
    text_idx = batches.row_indices(span_offsets)
    starts, ends = (
        np.clip(offsets[text_idx] + pos, offsets[text_idx], offsets[text_idx + 1])
        for pos in (starts, ends)
    )
    start_idx = np.searchsorted(token_spans.ends, starts, "right")
    end_idx = np.searchsorted(token_spans.starts, ends)
    tags = np.zeros(len(words), bool)
    tags[batches.ranges(start_idx, np.maximum(end_idx - start_idx, 0))] = True
    window_offsets = np.append(
        np.flatnonzero(
            batches.ranges(0, np.diff(token_spans.offsets)) % _WINDOW_TOKENS == 0
        ),
        len(words),
    )
    return pa.record_batch(
        [batches.as_lists(values, window_offsets) for values in (words, stems, tags)],
        ["words", "stems", "tags"],
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, batches.Spans, np.ndarray]:
    """Return the word and stem hashes, the token spans, and the character offsets of the texts."""
    code_points, offsets = batches.code_points(texts)
    normalized = batches.map_characters(code_points, _normalize_character, np.uint32)
    spans = batches.runs(normalized > 0, offsets)
    stems = spans._replace(ends=np.minimum(spans.ends, spans.starts + _STEM_CHARACTERS))
    # Invert the stem hashes so a stem does not collide with an identically spelled word.
    hashes = np.stack(
        [batches.hash_spans(normalized, spans), ~batches.hash_spans(normalized, stems)]
    )
    return hashes.view(np.int64), spans, offsets


def _distinct_words_and_stems(texts: pa.Array) -> tuple[pa.Array]:
    """Return the distinct word hashes of each text, each followed by its stem hash."""
    tokens, spans, _ = _tokenize(texts)
    is_first = (
        ~pd.DataFrame({"text": batches.row_indices(spans.offsets), "word": tokens[0]})
        .duplicated()
        .to_numpy()
    )
    offsets = batches.lengths_to_offsets(
        batches.reduce_per_row(is_first, spans.offsets)
    )
    return (batches.as_lists(tokens[:, is_first].T.ravel(), 2 * offsets),)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _extract_toxic_spans(
    marginals: np.ndarray, tokens: batches.Spans, text_offsets: np.ndarray
) -> pa.Array:
    is_toxic = marginals >= 0.5
    runs = batches.runs(is_toxic, tokens.offsets)
    text_starts = text_offsets[batches.row_indices(runs.offsets)]
    max_probs = batches.reduce_per_row(
        marginals[is_toxic],
        batches.lengths_to_offsets(runs.ends - runs.starts),
        np.maximum,
    )
    fields = [
        tokens.starts[runs.starts] - text_starts,
        tokens.ends[runs.ends - 1] - text_starts,
        max_probs,
    ]
    return batches.as_lists(
        pa.StructArray.from_arrays(fields, ["start", "end", "probability"]),
        runs.offsets,
    )


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return intercept, amount and density rows. Squaring keeps small marginals from accumulating in long texts."""
    amount = batches.reduce_per_row(marginals**2, offsets)
    per_hundred_tokens = 100 * amount / (np.diff(offsets) + _DENSITY_SMOOTHING)
    return np.stack(
        [np.ones(len(amount)), np.log1p(amount), np.log1p(per_hundred_tokens)]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, iterations: int = 30
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, regularized towards the prior weights."""
    weights = np.zeros(len(features))
    for _ in range(iterations):
        predicted = sigmoid(weights @ features)
        hessian = features * (predicted * (1 - predicted)) @ features.T + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features @ (predicted - labels) + weights - _PRIOR_CALIBRATION
        )
    return weights
