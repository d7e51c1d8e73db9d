"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is a multinomial over hashed character trigrams. A document is a mixture: each short chunk of its
trigrams comes from one language, and expectation-maximization estimates the proportions. Languages are selected
greedily, ranked by their proportion in the full mixture, as long as each improves the log likelihood by more than a
penalty. Fitting shuffles one row per language, bucket and task; prediction needs no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm import batches
from newsloom.llm.columns import sanitized_text
from newsloom.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_TRIGRAMS_PER_CHUNK = 40
_EM_STEPS = 12
_SMOOTHING = 0.1
_WORD_BREAK = ord(" ")


class LanguageProfiles(NamedTuple):
    """Trigram models. ``log_likelihoods`` has one row per language, sorted by name, and one column per hash bucket."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_language_profiles(docs: DataFrame, bucket_bits: int = 16) -> LanguageProfiles:
    """Fit trigram profiles on documents with a non-null ``lang``, for up to :data:`MAX_LANGUAGES` languages."""
    train = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(
            train.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    num_cells = len(languages) << bucket_bits

    def count_trigrams(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in text_batches:
            for language in pc.unique(batch["lang"]):
                first_cell = languages.index(language.as_py()) << bucket_bits
                for texts in batches.iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    bucket_counts = np.bincount(_hash_trigrams(texts, bucket_bits)[0])
                    counts[
                        first_cell : first_cell + len(bucket_counts)
                    ] += bucket_counts
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        train.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_cells).reshape(
        -1, 1 << bucket_bits
    )
    has_trigrams = counts.any(axis=1)
    smoothed = counts[has_trigrams] + _SMOOTHING
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageProfiles(list(compress(languages, has_trigrams)), log_likelihoods)


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, a map from each detected language to its proportion.

    ``lang_pred`` is the dominant language and ``score`` is its proportion; ties are broken by name. Each additional
    language must improve the log likelihood by ``penalty`` times the log of the trigram count. Texts that are null or
    contain no letters get ``und``, a score of zero and an empty map, as do all texts if ``profiles`` is empty.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> tuple:
        buckets, offsets = _hash_trigrams(
            texts, profiles.log_likelihoods.shape[1].bit_length() - 1
        )
        has_letters = np.diff(offsets) > 0
        proportions = np.zeros((len(texts), len(labels)))
        if profiles.languages and has_letters.any():
            proportions[has_letters, :-1] = _select_languages(
                _compute_chunk_likelihoods(profiles, buckets, np.unique(offsets)),
                penalty,
            ).T
        best_idx = np.where(
            proportions.any(axis=1), proportions.argmax(axis=1), len(labels) - 1
        )
        text_idx, lang_idx = np.nonzero(proportions)
        map_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        mixture = pa.MapArray.from_arrays(
            map_offsets, labels.take(lang_idx), proportions[text_idx, lang_idx]
        )
        return labels.take(best_idx), proportions.max(axis=1), mixture

    schema = "lang_pred string, score double, languages map<string, double>"
    return batches.with_computed_columns(docs, sanitized_text(), predict, schema)


class _ChunkLikelihoods(NamedTuple):
    """Likelihoods per language and chunk for a batch of documents, relative to each chunk's maximum."""

    likelihoods: np.ndarray
    offsets: np.ndarray
    trigram_counts: np.ndarray

    def mixture(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the ``allowed`` languages and return each document's proportions and log likelihood."""
        chunk_counts = np.diff(self.offsets)
        proportions = allowed / allowed.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = self.likelihoods * np.repeat(proportions, chunk_counts, axis=1)
            marginal = joint.sum(axis=0)
            proportions = (
                batches.reduce_per_row(joint / marginal, self.offsets) / chunk_counts
            )
        return proportions, batches.reduce_per_row(np.log(marginal), self.offsets)


def _compute_chunk_likelihoods(
    profiles: LanguageProfiles, buckets: np.ndarray, offsets: np.ndarray
) -> _ChunkLikelihoods:
    """Split each document into chunks of nearly equal length and score them. Documents must be non-empty."""
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // _TRIGRAMS_PER_CHUNK)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        offsets[doc_idx]
        + batches.ranges(0, chunk_counts) * lengths[doc_idx] // chunk_counts[doc_idx]
    )
    log_probs = np.stack(
        [np.add.reduceat(row.take(buckets), starts) for row in profiles.log_likelihoods]
    ).astype(float)
    # Clamp so that every chunk has a non-zero likelihood under any set of languages.
    return _ChunkLikelihoods(
        np.exp(np.maximum(log_probs - log_probs.max(axis=0), -500)),
        batches.lengths_to_offsets(chunk_counts),
        lengths,
    )


def _select_languages(chunks: _ChunkLikelihoods, penalty: float) -> np.ndarray:
    """Greedily select languages by penalized likelihood and return the proportions per language and document."""
    shape = len(chunks.likelihoods), len(chunks.trigram_counts)
    full_mixture, _ = chunks.mixture(np.ones(shape))
    rank = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_mixture = (rank == 0).astype(float)
    log_likelihood = (
        best_mixture
        * batches.reduce_per_row(np.log(chunks.likelihoods), chunks.offsets)
    ).sum(axis=0)
    active = np.ones(shape[1], bool)
    for num_languages in range(2, shape[0] + 1):
        proportions, new_log_likelihood = chunks.mixture(rank < num_languages)
        active &= new_log_likelihood - log_likelihood > penalty * np.log1p(
            chunks.trigram_counts
        )
        if not active.any():
            break
        best_mixture[:, active], log_likelihood[active] = (
            proportions[:, active],
            new_log_likelihood[active],
        )
    return best_mixture


def _hash_trigrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter, and the offsets of each text's trigrams."""
    code_points, offsets = batches.code_points(texts)
    chars = batches.map_characters(code_points, _normalize_character, np.uint32)
    prev_chars = np.roll(chars, 1)
    next_chars = np.roll(chars, -1)
    non_empty = offsets[:-1] < offsets[1:]
    prev_chars[offsets[:-1][non_empty]] = next_chars[offsets[1:][non_empty] - 1] = (
        _WORD_BREAK << 1
    )
    hashes = chars
    # Odd multipliers with well-distributed bits.
    for neighbor, multiplier in (
        (prev_chars, 0x9E3779B1),
        (next_chars, 0x85EBCA77),
        (0, 0xC2B2AE3D),
    ):
        hashes = (hashes ^ hashes >> 15) * np.uint32(multiplier) + neighbor
    letter_idx = np.flatnonzero(chars & 1 == 1)
    return (hashes[letter_idx] >> (32 - bucket_bits)).astype(np.intp), np.searchsorted(
        letter_idx, offsets
    )


def _normalize_character(character: str) -> int:
    """Encode as ``lowercase_code_point << 1 | is_letter``. Anything but a letter or mark becomes a word break."""
    category = unicodedata.category(character)[0]
    return (ord(character.lower()[0]) if category in "LM" else _WORD_BREAK) << 1 | (
        category == "L"
    )
