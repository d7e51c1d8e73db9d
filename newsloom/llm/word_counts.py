"""Exact corpus token counts, and the add-one smoothed unigram score used as a language model baseline.

Texts are ASCII-lowercased and split on ASCII whitespace, with one end token appended per text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm import batches
from newsloom.llm.columns import pack, unpack, sanitized_text
from newsloom.operators.joins import skew_join

# Larger slices pre-aggregate better, so fewer rows are shuffled, but need 30 times their size in memory.
SLICE_BYTES = 2 << 20


class WordCounts(NamedTuple):
    """A materialized table of ``(word, count)``, the number of texts, and token totals including end tokens."""

    table: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def tokenize_lowercase(texts: pa.Array) -> tuple[np.ndarray, batches.Spans]:
    """Return the lowercased bytes of the texts and the spans of their words."""
    data, offsets = batches.flatten_bytes(pc.ascii_lower(texts))
    return data, batches.runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )


def count_tokens(docs: DataFrame) -> WordCounts:
    """Count every word in the corpus, pre-aggregating within each task before the shuffle."""

    def compute_partial_counts(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches:
            for texts in batches.iter_slices(batch[0], SLICE_BYTES):
                yield pa.record_batch(
                    pc.value_counts(_extract_word_strings(texts)[0]).flatten(),
                    names=["word", "count"],
                )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        compute_partial_counts, "word string, count long"
    )
    table = batches.spool_in_batches(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), SLICE_BYTES
    )
    n_words, n_distinct_words = table.agg(F.sum("count"), F.count("*")).first()
    n_texts = docs.count()
    return WordCounts(
        table, n_texts, (n_words or 0) + n_texts, n_distinct_words + (n_texts > 0)
    )


def unigram_scores(
    docs: DataFrame, counts: WordCounts, max_common_words: int = 1 << 19
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, its log10 probability.

    A token with count ``c`` has probability ``(c + 1) / (tokens + distinct_tokens + 1)``; a null or empty text has
    only the end token. The ``max_common_words`` most frequent words are shipped in the task closure and the rest are
    joined, so the result is exact for any vocabulary and frequent words do not skew the join.
    """
    # Pre-filter by count so the input to the single global limit task does not grow with the number of partitions.
    count_cutoff = counts.table.approxQuantile(
        "count",
        [max(0.0, 1 - 2 * max_common_words / (counts.distinct_tokens + 1))],
        1e-4,
    )
    frequent = counts.table.filter(F.col("count") >= min(count_cutoff, default=0))
    common_counts = (
        frequent.orderBy(F.desc("count"), "word")
        .limit(max_common_words)
        .toArrow()
        .combine_chunks()
    )

    def score_common_words(texts: pa.Array) -> tuple:
        words, offsets = _extract_word_strings(texts)
        frequencies = _lookup_counts(words, common_counts)
        n_known = batches.reduce_per_row(frequencies > 0, offsets)
        rare_words = batches.as_lists(
            words.filter(frequencies == 0),
            offsets - batches.lengths_to_offsets(n_known),
        )
        return (
            np.diff(offsets) + 1,
            n_known,
            batches.reduce_per_row(np.log10(frequencies + 1), offsets),
            rare_words,
        )

    schema = "n_tokens long, common_known long, common_log double, rare array<string>"
    packed = pack(docs, text=sanitized_text()).withColumn(
        "input", F.col("input").dropFields("text")
    )
    partial_scores = batches.with_computed_columns(
        packed, F.col("text"), score_common_words, schema, SLICE_BYTES
    )
    rows = batches.spool_in_batches(
        partial_scores.withColumn("row", F.monotonically_increasing_id()).drop("text"),
        SLICE_BYTES,
    )
    rare_scores = (
        skew_join(
            rows.select("row", F.explode("rare").alias("word")), counts.table, ["word"]
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    log_numerator = (
        F.col("common_log")
        + F.zeroifnull("rare_log")
        + float(np.log10(counts.texts + 1))
    )
    scored = (
        rows.drop("rare")
        .join(rare_scores, "row", "left")
        .withColumns(
            {
                "n_known": F.col("common_known")
                + F.zeroifnull("rare_known")
                + int(counts.texts > 0),
                "base_score": log_numerator
                - F.col("n_tokens")
                * float(np.log10(counts.tokens + counts.distinct_tokens + 1)),
            }
        )
    )
    return unpack(scored, "n_tokens", "n_known", "base_score")


def _lookup_counts(words: pa.Array, count_table: pa.Table) -> np.ndarray:
    """Return each word's count, or zero. Builds the hash table on the slice's distinct words, the much smaller side."""
    encoded = pc.dictionary_encode(words)
    counts = np.zeros(len(encoded.dictionary) + 1, np.int64)
    counts[
        pc.index_in(count_table["word"], encoded.dictionary).fill_null(-1).to_numpy()
    ] = count_table["count"].to_numpy()
    return counts[encoded.indices.to_numpy()]


def _extract_word_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, words = tokenize_lowercase(texts)
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(data))
    words_and_gaps = batches.as_binaries(data, boundaries)
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(pa.string()),
        words.offsets,
    )
