"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, so the filter grows with the corpus. It is built in shards and
materialized. Up to a size limit it is broadcast and texts are scored without a shuffle. Above the limit, each chunk
of texts shuffles its distinct n-grams to the shards instead. Both strategies read the same bits and give the same
scores.

The probability of a token interpolates the counts of its n-gram with the next shorter context,
``(c(context, token) + m * P(token | shorter)) / (c(context) + m)``, down to add-one unigrams. This is Witten-Bell
smoothing, with the number ``m`` of distinct continuations estimated from ``c(context)`` by Heaps' law.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm import batches
from newsloom.llm.columns import pack, unpack, sanitized_text
from newsloom.llm.frequency_filter import FrequencyFilter, Quantizer, assign_shards
from newsloom.llm.word_counts import SLICE_BYTES, tokenize_lowercase
from newsloom.operators.joins import skew_join

# The low bits of a key store the n-gram length; a key of zero means no n-gram.
MAX_ORDER = 7
_HEAPS_FACTOR, _HEAPS_EXPONENT = 10.0, 0.7


class ProbabilityEstimator(NamedTuple):
    """Converts filter levels to probabilities. The token totals refer to the training corpus."""

    order: int
    quantizer: Quantizer
    tokens: int
    distinct_tokens: int

    def scores(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        keys, offsets = ngram_keys(texts, self.order)
        encoded = pc.dictionary_encode(keys.ravel())
        key_counts = self.quantizer.counts(lookup_levels(encoded.dictionary.to_numpy()))
        counts = key_counts[encoded.indices.to_numpy()].reshape(keys.shape)
        probability = (counts[0] + 1) / (self.tokens + self.distinct_tokens + 1)
        for lower_order, higher_order in pairwise(range(self.order)):
            context_counts = np.roll(counts[lower_order], 1) * (keys[higher_order] > 0)
            # An n-gram cannot be more frequent than its prefix or suffix; this cap removes many false positives.
            counts[higher_order] = np.minimum(
                counts[higher_order], np.minimum(context_counts, counts[lower_order])
            )
            continuations = (
                _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
            )
            probability = (counts[higher_order] + continuations * probability) / (
                context_counts + continuations
            )
        probability[offsets[:-1]] = 1
        return batches.reduce_per_row(np.log10(np.minimum(probability, 1)), offsets)


class BloomModel(NamedTuple):
    """A fitted model. ``shards`` is a materialized table of ``(shard, words)`` that omits empty shards."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    trained_bytes: int
    estimator: ProbabilityEstimator


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    base: float = 2.0,
    bits_per_insert: int = 10,
    shard_bytes: int = 8 << 20,
) -> BloomModel:
    """Count all n-grams up to ``order`` and store the counts quantized to powers of ``base``.

    There is one shard per ``shard_bytes`` of text per order. Tasks pre-aggregate their counts, so a frequent n-gram is
    shuffled to its shard only once per slice. Ten bits per insert give a false positive rate of about 2%.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    trained_bytes = _count_text_bytes(docs)
    quantizer = Quantizer.with_base(base)
    shard_count = math.ceil(order * trained_bytes / shard_bytes)

    def count_ngrams(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches:
            for texts in batches.iter_slices(batch[0], SLICE_BYTES):
                keys, offsets = ngram_keys(texts, order)
                keys[0, offsets[:-1]] = 0
                keys, counts = np.unique(keys[keys > 0], return_counts=True)
                yield pa.record_batch(
                    _pack_by_shard(shard_count, keys, counts=counts.astype(np.uint32))
                )

    def build_shard(group_key: tuple, partial_counts: pa.Table) -> pa.Table:
        encoded = pc.dictionary_encode(_unpack_array(partial_counts["keys"], np.uint64))
        keys = encoded.dictionary.to_numpy()
        counts = np.bincount(
            encoded.indices, _unpack_array(partial_counts["counts"], np.uint32)
        )
        words = FrequencyFilter.build(
            keys, quantizer.levels(counts), bits_per_insert
        ).words
        unigram_counts = counts[keys & MAX_ORDER == 1]
        totals = {
            "size": [len(words)],
            "tokens": [int(unigram_counts.sum())],
            "distinct_tokens": [len(unigram_counts)],
        }
        return pa.table(
            {"shard": [group_key[0].as_py()], "words": [words.tobytes()], **totals}
        )

    shards = batches.spool_in_batches(
        docs.select(sanitized_text())
        .mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, words binary, size long, tokens long, distinct_tokens long",
        ),
        SLICE_BYTES,
    )
    size, *totals = shards.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("size", "tokens", "distinct_tokens"))
    ).first()
    return BloomModel(
        shards,
        shard_count,
        8 * size,
        trained_bytes,
        ProbabilityEstimator(order, quantizer, *totals),
    )


def with_log_probability(
    docs: DataFrame, model: BloomModel, max_broadcast_bytes: int = 128 << 20
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text including its end token.

    A null or empty text is scored as just the end token. A model trained on an empty corpus scores every text as zero.
    """
    if model.size_bytes > max_broadcast_bytes:
        return _score_by_shard(docs, model)
    filter_bc = docs.sparkSession.sparkContext.broadcast(tuple(_collect_filter(model)))
    estimator = model.estimator

    def score_texts(texts: pa.Array) -> tuple[np.ndarray]:
        return (estimator.scores(texts, FrequencyFilter(*filter_bc.value).levels),)

    return batches.with_computed_columns(
        docs, sanitized_text(), score_texts, "score double"
    )


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash keys and the offsets of each text.

    Row ``n - 1`` holds the key of the n-gram ending at each position, or zero if there is none. Each text is padded
    with an end token on both sides; the leading one serves only as context.
    """
    data, words = tokenize_lowercase(texts)
    lengths = np.diff(words.offsets) + 2
    offsets = batches.lengths_to_offsets(lengths)
    positions = batches.ranges(0, lengths)
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[batches.ranges(offsets[:-1] + 1, lengths - 2)] = batches.hash_spans(
        data, words
    )
    keys = np.zeros((order, len(tokens)), np.uint64)
    for row in range(order):
        hashes = (
            batches.mix64(np.roll(keys[row - 1], 1) * batches.GOLDEN_GAMMA + tokens)
            if row
            else tokens
        )
        keys[row] = (hashes & ~np.uint64(MAX_ORDER) | row + 1) * (positions >= row)
    return keys, offsets


def _collect_filter(model: BloomModel) -> FrequencyFilter:
    sizes = np.zeros(model.shard_count, np.int64)
    for shard, size in model.shards.select("shard", "size").collect():
        sizes[shard] = size
    merged = FrequencyFilter(
        np.empty(sizes.sum(), np.uint64), batches.lengths_to_offsets(sizes)
    )
    for shard, words in model.shards.select("shard", "words").toLocalIterator():
        merged.words[merged.offsets[shard] : merged.offsets[shard + 1]] = np.frombuffer(
            words, np.uint64
        )
    return merged


def _score_by_shard(docs: DataFrame, model: BloomModel) -> DataFrame:
    """Score each distinct text once via shard lookups, replicating shards by the ratio of scored to training bytes."""
    estimator = model.estimator
    shard_count = model.shard_count
    scored_bytes = _count_text_bytes(docs)
    chunk_count = math.ceil(scored_bytes / SLICE_BYTES)
    replicas = math.ceil(scored_bytes / model.trained_bytes)
    replicas = min(replicas, chunk_count)

    def build_requests(group_key: tuple, chunk: pa.Table) -> pa.Table:
        packed = _pack_by_shard(
            shard_count,
            np.unique(ngram_keys(chunk["text"].combine_chunks(), estimator.order)[0]),
        )
        return pa.table(
            {"chunk": pa.repeat(group_key[0], len(packed["shard"])), **packed}
        )

    def lookup_levels(shard: pa.Table, requests: pa.Table) -> pa.Table:
        if not requests.num_rows:
            return pa.schema(
                {"chunk": pa.int64(), "shard": pa.int64(), "levels": pa.binary()}
            ).empty_table()
        keys, offsets = batches.flatten_bytes(requests["keys"].combine_chunks())
        levels = FrequencyFilter.of_shard(
            _unpack_array(shard["words"], np.uint64)
        ).levels(keys.view(np.uint64))
        return requests.select(["chunk", "shard"]).append_column(
            "levels", batches.as_binaries(levels, offsets // 8)
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _unpack_array(responses.sort_by("shard")["levels"], np.int16)
        scores = estimator.scores(
            chunk["text"].combine_chunks(),
            lambda keys: levels[keys.argsort().argsort()],
        )
        return pa.table({"digest": chunk["digest"], "score": scores})

    digest = F.sha2(sanitized_text(), 256)
    texts_df = docs.select(
        digest.alias("digest"), sanitized_text().alias("text")
    ).dropDuplicates(["digest"])
    chunks_df = texts_df.withColumn(
        "chunk", F.pmod(F.xxhash64("digest"), F.lit(chunk_count))
    )
    requests_df = chunks_df.groupBy("chunk").applyInArrow(
        build_requests, "chunk long, shard long, keys binary"
    )
    replicas_df = model.shards.withColumn(
        "replica", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(replicas - 1)))
    )
    responses_df = (
        replicas_df.groupBy("shard", "replica")
        .cogroup(
            requests_df.withColumn("replica", F.col("chunk") % replicas).groupBy(
                "shard", "replica"
            )
        )
        .applyInArrow(lookup_levels, "chunk long, shard long, levels binary")
    )
    cogrouped = chunks_df.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
    scores_df = cogrouped.applyInArrow(score_chunk, "digest string, score double")
    return unpack(skew_join(pack(docs, digest=digest), scores_df, ["digest"]), "score")


def _pack_by_shard(
    shard_count: int, keys: np.ndarray, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Pack sorted keys and their values into one row per shard, which is far cheaper to shuffle than a row per key."""
    shards, sizes = np.unique(assign_shards(keys, shard_count), return_counts=True)
    offsets = batches.lengths_to_offsets(sizes)
    packed = {
        name: batches.as_binaries(column, offsets)
        for name, column in {"keys": keys, **values}.items()
    }
    return {"shard": pa.array(shards), **packed}


def _unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return batches.flatten_bytes(column.combine_chunks())[0].view(dtype)


def _count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, counting one byte per end token. The result is at least 1."""
    return docs.agg(F.sum(F.octet_length(sanitized_text()) + 1)).first()[0] or 1
