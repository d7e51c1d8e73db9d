"""Rule-based quality filtering on noise metrics and similarity to trusted text, using only built-in Spark functions.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one fitted on a trusted
target corpus and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023), normalized by the text's n-gram count. Fitting shuffles one row per bucket per task; scoring needs no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.llm.columns import (
    WORD_PATTERN,
    let,
    pack,
    map_sliding_windows,
    unpack,
    sanitized_text,
    with_struct_fields,
    split_words,
)
from newsloom.session import spool

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)


class LikelihoodRatios(NamedTuple):
    """A materialized single-row table whose ``ratios`` array holds one log-likelihood ratio per hash bucket."""

    table: DataFrame
    buckets: int


def fit_likelihood_ratios(
    raw_docs: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = 1 << 17,
    prior: float = 8.0,
) -> LikelihoodRatios:
    """Fit per-bucket log-likelihood ratios from the hashed n-gram counts of both corpora.

    Each bucket's trusted count is compared with its raw count, scaled to the trusted corpus's n-gram total. Additive
    smoothing with ``prior`` shrinks the ratios of sparse buckets towards zero, so rare n-grams are not penalized.
    With no trusted text, every log ratio is zero.
    """

    def extract_ngram_buckets(docs: DataFrame, is_trusted: int) -> DataFrame:
        # Avoid lambdas so that whole-stage codegen applies. The outer generator stops Spark from inferring a filter,
        # which would tokenize every text again.
        exploded = docs.select(split_words(sanitized_text()).alias("words")).select(
            "words", F.posexplode_outer("words")
        )
        word = F.col("col")
        next_word = F.get("words", F.col("pos") + 1)
        bucket_ids = [
            F.when(ngram[-1].isNotNull(), _hash_bucket(ngram, buckets))
            for ngram in ([word], [word, next_word])
        ]
        return exploded.select(
            F.lit(is_trusted).alias("trusted"),
            F.explode(F.array(*bucket_ids)).alias("bucket"),
        ).dropna()

    counts = spool(
        extract_ngram_buckets(raw_docs, 0)
        .unionByName(extract_ngram_buckets(trusted_docs, 1))
        .groupBy("bucket")
        .agg(
            F.sum("trusted").alias("trusted"), F.sum(1 - F.col("trusted")).alias("raw")
        )
    )
    trusted_total, raw_total = counts.agg(F.sum("trusted"), F.sum("raw")).first()
    expected_count = F.col("raw") * ((trusted_total or 0) / (raw_total or 1))
    log_ratio = F.coalesce(
        F.log((F.col("trusted") + prior) / (expected_count + prior)), F.lit(0.0)
    ).cast("float")
    all_buckets = (
        raw_docs.sparkSession.range(buckets)
        .toDF("bucket")
        .join(F.broadcast(counts), "bucket", "left")
    )
    ratios_by_bucket = F.sort_array(
        F.collect_list(F.struct("bucket", log_ratio.alias("ratio")))
    )
    return LikelihoodRatios(
        spool(all_buckets.agg(ratios_by_bucket["ratio"].alias("ratios"))), buckets
    )


def with_quality_verdict(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    min_log_ratio: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags, computed over each document's full text.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and :data:`SYMBOL_PATTERN` matches.
    - ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by trigrams that occur more than once.
    - ``log_ratio`` is the mean n-gram log ratio; negative values mean the text is closer to the raw corpus.
    - ``base_failed`` flags texts with too few words or too many repeated words.
    - ``kept`` flags texts that pass the base checks and have a ``log_ratio`` of at least ``min_log_ratio``.

    Null and empty texts get all-zero metrics and are not kept. Identical texts get the same result regardless of id.
    """

    def compute_metrics(words: Column) -> Column:
        text = F.col("text")
        counts = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        ]
        return F.struct(
            *(count.cast("long") for count in counts),
            _mean_log_ratio(words, ratios.buckets)
        )

    packed = pack(docs, text=once(sanitized_text())).withColumn(
        "ratios", ratios.table.scalar()
    )
    # Spark collapses the two projections, so the ratios are read in place instead of copied into every row.
    records = packed.select(
        "input", let(split_words(F.col("text")), compute_metrics).alias("measures")
    )
    metrics = with_struct_fields(records, F.col("measures"), METRIC_COLUMNS)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < min_words) | too_repetitive
    flagged = metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
    return unpack(flagged, *METRIC_COLUMNS, "base_failed", "kept")


def _hash_bucket(ngram: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*ngram), F.lit(buckets))


def _mean_log_ratio(words: Column, buckets: int) -> Column:
    bucket_ids = F.concat(
        *(
            map_sliding_windows(
                words, width, lambda ngram, _: _hash_bucket(ngram, buckets)
            )
            for width in (1, 2)
        )
    )
    total = F.aggregate(
        bucket_ids, F.lit(0.0), lambda acc, bucket: acc + F.col("ratios")[bucket]
    )
    return total / F.greatest(2 * F.size(words) - 1, F.lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated sliding windows.

    Sorting makes duplicates adjacent. Hashes are cheap to sort, so only the few windows with matching hashes are
    compared as text.
    """

    def build_window(pos: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, pos + 1, REPEAT_WINDOW), " ").alias("window"),
            pos.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(windows, i - 1)["window"], F.get(windows, i + 1)["window"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["at"])

    return let(
        let(
            F.sort_array(F.transform(_duplicate_hash_positions(words), build_window)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )


def _duplicate_hash_positions(words: Column) -> Column:
    position_mask = (1 << 31) - 1

    def pack_hash_and_position(window: list[Column], pos: Column) -> Column:
        return F.xxhash64(*window).bitwiseAND((1 << 62) - 1 - position_mask) + pos

    def find_duplicate_positions(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            return (
                F.least(
                    key.bitwiseXOR(F.get(keys, i - 1)),
                    key.bitwiseXOR(F.get(keys, i + 1)),
                )
                <= position_mask
            )

        return F.transform(
            F.filter(keys, has_duplicate_hash),
            lambda key: key.bitwiseAND(position_mask).cast("int"),
        )

    return let(
        F.sort_array(map_sliding_windows(words, REPEAT_WINDOW, pack_hash_and_position)),
        find_duplicate_positions,
    )
