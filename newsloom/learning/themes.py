"""Discover themes finer-grained than the topic labels with latent Dirichlet allocation (LDA) on full article texts.

Training uses batch variational inference (Blei, Ng and Jordan, 2003): each pass processes every article and every
vocabulary word. The model is a table with one row of theme weights per word, so vocabulary size is unbounded.
Articles are partitioned once into large blocks that stay cached on their executors. A pass shuffles only the weight
rows, once to each block containing the word and once back.
Weights are initialised from word hashes and summed as integers, so results do not depend on input partitioning.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import tokens
from newsloom.operators.joins import skew_join
from newsloom.operators.ranking import top_per_group
from newsloom.session import cached, spool

MIN_ARTICLES_PER_WORD = 3
# Maximum document frequency, as a fraction of all articles. More common words do not distinguish themes.
MAX_SHARE_PER_WORD = 0.05
TOP_WORDS_PER_THEME = 10

# Sizes are in (article, word) pairs. Larger blocks amortise each shuffled weight row over more articles. Blocks are
# processed in slices, so the pair-by-theme array is only materialised for one slice at a time.
_MIN_BLOCK_PAIRS = 100_000
_MAX_BLOCK_PAIRS = 4_000_000
_SLICE_PAIRS = 8_000
_STEPS_PER_PASS = 12
# Fixed-point weight of one (article, word) pair assigned entirely to a single theme.
_FIXED_POINT_SCALE = 1 << 16


def discover_themes(
    articles: DataFrame,
    count: int = 24,
    passes: int = 12,
    max_share_per_word: float = MAX_SHARE_PER_WORD,
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and return themes as ``(theme_id, theme_words)`` and theme distributions as ``(article_id, mix)``.

    Articles with no in-vocabulary words get an all-zero ``mix``.
    """
    article_words = spool(
        articles.select(
            "article_id", F.array_distinct(tokens("content")).alias("words")
        )
    )
    doc_freqs = spool(
        article_words.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    max_doc_freq = max(MIN_ARTICLES_PER_WORD, max_share_per_word * articles.count())
    eligible_words = doc_freqs.filter(
        F.col("count").between(MIN_ARTICLES_PER_WORD, max_doc_freq)
    )
    vocabulary = eligible_words.withColumn("word_id", F.xxhash64("word"))
    draws = (
        F.pmod(F.xxhash64("word_id", F.lit(theme)), F.lit(_FIXED_POINT_SCALE))
        for theme in range(count)
    )
    weights = vocabulary.select(
        "word_id",
        F.array(*(draw + _FIXED_POINT_SCALE for draw in draws)).alias("weights"),
    )
    block_count = _choose_block_count(doc_freqs)
    with cached(
        _partition_by_block(article_words, block_count), StorageLevel.DISK_ONLY
    ) as partitioned_articles:
        corpus = _PartitionedCorpus(
            partitioned_articles, block_count, vocabulary, count
        )
        for _ in range(passes):
            block_weights = corpus.infer(
                weights, _ArticleBlock.word_weights, "word_id long, weights array<long>"
            )
            weights = spool(
                block_weights.groupBy("word_id").agg(
                    _sum_per_theme(count).alias("weights")
                )
            )
        mixes = spool(
            corpus.infer(
                weights, _ArticleBlock.mixes, "article_id long, mix array<double>"
            )
        )
    all_mixes = articles.select("article_id").join(mixes, "article_id", "left")
    return _describe_themes(weights, vocabulary), all_mixes.withColumn(
        "mix", F.coalesce("mix", F.lit([0.0] * count))
    )


def with_dominant_theme(mixes: DataFrame, themes: DataFrame) -> DataFrame:
    """Add the ``theme_id`` and ``theme_words`` of each article's top theme, or nulls if ``mix`` is all zeros."""
    top_theme_id = F.when(
        F.array_max("mix") > 0, F.array_position("mix", F.array_max("mix")) - 1
    ).cast("int")
    joined = skew_join(
        mixes.withColumn("theme_id", top_theme_id), themes, ["theme_id"], "left"
    )
    return joined.select("article_id", "theme_id", "theme_words", "mix")


class _ArticleBlock:
    """Task-local view of one block's articles and the current weights of their in-vocabulary words."""

    def __init__(
        self, articles: pa.Table, words: pa.Table, theme_totals: np.ndarray
    ) -> None:
        self._themes = len(theme_totals)
        self._prior = 1 / len(theme_totals)
        self._article_ids = articles["article_id"]
        self._word_ids = words["word_id"].combine_chunks()
        word_indices = pc.index_in(
            pc.list_flatten(articles["word_ids"]), value_set=self._word_ids
        )
        counts = pc.list_value_length(articles["word_ids"]).to_numpy()
        self._lengths = np.add.reduceat(
            word_indices.is_valid().to_numpy(),
            np.cumsum(counts) - counts,
            dtype=np.int32,
        )
        self._pair_words = word_indices.drop_null().to_numpy()
        weights = (
            words["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self._themes)
        )
        self._affinity = _exp_digamma(
            weights / _FIXED_POINT_SCALE + self._prior
        ) / _exp_digamma(theme_totals)
        self._affinity /= self._affinity.max(axis=1, keepdims=True)

    def word_weights(self) -> pa.Table:
        sums = np.zeros(self._affinity.shape)
        for _, word_indices in self._slices():
            assignments = self._affinity[word_indices]
            _, article_factors, pair_factors = self._inferred(assignments)
            assignments *= article_factors
            assignments *= pair_factors * _FIXED_POINT_SCALE
            flat_indices = word_indices[:, :, None] * np.int64(
                self._themes
            ) + np.arange(self._themes)
            np.add.at(
                sums.ravel(),
                flat_indices.ravel(),
                np.rint(assignments, out=assignments).ravel(),
            )
        return pa.table(
            {
                "word_id": self._word_ids,
                "weights": _matrix_to_list_array(sums.astype(np.int64)),
            }
        )

    def mixes(self) -> pa.Table:
        mixes = np.zeros((len(self._lengths), self._themes))
        for article_indices, word_indices in self._slices():
            gamma = self._inferred(self._affinity[word_indices])[0][:, 0]
            mixes[article_indices] = gamma / gamma.sum(axis=1, keepdims=True)
        return pa.table(
            {"article_id": self._article_ids, "mix": _matrix_to_list_array(mixes)}
        )

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield article indices, batched by in-vocabulary word count, with one row of word indices per article."""
        starts = np.cumsum(self._lengths) - self._lengths
        length_order = np.argsort(self._lengths)
        lengths, bucket_starts = np.unique(
            self._lengths[length_order], return_index=True
        )
        for length, bucket in zip(
            lengths.tolist(), np.split(length_order, bucket_starts[1:]), strict=True
        ):
            if length:
                batch_size = math.ceil(_SLICE_PAIRS / length)
                for article_indices in np.split(
                    bucket, range(batch_size, len(bucket), batch_size)
                ):
                    yield article_indices, self._pair_words[
                        starts[article_indices, None] + np.arange(length)
                    ]

    def _inferred(
        self, affinity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-article theme weights (gamma) and two factors that scale ``affinity`` to word-theme assignments.

        The input and all three outputs have axes (article, word, theme).
        """
        gamma = np.ones((len(affinity), 1, self._themes))
        for _ in range(_STEPS_PER_PASS):
            article_factors = _exp_digamma(gamma)
            pair_factors = 1 / (affinity @ article_factors.mT)
            gamma = article_factors * (pair_factors.mT @ affinity) + self._prior
        return gamma, article_factors, pair_factors


class _PartitionedCorpus:
    """Cached articles with one partition per block, plus a materialised table of each block's vocabulary words."""

    def __init__(
        self, articles: DataFrame, count: int, vocabulary: DataFrame, num_themes: int
    ) -> None:
        self._articles = articles
        self._count = count
        self._themes = num_themes
        block_words = articles.select(
            "block", F.explode("word_ids").alias("word_id")
        ).distinct()
        self._words = spool(
            skew_join(block_words, vocabulary, ["word_id"], "left_semi")
        )

    def infer(
        self,
        weights: DataFrame,
        block_fn: Callable[[_ArticleBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        vocab_size, sums = weights.agg(
            F.count("*"), _sum_per_theme(self._themes)
        ).first()
        totals = np.array(sums) / _FIXED_POINT_SCALE + max(vocab_size, 1) / self._themes
        block_weights = skew_join(self._words, weights, ["word_id"]).repartitionById(
            self._count, "block"
        )
        cogrouped = self._articles.groupBy("block").cogroup(
            block_weights.groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda articles, words: block_fn(_ArticleBlock(articles, words, totals)),
            schema,
        )


def _choose_block_count(doc_freqs: DataFrame) -> int:
    """Return the fewest blocks the size limit allows, as a multiple of the core count if there is enough data."""
    num_pairs = doc_freqs.agg(F.sum("count")).first()[0] or 1
    cores = doc_freqs.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(num_pairs / _MIN_BLOCK_PAIRS),
        cores * math.ceil(num_pairs / (cores * _MAX_BLOCK_PAIRS)),
    )


def _partition_by_block(article_words: DataFrame, count: int) -> DataFrame:
    """Return each article's ``word_ids``, repartitioned so that the partition id equals ``block``."""
    block = F.pmod(F.xxhash64("article_id"), F.lit(count)).cast("int").alias("block")
    return (
        article_words.filter(F.size("words") > 0)
        .select(
            block,
            "article_id",
            F.transform("words", lambda word: F.xxhash64(word)).alias("word_ids"),
        )
        .repartitionById(count, "block")
        .groupBy("block", "article_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("word_ids")))).alias(
                "word_ids"
            )
        )
    )


def _describe_themes(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    weighted = weights.join(vocabulary, "word_id").select(
        "word", F.posexplode("weights").alias("theme_id", "weight")
    )
    top_words = top_per_group(
        weighted, ["theme_id"], [F.desc("weight"), "word"], TOP_WORDS_PER_THEME
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank_no", "word")))
    return top_words.groupBy("theme_id").agg(ranked_words["word"].alias("theme_words"))


def _sum_per_theme(num_themes: int) -> Column:
    return F.expr(
        f"array({', '.join(f'zeroifnull(sum(weights[{theme}]))' for theme in range(num_themes))})"
    )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to three digits using two recurrence steps and a truncated asymptotic series."""
    return (values + 1.5 + 1 / (24 * values + 36)) * np.exp(
        -1 / values - 1 / (values + 1)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
