"""A named entity recognition (NER) tagger for places and entities that generalizes to unseen names.

It is a hidden Markov model based on Brants, "TnT: A Statistical Part-of-Speech Tagger" (2000).
Out-of-vocabulary words are tagged using their length, prefix, suffix and neighbouring tags. The model consists
of two count tables, so training takes a few aggregations and the vocabulary can be of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import fold, phrase, words
from newsloom.learning.name_tags import TAGS, viterbi_decode, tagged_names, tag_words
from newsloom.operators.joins import skew_join
from newsloom.operators.names import listed_names
from newsloom.session import checkpoint, collect_bounded, spool
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store

# (prefix length, suffix length) of each word shape, least specific first. Every shape includes the word length.
WORD_SHAPES = ((0, 0), (0, 1), (2, 1), (2, 3))


@dataclass(frozen=True)
class NameTagger:
    """HMM tagger. ``emissions`` holds tag counts per word and word shape; ``transitions`` holds tag bigram counts."""

    emissions: DataFrame
    transitions: DataFrame

    @classmethod
    def train(cls, articles: DataFrame, settings: Settings = DEFAULTS) -> "NameTagger":
        """Train on the full article texts, using every word whose tag can be derived from the stored names."""
        labelled = tag_words(articles, settings).dropna(subset="tag")
        counts = checkpoint(labelled.groupBy("word", "previous", "tag").count())
        tag_counts = F.array(
            *(F.expr(f"sum(if(tag = {tag}, count, 0))") for tag in TAGS)
        )
        # Count each distinct word once per shape, because unseen words resemble rare words, not frequent ones.
        weight = f"if(level > {len(WORD_SHAPES)}, 1, 1 / total)"
        emissions = (
            counts.groupBy("word")
            .agg(tag_counts.alias("counts"), F.sum("count").alias("total"))
            .select("counts", "total", _word_features(F.col("word")))
            .groupBy("level", "clue")
            .agg(
                F.array(
                    *(F.expr(f"sum(counts[{tag}] * {weight})") for tag in TAGS)
                ).alias("counts")
            )
        )
        return cls(
            emissions,
            counts.dropna()
            .groupBy("previous", "tag")
            .agg(F.sum("count").alias("count")),
        )

    def save(self, store: Store) -> None:
        store.save_result("name_tagger_emissions", self.emissions)
        store.save_result("name_tagger_transitions", self.transitions)

    @classmethod
    def load(cls, store: Store) -> "NameTagger":
        return cls(
            store.result("name_tagger_emissions"),
            store.result("name_tagger_transitions"),
        )

    def tag(self, articles: DataFrame) -> DataFrame:
        """Extract names from each article's full ``content`` as ``(article_id, kind, name, first_token, mentions)``."""
        transition_counts = np.zeros((len(TAGS), len(TAGS)))
        for prev_tag, tag, count in collect_bounded(
            self.transitions, transition_counts.size, "pairs of tags"
        ):
            transition_counts[prev_tag, tag] = count

        def decode(candidates: pa.Array) -> pa.Array:
            return viterbi_decode(candidates, transition_counts)

        article_words = articles.select(
            "article_id", F.posexplode(words("content")).alias("position", "word")
        )
        tag_probs = spool(self._beliefs(article_words.select("word").distinct()))
        return (
            skew_join(article_words, tag_probs, ["word"])
            .groupBy("article_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "word", "belief"))
                ).alias("candidates")
            )
            .withColumn(
                "tags",
                F.arrow_udf(decode, "array<int>").asNondeterministic()("candidates"),
            )
            .transform(tagged_names)
            .groupBy("article_id", "kind", "name")
            .agg(F.min("position").alias("first_token"), F.count("*").alias("mentions"))
        )

    def _beliefs(self, vocabulary: DataFrame) -> DataFrame:
        """Estimate each word's tag probabilities, smoothing each feature's counts with the less specific estimate."""

        def update_probs(probs: Column, feature: Column) -> Column:
            total = F.aggregate(feature["counts"], F.lit(1.0), lambda acc, x: acc + x)
            return F.zip_with(
                probs, feature["counts"], lambda prior, count: (prior + count) / total
            )

        matched_features = F.sort_array(F.collect_list(F.struct("level", "counts")))
        return (
            skew_join(
                vocabulary.select("word", _word_features(fold("word"))),
                self.emissions,
                ["level", "clue"],
            )
            .groupBy("word")
            .agg(
                F.aggregate(
                    matched_features, F.lit([1 / len(TAGS)] * len(TAGS)), update_probs
                ).alias("belief")
            )
        )


def with_is_new(names: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true if no warehouse article lists the ``name``, compared after normalization."""
    stored_names = listed_names(warehouse).select("name").distinct()
    known_names = stored_names.select(
        phrase("name").alias("folded"), F.lit(False).alias("is_new")
    ).distinct()
    joined = skew_join(
        names.withColumn("folded", phrase("name")), known_names, ["folded"], "left"
    )
    return joined.fillna({"is_new": True}).drop("folded")


def _word_features(word: Column) -> Column:
    """Explode a normalized word into feature rows: an empty feature at ``level`` 0, its shapes, then the word."""
    shapes = (
        F.concat_ws(
            " ",
            F.length(word),
            F.left(word, F.lit(prefix_len)),
            F.right(word, F.lit(suffix_len)),
        )
        for prefix_len, suffix_len in WORD_SHAPES
    )
    return F.posexplode(F.array(F.lit(""), *shapes, word)).alias("level", "clue")
