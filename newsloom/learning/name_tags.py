"""BIOES-style name tagging: deriving training tags from stored names, Viterbi decoding and span extraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.evaluation import once
from newsloom.functions.text import tokens
from newsloom.operators.prompts import model_input
from newsloom.records import NAME_COLUMNS
from newsloom.settings import Settings

# Tag 0 marks words outside any name. Each kind has four tags: single-word name, and first, inner and last word.
OUTSIDE_TAG = 0
ONLY, FIRST, INNER, LAST = ROLES = range(4)
NAME_KINDS = list(NAME_COLUMNS)
TAGS = range(1 + len(NAME_KINDS) * len(ROLES))


def tag_words(articles: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(word, previous, tag)`` for every token by matching each article's stored names against its text.

    Names are matched longest first, and matched words are rewritten as ``word/tag`` so no other name can match
    them. Words are separated by two spaces so that adjacent matches each have their own delimiter. Unmatched words
    beyond the labelling model's truncated input get a null tag, because they may be unlabelled names.
    """

    def get_tag_at(position: Column) -> Column:
        token = F.get("marked", position)
        name_tag = F.when(
            token.contains("/"), F.substring_index(token, "/", -1).cast("int")
        )
        return name_tag.when(position < F.col("words_seen"), OUTSIDE_TAG)

    tagged_text = F.aggregate(
        _longest_names_first(), _join_and_pad_words(tokens("content")), _tag_name
    )
    is_truncated = F.length("content") > settings.prompt_chars
    num_prompt_words = F.size(
        F.when(is_truncated, tokens(model_input("content", settings))).otherwise(
            F.col("marked")
        )
    )
    return (
        articles.select(
            "content", once(F.split(F.trim(tagged_text), "  ")).alias("marked")
        )
        .select("marked", num_prompt_words.alias("words_seen"))
        .select("*", F.posexplode("marked").alias("position", "token"))
        .select(
            F.substring_index("token", "/", 1).alias("word"),
            get_tag_at(F.col("position") - 1).alias("previous"),
            get_tag_at(F.col("position")).alias("tag"),
        )
    )


def viterbi_decode(candidates: pa.Array, transition_counts: np.ndarray) -> pa.Array:
    """Return the most likely tag sequence for each article, given per-word tag probabilities (``belief``).

    Decoding is vectorized across all articles in the batch, one word position per step.
    """
    flat_words = candidates.flatten()
    offsets = candidates.offsets.to_numpy() - candidates.offsets[0].as_py()
    is_sequence_start = np.zeros(len(flat_words) + 1, bool)
    is_sequence_start[offsets] = True
    smoothed_counts = transition_counts + 1e-6
    log_transitions = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    tag_probs = flat_words.field("belief").flatten().to_numpy().reshape(-1, len(TAGS))
    tag_counts = transition_counts.sum(axis=0)
    # Name tags unseen in training have no frequency to divide by, so they are excluded.
    scores = np.where(
        (tag_counts > 0) | np.equal(TAGS, OUTSIDE_TAG),
        np.log(tag_probs / np.maximum(tag_counts, 1)),
        -np.inf,
    )

    step_indices = [np.flatnonzero(is_sequence_start[:-1])]
    scores[step_indices[0]] += log_transitions[OUTSIDE_TAG]
    while len(
        next_indices := step_indices[-1][~is_sequence_start[step_indices[-1] + 1]] + 1
    ):
        scores[next_indices] += (
            scores[next_indices - 1, :, None] + log_transitions
        ).max(axis=1)
        step_indices.append(next_indices)

    tags = np.zeros(len(is_sequence_start), np.int32)
    for indices in reversed(step_indices):
        next_tag = np.where(
            is_sequence_start[indices + 1], OUTSIDE_TAG, tags[indices + 1]
        )
        tags[indices] = (scores[indices] + log_transitions.T[next_tag]).argmax(axis=1)
    return pa.ListArray.from_arrays(offsets, tags[:-1])


def tagged_names(articles: DataFrame) -> DataFrame:
    """Extract ``(article_id, kind, name, position)`` rows from each article's ``candidates`` and ``tags``."""
    tag, start = F.col("tag"), F.col("index") + 1
    kind_index = ((tag - 1) / len(ROLES)).cast("int")
    role = (tag - 1) % len(ROLES)
    span_length = F.array_position(
        F.slice("tags", start, F.size("tags")), tag - FIRST + LAST
    ).cast("int")
    span = F.slice("candidates", start, F.when(role == ONLY, 1).otherwise(span_length))
    return (
        articles.select("*", F.posexplode("tags").alias("index", "tag"))
        .filter((tag != OUTSIDE_TAG) & role.isin(ONLY, FIRST))
        .select(
            "article_id",
            F.lit(NAME_KINDS)[kind_index].alias("kind"),
            once(span).alias("span"),
        )
        .filter(F.size("span") > 0)
        .selectExpr(
            "article_id",
            "kind",
            "array_join(span.word, ' ') AS name",
            "span[0].position AS position",
        )
    )


def _longest_names_first() -> Column:
    def build_name_structs(kind: str) -> Column:
        first_tag = F.lit(1 + NAME_KINDS.index(kind) * len(ROLES)).alias("first_tag")
        tokenized = F.transform(F.coalesce(NAME_COLUMNS[kind], F.array()), tokens)
        return F.transform(
            tokenized,
            lambda name: F.struct(
                F.size(name).alias("size"), name.alias("words"), first_tag
            ),
        )

    return F.sort_array(
        F.filter(
            F.concat(*map(build_name_structs, NAME_KINDS)),
            lambda name: name["size"] > 0,
        ),
        asc=False,
    )


def _tag_name(text: Column, name: Column) -> Column:
    def append_tag(word: Column, index: Column) -> Column:
        role = (
            F.when(name["size"] == 1, ONLY)
            .when(index == 0, FIRST)
            .when(index == name["size"] - 1, LAST)
        )
        return F.concat_ws("/", word, name["first_tag"] + role.otherwise(INNER))

    return F.replace(
        text,
        _join_and_pad_words(name["words"]),
        _join_and_pad_words(F.transform(name["words"], append_tag)),
    )


def _join_and_pad_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
