"""Word segmentation for names written without spaces, such as ``freecasinobonus``.

Each name's substrings are joined to a dictionary table, which can be any size. The Viterbi algorithm then finds the
minimum-cost path through the lattice of matching words.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.session import spool

MAX_WORD_LENGTH = 24
# An out-of-vocabulary segment gets a count of 1, and its probability is divided by 10 for each letter.
_UNKNOWN_LETTER_COST = math.log(10)


def letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def build_dictionary(df: DataFrame, text: Column) -> DataFrame:
    """Return ``(word, count)`` for the lowercased letter sequences in ``text``."""
    words = df.select(F.explode(letter_runs(text)).alias("word"))
    return words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def segment(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Segment each distinct non-null, non-empty ``name`` with a unigram model and return ``(name, words)``.

    Counts of duplicate ``dictionary`` entries are summed. The words always concatenate to the full name, with each
    out-of-vocabulary span kept as a single segment. Ties between paths are broken in favour of the longer last word.
    """
    counts = spool(
        dictionary.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    unknown_cost = math.log((counts.agg(F.sum("count")).first()[0] or 0) + 1)
    name, start = F.col("name"), F.col("start")
    substrings = (
        names.select("name")
        .filter(name != "")
        .distinct()
        .select(
            "name",
            F.sha2(name, 256).alias("digest"),
            F.posexplode(F.split(name, "")).alias("start", "letter"),
        )
        .select(
            "digest",
            "start",
            F.when(start == 0, name).alias("name"),
            F.substring(name, start + 1, MAX_WORD_LENGTH).alias("ahead"),
        )
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("ahead"))))
        .select(
            "digest",
            "name",
            "start",
            "length",
            F.left("ahead", F.col("length")).alias("word"),
        )
    )
    edge = F.struct(
        (start + F.col("length")).alias("end"),
        start,
        (unknown_cost - F.log("count")).alias("cost"),
    )
    lattices = (
        skew_join(substrings, counts, ["word"], "left")
        .groupBy("digest")
        .agg(
            F.max("name").alias("name"),
            F.collect_list(F.when(F.col("count").isNotNull(), edge)).alias("steps"),
        )
    )

    def decode_lattices(
        lattice_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in lattice_batches:
            rows = zip(batch["name"], batch["steps"], strict=True)
            words = [
                _viterbi(text.as_py(), edges.as_py(), unknown_cost)
                for text, edges in rows
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    return lattices.select("name", "steps").mapInArrow(
        decode_lattices, "name string, words array<string>"
    )


def _viterbi(name: str, edges: list[dict], unknown_cost: float) -> list[str]:
    incoming_edges = [[] for _ in range(len(name) + 1)]
    for edge in edges:
        incoming_edges[edge["end"]].append(edge)
    # best[i] holds the minimum path cost to position i and the start offset of that path's last word.
    best, unknown_path = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(unknown_path, (best[-1][0] + unknown_cost, end - 1))
        unknown_path = (cost + _UNKNOWN_LETTER_COST, start)
        word_paths = [
            (best[edge["start"]][0] + edge["cost"], edge["start"])
            for edge in incoming_edges[end]
        ]
        best.append(min([unknown_path, *word_paths]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
