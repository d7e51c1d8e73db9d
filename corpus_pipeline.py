"""Build a tokenised training mix from raw documents: filter by quality, drop near duplicates, mix sources, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return rows of ``docs`` with every column unchanged, regardless of its name. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import bpe, mixing, recipes, simhash
from newsloom.llm.columns import pack, unpack, sanitized_text
from newsloom.llm.tables import read_table
from newsloom.session import spool, repartition_if_small


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive or dissimilar to those labelled good.

    Identical rows get the same result.
    """
    return _filter_and_unpack(
        recipes.evaluate_quality_rules(
            _pack_working_columns(docs), read_table(spark, sf_dir, "labels")
        ),
        F.col("kept"),
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that the classifier rejects, treating null text as empty. Keep all rows if there are no labels.

    The classifier is trained on the unfiltered corpus because the rules leave very few negative examples in ``docs``.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return _filter_and_unpack(
        recipes.score_with_classifier(_pack_working_columns(docs), *training_dfs),
        F.col("predicted") == 1,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Null and wordless texts form one group."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times. Copies keep their id."""
    sized_df = mixing.with_size(_pack_working_columns(docs, "source"))
    return unpack(mixing.apply_mix_plan(sized_df, recipes.plan_default_mix(sized_df)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trip`` is true if the ids decode back to it."""
    decoded_df = bpe.with_token_ids(
        _pack_working_columns(docs), bpe.Vocabulary.load(), decode=True
    )
    checked_df = decoded_df.withColumn(
        "round_trip", F.col("decoded") == sanitized_text()
    )
    return unpack(checked_df, "n_tokens", "token_ids", "round_trip").drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs


def _pack_working_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack the original row alongside an operator's input columns so that its output cannot overwrite the row."""
    return pack(
        repartition_if_small(docs),
        **{name: F.col(name) for name in ("doc_id", "text", *extra_columns)}
    )


def _filter_and_unpack(packed_df: DataFrame, condition: Column) -> DataFrame:
    return unpack(packed_df.filter(condition))
