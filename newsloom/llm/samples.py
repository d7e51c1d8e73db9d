"""Size-limited sampling of labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.ranking import first_per_group
from newsloom.session import spool

_HASH_RANGE = 1 << 62


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_examples`` documents labelled 0 or 1 in ``label_col``.

    Ids are sampled by hash, so the result is independent of partitioning and row order. Only the sampled ids are
    broadcast, and only their texts are shuffled. Null and conflicting labels are dropped. Documents that share an id
    are deduplicated by keeping the text that sorts first.
    """
    valid_labels = spool(
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
        .select("doc_id", "label")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled = sample_by_hash(valid_labels, ["doc_id"], max_examples)
    return first_per_group(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"),
        ["doc_id"],
        ["text"],
    )


def sample_by_hash(
    materialized_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, ordered by hash."""
    unit_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE)) / _HASH_RANGE
    # Pre-filter so that the number of rows reaching the final limit task is independent of the partition count.
    return (
        materialized_df.filter(
            unit_hash * materialized_df.count() <= 2 * max_rows + 100
        )
        .orderBy(unit_hash, *keys)
        .limit(max_rows)
    )
