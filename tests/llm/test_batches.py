import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newsloom.llm.batches import spool_in_batches
from tests.llm.support import documents
from tests.support.frames import collect_sorted_rows

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_without_splitting_oversized_text(spark):
    def get_text_lengths(text_batches):
        for batch in text_batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    docs = documents(spark, ["x" * 1000] * 40 + ["x" * 50_000])
    spooled = spool_in_batches(
        docs.mapInArrow(get_text_lengths, "lengths array<long>"), 3000
    )
    lengths_per_batch = [lengths for (lengths,) in collect_sorted_rows(spooled)]
    assert max(map(len, lengths_per_batch)) <= 3
    assert sorted(length for lengths in lengths_per_batch for length in lengths) == [
        1000
    ] * 40 + [50_000]


def test_restores_session_batch_size_after_failure(spark):
    before = spark.conf.get(BATCH_BYTES)
    with pytest.raises(PySparkException, match="broken"):
        spool_in_batches(
            spark.range(1).select(F.raise_error("broken").cast("string").alias("text")),
            3000,
        )
    assert spark.conf.get(BATCH_BYTES) == before
