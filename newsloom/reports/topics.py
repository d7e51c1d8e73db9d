"""Reports on message log contents and consumer lag. Message bodies are never decoded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions import framing
from newsloom.functions.text import digest
from newsloom.functions.times import utc_date
from newsloom.operators.joins import skew_join
from newsloom.operators.offsets import latest_committed_offsets, is_unread
from newsloom.sources.message_log import PARTITION
from newsloom.sources.registry import VALUE_SUFFIX

_BACKLOG_BLOCK = 1 << 14


def schema_usage(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count messages and bytes per topic, day and header schema ID, to show when an old version can be retired."""
    versions = (
        schema_versions.groupBy("subject", "schema_id")
        .agg(F.max("version_no").alias("version_no"))
        .withColumn(
            "is_latest",
            F.col("version_no")
            == F.max("version_no").over(Window.partitionBy("subject")),
        )
    )
    return (
        messages.filter(framing.header_error().isNull())
        .groupBy(
            "topic_name",
            utc_date("msg_ts").alias("day"),
            framing.schema_id().alias("schema_id"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.length("msg_value") - framing.HEADER_BYTES).alias("body_bytes"),
        )
        .withColumn("subject", F.concat("topic_name", F.lit(VALUE_SUFFIX)))
        .join(versions, ["subject", "schema_id"], "left")
        .fillna({"is_latest": False})
        .select(
            "topic_name",
            "day",
            "schema_id",
            "version_no",
            "is_latest",
            "messages",
            "body_bytes",
        )
    )


def backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread message count and oldest unread timestamp per consumer group and partition of its topics.

    Offsets have gaps, so lag is computed by counting messages rather than subtracting offsets. An offset block with
    no committed offset is either fully read or fully unread, so it is pre-aggregated before the join to the groups.
    """
    keys = ["group_name", *PARTITION]
    offsets = latest_committed_offsets(commits).select(*keys, "next_offset")
    commit_blocks = offsets.selectExpr(
        *PARTITION, f"next_offset & -{_BACKLOG_BLOCK} AS block", "true AS occupied"
    )
    with_block = messages.selectExpr(
        *PARTITION, "msg_offset", "msg_ts", f"msg_offset & -{_BACKLOG_BLOCK} AS block"
    )
    offset_ranges = (
        skew_join(with_block, commit_blocks.distinct(), [*PARTITION, "block"], "left")
        .groupBy(*PARTITION, F.expr("if(occupied, msg_offset, block) AS msg_offset"))
        .agg(F.count("*").alias("messages"), F.min("msg_ts").alias("oldest"))
    )
    subscriptions = offsets.select("group_name", "topic_name").distinct()
    return (
        skew_join(
            skew_join(offset_ranges, subscriptions, ["topic_name"]),
            offsets,
            keys,
            "left",
        )
        .unionByName(offsets, allowMissingColumns=True)
        .groupBy(*keys, "next_offset")
        .agg(
            F.sum(F.when(is_unread(), F.col("messages")).otherwise(0)).alias("waiting"),
            F.min(F.when(is_unread(), F.col("oldest"))).alias("oldest_waiting"),
        )
    )


def delivery(messages: DataFrame) -> DataFrame:
    """Report message count, offset range, offset gaps, null values, bytes and duplicate values per partition."""
    totals = messages.groupBy(*PARTITION).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.length("msg_value")), F.lit(0)).alias("value_bytes"),
        (F.count("msg_value") - F.count_distinct(digest("msg_value"))).alias("resent"),
    )
    return totals.join(_offset_gaps(messages), list(PARTITION)).select(
        *PARTITION,
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        "null_values",
        "value_bytes",
        "resent",
    )


def _offset_gaps(messages: DataFrame) -> DataFrame:
    """Count offset gaps without sorting, by packing offsets into 64-bit bitmaps and counting runs of set bits.

    A run starts at a set bit whose preceding bit is unset. For a block's lowest bit, the preceding bit is the
    highest bit of the previous block, which is propagated as ``carry``.
    """
    bitmaps = messages.groupBy(
        *PARTITION, F.shiftright("msg_offset", 6).alias("block")
    ).agg(F.bit_or(F.expr("1L << int(msg_offset & 63)")).alias("bits"))
    bits_and_carry = F.expr(
        "stack(2, block, bits, 0L, block + 1, 0L, bits >>> 63) AS (block, bits, carry)"
    )
    return (
        bitmaps.select(*PARTITION, bits_and_carry)
        .groupBy(*PARTITION, "block")
        .agg(F.bit_or("bits").alias("bits"), F.bit_or("carry").alias("carry"))
        .groupBy(*PARTITION)
        .agg(
            (F.sum(F.expr("bit_count(bits & ~(bits << 1 | carry))")) - 1).alias("gaps")
        )
    )
