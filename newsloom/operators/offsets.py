"""Committed offsets of consumer groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.session import spool
from newsloom.sources.message_log import PARTITION


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the most recently committed ``next_offset`` per group and partition, which may be a rewind.

    The result is materialized so that Spark knows how small it is before planning a join with the messages.
    """
    latest = F.max(F.struct("committed_at", "next_offset")).alias("commit")
    return spool(
        commits.groupBy("group_name", *PARTITION)
        .agg(latest)
        .select("group_name", *PARTITION, "commit.*")
    )


def is_unread() -> Column:
    """Return whether a message is at or after the joined ``next_offset``. With no commit, all messages are unread."""
    return F.col("next_offset").isNull() | (F.col("msg_offset") >= F.col("next_offset"))
