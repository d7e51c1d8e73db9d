"""Read a topic as a consumer group, starting from its committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.operators.messages import of_topic
from newsloom.operators.offsets import latest_committed_offsets, is_unread
from newsloom.session import collect_bounded
from newsloom.sources.message_log import PARTITION
from newsloom.sources.store import Store
from newsloom.sources.tables import batch_number

# Above this partition count, adjacent partitions share an offset bound to keep the predicate short.
_MAX_BOUNDS = 64


class Consumer:
    """Copies a consumer group's unread messages to the store, then commits the new offsets there.

    ``commits`` is the group's external commit history. A newer external commit, such as an offset reset,
    takes precedence.
    """

    def __init__(
        self, group: str, topic: str, commits: DataFrame, store: Store
    ) -> None:
        self._group = group
        self._topic = topic
        self._history = of_topic(commits, topic).filter(F.col("group_name") == group)
        self.output = store.table(f"{group}.{topic}.messages")
        self.offsets = store.table(f"{group}.{topic}.offsets")

    def poll(self, messages: DataFrame) -> DataFrame:
        """Consume all unread messages, including invalid ones, and return the newly stored batch."""
        # A crash between the two writes leaves the last batch uncommitted, so recover its offsets from its rows.
        self._commit_last_batch()
        committed_offsets = latest_committed_offsets(self._commits()).select(
            *PARTITION, "next_offset"
        )
        candidates = of_topic(messages, self._topic).filter(
            _offset_pushdown_predicate(committed_offsets)
        )
        unread = skew_join(candidates, committed_offsets, PARTITION, "left").filter(
            is_unread()
        )
        self.output.append(unread.drop("next_offset"))
        self._commit_last_batch()
        return self.output.read(self.output.batches(last=1))

    def _commits(self) -> DataFrame:
        return (
            self._history.unionByName(self.offsets.read())
            if self.offsets.exists()
            else self._history
        )

    def _commit_last_batch(self) -> None:
        for batch in self.output.batches(last=1):
            # Guard against clock skew: an earlier commit with a later timestamp would override this one.
            commit_ts = F.greatest(
                F.current_timestamp(),
                self._commits().agg(F.max("committed_at")).scalar(),
            )
            next_offsets = (
                self.output.read([batch])
                .groupBy(*PARTITION)
                .agg((F.max("msg_offset") + 1).alias("next_offset"))
            )
            commits = next_offsets.select(
                F.lit(self._group).alias("group_name"),
                "*",
                commit_ts.alias("committed_at"),
            )
            self.offsets.append(commits, f"after-{batch_number(batch)}")


def _offset_pushdown_predicate(committed_offsets: DataFrame) -> str:
    """Build a predicate of offset lower bounds, using simple ranges so the scan can skip row groups.

    Unread messages are never filtered out. Partitions without a commit are left unbounded, as are any that share
    a range with such a partition.
    """
    bucket_width = (
        committed_offsets.agg(F.max("partition_no")).first()[0] or 0
    ) // _MAX_BOUNDS + 1
    ranges = (
        committed_offsets.filter("partition_no >= 0")
        .groupBy(F.expr(f"partition_no div {max(bucket_width, 1)}"))
        .agg(
            F.min("partition_no"),
            F.max("partition_no"),
            F.count("next_offset"),
            F.min("next_offset"),
        )
    )
    clauses, gap_start = [], -(1 << 31)
    for _, first, last, committed_count, min_offset in sorted(
        collect_bounded(ranges, _MAX_BOUNDS, "ranges of partitions")
    ):
        if committed_count == last - first + 1:
            if gap_start < first:
                clauses.append(
                    f"partition_no >= {gap_start} AND partition_no < {first}"
                )
            clauses.append(
                f"partition_no >= {first} AND partition_no <= {last} AND msg_offset >= {min_offset}"
            )
            gap_start = last + 1
    return " OR ".join([*clauses, f"partition_no >= {gap_start}"])
