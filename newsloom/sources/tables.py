"""Parquet output tables with idempotent writes, so a restarted job neither duplicates nor loses rows.

A table is a folder of ``batch=<number>-<label>`` subfolders. Each batch is written to a hidden staging folder and
then renamed, so readers never see a partial batch. Nothing is overwritten or deleted. Each table requires a single
writer at a time and a file system with atomic folder renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.operators.ranking import first_per_group
from newsloom.session import collect_bounded, spool
from newsloom.sources.files import Folder

_SCHEMA_FILE = "_schema.json"
_BATCH_NAME = re.compile(r"batch=(?P<number>\d+)-(?P<label>[\w.-]+)")
_SNAPSHOT = "snapshot"


class AppendTable:
    """An append-only table that is created on first write and supports additive schema evolution."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def batches(self, last: int | None = None) -> list[str]:
        """Return the names of all batches, or only the ``last`` N, oldest first."""
        return self.folder.names("batch=*", last)

    def exists(self) -> bool:
        return bool(self.batches(last=1))

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self._labelled(label))

    def next_batch_number(self) -> int:
        return _next_batch_number(self.batches(last=1))

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        check: Callable[[str], None] | None = None,
    ) -> None:
        """Append ``df`` as one batch. Does nothing if a batch with this label already exists.

        ``check`` is called with the staging path after the write and can raise to prevent the commit.
        """
        if label and self.holds(label):
            return
        batches = self.batches(last=1)
        attempt_id = new_batch_label()
        name = f"batch={_next_batch_number(batches):09d}-{label or attempt_id}"
        if not _BATCH_NAME.fullmatch(name):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        schema = (
            _merge_schemas(self._schema_of(batches[-1]), df.schema)
            if batches
            else df.schema
        )
        staging_name = f"_staged-{attempt_id}"
        df.write.partitionBy(*partition_by).parquet(self.folder.child(staging_name))
        self.folder.write_text(f"{staging_name}/{_SCHEMA_FILE}", schema.json())
        if check:
            check(self.folder.child(staging_name))
        self.folder.publish(staging_name, name)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read all committed batches, or only the given ones. Columns missing from older batches are null."""
        batches = self._required(batches)
        schema = self._schema_of(batches[-1])
        return self._scan(batches, schema).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def history(self) -> DataFrame:
        """Read all rows with their ``batch`` name, which sorts in write order."""
        return self._scan(self._required(None), self.schema())

    def schema(self) -> StructType:
        return self._schema_of(self._required(self.batches(last=1))[-1])

    def columns(self) -> list[str]:
        return [
            name
            for batch in self.batches(last=1)
            for name in self._schema_of(batch).names
        ]

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized ``keys``, scanning the key columns first to prune batches."""
        batches = self._required(None)
        matches = (
            self._scan(batches, keys.schema)
            .join(keys, keys.columns, "left_semi")
            .select("batch")
            .distinct()
        )
        matched_batches = {
            f"batch={row.batch}"
            for row in collect_bounded(matches, len(batches), "batches")
        }
        return self.read(sorted({*matched_batches, batches[-1]})).join(
            keys, keys.columns, "left_semi"
        )

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with this label."""
        return self.read(self._labelled(label))

    def stream(self, max_batch_bytes: int = 0) -> DataFrame:
        """Read existing and future batches as a stream."""
        reader = self.spark.readStream.schema(self.schema())
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.folder.child("batch=*"))

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        prefix: str = "",
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose key is not yet in the table, matching on the stored ``prefix + key`` columns.

        Streaming jobs pass their batch ``label``. The checkpoint already prevents reprocessing, so only batches
        from other writers are checked, and usually there are none. ``within`` holds the values of ``df`` for a
        subset of the key columns. It prefilters the stored keys so the anti join can avoid shuffling ``df``.
        """
        writer_tag = f"-{label.rpartition('.')[0]}." if label else None
        other_batches = [
            name for name in self.batches() if not (writer_tag and writer_tag in name)
        ]
        if not other_batches or not all(
            prefix + key in self._schema_of(other_batches[-1]).names for key in keys
        ):
            return df
        existing_keys = (
            self.read(other_batches).select([prefix + key for key in keys]).toDF(*keys)
        )
        if within is not None:
            existing_keys = spool(
                existing_keys.join(within, within.columns, "left_semi")
            )
        return df.join(existing_keys, list(keys), "left_anti")

    def _scan(self, batches: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given batches, including the ``batch`` column added by partition discovery."""
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(self.folder.child, batches))

    def _labelled(self, label: str) -> list[str]:
        return self.folder.names(f"batch={'?' * 9}-{label}")

    def _required(self, batches: Sequence[str] | None) -> Sequence[str]:
        batches = self.batches() if batches is None else batches
        if not batches:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        return batches

    def _schema_of(self, batch: str) -> StructType:
        """Return the table schema as of this batch. Storing it avoids scanning every Parquet footer on read."""
        return StructType.fromJson(
            json.loads(self.folder.read_text(f"{batch}/{_SCHEMA_FILE}"))
        )


class AggregateTable:
    """A merge-on-read table that holds the result of applying ``aggregate_fn`` to all merged rows.

    ``aggregate_fn`` must give the same result on partial aggregates as on raw rows, as sum, min and
    last-write-wins do. The cost of a merge then depends only on the incoming rows. Readers aggregate the batches
    from the latest snapshot onward, and a new snapshot is written once there are ``max_batches`` of them. Batches
    before the latest snapshot are no longer read.
    """

    def __init__(
        self,
        storage: AppendTable,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        max_batches: int = 48,
    ):
        self.storage = storage
        self._fold = aggregate_fn
        self._max_batches = max_batches

    def exists(self) -> bool:
        return self.storage.exists()

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Merge ``df`` into the table. Reusing a label leaves the contents unchanged."""
        self.storage.append(self._prepared(df), label)
        if len(self._live_batches()) >= self._max_batches:
            self.compact()

    def read(self) -> DataFrame:
        live_batches = self._live_batches()
        return (
            self._combined(live_batches)
            if len(live_batches) > 1
            else self.storage.read(live_batches)
        )

    def compact(self) -> None:
        """Write the current contents as a snapshot, so that reads need only a plain scan."""
        if len(self._live_batches()) > 1:
            self.storage.append(
                self.read(), f"{self.storage.next_batch_number()}.{_SNAPSHOT}"
            )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return self._fold(df)

    def _combined(self, live_batches: list[str]) -> DataFrame:
        return self._fold(self.storage.read(live_batches))

    def _live_batches(self) -> list[str]:
        batches = self.storage.batches()
        snapshot_indices = [
            index
            for index, name in enumerate(batches)
            if name.endswith(f".{_SNAPSHOT}")
        ]
        return batches[max(snapshot_indices, default=0) :]


class KeyedTable(AggregateTable):
    """A table with one row per key, where each merge is an upsert.

    Keys must be unique within each merge. The oldest live batch is usually by far the largest, so readers
    anti-join it against the updated keys instead of sorting it together with the updates.
    """

    _MERGE_NO = "_merge_no"

    def __init__(
        self, storage: AppendTable, keys: Sequence[str], max_batches: int = 48
    ) -> None:
        super().__init__(
            storage,
            lambda df: first_per_group(df, keys, [F.desc(self._MERGE_NO)]),
            max_batches,
        )
        self._keys = list(keys)

    def read(self) -> DataFrame:
        return super().read().drop(self._MERGE_NO)

    def _prepared(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._MERGE_NO, F.lit(self.storage.next_batch_number()))

    def _combined(self, live_batches: list[str]) -> DataFrame:
        base = self.storage.read(live_batches[:1])
        updates = self.storage.read(live_batches[1:])
        unchanged = base.join(updates.select(*self._keys), self._keys, "left_anti")
        latest_updates = self._fold(updates) if len(live_batches) > 2 else updates
        return latest_updates.unionByName(unchanged, allowMissingColumns=True)


def new_batch_label() -> str:
    """Generate a unique batch label."""
    return uuid.uuid4().hex


def batch_number(name: str) -> int:
    return int(_BATCH_NAME.fullmatch(name)["number"])


def _next_batch_number(batches: Sequence[str]) -> int:
    return batch_number(batches[-1]) + 1 if batches else 0


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing schema with any new columns appended. Raises ``TypeError`` if a column changes type."""
    for field in incoming:
        if field.name in existing.names:
            old_type = existing[field.name].dataType.simpleString()
            new_type = field.dataType.simpleString()
            if old_type != new_type:
                raise TypeError(
                    f"column {field.name} is stored as {old_type} and cannot take {new_type}"
                )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
