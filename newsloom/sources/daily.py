"""Batch tables partitioned by day, with small-file compaction.

Compacted files are written to the hidden ``_merged`` subfolder; loaded batches are never modified or deleted.
:class:`DailyTable` reads the compacted files instead of the originals. Streams and plain Parquet readers skip
hidden folders and keep reading the original batches, so every reader sees each row exactly once.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F

from newsloom.session import collect_bounded
from newsloom.sources.tables import AppendTable, batch_number, new_batch_label

TARGET_FILE_BYTES = 128 << 20
MAX_DAYS = 100_000


class RowCountError(RuntimeError):
    """Raised when the row counts of compacted files do not match those of the source files."""


@dataclass(frozen=True)
class DayFolder:
    """A partition folder ``<root>/<batch>/<day>``, where ``batch`` and ``day`` have the form ``column=value``."""

    root: str
    batch: str
    day: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.batch}/{self.day}"


class DailyTable:
    """A view of ``loads``, whose batches are partitioned by ``day_column``, that prefers compacted files."""

    def __init__(self, loads: AppendTable, day_column: str) -> None:
        self.loads = loads
        self.day_column = day_column
        self.spark = loads.spark
        self.merges = AppendTable(loads.spark, loads.folder.child("_merged"))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a batch. Does nothing if the label was already loaded, even if it has since been compacted."""
        self.loads.append(df, label, partition_by=[self.day_column])

    def read(self) -> DataFrame:
        schema = self.loads.schema()
        folders = self.folders()
        columns = (F.col(f"`{name}`") for name in schema.names)
        return (
            _scan(self.spark.read.schema(schema), folders, *columns)
            if folders
            else self.loads.read()
        )

    def folders(self) -> list[DayFolder]:
        """Return the active partition folders: each day's latest compaction and any batches loaded after it."""
        compacted = {folder.day: folder for folder in self._folders_of(self.merges)}
        # A compaction's label ends with the number of batches that had been loaded when it ran.
        cutoffs = {
            day: int(folder.batch.rpartition(".")[2])
            for day, folder in compacted.items()
        }
        uncompacted = [
            f
            for f in self._folders_of(self.loads)
            if batch_number(f.batch) >= cutoffs.get(f.day, 0)
        ]
        return [*compacted.values(), *uncompacted]

    def file_counts(self) -> DataFrame:
        """Return the ``folder`` name, number of ``files`` and total ``bytes`` per ``day`` without opening any file."""
        folders = self.folders()
        if not folders:
            return self.spark.createDataFrame(
                [], "day date, folder string, files bigint, bytes bigint"
            )
        columns = (
            F.col(self.day_column).cast("date").alias("day"),
            _folder_name("path"),
            F.col("length"),
        )
        files = _scan(self.spark.read, folders, *columns, file_format="binaryFile")
        return files.groupBy("day", "folder").agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def merge_files(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact fragmented days into files of about ``target_bytes`` and return the number of days compacted.

        Each day is allowed one file, plus one for every ``target_bytes / 2`` of data. Compaction reduces the total
        size of small files, so a day may need a second pass. Each pass commits atomically after a row count check.
        """
        if target_bytes < 1:
            raise ValueError("the target size must be at least one byte")
        needs_compaction = F.col("files") > 1 + 2 * F.col("bytes") / target_bytes
        previous_counts: dict[str, int] = {}
        while True:
            fragmented_days = collect_bounded(
                self.file_counts().filter(needs_compaction), MAX_DAYS, "days"
            )
            days_to_compact = [
                day
                for day in fragmented_days
                if day.files < previous_counts.get(day.folder, math.inf)
            ]
            if not days_to_compact:
                return len(previous_counts)
            self._rewrite(days_to_compact, target_bytes)
            previous_counts |= {day.folder: day.files for day in days_to_compact}

    def _rewrite(self, days: Sequence[Row], target_bytes: int) -> None:
        """Compact the given days with one task per output file.

        Rows are partitioned by a hash of their source file and row index, so duplicate rows do not cause skew.
        """
        n_files = {day.folder: math.ceil(day.bytes / target_bytes) for day in days}
        partition_ranges = self.spark.createDataFrame(
            zip(n_files, n_files.values(), accumulate(n_files.values()), strict=True),
            "_day string, _files int, _end int",
        )
        schema = self.loads.schema()
        sources = [folder for folder in self.folders() if folder.day in n_files]
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
        day = _folder_name("_metadata.file_path").alias("_day")
        repartitioned = (
            _scan(
                self.spark.read.schema(schema),
                sources,
                *(F.col(f"`{name}`") for name in schema.names),
                day,
                salt,
            )
            .join(F.broadcast(partition_ranges), "_day")
            .repartitionById(
                sum(n_files.values()),
                (F.col("_end") - 1 - F.pmod("_place", "_files")).cast("int"),
            )
            .drop("_place", *partition_ranges.columns)
        )

        def validate_row_counts(staging_path: str) -> None:
            outputs = [DayFolder(staging_path, ".", name) for name in n_files]
            if self._row_counts(outputs) != self._row_counts(sources):
                raise RowCountError(
                    f"{staging_path} lacks or repeats rows, so the old files stay in use"
                )

        label = f"{new_batch_label()}.{self.loads.next_batch_number()}"
        self.merges.append(
            repartitioned,
            label,
            partition_by=[self.day_column],
            check=validate_row_counts,
        )

    def _row_counts(self, folders: Collection[DayFolder]) -> dict[str, int]:
        df = _scan(
            self.spark.read.schema(self.loads.schema()),
            folders,
            _folder_name("_metadata.file_path"),
        )
        return dict(collect_bounded(df.groupBy("folder").count(), MAX_DAYS, "days"))

    def _folders_of(self, table: AppendTable) -> list[DayFolder]:
        root = table.folder.qualified()
        return [
            DayFolder(root, *path.split("/")[-2:])
            for path in table.folder.paths(f"batch=*/{self.day_column}=*")
        ]


def _scan(
    reader: DataFrameReader,
    folders: Collection[DayFolder],
    *columns: Column,
    file_format: str = "parquet",
) -> DataFrame:
    """Union one scan per root, using it as ``basePath`` so Spark discovers the batch and day partitions."""
    scans = (
        reader.load(
            [f.path for f in folders if f.root == root], file_format, basePath=root
        ).select(*columns)
        for root in sorted({folder.root for folder in folders})
    )
    return reduce(DataFrame.unionByName, scans)


def _folder_name(path_column: str) -> Column:
    return F.substring_index(F.substring_index(path_column, "/", -2), "/", 1).alias(
        "folder"
    )
