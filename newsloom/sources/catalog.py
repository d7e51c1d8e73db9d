"""Registration of stored tables in the Spark catalog."""

import re

from pyspark.sql.types import StructType

from newsloom.session import collect_bounded
from newsloom.sources.daily import DailyTable

_FOLDER_PROPERTY = "newsloom.folder"
_MAX_PARTITIONS = 1_000_000


def attach(table: DailyTable, name: str) -> None:
    """Register ``table`` as the external table ``name``, or sync its columns and partitions if already registered.

    Only the catalog is modified. All required metadata is stored with the data, so any later session can do the same.
    The table is partitioned by ``batch`` and day. Raises ``ValueError`` if ``name`` refers to another table.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a table name: {name!r}")
    if not table.spark.catalog.tableExists(name):
        _create_external_table(table, name)
    folder_property = table.spark.sql(
        f"SHOW TBLPROPERTIES {name} ('{_FOLDER_PROPERTY}')"
    ).first()
    if not folder_property or folder_property.value != table.loads.folder.qualified():
        raise ValueError(f"{name} is already the name of another table")
    _add_columns(table, name)
    _sync_partitions(table, name)
    table.spark.catalog.refreshTable(name)


def _create_external_table(table: DailyTable, name: str) -> None:
    location = _quote_literal(table.loads.folder.qualified())
    table.spark.sql(
        f"""CREATE TABLE {name} ({table.loads.schema().toNullable().toDDL()}, batch STRING) USING parquet
            PARTITIONED BY (batch, {table.day_column}) LOCATION {location}
            TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {location})"""
    )


def _add_columns(table: DailyTable, name: str) -> None:
    existing_columns = table.spark.table(name).columns
    new_fields = StructType(
        [field for field in table.loads.schema() if field.name not in existing_columns]
    )
    if new_fields.names:
        table.spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
        )


def _sync_partitions(table: DailyTable, name: str) -> None:
    """Add missing partitions and drop those replaced by compaction. The table is external, so no files are deleted."""
    expected = {
        f"{folder.batch}/{folder.day}": folder.path for folder in table.folders()
    }
    partition_rows = collect_bounded(
        table.spark.sql(f"SHOW PARTITIONS {name}"), _MAX_PARTITIONS, "partitions"
    )
    registered = {row.partition for row in partition_rows}
    if stale := registered - expected.keys():
        table.spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, stale))}"
        )
    if missing := expected.keys() - registered:
        clauses = (
            f"{_partition_clause(partition)} LOCATION {_quote_literal(expected[partition])}"
            for partition in missing
        )
        table.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _partition_clause(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in pairs)})"


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
