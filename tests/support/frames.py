"""Helpers for building small input tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.sources.inputs import SCHEMAS

START = datetime(2025, 2, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow input table, filling omitted columns with defaults (the row number for bigint columns)."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))

    def get_default(field: pa.Field, row_number: int) -> Any:
        defaults = {
            "int64": row_number,
            "int32": 0,
            "string": field.name,
            "bool": True,
            "binary": None,
            "timestamp": START,
        }
        return defaults.get(str(field.type).split("[")[0], [])

    filled_rows = [
        {field.name: get_default(field, row_number) for field in schema} | dict(row)
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def add_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Add a Parquet part file to the input table ``table_name`` in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in a deterministic order."""
    selected = result.select(list(columns)) if columns else result
    arrow_result = selected.toArrow() if isinstance(selected, DataFrame) else selected
    return _sort_rows(
        zip(*(column.to_pylist() for column in arrow_result.columns), strict=True)
    )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _rows_equal(*pair)
    ]
    assert not mismatches, "{} rows differ; the first is\n{}\ninstead of\n{}".format(
        len(mismatches), *mismatches[0]
    )
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if isinstance(value, list):
            return (True, [sort_key(item) for item in value])
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
