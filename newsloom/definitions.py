"""Finds the named queries over the news tables, and the plain SQL that states what each of them returns.

A query is a function of ``(spark, data_dir)`` in a package's ``queries`` module. Its SQL, if its result can be
stated exactly, is ``sql/<name>.sql`` in the same package. That SQL is written for DuckDB with the input tables
as views, is independent of the Spark code, and ignores cost; the tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_ROOT = Path(__file__).parent
_QUERY_PACKAGES = (
    "graphs",
    "learning",
    "operators",
    "plans",
    "reports",
    "sketches",
    "streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_sql(query: Query) -> str | None:
    """The query's SQL as one statement. Files named in a ``-- uses:`` line become common table expressions."""
    if not _find_sql_files(query.__name__):
        return None
    steps: dict[str, str] = {}

    def add(name: str) -> None:
        (path,) = _find_sql_files(name)
        text = path.read_text(encoding="utf-8")
        for used in ", ".join(_USES_PATTERN.findall(text)).split(", "):
            if used and used not in steps:
                add(used)
        steps[name] = text

    add(query.__name__)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {query.__name__}"


def _find_sql_files(name: str) -> list[Path]:
    return [
        path
        for package in _QUERY_PACKAGES
        if (path := _PACKAGE_ROOT / package / "sql" / f"{name}.sql").exists()
    ]
