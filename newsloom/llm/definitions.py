"""Plain DuckDB SQL for those columns of the corpus queries that no model decides. The tests compare the two."""

from pathlib import Path


def load_duckdb_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql``, which reads the corpus tables as views."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
