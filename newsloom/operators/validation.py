"""Validate records against a schema. Parquet columns are always nullable, so required fields are checked per row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.avro_schema import AvroType, RecordSchema
from newsloom.records import PLACEHOLDERS, RAW_FIELDS

INVALID_RECORD = "invalid_record"


class RejectedRowsError(RuntimeError):
    """Raised when a job in strict mode encounters input that it would otherwise quarantine."""


def validate(df: DataFrame, schema: RecordSchema, fields: Sequence[str]) -> DataFrame:
    """Set ``reason`` to ``invalid_record`` for rows that violate the schema's nullability constraints.

    An existing reason is preserved. Schema fields not in ``fields`` are added with their defaults. Raises an
    error if the schema is incompatible with ``fields``.
    """
    schema.require_fit(df.schema, fields)
    defaults = {
        name: field.default_value()
        for name, field in schema.fields.items()
        if name not in fields
    }
    has_null_violation = " OR ".join(
        _has_forbidden_null(name, schema.fields[name].type) for name in fields
    )
    return reject_where(
        df.withColumns(defaults), F.expr(has_null_violation), INVALID_RECORD
    )


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows that match the condition and have no reason yet."""
    new_reason = F.when(condition, reason)
    return df.withColumn(
        "reason",
        F.coalesce("reason", new_reason) if "reason" in df.columns else new_reason,
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")


def any_null(fields: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in fields))


def check_required_fields(articles: DataFrame) -> DataFrame:
    """Add the names of null fields as ``raw_violations`` and the expected cleaning result as ``outcome``.

    An article is ``dropped`` if its URL is null, ``rejected`` if a null field has no placeholder, ``repaired`` if
    all its null fields have one, and ``valid`` if it has no nulls.
    """
    outcome = (
        F.when(F.col("url").isNull(), "dropped")
        .when(
            any_null(name for name in RAW_FIELDS if name not in PLACEHOLDERS),
            "rejected",
        )
        .when(any_null(PLACEHOLDERS), "repaired")
        .otherwise("valid")
    )
    violations = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in RAW_FIELDS))
    )
    return articles.withColumns({"raw_violations": violations, "outcome": outcome})


def _has_forbidden_null(expr: str, avro_type: AvroType) -> str:
    item_check = (
        f"exists({expr}, item -> {_has_forbidden_null('item', avro_type.items)})"
        if avro_type.items
        else "false"
    )
    return (
        f"({item_check} IS TRUE)"
        if avro_type.nullable
        else f"({expr} IS NULL OR {item_check})"
    )
