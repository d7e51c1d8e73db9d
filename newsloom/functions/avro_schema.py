"""The Avro schema subset used by article messages: flat records of scalars and arrays, optionally nullable."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SCALAR_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "boolean": BooleanType(),
}


class SchemaError(ValueError):
    """Raised when a schema is missing, cannot be parsed, or is incompatible with the records."""


@dataclass(frozen=True)
class AvroType:
    """An Avro scalar or array type. For a nullable union, ``null_branch`` is the index of ``"null"``."""

    name: str
    items: "AvroType | None" = None
    null_branch: int | None = None

    @classmethod
    def parse(cls, spec: Any) -> "AvroType":
        match spec:
            case str() if spec in _SCALAR_TYPES:
                return cls(spec)
            case {"type": "array", "items": items}:
                return cls("array", cls.parse(items))
            case {"type": inner}:
                return cls.parse(inner)
            case ["null", inner] | [inner, "null"]:
                return replace(cls.parse(inner), null_branch=spec.index("null"))
        raise SchemaError(f"unsupported Avro type: {spec!r}")

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def spark_type(self) -> DataType:
        return (
            ArrayType(self.items.spark_type) if self.items else _SCALAR_TYPES[self.name]
        )

    def accepts(self, column_type: DataType) -> bool:
        """Return whether every non-null value of the Spark type can be stored in this type."""
        if self.items:
            return isinstance(column_type, ArrayType) and self.items.accepts(
                column_type.elementType
            )
        return column_type == self.spark_type or (
            self.name == "long" and column_type == IntegerType()
        )


@dataclass(frozen=True)
class AvroField:
    name: str
    type: AvroType
    has_default: bool = False
    default: Any = None

    def default_value(self) -> Column:
        return F.lit(self.default).cast(self.type.spark_type)


@dataclass(frozen=True)
class RecordSchema:
    """An Avro record schema with fields keyed by name, in serialisation order."""

    fields: dict[str, AvroField]

    @classmethod
    def parse(cls, schema_json: str) -> "RecordSchema":
        try:
            spec = json.loads(schema_json)
            if spec["type"] != "record" or not spec["fields"]:
                raise SchemaError("the schema is not a record with fields")
            fields = [
                AvroField(
                    field["name"],
                    AvroType.parse(field["type"]),
                    "default" in field,
                    field.get("default"),
                )
                for field in spec["fields"]
            ]
        except (json.JSONDecodeError, KeyError, TypeError) as error:
            raise SchemaError(f"malformed Avro record schema: {error!r}") from error
        if not all(str(field.name).isidentifier() for field in fields):
            raise SchemaError("a field name is not a valid Avro name")
        return cls({field.name: field for field in fields})

    @property
    def spark_type(self) -> StructType:
        return StructType(
            [
                StructField(name, field.type.spark_type)
                for name, field in self.fields.items()
            ]
        )

    def require_fit(
        self, spark_schema: StructType, column_names: Sequence[str]
    ) -> None:
        """Raise ``SchemaError`` if a named column is unknown or has the wrong type, or a required field is missing."""
        errors = [
            f"{name} is not in the schema"
            for name in column_names
            if name not in self.fields
        ]
        for name, field in self.fields.items():
            if name in column_names and not field.type.accepts(
                spark_schema[name].dataType
            ):
                errors.append(
                    f"{name} is {spark_schema[name].dataType.simpleString()}, not {field.type.name}"
                )
            elif name not in column_names and not field.has_default:
                errors.append(f"{name} is required but not supplied")
        if errors:
            raise SchemaError("the records do not fit the schema: " + "; ".join(errors))
