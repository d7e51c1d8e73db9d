"""Avro binary encoding from built-in functions, so that publishing needs neither Python nor an extra jar."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.avro_schema import AvroType, RecordSchema


def to_avro(schema: RecordSchema, struct: str | None = None) -> Column:
    """One Avro record, or null if a required value is null.

    The values come from the columns that are named like the schema's fields, or from the column ``struct``.
    """
    prefix = f"`{struct}`." if struct else ""
    return F.concat(
        *(
            F.expr(_value(f"{prefix}`{name}`", field.type))
            for name, field in schema.fields.items()
        )
    )


def _value(value: str, avro_type: AvroType) -> str:
    encoded = _encode_non_null(value, avro_type)
    if not avro_type.nullable:
        return encoded
    null_tag, value_tag = (
        ("X'00'", "X'02'") if avro_type.null_branch == 0 else ("X'02'", "X'00'")
    )
    return f"if({value} IS NULL, {null_tag}, concat({value_tag}, {encoded}))"


def _encode_non_null(value: str, avro_type: AvroType) -> str:
    # Numbers are made non-null before any bit is shifted. A null check at each step would make the generated
    # method too long for the JVM to compile.
    match avro_type.name:
        case "string":
            return f"concat({_count(f'octet_length({value})')}, binary({value}))"
        case "boolean":
            return f"unhex(hex(int({value})))"
        case "int" | "long":
            return f"if({value} IS NULL, NULL, {_encode_integer(f'coalesce({value}, 0L)', avro_type)})"
    # A forbidden null item leaves a "?" among the hex digits, which makes the whole list null.
    items = f"unhex(array_join(transform({value}, item -> hex({_value('item', avro_type.items)})), '', '?'))"
    return f"if(array_size({value}) = 0, X'00', concat({_count(f'array_size({value})')}, {items}, X'00'))"


def _count(count: str) -> str:
    return _encode_varint(f"(coalesce({count}, 0L) << 1)")


def _encode_integer(number: str, avro_type: AvroType) -> str:
    zigzag = f"(({number} << 1) ^ ({number} >> 63))"
    if avro_type.name == "int":
        return _encode_varint(zigzag)
    high = f"({zigzag} >>> 35)"
    return f"if({high} = 0, {_encode_varint(zigzag)}, concat(unhex(hex({_varint_groups(zigzag)})), {_encode_varint(high)}))"


def _varint_groups(number: str) -> str:
    """The number's five lowest 7-bit groups as five bytes, lowest first, each flagged "more follows"."""
    groups = " | ".join(
        f"((({number} >>> {7 * index}) & 127) << {32 - 8 * index})"
        for index in range(5)
    )
    return f"({groups} | {0x80_80_80_80_80})"


def _encode_varint(number: str) -> str:
    """A number below 2**35 in as few bytes as it needs: drop the unused groups and clear the last flag."""
    unused_bits = f"int((35 - length(bin({number}))) div 7 * 8)"
    return f"unhex(hex(if({number} < 128, {number}, ({_varint_groups(number)} >> {unused_bits}) ^ 128)))"
