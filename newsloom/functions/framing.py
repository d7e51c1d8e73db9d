"""Message wire format: a zero magic byte, a 4-byte big-endian schema id, then the Avro payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def prepend_header(schema_id: int, payload: Column) -> Column:
    """Prepend the wire-format header to an encoded record."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big", signed=True)), payload)


def body(value_col: str = "msg_value") -> Column:
    """Extract the payload from ``value_col`` without validating the header."""
    return F.expr(f"substr({value_col}, {HEADER_BYTES + 1})")


def header_error(value_col: str = "msg_value") -> Column:
    """Return the header error code for ``value_col``, or null if the header is valid."""
    return F.expr(f"""
        CASE WHEN {value_col} IS NULL THEN 'null_value'
             WHEN length({value_col}) < {HEADER_BYTES} THEN 'too_short'
             WHEN substr({value_col}, 1, 1) != X'00' THEN 'bad_magic' END""")


def schema_id(value_col: str = "msg_value") -> Column:
    """Return the schema id, or null if the header is invalid. The bit shifts sign-extend the id."""
    unsigned_id = f"bigint(conv(hex(substr({value_col}, 2, 4)), 16, 10))"
    return F.when(
        F.isnull(header_error(value_col)), F.expr(f"int({unsigned_id} << 32 >> 32)")
    )
