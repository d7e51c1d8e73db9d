"""Reference implementation of message framing and Avro that follows the specification, one value at a time."""

import io
import json
from typing import Any

STRINGS = {"type": "array", "items": "string"}
_TYPES = {
    "word_count": "int",
    "processed": "boolean",
    "geolocations": STRINGS,
    "entities": STRINGS,
}
_RAW_FIELD_NAMES = "title date image content url source"


def record_schema(
    field_names: str, field_types: dict | None = None, **defaults: Any
) -> dict:
    fields = [
        {"name": name, "type": (_TYPES | (field_types or {})).get(name, "string")}
        for name in field_names.split()
    ]
    for field in fields:
        if field["name"] in defaults:
            field["default"] = defaults[field["name"]]
    return {"type": "record", "name": "Article", "fields": fields}


def make_schema_version(
    topic: str, version_no: int, schema_id: int, schema: Any
) -> dict:
    metadata = {
        "subject": f"{topic}_value",
        "version_no": version_no,
        "schema_id": schema_id,
    }
    return metadata | {"schema_json": json.dumps(schema)}


RAW_SCHEMA_V1 = make_schema_version(
    "news_raw", 1, 1, record_schema("title date content url source")
)
RAW_SCHEMA_V2 = make_schema_version(
    "news_raw", 2, 258, record_schema(_RAW_FIELD_NAMES, image="")
)
PROCESSED_SCHEMA_V1 = make_schema_version(
    "news_processed",
    1,
    -2,
    record_schema("url source title date content lang word_count"),
)
PROCESSED_SCHEMA_V4 = make_schema_version(
    "news_processed",
    4,
    259,
    record_schema(
        f"{_RAW_FIELD_NAMES} word_count processed", image="-", processed=True
    ),
)
ANALYZED_SCHEMA_V1 = make_schema_version(
    "news_analyzed",
    1,
    3,
    record_schema(f"{_RAW_FIELD_NAMES} word_count processed topic geolocations"),
)
ANALYZED_SCHEMA_V2 = make_schema_version(
    "news_analyzed",
    2,
    391,
    record_schema(
        f"{_RAW_FIELD_NAMES} word_count processed topic geolocations entities",
        entities=[],
    ),
)
SCHEMA_VERSIONS = [
    RAW_SCHEMA_V1,
    RAW_SCHEMA_V2,
    PROCESSED_SCHEMA_V1,
    PROCESSED_SCHEMA_V4,
    ANALYZED_SCHEMA_V1,
    ANALYZED_SCHEMA_V2,
]


def encode_varint(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    buffer = bytearray()
    while zigzag > 127:
        buffer.append(zigzag & 127 | 128)
        zigzag >>= 7
    return bytes([*buffer, zigzag])


def encode(schema: Any, value: Any) -> bytes:
    if schema == "string":
        return encode_varint(len(value.encode())) + value.encode()
    if schema in ("int", "long"):
        return encode_varint(value)
    if schema == "boolean":
        return bytes([value])
    if isinstance(schema, list):
        branch = schema.index("null") if value is None else 1 - schema.index("null")
        return encode_varint(branch) + (
            b"" if value is None else encode(schema[branch], value)
        )
    if schema["type"] == "array":
        return (
            (encode_varint(len(value)) if value else b"")
            + b"".join(encode(schema["items"], item) for item in value)
            + b"\0"
        )
    return b"".join(
        encode(field["type"], value[field["name"]]) for field in schema["fields"]
    )


def decode(schema: Any, payload: bytes, allow_trailing: bool = False) -> Any:
    """Decode an Avro value, returning None if the payload is malformed."""
    stream = io.BytesIO(payload)
    try:
        value = _read_value(schema, stream)
    except ValueError:
        return None
    return value if allow_trailing or not stream.read() else None


def encode_framed_message(schema_version: dict, record: dict) -> bytes:
    header = b"\0" + schema_version["schema_id"].to_bytes(4, "big", signed=True)
    return header + encode(json.loads(schema_version["schema_json"]), record)


def message(schema_version: dict, **values: Any) -> dict:
    """Build a ``topic_messages`` row, filling omitted record fields with placeholder values."""
    field_names = [
        field["name"] for field in json.loads(schema_version["schema_json"])["fields"]
    ]
    defaults = {"word_count": 1, "processed": True, "geolocations": [], "entities": []}
    record = {name: values.pop(name, defaults.get(name, name)) for name in field_names}
    topic = schema_version["subject"].removesuffix("_value")
    return {
        "topic_name": topic,
        "msg_value": encode_framed_message(schema_version, record),
    } | values


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise ValueError("cut short")
    return data


def _read_long(stream: io.BytesIO, bits: int = 64) -> int:
    varint_bytes = [_read_exact(stream, 1)[0]]
    while varint_bytes[-1] > 127:
        varint_bytes.append(_read_exact(stream, 1)[0])
    zigzag = sum((byte & 127) << 7 * index for index, byte in enumerate(varint_bytes))
    if len(varint_bytes) > 10 or zigzag >> bits:
        raise ValueError("too large")
    return (zigzag >> 1) ^ -(zigzag & 1)


def _read_value(schema: Any, stream: io.BytesIO) -> Any:
    if schema == "null":
        return None
    if schema == "string":
        return _read_exact(stream, _read_long(stream)).decode()
    if schema in ("int", "long"):
        return _read_long(stream, 32 if schema == "int" else 64)
    if schema == "boolean":
        return bool([0, 1].index(_read_exact(stream, 1)[0]))
    if isinstance(schema, list):
        return _read_value(schema[[0, 1].index(_read_long(stream))], stream)
    if schema["type"] == "record":
        return {
            field["name"]: _read_value(field["type"], stream)
            for field in schema["fields"]
        }
    items = []
    while count := _read_long(stream):
        if count < 0:
            _read_long(stream)
        items += [_read_value(schema["items"], stream) for _ in range(abs(count))]
    return items
