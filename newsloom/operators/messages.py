"""Encode and decode framed Avro messages without a shuffle.

Decoding adds the header's ``schema_id``, a ``record`` struct and a ``reason``. The reason is null for a valid
message; otherwise it is ``null_value``, ``too_short``, ``bad_magic``, ``unknown_schema`` or ``bad_body``.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions import framing
from newsloom.functions.avro_decode import from_avro
from newsloom.functions.avro_encode import to_avro
from newsloom.functions.avro_schema import (
    AvroField,
    AvroType,
    RecordSchema,
    SchemaError,
)
from newsloom.functions.evaluation import once
from newsloom.operators.validation import INVALID_RECORD, reject_where, rejected
from newsloom.sources.message_log import MESSAGE_COLUMNS
from newsloom.sources.registry import SchemaRegistry, SchemaVersion

DEAD_LETTER_COLUMNS = (*MESSAGE_COLUMNS, "schema_id", "reason")


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic_name") == topic)


def encode(version: SchemaVersion, struct_col: str | None = None) -> Column:
    """Serialize the row's columns, or the fields of ``struct_col``, as a framed Avro message value."""
    return framing.prepend_header(
        version.schema_id, to_avro(version.record, struct_col)
    )


def validate_messages(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add ``schema_id`` and ``reason`` to messages from any topic."""
    writers = [
        writer for topic in registry.topics for writer in registry.writers(topic)
    ]
    return _decode(messages, writers).drop(*map(_record_column, writers))


def decode_with_writer_schema(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> DataFrame:
    """Decode a topic into the merged schema of all its versions. Fields missing from a writer schema are null."""
    writers = registry.writers(topic) or [registry.latest(topic)]
    types: dict[str, AvroType] = {}
    for writer in writers:
        for name, field in writer.record.fields.items():
            if not types.setdefault(name, field.type).accepts(field.type.spark_type):
                raise SchemaError(
                    f"the versions of topic {topic} disagree on the type of {name}"
                )

    merged_schema = RecordSchema(
        {
            name: AvroField(name, dtype, has_default=True)
            for name, dtype in types.items()
        }
    )
    record = _coalesce_by_writer_schema(
        writers, lambda writer: _project_to_reader_schema(writer, merged_schema)
    )
    return (
        _decode(of_topic(messages, topic), writers)
        .withColumn("record", record)
        .drop(*map(_record_column, writers))
    )


def decode_to_latest_schema(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> DataFrame:
    """Decode a topic's messages with their writer schemas, then resolve them to the latest schema by field name.

    Adds ``writer_version``. A valid message that cannot be resolved, because it is missing a field with no
    default, is rejected as ``invalid_record``.
    """
    reader = registry.latest(topic).record
    writers = registry.writers(topic)
    decoded = _decode(of_topic(messages, topic), writers).withColumns(
        {
            "writer_version": _coalesce_by_writer_schema(
                writers, lambda writer: F.lit(writer.version_no)
            ),
            "record": _coalesce_by_writer_schema(
                writers, lambda writer: _project_to_reader_schema(writer, reader)
            ),
        }
    )
    return reject_where(decoded, F.col("record").isNull(), INVALID_RECORD).drop(
        *map(_record_column, writers)
    )


def decode_permissively(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> DataFrame:
    """Decode with the latest schema without validating the header; ``record`` is null if decoding fails."""
    record = from_avro(
        framing.body(), registry.latest(topic).record, allow_trailing=True
    )
    return of_topic(messages, topic).withColumn("record", record)


def migrate(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Re-encode each message with its topic's latest schema, adding ``new_schema_id`` and ``new_value``.

    Messages already on that schema keep their original bytes. Those that cannot be migrated get a ``reason``.
    """
    writers = [
        writer for topic in registry.topics for writer in registry.writers(topic)
    ]
    migratable = [writer for writer in writers if registry.is_writable(writer.topic)]

    def reencode(writer: SchemaVersion) -> Column:
        latest = registry.latest(writer.topic)
        return (
            F.col("msg_value")
            if writer == latest
            else encode(latest, _record_column(writer))
        )

    projections = {
        _record_column(writer): _project_to_reader_schema(
            writer, registry.latest(writer.topic).record
        )
        for writer in migratable
    }
    migrated = (
        _decode(messages, writers)
        .withColumns(projections)
        .withColumn(
            "new_value",
            once(_coalesce_by_writer_schema(migratable, reencode).cast("binary")),
        )
        .withColumn("new_schema_id", framing.schema_id("new_value"))
        .drop(*map(_record_column, writers))
    )
    return reject_where(migrated, F.col("new_value").isNull(), INVALID_RECORD)


def with_record_fields(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Flatten the given fields of ``record`` into columns. Raise ``SchemaError`` if the topic's schema lacks any."""
    missing = [
        name for name in fields if name not in decoded.schema["record"].dataType.names
    ]
    if missing:
        raise SchemaError(f"the topic's schema lacks {', '.join(missing)}")
    return decoded.withColumns({name: F.col("record")[name] for name in fields}).drop(
        "record"
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their ``reason`` and original bytes, so that they can be repaired later."""
    return rejected(validated).select(*DEAD_LETTER_COLUMNS)


def clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep ``msg_value`` only for dead letters, which halves the amount of cached data."""
    return decoded.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def _decode(messages: DataFrame, writers: Sequence[SchemaVersion]) -> DataFrame:
    """Add one record column per writer schema, populated for valid messages that match its schema id and topic."""
    body, records = framing.body(), {}
    reason = F.when(F.isnull("schema_id"), framing.header_error())
    for writer in writers:
        column = _record_column(writer)
        matches_writer = (F.col("topic_name") == writer.topic) & F.expr(
            f"schema_id = {writer.schema_id}"
        )
        records[column] = from_avro(F.when(matches_writer, body), writer.record)
        reason = reason.when(
            matches_writer, F.expr(f"if({column} IS NULL, 'bad_body', NULL)")
        )
    with_schema_id = messages.withColumn("schema_id", framing.schema_id())
    return with_schema_id.withColumns(records).withColumn(
        "reason", reason.otherwise("unknown_schema")
    )


def _record_column(writer: SchemaVersion) -> str:
    return f"_record_{writer.topic.encode().hex()}_{writer.schema_id & 0xFFFFFFFF}"


def _coalesce_by_writer_schema(
    writers: Iterable[SchemaVersion], expr_fn: Callable[[SchemaVersion], Column]
) -> Column:
    """Return the result of ``expr_fn`` for the writer schema that decoded the message, or null if it is invalid."""
    cases = (
        F.when(F.isnotnull(_record_column(writer)), expr_fn(writer))
        for writer in writers
    )
    return F.coalesce(*cases, F.lit(None))


def _project_to_reader_schema(writer: SchemaVersion, reader: RecordSchema) -> Column:
    """Project the writer's record onto the reader schema, or return null if a reader field cannot be resolved."""
    record_col, values = _record_column(writer), []
    if writer.record.spark_type == reader.spark_type:
        return F.col(record_col)
    for name, reader_field in reader.fields.items():
        writer_field = writer.record.fields.get(name)
        if writer_field and reader_field.type.accepts(writer_field.type.spark_type):
            values.append(f"{record_col}.`{name}`")
        elif not writer_field and reader_field.has_default:
            values.append(reader_field.default_value())
        else:
            return F.lit(None).cast(reader.spark_type)
    return F.when(F.isnotnull(record_col), F.struct(*values).cast(reader.spark_type))
