"""Reconciliation of messages published to the analyzed topic against the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.text import digest
from newsloom.operators.joins import skew_join
from newsloom.operators.messages import decode_with_writer_schema
from newsloom.records import ANALYZED_FIELDS, PROCESSED_FIELDS
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import POSITION
from newsloom.sources.registry import SchemaRegistry, SchemaVersion
from newsloom.sources.warehouse import with_all_fields

# Fields that must be equal between a warehouse row and a record for each match level, from strictest to loosest.
MATCH_FIELDS = {
    "stored": ANALYZED_FIELDS,
    "other_labels": PROCESSED_FIELDS,
    "other_version": ("url",),
}


def reconcile(
    messages: DataFrame,
    registry: SchemaRegistry,
    warehouse: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each analyzed message's strictest match level, with that level's match count and lowest article ID.

    ``status`` is a key of :data:`MATCH_FIELDS`, ``missing`` or ``unsound``. Fields absent from a message's schema
    are not compared, and an empty URL alone does not match. Both sides are read once and shuffled as hashes.
    Warehouse hashes are aggregated before the join, so duplicates cannot cause a many-to-many fan-out.
    """
    topic = settings.analyzed_topic
    schemas = registry.writers(topic) or [registry.latest(topic)]
    field_sets = sorted(
        {
            _fields_in_schema(fields, schema)
            for fields in MATCH_FIELDS.values()
            for schema in schemas
        }
    )
    warehouse_signatures = (
        warehouse.withColumn("content", digest("content"))
        .select(
            "article_id",
            F.explode(F.array(*map(_signature, field_sets))).alias("signature"),
        )
        .groupBy("signature")
        .agg(F.count("*").alias("matches"), F.min("article_id").alias("article_id"))
    )

    decoded = decode_with_writer_schema(messages, registry, topic).select(
        *POSITION, "schema_id", "reason", "record.*"
    )
    records = with_all_fields(decoded).withColumn("content", digest("content"))
    signatures = F.array(
        *(_match_signature(status, schemas) for status in MATCH_FIELDS)
    )
    probes = records.select(
        *POSITION,
        "url",
        "reason",
        F.posexplode(signatures).alias("looseness", "signature"),
    )

    match = F.when(
        F.col("matches").isNotNull(), F.struct("looseness", "matches", "article_id")
    )
    match_status = F.get(F.lit(list(MATCH_FIELDS)), F.col("closest.looseness"))
    return (
        skew_join(probes, warehouse_signatures, ["signature"], "left")
        .groupBy(*POSITION, "url", "reason")
        .agg(F.min(match).alias("closest"))
        .select(
            *POSITION,
            "url",
            F.coalesce(
                match_status,
                F.when(F.col("reason").isNull(), "missing").otherwise("unsound"),
            ).alias("status"),
            F.coalesce("closest.matches", F.lit(0)).alias("matches"),
            "closest.article_id",
        )
    )


def _fields_in_schema(fields: Sequence[str], schema: SchemaVersion) -> tuple[str, ...]:
    return tuple(name for name in fields if name in schema.record.fields)


def _match_signature(status: str, schemas: Sequence[SchemaVersion]) -> Column:
    """Return the signature a warehouse row needs to give a message this status, or null if no row can."""
    is_eligible = F.col("reason").isNull()
    if status == "other_version":
        is_eligible &= F.col("url") != ""
    signatures = {
        schema.schema_id: _signature(_fields_in_schema(MATCH_FIELDS[status], schema))
        for schema in schemas
    }
    return F.coalesce(
        *(
            F.when(is_eligible & (F.col("schema_id") == key), value)
            for key, value in signatures.items()
        )
    )


def _signature(fields: Sequence[str]) -> Column:
    """Hash both field names and values, so signatures of different field sets do not collide."""
    if not fields:
        return F.lit(None).cast("binary")
    return digest(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))
