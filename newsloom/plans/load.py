"""Load stage: append records from the analyzed topic to the warehouse table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.messages import (
    dead_letters,
    decode_with_writer_schema,
    of_topic,
    clear_valid_payloads,
)
from newsloom.operators.validation import accepted
from newsloom.session import cached, collect_bounded
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.message_log import MESSAGE_KEY
from newsloom.sources.registry import SchemaRegistry, SchemaVersion
from newsloom.sources.store import Store
from newsloom.sources.warehouse import (
    WAREHOUSE_TABLE,
    load_articles,
    require_same_origin_key,
)
from newsloom.streaming.runner import run_stream

JOB = "load"


def load(
    messages: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Append the new records in a stream to the warehouse, decoding each with its writer schema.

    The table is created on demand and its schema evolves as records with new fields arrive. Fields missing from
    a record's writer schema are null rather than a later version's default, so unknown values stay distinguishable.
    """
    topic = settings.analyzed_topic
    warehouse = store.table(WAREHOUSE_TABLE)
    require_same_origin_key(warehouse, MESSAGE_KEY)

    def handle_batch(batch: DataFrame, label: str) -> None:
        with decoded_articles(batch, registry, topic) as (articles, invalid_messages):
            load_articles(warehouse, articles, label)
            store.quarantine(JOB).append(invalid_messages, label)

    run_stream(
        of_topic(messages, topic), handle_batch, store.progress(JOB, topic), settings
    )


@contextmanager
def decoded_articles(
    batch: DataFrame, registry: SchemaRegistry, topic: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Decode and cache a batch, then yield its articles and dead letters.

    The articles include the union of the fields in their writer schemas.
    """
    with cached(
        clear_valid_payloads(decode_with_writer_schema(batch, registry, topic))
    ) as decoded:
        valid_messages = accepted(decoded)
        fields = [
            f"record.{name}"
            for name in _fields_in_use(valid_messages, registry.writers(topic))
        ]
        yield valid_messages.select(
            F.col("msg_ts").alias("ingest_ts"), *MESSAGE_KEY, *fields
        ), dead_letters(decoded)


def _fields_in_use(
    messages: DataFrame, writer_schemas: list[SchemaVersion]
) -> list[str]:
    schema_ids = {
        row.schema_id
        for row in collect_bounded(
            messages.select("schema_id").distinct(), len(writer_schemas), "schemas"
        )
    }
    return list(
        dict.fromkeys(
            name
            for schema in writer_schemas
            if schema.schema_id in schema_ids
            for name in schema.record.fields
        )
    )
