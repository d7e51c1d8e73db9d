"""Registry of each topic's value schemas. They are loaded up front because the query plan depends on them."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.avro_schema import RecordSchema, SchemaError
from newsloom.session import collect_bounded

VALUE_SUFFIX = "_value"
MAX_VERSIONS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaVersion:
    """A registered schema version. ``record`` is None if it cannot be parsed as a supported record schema."""

    topic: str
    version_no: int
    schema_id: int
    record: RecordSchema | None


class SchemaRegistry:
    """Looks up a topic's latest schema for encoding and its writer schemas for decoding."""

    def __init__(self, versions: Iterable[SchemaVersion]) -> None:
        self._versions: dict[str, list[SchemaVersion]] = {}
        for version in sorted(versions, key=lambda v: (v.topic, v.version_no)):
            self._versions.setdefault(version.topic, []).append(version)

    @classmethod
    def load(cls, schema_versions: DataFrame) -> "SchemaRegistry":
        value_schemas = schema_versions.filter(F.col("subject").endswith(VALUE_SUFFIX))
        versions = []
        for row in collect_bounded(value_schemas, MAX_VERSIONS, "schema versions"):
            try:
                record = RecordSchema.parse(row.schema_json)
            except SchemaError as exc:
                log.warning(
                    "cannot read version %d of %s: %s", row.version_no, row.subject, exc
                )
                record = None
            topic = row.subject.removesuffix(VALUE_SUFFIX)
            versions.append(SchemaVersion(topic, row.version_no, row.schema_id, record))
        return cls(versions)

    @property
    def topics(self) -> list[str]:
        return list(self._versions)

    def is_writable(self, topic: str) -> bool:
        """Return whether the topic is registered and its latest schema is readable, as :meth:`latest` requires."""
        return topic in self._versions and self._versions[topic][-1].record is not None

    def latest(self, topic: str) -> SchemaVersion:
        """Return the topic's latest schema version."""
        if not self.is_writable(topic):
            raise SchemaError(
                f"subject {topic}{VALUE_SUFFIX} is missing or its latest version is unreadable"
            )
        return self._versions[topic][-1]

    def writers(self, topic: str) -> list[SchemaVersion]:
        """Return the readable writer schemas, newest first, keeping only the latest version per schema ID."""
        by_id = {
            version.schema_id: version for version in self._versions.get(topic, ())
        }
        return sorted(
            (v for v in by_id.values() if v.record), key=lambda v: -v.version_no
        )
