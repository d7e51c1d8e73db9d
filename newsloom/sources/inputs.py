"""Schemas and readers for the input tables, each a file or folder at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.session import repartition_if_small
from newsloom.sources.files import Folder
from newsloom.sources.registry import SchemaRegistry

_ARTICLE = (
    "article_id bigint, ingest_ts timestamp, "
    "title string, date string, image string, content string, url string, source string"
)
SCHEMAS = {
    "feed_manifest": "source string, base_url string, endpoint string",
    "fetch_attempts": (
        "poll_id bigint, attempt_no int, source string, started_at timestamp, http_status int, elapsed_ms int"
    ),
    "feed_responses": "poll_id bigint, source string, fetched_at timestamp, payload string",
    "raw_articles": _ARTICLE,
    "topic_messages": (
        "topic_name string, partition_no int, msg_offset bigint, msg_ts timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "schema_versions": "subject string, version_no int, schema_id int, schema_json string",
    "consumer_offsets": (
        "group_name string, topic_name string, partition_no int, next_offset bigint, committed_at timestamp"
    ),
    "model_responses": (
        "call_id bigint, prompt_sha256 string, called_at timestamp, model_name string, http_status int, "
        "prompt_tokens int, completion_tokens int, response string"
    ),
    "warehouse_articles": (
        f"{_ARTICLE}, word_count int, processed boolean, "
        "topic string, geolocations array<string>, entities array<string>"
    ),
    "topic_labels": "topic_id bigint, topic string, gloss string",
    "topic_terms": "topic_id bigint, term string",
    "name_terms": "term string, kind string, full_name string",
}


class Inputs:
    """Batch and streaming access to a folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. Set ``spread`` to repartition a small table across all cores before expensive per-row work."""
        df = _select_schema_columns(
            self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name)), name
        )
        return repartition_if_small(df) if spread else df

    def stream(self, name: str, max_batch_bytes: int = 0) -> DataFrame:
        """Read a table as a file stream, including files that are added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # The file stream source only accepts a single file as a glob, so wrap its name in braces.
        is_file = Folder(self.spark, self._path(name)).is_file()
        return _select_schema_columns(
            reader.parquet(self._path(f"{{{name}}}" if is_file else name)), name
        )

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.load(self.read("schema_versions"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, dropping any added by partition discovery."""
    schema_columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return df if df.columns == schema_columns else df.select(schema_columns)
