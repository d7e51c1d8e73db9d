"""Import and export articles as JSON files partitioned by day, with one array per file."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from newsloom.functions.times import utc_date
from newsloom.records import ANALYZED_FIELDS, ANALYZED_SCHEMA

EXCHANGE_SCHEMA = StructType(
    [
        StructField("article_id", LongType()),
        *ANALYZED_SCHEMA,
        StructField("day", DateType()),
    ]
)


def write_json_arrays(articles: DataFrame, path: str) -> None:
    """Write articles as JSON arrays to ``<path>/day=<UTC day of ingest_ts>/*``. The path must not exist yet.

    JSON arrays are not splittable on read, so each file holds at most one Arrow batch of articles, regardless of
    the day's size. Each task serializes its own partition, which avoids a shuffle.
    """
    article_json = F.to_json(
        F.struct("article_id", *ANALYZED_FIELDS), {"ignoreNullFields": "false"}
    )
    objects = articles.select(
        utc_date("ingest_ts").alias("day"), article_json.alias("object")
    )
    arrays = objects.sortWithinPartitions("day").mapInArrow(
        _to_json_array_batches, "day date, value string"
    )
    arrays.write.partitionBy("day").option("maxRecordsPerFile", 1).text(path)


def _to_json_array_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_day = (
            pa.Table.from_batches([batch])
            .group_by("day", use_threads=False)
            .aggregate([("object", "list")])
        )
        arrays = pc.binary_join_element_wise(
            "[", pc.binary_join(by_day["object_list"], ",\n"), "]", ""
        )
        yield from pa.table({"day": by_day["day"], "value": arrays}).to_batches()


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read articles from JSON array files, including the ``day`` partition column. Fails on malformed files."""
    return spark.read.schema(EXCHANGE_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
