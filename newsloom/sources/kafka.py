"""Kafka source and sink. Requires the ``spark-sql-kafka`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.sources.message_log import MessageLog

# Maps message column names to Kafka connector column names.
KAFKA_COLUMNS = {
    "topic_name": "topic",
    "partition_no": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to the names that the jobs expect."""
    return df.select(
        *(F.col(kafka_name).alias(name) for name, kafka_name in KAFKA_COLUMNS.items())
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Select the topic, key and value columns for the Kafka sink. Kafka assigns partitions and offsets."""
    sink_columns = ("topic_name", "msg_key", "msg_value")
    return messages.select(
        *(F.col(name).alias(KAFKA_COLUMNS[name]) for name in sink_columns)
    )


def read_kafka(
    spark: SparkSession, servers: str, topic: str, streaming: bool
) -> DataFrame:
    """Read a topic from the earliest offset, using all cores even if the topic has few partitions."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.readStream if streaming else spark.read
    return from_kafka_rows(reader.format("kafka").options(**options).load())


def forward_to_kafka(log: MessageLog, servers: str, checkpoint_path: str) -> None:
    """Publish the log's unsent messages to Kafka with at-least-once delivery."""
    writer = (
        to_kafka_rows(log.stream())
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
    )
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
