"""File-backed and Kafka topics of keyed text messages. Jobs accept either, so the transport is interchangeable."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

MESSAGE_SCHEMA = "key string, value string, offset bigint"
_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A topic whose messages have a ``key``, a ``value`` and an ``offset`` that increases over time for each key."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends the ``key`` and ``value`` columns to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Spark's file sink writes each message exactly once."""

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.path)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        batch_time = F.unix_micros(F.current_timestamp())
        output_df = messages_df.select("key", "value", batch_time.alias("offset"))
        return output_df.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages written so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str
    name: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages. New consumers start at the latest offset, and expired messages are skipped."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        records_df = spark.readStream.load(
            format="kafka", startingOffsets="latest", failOnDataLoss=False, **options
        )
        return records_df.select(
            F.col("key").cast("string"), F.col("value").cast("string"), "offset"
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return (
            messages_df.select("key", "value")
            .writeStream.format("kafka")
            .options(**options)
        )


def open_topic(uri: str) -> Topic:
    """Return a Kafka topic for ``kafka://HOST:PORT/NAME``, or a file-backed topic for any other ``uri``."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name)
