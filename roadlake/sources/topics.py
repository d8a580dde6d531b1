"""Message-topic sources and the topic writer.

In production a topic lives on a Kafka broker: ``TopicLog(bootstrap_servers=...)``
subscribes with Spark's Kafka source, from the earliest offset by default and
with no rate limit unless ``maxOffsetsPerTrigger`` is passed.

Without a broker, a topic log can be a Parquet dataset holding Kafka's own
columns (``key, value, topic, partition, offset, timestamp, timestampType``),
for example a recorded dump of the topics.  It is read as a file stream: the
files present at start, then files as they land.  Either way the DataFrame has
the same columns, so every decoder and job downstream is the same.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.sources import fs

# The columns a Kafka source exposes for every message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


@dataclass(frozen=True)
class TopicLog:
    """Where topics live: a Kafka cluster, or a Parquet dataset with Kafka's columns."""

    bootstrap_servers: str | None = None
    path: str | None = None
    starting_offsets: str = "earliest"
    options: dict = field(default_factory=dict)
    partitions: int = 8

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.path is None):
            raise ValueError("give either bootstrap_servers or path")

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _file_stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    # A file stream needs a folder; a single Parquet file is streamed from its
    # folder with a name filter.
    if fs.is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return folder, {"pathGlobFilter": name}
    return path, {}


def _only(df: DataFrame, topics) -> DataFrame:
    if topics is None:
        return df
    topics = [topics] if isinstance(topics, str) else list(topics)
    return df.where(F.col("topic").isin(topics))


def read_topics_stream(spark: SparkSession, log: TopicLog, topics=None) -> DataFrame:
    """An unbounded stream of the messages of ``topics`` (all topics when None)."""
    if log.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", log.bootstrap_servers)
            .option("startingOffsets", log.starting_offsets)
        )
        names = [topics] if isinstance(topics, str) else topics
        if names is None:
            reader = reader.option("subscribePattern", ".*")
        else:
            reader = reader.option("subscribe", ",".join(names))
        for k, v in log.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_COLUMNS)
    folder, extra = _file_stream_location(spark, log.path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    for k, v in {**extra, **log.options}.items():
        reader = reader.option(k, v)
    return _only(reader.parquet(folder), topics)


def read_topics_batch(spark: SparkSession, log: TopicLog, topics=None) -> DataFrame:
    """Every message currently in ``topics``, as a bounded DataFrame."""
    if log.is_kafka:
        names = [topics] if isinstance(topics, str) else topics
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", log.bootstrap_servers)
            .option("startingOffsets", log.starting_offsets)
            .option("endingOffsets", "latest")
        )
        reader = reader.option("subscribePattern", ".*") if names is None else reader.option("subscribe", ",".join(names))
        for k, v in log.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_COLUMNS)
    return _only(spark.read.schema(MESSAGE_SCHEMA).parquet(log.path), topics)


def broker_partition(key: Column, partitions: int) -> Column:
    """The partition a keyed message goes to: a hash of its key, as a producer would pick."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def _as_messages(rows: DataFrame, log: TopicLog) -> DataFrame:
    """``topic, key, value`` rows with the other columns of a Parquet log."""
    return rows.select(
        "key",
        "value",
        "topic",
        broker_partition(F.col("key"), log.partitions).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, log: TopicLog) -> None:
    """Append ``topic, key, value`` rows to their topics.

    On Kafka the broker assigns partitions, offsets and times.  On a Parquet
    log the partition is chosen from the key, the broker time is the write
    time, and the offset is left NULL, as only a broker can number messages.
    """
    rows = df.select("topic", "key", "value")
    if log.is_kafka:
        writer = rows.write.format("kafka").option("kafka.bootstrap.servers", log.bootstrap_servers)
        for k, v in log.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    _as_messages(rows, log).write.mode("append").parquet(log.path)


def publish_batch(df: DataFrame, log: TopicLog, batch_id: int) -> None:
    """Append one batch of a stream; on a Parquet log a batch that is sent again takes the place of its first try.

    Kafka takes a repeated batch as new messages, so consumers there must go by the key.
    """
    if log.is_kafka:
        publish(df, log)
    else:
        _as_messages(df.select("topic", "key", "value"), log).write.mode("overwrite").parquet(f"{log.path}/batch={batch_id}")


def publish_stream(df: DataFrame, log: TopicLog, checkpoint: str, trigger: dict | None = None):
    """Start a streaming query that appends ``topic, key, value`` rows to their topics."""
    rows = df.select("topic", "key", "value")
    if log.is_kafka:
        writer = (
            rows.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", log.bootstrap_servers)
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = (
            _as_messages(rows, log)
            .writeStream.format("parquet")
            .option("path", log.path)
            .option("checkpointLocation", checkpoint)
        )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
