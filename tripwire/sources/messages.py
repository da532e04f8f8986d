"""Topic rows as the jobs' sources and sinks: Kafka, or a folder of Parquet files with its columns.

A topic row has Spark's Kafka columns: key, value, topic, partition, offset,
timestamp, timestampType. Arrival order is the producer timestamp in
microseconds (`seq`), then partition and offset. Rows that share (topic,
partition, offset) are the same message read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """All rows of one topic from the earliest offset, from Kafka or a Parquet folder.

    For streams, `max_offsets_per_trigger` (Kafka) or `max_files_per_trigger`
    (folders) bound the size of a micro-batch, and with it the memory a
    micro-batch of the alert job needs.

    Kafka gives one task per topic partition, and the job's topics have few
    partitions, so `min_partitions` (default: the cluster's parallelism) asks
    Spark to split large offset ranges into more tasks; payload decoding then
    runs on every core without a shuffle of the raw messages.
    """
    if bootstrap_servers is not None:
        reader = (spark.readStream if stream else spark.read).format("kafka")
        if stream and max_offsets_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions is None:
            min_partitions = spark.sparkContext.defaultParallelism
        reader = reader.option("minPartitions", min_partitions)
        df = (
            reader.option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    else:
        if path is None:
            raise ValueError("give a Parquet path or Kafka bootstrap servers")
        if stream:
            reader = spark.readStream.schema(MESSAGE_SCHEMA)
            if max_files_per_trigger is not None:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            df = reader.parquet(path)
        else:
            df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return df.where(F.col("topic") == F.lit(topic))


def with_arrival(messages: DataFrame) -> DataFrame:
    """Add `seq`, the message timestamp in microseconds since the epoch."""
    return messages.withColumn("seq", F.unix_micros("timestamp"))


def source_rows(messages: DataFrame) -> DataFrame:
    """One row per message: seq, partition, offset, key and value bytes as stored."""
    return (
        with_arrival(messages)
        .select("seq", "partition", "offset", "key", "value")
        .dropDuplicates(["partition", "offset"])
    )


def write_topic(
    messages: DataFrame,
    topic: str,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    order_by: tuple[str, ...] = ("seq",),
) -> None:
    """Publish key/value rows to a topic, each key's messages in `order_by` order.

    To a folder, rows are range-partitioned by (key, order) and sorted within
    each file, so a key that holds a large share of the messages spreads over
    several files whose name order is the key's message order. To Kafka, rows
    are hash-partitioned by key so that one producer task sends each key's
    messages in order, as a keyed Kafka partition requires. Both are at least
    once: a retried task or job may publish a message again, never lose it.
    Range partitioning reads its input twice (it samples the keys first), so pass
    rows read from a written table, not a long computation. A folder must not exist yet; nothing already there is replaced.
    """
    rows = messages.withColumn("topic", F.lit(topic))
    if bootstrap_servers is not None:
        (
            rows.repartition("key")
            .sortWithinPartitions("key", *order_by)
            .select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a folder or Kafka bootstrap servers")
    (
        rows.repartitionByRange("key", *order_by)
        .sortWithinPartitions("key", *order_by)
        .select("topic", "key", "value", *order_by)
        .write.mode("errorifexists")
        .parquet(path)
    )
