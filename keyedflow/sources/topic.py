"""Message-topic records: subscribe, de-duplicate re-deliveries and decode.

Records have the columns of Spark's Kafka source: ``key``, ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  A record is identified by (topic, partition, offset); a
re-delivered copy repeats the whole row.  A dump of records in that shape,
read as a table or a landing stream, goes through the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_ID = ["topic", "partition", "offset"]

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def subscribe(spark: SparkSession, brokers: str, topic: str, group_id: str | None = None,
              starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
              **options: str) -> DataFrame:
    """Stream the records of ``topic`` from the brokers.

    The first run starts at ``starting_offsets``; later runs resume from the
    offsets in the query's checkpoint.  Needs Spark's Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic(spark: SparkSession, brokers: str, topic: str, **options: str) -> DataFrame:
    """All current records of ``topic`` as a table (Kafka connector needed)."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def drop_redelivered(records: DataFrame) -> DataFrame:
    """Each record once, by (topic, partition, offset).

    Copies are equal in every column, so on a table this is one hash aggregate,
    combined map-side.  On a stream the identity of every record stays in the
    checkpointed state, so a copy is known however late it comes; a job that
    ends in a table can do without that state and de-duplicate the table.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID)
    return records.distinct()


def decode_value(binary_col: str = "value"):
    """UTF-8 text of a binary column; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(binary_col).cast("string"))


def topic_lines(records: DataFrame, topic: str | None = "sensor",
                keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                dedupe: bool = True) -> DataFrame:
    """Records of ``topic`` (all if None), each once, with ``value`` decoded to text."""
    if topic is not None:
        records = records.filter(F.col("topic") == F.lit(topic))
    if dedupe:
        records = drop_redelivered(records)
    return records.select(*keep, decode_value("value").alias("value"))
