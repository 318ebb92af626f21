"""Message-topic sink: one keyless message per row.

Messages carry only a ``value``: Spark's Kafka sink then sends a null key,
and the topic is given as an option.  Delivery is at least once; a restarted
stream may send a message again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.readings import reading_json


def messages(df: DataFrame, value: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``keep + (value string)``, the message body of each row."""
    return df.select(*keep, value.cast("string").alias("value"))


def publish(msgs: DataFrame, brokers: str, topic: str) -> None:
    """Send the ``value`` of every row to ``topic`` (needs the Kafka connector)."""
    (msgs.select("value").write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())


def publish_stream(msgs: DataFrame, brokers: str, topic: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Send every ``value`` of a stream to ``topic``; progress kept in ``checkpoint``."""
    writer = (msgs.select("value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def json_messages(readings: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Keyless JSON messages of readings (id, ts, vc), with ``keep`` columns."""
    return messages(readings, reading_json("id", "ts", "vc"), keep)
