"""Message-topic jobs over a dump of topic records: de-duplication,
decoding, typed readings and merging with landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from keyedflow.operators.parsing import ingest_readings, parse_readings, quarantine, read_readings
from keyedflow.operators.transforms import union_all
from keyedflow.plans.common import sensor_readings
from keyedflow.session import run_folder
from keyedflow.sources.files import read_table
from keyedflow.sources.topic import drop_redelivered, topic_lines

TOPIC = "sensor"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_topic")


def topic_decode(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Records of ``topic``, each once, value decoded as UTF-8 text."""
    return topic_lines(_records(spark, folder), topic)


def topic_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The topic dump with re-delivered copies removed, all columns unchanged."""
    return drop_redelivered(_records(spark, folder))


TOPIC_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM sensor_topic"


def _topic_readings_split(spark: SparkSession, folder: str, topic: str):
    lines = topic_lines(_records(spark, folder), topic, keep=("partition", "offset"))
    return (parse_readings(lines, keep=["partition", "offset"]),
            quarantine(lines, keep=["partition", "offset"]))


def topic_readings(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Typed readings of the topic's records, each record once; null and
    malformed records are written to a quarantine beside the readings."""
    lines = topic_lines(_records(spark, folder), topic, keep=("partition", "offset"))
    out = run_folder(spark, "topic_readings")
    ingest_readings(lines, out, keep=["partition", "offset"])
    return read_readings(spark, out, keep=["partition", "offset"])


def union_all_readings(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Readings from landed lines and from the topic merged, duplicates kept."""
    from_lines = sensor_readings(spark, folder).select("id", "ts", "vc")
    from_topic = parse_readings(topic_lines(_records(spark, folder), topic, keep=()),
                                keep=[]).select("id", "ts", "vc")
    return union_all(from_lines, from_topic)


def topic_quarantine(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Null or malformed topic records with the reason."""
    return _topic_readings_split(spark, folder, topic)[1]


