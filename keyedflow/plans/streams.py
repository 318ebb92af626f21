"""Stream jobs: the landed tables read as streams, run until their input is
used up, with results returned as tables.

Each job reads its table's landing folder in micro-batches of bounded size and
writes to a run folder under the checkpoint root; rerunning with the same folder
(``run``) resumes from the checkpoint.  What must be known of a key from one
batch to the next is kept there too.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.parsing import even_lines, ingest_readings, parse_readings, read_readings
from keyedflow.operators.rolling import (Rule, count_rule, max_by_rule, max_rule, rolling_max_by,
                                          rolling_reduce_sum, sum_rule)
from keyedflow.operators.transforms import words
from keyedflow.operators.udf import FoldProcess
from keyedflow.plans.generated import SEED, START_MS
from keyedflow.plans.sensors import REDUCE_SCHEMA, sum_levels
from keyedflow.plans.words import KEYED_COUNT_SCHEMA, CountOccurrences
from keyedflow.session import run_folder
from keyedflow.sinks.files import write_batch
from keyedflow.sinks.hash import TableHash, latest_json
from keyedflow.sinks.topic import json_messages, publish, publish_stream
from keyedflow.sources.files import read_table, stream_table_file
from keyedflow.sources.generator import INSTANCES
from keyedflow.sources.topic import TOPIC_SCHEMA, subscribe, topic_lines
from keyedflow.streaming.generator import generate_stream
from keyedflow.streaming.records import skip_held, take_in, taken_in
from keyedflow.streaming.rolling import roll_to_table
from keyedflow.streaming.runner import run_batches, run_to_table
from keyedflow.streaming.stateful import process_to_table

TOPIC = "sensor"
TOPIC_ORDER = ("timestamp", "partition", "offset")


def _sensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table_file(spark, folder, "sensor_lines").select("seq", "value")


def _stream_readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_readings(_sensor_stream(spark, folder))


def sensor_stream_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Append good readings and quarantined lines of each micro-batch to two
    tables; returns the readings table."""
    run = run or run_folder(spark, "sensor_stream_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, f"{run}/lines/batch={batch_id}",
                    lambda path: ingest_readings(batch, path, mode="overwrite"))

    run_batches(_sensor_stream(spark, folder), "sensor_stream_ingest", handle, folder=run)
    return read_readings(spark, f"{run}/lines")


READING_COLUMNS = ["seq", "id", "ts", "vc"]


def _roll_readings(spark: SparkSession, folder: str, name: str, rule: Callable[[DataFrame, list[str]], Rule],
                   run: str | None) -> DataFrame:
    return roll_to_table(_stream_readings(spark, folder), name, ["id"], ["seq"], rule,
                         folder=run).select(*READING_COLUMNS)


def sensor_peak_latest_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming per-sensor running arg-max, newer reading on ties."""
    return _roll_readings(spark, folder, "sensor_peak_latest_stream",
                          lambda rows, order: max_by_rule(rows, order, "vc", ["ts"], "latest"), run)


def sensor_peak_earliest_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming per-sensor running arg-max, older reading on ties."""
    return _roll_readings(spark, folder, "sensor_peak_earliest_stream",
                          lambda rows, order: max_by_rule(rows, order, "vc", ["ts"], "earliest"), run)


def sensor_rolling_max_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming per-sensor running max level with the first reading's ts."""
    return _roll_readings(spark, folder, "sensor_rolling_max_stream",
                          lambda rows, order: max_rule(order, "vc", ["ts"]), run)


def sensor_running_total_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming per-sensor rolling reduce: own ts, running level total."""
    return _roll_readings(spark, folder, "sensor_running_total_stream",
                          lambda rows, order: sum_rule("vc"), run)


def reduce_custom_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming user-defined rolling reduce with the reading fold."""
    r = _stream_readings(spark, folder).withColumn("vc", F.col("vc").cast("bigint"))
    return process_to_table(r, "reduce_custom_stream", ["id"], ["seq"],
                            FoldProcess(sum_levels, ["id", "ts", "vc"], carry=["seq"]), REDUCE_SCHEMA, folder=run)


def even_numbers_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming even filter; lines that are not integers are dropped."""
    lines = stream_table_file(spark, folder, "number_lines").select("seq", "value")
    return run_to_table(even_lines(lines, on_error="drop"), "even_numbers_stream", folder=run)


def _word_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table_file(spark, folder, "word_lines").select("seq", "value")


def line_words_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming flat map of landed lines into (seq, pos, word)."""
    return run_to_table(words(_word_stream(spark, folder)), "line_words_stream", folder=run)


def _roll_words(spark: SparkSession, folder: str, name: str, run: str | None) -> DataFrame:
    return roll_to_table(words(_word_stream(spark, folder)), name, ["word"], ["seq", "pos"],
                         lambda rows, order: count_rule("cnt"), folder=run)


def word_count_rolling_bounded(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Rolling word count over the landed lines read once as a bounded stream."""
    return _roll_words(spark, folder, "word_count_rolling_bounded", run)


def word_count_rolling_unbounded(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Rolling word count over the landing folder as an endless stream, taken
    up to what has landed; ``run`` resumes an earlier run's checkpoint."""
    return _roll_words(spark, folder, "word_count_rolling_unbounded", run)


def word_count_keyed_process(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Streaming word count by a keyed process with per-word memory."""
    return process_to_table(words(_word_stream(spark, folder)), "word_count_keyed_process", ["word"],
                            ["seq", "pos"], CountOccurrences(), KEYED_COUNT_SCHEMA, folder=run)


def _topic_stream(spark: SparkSession, folder: str, topic: str, brokers: str | None = None,
                  group_id: str | None = None) -> DataFrame:
    """Topic records as a stream: from the brokers when given (latest offsets
    on the first run, the checkpoint after), else from the landed dump."""
    if brokers:
        return subscribe(spark, brokers, topic, group_id, starting_offsets="latest")
    return stream_table_file(spark, folder, "sensor_topic")


def _trigger(brokers: str | None) -> dict:
    """From the brokers a stream takes in records until it is stopped; from a landed dump, to its end."""
    return {"processingTime": "10 seconds"} if brokers else {"availableNow": True}


def _take_in(spark: SparkSession, folder: str, topic: str, brokers: str | None, group_id: str | None, run: str,
             deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Records of ``topic``, each once, taken in until the stream ends or is stopped."""
    records = _topic_stream(spark, folder, topic, brokers, group_id).where(F.col("topic") == topic)
    records = records.select(*TOPIC_SCHEMA.names)
    query = take_in(records, run, _trigger(brokers), deliver)
    query.awaitTermination()
    return taken_in(spark, run, records.schema)


def topic_follow(spark: SparkSession, folder: str, topic: str = TOPIC, brokers: str | None = None,
                 group_id: str | None = None, run: str | None = None) -> DataFrame:
    """Decoded records that reached ``topic`` after the job's very first start, each once:
    (partition, offset, timestamp, value).

    What the topic holds at that start is skipped, also if it is delivered again later.
    With ``brokers`` the job runs until its query is stopped; with a landed dump it takes
    in what has landed.  A restart with the same ``run`` goes on where the job stopped, so
    records that arrived in between are taken in too.
    """
    run = run or run_folder(spark, "topic_follow")
    if not brokers:                                    # the brokers know their latest offsets themselves
        held = stream_table_file(spark, folder, "sensor_topic", streaming=False)
        skip_held(held.where(F.col("topic") == topic), run)
    return topic_lines(_take_in(spark, folder, topic, brokers, group_id, run), topic, dedupe=False)


def _topic_records(spark: SparkSession, folder: str, name: str, topic: str, brokers: str | None,
                   group_id: str | None, run: str | None) -> DataFrame:
    """Records of ``topic`` taken in so far, each once: the stream appends what arrives to
    a table, and copies are removed there, however late they came."""
    lines = topic_lines(_topic_stream(spark, folder, topic, brokers, group_id), topic, dedupe=False)
    return run_to_table(lines, name, folder=run, trigger=_trigger(brokers)).distinct()


def topic_decode_stream(spark: SparkSession, folder: str, topic: str = TOPIC,
                        brokers: str | None = None, group_id: str | None = None,
                        run: str | None = None) -> DataFrame:
    """Streaming decode of the topic's records, each once."""
    return _topic_records(spark, folder, "topic_decode_stream", topic, brokers, group_id, run)


def _landed_topic_readings(*args) -> DataFrame:
    return parse_readings(_topic_records(*args), keep=["partition", "offset", "timestamp"])


def topic_sensor_peak_stream(spark: SparkSession, folder: str, topic: str = TOPIC,
                             order_by: tuple[str, ...] = TOPIC_ORDER, brokers: str | None = None,
                             group_id: str | None = None, run: str | None = None) -> DataFrame:
    """Per-sensor running arg-max over the records that a topic stream took in, newer on ties.

    A sensor's records are spread over partitions and may arrive in any order,
    so their order is a parameter: record time, then partition, then offset by
    default.  The result doesn't depend on how they arrived.
    """
    r = _landed_topic_readings(spark, folder, "topic_sensor_peak_stream", topic, brokers, group_id, run)
    return rolling_max_by(r, ["id"], list(order_by), "vc", ["ts"], "latest").select(
        "partition", "offset", "id", "ts", "vc")


def topic_running_total_stream(spark: SparkSession, folder: str, topic: str = TOPIC,
                               order_by: tuple[str, ...] = TOPIC_ORDER, brokers: str | None = None,
                               group_id: str | None = None, run: str | None = None) -> DataFrame:
    """Per-sensor running level total over the records that a topic stream took in, in
    ``order_by`` order."""
    r = _landed_topic_readings(spark, folder, "topic_running_total_stream", topic, brokers, group_id, run)
    return rolling_reduce_sum(r, ["id"], list(order_by), "vc").select("partition", "offset", "id", "ts", "vc")


def _hash_stream(readings: DataFrame, snapshot: DataFrame, order_by: list[str], name: str,
                 hash_key: str, run: str | None, trigger: dict | None = None) -> DataFrame:
    spark = readings.sparkSession
    run = run or run_folder(spark, name)
    target = TableHash(f"{run}/hash")
    target.seed(snapshot)

    def handle(batch: DataFrame, batch_id: int) -> None:
        target.write(latest_json(batch, "id", order_by), hash_key, batch_id)

    run_batches(readings, name, handle, folder=run, trigger=trigger)
    return target.current(spark)


def readings_to_hash_stream(spark: SparkSession, folder: str, hash_key: str = "levels",
                            run: str | None = None) -> DataFrame:
    """Streaming hash sink: each micro-batch upserts its sensors' latest reading JSON."""
    return _hash_stream(_stream_readings(spark, folder), read_table(spark, folder, "hash_snapshot"),
                        ["seq"], "readings_to_hash_stream", hash_key, run)


def topic_to_hash_stream(spark: SparkSession, folder: str, topic: str = TOPIC,
                         hash_key: str = "levels", order_by: tuple[str, ...] = TOPIC_ORDER,
                         brokers: str | None = None, group_id: str | None = None,
                         run: str | None = None) -> DataFrame:
    """Topic records streamed into the hash: latest reading JSON per sensor.  A copy of a
    record sets what is set already, so records need no de-duplication here."""
    lines = topic_lines(_topic_stream(spark, folder, topic, brokers, group_id), topic, dedupe=False)
    return _hash_stream(parse_readings(lines, keep=["partition", "offset", "timestamp"]),
                        read_table(spark, folder, "hash_snapshot"), list(order_by),
                        "topic_to_hash_stream", hash_key, run, _trigger(brokers))


def readings_to_topic_stream(spark: SparkSession, folder: str, brokers: str | None = None,
                             topic: str = "sensor_json", run: str | None = None) -> DataFrame:
    """Streaming topic sink: keyless JSON messages (seq, value) of good readings;
    sent to ``topic`` when ``brokers`` are given."""
    msgs = json_messages(_stream_readings(spark, folder))
    run = run or run_folder(spark, "readings_to_topic_stream")
    if brokers:
        publish_stream(msgs, brokers, topic, f"{run}/published", {"availableNow": True}).awaitTermination()
    return run_to_table(msgs, "readings_to_topic_stream", folder=run)


def topic_relay_json_stream(spark: SparkSession, folder: str, topic: str = TOPIC,
                            brokers: str | None = None, out_topic: str = "sensor_json",
                            group_id: str | None = None, run: str | None = None) -> DataFrame:
    """Topic records, each once, parsed and relayed as keyless JSON messages (partition, offset, value).

    With ``brokers`` each batch is published to ``out_topic``, at least once, until the query is stopped.
    """
    def messages(records: DataFrame) -> DataFrame:
        lines = topic_lines(records, topic, dedupe=False)
        return json_messages(parse_readings(lines, keep=["partition", "offset"]), keep=("partition", "offset"))

    run = run or run_folder(spark, "topic_relay_json_stream")
    deliver = (lambda new: publish(messages(new), brokers, out_topic)) if brokers else None
    return messages(_take_in(spark, folder, topic, brokers, group_id, run, deliver))


def generated_readings_stream(spark: SparkSession, folder: str, rate: int = 50_000,
                              seed: int = SEED) -> DataFrame:
    """Stand-in readings emitted ``rate`` per micro-batch until all are out."""
    lines = read_table(spark, folder, "sensor_lines").select("seq")
    return generate_stream(lines, rate, seed, INSTANCES, START_MS)
