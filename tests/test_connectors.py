"""Connectors without servers: text landing streams, long-running stream
start, and the hash writer through a stand-in client."""

import os
import time

from keyedflow.sinks.hash import RedisHash
from keyedflow.sources.files import scan_text, stream_text
from keyedflow.streaming.runner import read_output, run_to_table, start_to_table

# A stand-in for the redis client package, made up for this test: it appends
# every HSET to a file in the folder passed as the host name.
FAKE_REDIS = '''
import os

class _Pipeline:
    def __init__(self, folder):
        self.folder, self.pending = folder, []
    def hset(self, name, field, value):
        self.pending.append((name, field, value))
    def execute(self):
        path = os.path.join(self.folder, "hset-%d.txt" % os.getpid())
        with open(path, "a") as fh:
            for name, field, value in self.pending:
                fh.write("%s\\t%s\\t%s\\n" % (name, field, value))
        self.pending = []

class Redis:
    def __init__(self, host, port=6379, db=0):
        self.folder = host
    def pipeline(self, transaction=True):
        return _Pipeline(self.folder)
    def close(self):
        pass
'''


def _write(path, data, mtime):
    with open(path, "wb") as fh:
        fh.write(data)
    os.utime(path, (mtime, mtime))


def test_text_stream_equals_text_scan(spark, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    now = time.time()
    _write(f"{land}/a.txt", b"s1 1 1\r\ns1 2 2\n", now - 20)
    _write(f"{land}/b.txt", b"x\ry\n\nlast", now - 10)
    out = run_to_table(stream_text(spark, land, "*.txt", max_files_per_trigger=1), "text",
                       folder=f"{scratch}/run")
    assert sorted(r[0] for r in out.collect()) == sorted(r[0] for r in scan_text(spark, land).collect())


def test_long_running_stream_start(spark, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    _write(f"{land}/a.txt", b"one\ntwo\n", time.time() - 5)
    query = start_to_table(stream_text(spark, land, "*.txt"), f"{scratch}/run",
                           {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _write(f"{land}/b.txt", b"three\n", time.time())
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_output(spark, f"{scratch}/run", "value string").collect()
    assert sorted(r[0] for r in got) == ["one", "three", "two"]


def test_redis_writer_sends_one_hset_per_field(spark, scratch):
    pkg = f"{scratch}/pkg"
    os.makedirs(pkg)
    with open(f"{pkg}/redis.py", "w") as fh:
        fh.write(FAKE_REDIS)
    spark.sparkContext.addPyFile(f"{pkg}/redis.py")
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    updates = spark.createDataFrame([(f"s{i}", f'{{"id":"s{i}"}}') for i in range(25)],
                                    "field string, value string").repartition(3)
    RedisHash(sent, batch=4).write(updates, "levels")
    lines = [line.rstrip("\n").split("\t") for name in os.listdir(sent)
             for line in open(f"{sent}/{name}")]
    assert sorted(lines) == sorted(["levels", f"s{i}", f'{{"id":"s{i}"}}'] for i in range(25))


def test_topic_source_and_sink_name_the_kafka_connector(spark):
    import pytest

    from keyedflow.sinks.topic import publish
    from keyedflow.sources.topic import subscribe

    # Without the connector on the classpath Spark cannot resolve the format;
    # no broker is contacted.
    with pytest.raises(Exception, match="(?i)kafka"):
        subscribe(spark, "broker.invalid:9092", "sensor", "readers")
    msgs = spark.createDataFrame([("{}",)], "value string")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish(msgs, "broker.invalid:9092", "sensor_json")
