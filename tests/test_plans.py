"""The physical plans keep the properties the jobs are designed for."""

import contextlib
import io

from keyedflow.plans import sensors, words
from keyedflow.plans.common import sensor_readings
from keyedflow.sinks.hash import latest_json, upsert


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_final_results_use_hash_aggregation(spark, data_dir):
    text = plan(sensors.sensor_peak_final(spark, f"{data_dir}/sf0.01"))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert text.count("partial_max_by") >= 1  # combined before the shuffle


def test_hash_upsert_reads_the_lines_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    latest = latest_json(sensor_readings(spark, folder))
    text = plan(upsert(spark.read.parquet(f"{folder}/hash_snapshot.parquet"), latest, "levels"))
    assert text.count("sensor_lines.parquet") == 1


def test_rolling_window_has_one_exchange_and_pruned_scan(spark, data_dir):
    text = plan(sensors.sensor_peak_latest(spark, f"{data_dir}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<seq:bigint,value:string>" in text


def test_word_count_combines_before_the_shuffle(spark, data_dir):
    text = plan(words.documents_word_count(spark, f"{data_dir}/sf0.01"))
    assert text.count("HashAggregate") == 2 and "partial_count" in text
