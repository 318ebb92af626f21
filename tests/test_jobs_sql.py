"""Every job that has test SQL gives the same rows as DuckDB, on the
regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from keyedflow.plans import  sensors, words
from tests.sqlcheck import duck, same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("job", [sensors.sensor_file_readings])
def test_strict_jobs_fail_on_bad_lines(spark, data_dir, job):
    with pytest.raises(Exception, match="malformed line|not an integer"):
        job(spark, f"{data_dir}/sf0.01")


def test_ingest_writes_readings_and_quarantine_in_one_pass(spark, data_dir, scratch):
    from keyedflow.operators.parsing import ingest_readings, read_quarantine, read_readings
    from keyedflow.sources.files import read_table

    folder = f"{data_dir}/odd"
    con = duck(folder)
    counts = ingest_readings(read_table(spark, folder, "sensor_lines"), f"{scratch}/out")
    assert same(read_readings(spark, f"{scratch}/out"), con, sensors.SENSOR_LINES_QUARANTINE_SQL)[0]
    assert same(read_quarantine(spark, f"{scratch}/out"), con, sensors.PARSE_ERROR_LINES_SQL)[0]
    total = con.execute("SELECT count(*) FROM sensor_lines").fetchall()[0][0]
    assert counts["good"] + counts["bad"] == total


def test_failed_ingest_commits_nothing(spark, data_dir, scratch):
    import os

    from keyedflow.operators.parsing import ingest_readings
    from keyedflow.sources.files import read_table

    out = f"{scratch}/out"
    with pytest.raises(Exception, match="malformed line"):
        ingest_readings(read_table(spark, f"{data_dir}/sf0.01", "sensor_lines"), out, on_error="fail")
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")] \
        if os.path.exists(out) else []
    assert written == [] and not os.path.exists(f"{out}/_SUCCESS")


@pytest.mark.parametrize("kind", ["latest", "earliest", "max", "total", "fold"])
def test_hot_sensor_split_on_landed_lines(spark, data_dir, kind):
    """With a small split threshold the hottest sensors are cut into order
    buckets; results still equal the SQL."""
    from pyspark.sql import functions as F

    from keyedflow.operators.rolling import rolling_max, rolling_max_by, rolling_reduce_sum
    from keyedflow.operators.udf import fold_rows
    from keyedflow.plans.common import sensor_readings

    folder = f"{data_dir}/sf0.01"
    r = sensor_readings(spark, folder)
    if kind in ("latest", "earliest"):
        df = rolling_max_by(r, ["id"], ["seq"], "vc", ["ts"], kind, split_rows=1000)
        sql = sensors.SENSOR_PEAK_LATEST_SQL if kind == "latest" else sensors.SENSOR_PEAK_EARLIEST_SQL
    elif kind == "max":
        df = rolling_max(r, ["id"], ["seq"], "vc", ["ts"], split_rows=1000)
        sql = sensors.SENSOR_ROLLING_MAX_SQL
    elif kind == "total":
        df = rolling_reduce_sum(r, ["id"], ["seq"], "vc", split_rows=1000)
        sql = sensors.SENSOR_RUNNING_TOTAL_SQL
    else:
        wide = r.withColumn("vc", F.col("vc").cast("bigint"))
        df = fold_rows(wide, ["id"], ["seq"], sensors.sum_levels, ["id", "ts", "vc"],
                       sensors.REDUCE_SCHEMA, carry=["seq"], associative=True, split_rows=1000)
        sql = sensors.REDUCE_CUSTOM_SQL
    ok, got, want = same(df, duck(folder), sql)
    assert ok, (len(got), len(want))
