"""Writing folders without ever deleting data the job did not write.

Plain writes refuse a folder that already exists.  Micro-batch outputs must
also be idempotent, since a restarted stream hands the last batch over
again: :func:`write_batch` skips a batch folder whose write was committed
(Spark's ``_SUCCESS`` marker is present) and rewrites one that only holds the
leftovers of an interrupted write of the same batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists."""
    path, fs = _path(spark, folder)
    return bool(fs.exists(path))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished and committed."""
    marker, fs = _path(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")
    return bool(fs.exists(marker))


def write_batch(spark: SparkSession, folder: str, write: Callable[[str], None]) -> bool:
    """Run ``write(folder)`` unless ``folder`` already holds a committed write.

    Returns True when it wrote.  ``write`` must replace partial leftovers
    (write with ``mode("overwrite")``); it is only called when no committed
    output is there.
    """
    if committed(spark, folder):
        return False
    write(folder)
    return True
