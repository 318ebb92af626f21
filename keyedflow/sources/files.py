"""Text and table scans, as tables or as streams over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyedflow.functions.text import strip_final_cr


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``min_partitions`` partitions (default: the
    cluster's default parallelism) when its scan yields fewer.

    A Parquet file is split only at row-group boundaries, so a small table
    written as one row group is read by one task; heavy per-row work after
    the scan (splitting long texts) would then run on one core.  Large
    inputs already scan in many partitions and are left as they are.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def scan_text(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    Only LF ends a line; one carriage return right before it, or at the very
    end of a file, is removed; a lone CR elsewhere stays.  Nothing is trimmed.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive)
             .text(path))
    return lines.select(strip_final_cr("value").alias("value"))


def stream_text(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, as a stream (same line rule
    as :func:`scan_text`)."""
    reader = spark.readStream.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(strip_final_cr("value").alias("value"))


def stream_table(spark: SparkSession, folder: str, schema: T.StructType,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``glob``), as a stream.

    The batch size is bounded by ``max_files_per_trigger`` or
    ``max_bytes_per_trigger``, of which Spark takes one; files are taken in the
    order they landed.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


STREAM_BYTES_PER_TRIGGER = 16 << 30
"""Size of the files that one micro-batch takes at most, unless a single one is larger."""


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_table_file(spark: SparkSession, folder: str, name: str,
                      max_bytes_per_trigger: int = STREAM_BYTES_PER_TRIGGER, streaming: bool = True) -> DataFrame:
    """The landed Parquet table ``name`` in ``folder``, read as a stream of about
    ``max_bytes_per_trigger`` per micro-batch.

    The table is either a folder ``name.parquet`` of Parquet files, or files
    ``name*.parquet`` landing side by side in ``folder``.  With ``streaming=False`` it is
    what has landed so far, as a table.
    """
    base = folder.rstrip("/")
    if _is_folder(spark, f"{base}/{name}.parquet"):
        source, glob = f"{base}/{name}.parquet", "*.parquet"
    else:
        source, glob = base, f"{name}*.parquet"
    landed = spark.read.option("pathGlobFilter", glob).parquet(source)
    if not streaming:
        return landed
    return stream_table(spark, source, landed.schema, glob=glob,
                        max_bytes_per_trigger=max_bytes_per_trigger)
