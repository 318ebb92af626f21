"""Session settings and run folders.

Jobs that must write intermediate or output data (stream checkpoints, stream
outputs, lineage cuts) place it under the shared folder named by the
session's ``spark.checkpoint.dir``.  That folder is chosen by whoever runs the
cluster; this module never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` from the session; falls back to a folder
    set with ``SparkContext.setCheckpointDir``.  Raises if neither is set,
    because a folder on one machine would not survive the loss of that
    machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyedflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Session settings these jobs are written for.

    Adaptive execution re-plans joins from measured sizes (so a small side is
    broadcast only once its size is known) and splits skewed join partitions.
    Stream state lives in RocksDB on local disk rather than in executor
    memory, with changelog checkpoints, so millions of keys fit and each
    micro-batch uploads only the keys it changed.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(app_name: str = "keyedflow", master: str | None = None,
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with :func:`recommended_conf`; ``master`` only for local runs, and
    ``checkpoint_dir`` only where the cluster sets no shared folder."""
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
