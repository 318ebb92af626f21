"""Run one job over a folder of landed tables and write its result.

    python -m keyedflow sensors.sensor_peak_latest /data/landed /data/out/peaks

The job is ``<module>.<function>`` of :mod:`keyedflow.plans`; the result is
written as Parquet to the output folder.  The session's
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from keyedflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyedflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in keyedflow.plans, e.g. words.word_count_batch")
    parser.add_argument("folder", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, for local runs")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    module, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"keyedflow.plans.{module}"), function)
    spark = build_session(f"keyedflow {args.job}", args.master, args.shuffle_partitions)
    job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
