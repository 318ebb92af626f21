"""Make this package importable inside Python workers.

Functions defined in this package are pickled by value when shipped to the
executors, so workers need not have the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_done: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle ``keyedflow`` functions by value from now on (once per process)."""
    if "keyedflow" in _done:
        return
    cloudpickle.register_pickle_by_value(sys.modules["keyedflow"])
    _done.add("keyedflow")
