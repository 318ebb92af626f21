"""As-of lookup: what one table last said about a key at the time of another table's row."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.rolling import Running, running


def as_of(rows: DataFrame, reports: DataFrame, keys: Sequence[str], time: str,
          fields: dict[str, str], **kw) -> DataFrame:
    """``rows`` with the newest of the ``reports`` on the same keys whose ``time`` isn't above the row's.

    ``fields`` maps columns of ``reports`` to the names they get.  Among reports of one time
    the greatest fields win, compared in the order given, so copies and arrival order don't
    matter.  Without such a report, or without a time, the fields are null; null keys equal
    each other.

    Both tables are merged and each row takes the running maximum of the reports before
    it.  All rows cross the network once, no pairs are made, and keys that hold a large
    share of them are split over tasks (``kw`` goes to
    :func:`keyedflow.operators.rolling.running`).
    """
    places = {c: "_at" if c == time else f"_f{i}" for i, c in enumerate(fields)}
    report = F.struct(F.col(time).alias("_at"), *[F.col(c).alias(at) for c, at in places.items() if c != time])
    told = reports.where(F.col(time).isNotNull()).select(*keys, time, report.alias("_kf_report"))
    merged = rows.withColumn("_kf_asks", F.lit(True)).unionByName(told, allowMissingColumns=True)
    found = running(merged, keys, [time], [Running("_kf_last", "max", F.col("_kf_report"))], **kw)
    return found.where("_kf_asks").select(
        *rows.columns, *[F.col(f"_kf_last.{places[c]}").alias(name) for c, name in fields.items()])
