"""Seeded stand-in sensor readings.

One reading per row of a source table, keyed by that row's ``seq``: the id is
``sensor_`` and a draw from 0 to ``ids - 1``, the level a draw from 0 to
``levels - 1``, and the time steps by ``step_ms`` per row of each of
``instances`` generator instances.  Draws hash the seed and ``seq``, so the
same parameters give the same rows at any partition count; rows are built in
parallel, with the row rank computed by :func:`with_rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.draws import seeded_draw
from keyedflow.operators.ranking import with_rank

# The stand-in domain of the original generator: 1,000 sensor ids, water
# levels 0 to 1999, one reading per 200 ms from each of 2 instances.
IDS = 1000
LEVELS = 2000
STEP_MS = 200
INSTANCES = 2


def reading_columns(seq: str, rank: str, seed: int, instances: int, start_ms: int,
                    ids: int = IDS, levels: int = LEVELS, step_ms: int = STEP_MS) -> list:
    """The id, ts and vc columns of a stand-in reading for row ``seq`` of rank ``rank``."""
    return [
        F.concat(F.lit("sensor_"), seeded_draw(seed, "id", seq, ids).cast("string")).alias("id"),
        (F.lit(start_ms).cast("bigint")
         + F.floor(F.col(rank) / F.lit(instances)).cast("bigint") * F.lit(step_ms)).alias("ts"),
        seeded_draw(seed, "vc", seq, levels).cast("int").alias("vc"),
    ]


def generate_readings(source: DataFrame, seed: int = 42, instances: int = INSTANCES,
                      start_ms: int = 0, seq_col: str = "seq", rank_col: str | None = None) -> DataFrame:
    """Rows ``(seq, id, ts, vc)``: one stand-in reading per row of ``source``.

    With ``rank_col`` the 0-based rank of the row in ``seq`` order is kept too.
    """
    ranked = with_rank(source.select(F.col(seq_col).alias("seq")), "seq", out="_kf_r")
    out = ranked.select("seq", *reading_columns("seq", "_kf_r", seed, instances, start_ms),
                        *([F.col("_kf_r").alias(rank_col)] if rank_col else []))
    return out
