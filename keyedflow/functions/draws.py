"""Seeded pseudo-random draws computed from a row's own number.

A draw depends only on the seed, a field name and the row number, so it is
the same at any partition count and on any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions._cols import col


def seeded_hash(seed: int | str, field: str, number: Column | str) -> Column:
    """Integer value of the first 8 hex digits of MD5 of ``'<seed>:<field>:<number>'``."""
    text = F.concat(F.lit(f"{seed}:{field}:"), col(number).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_draw(seed: int | str, field: str, number: Column | str, bound: int) -> Column:
    """A draw from 0 to ``bound - 1``: :func:`seeded_hash` modulo ``bound``."""
    return F.pmod(seeded_hash(seed, field, number), F.lit(bound))
