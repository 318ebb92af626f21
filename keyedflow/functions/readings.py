"""Sensor readings: parsing raw lines and rendering readings.

A reading is ``(id string, ts bigint, vc int)``: sensor id, time and water
level.  A line parses if, cut into words by
:func:`keyedflow.functions.text.split_words`, it has at least three pieces:
the id is piece 1 as it is (it may be empty), ``ts`` is piece 2 as a strict
64-bit integer and ``vc`` is piece 3 as a strict 32-bit integer.  Further
pieces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions._cols import col
from keyedflow.functions.numbers import strict_int

READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

# Reasons a line is set aside, in the order they are checked.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TS = "bad_ts"
BAD_VC = "bad_vc"


def parse_reading(line: Column | str) -> Column:
    """Struct ``(id, ts, vc, reason)`` parsed from ``line``.

    ``reason`` is null for a good line; otherwise it names the first failed
    check and the reading fields may be null.
    """
    text = col(line)
    # Only the first three words matter: cut the right-trimmed line into at
    # most four pieces, so a long tail of extra fields is never split.  On a
    # right-trimmed line these pieces equal the first words of split_words.
    pieces = F.split(F.rtrim(text), " ", 4)
    n = F.coalesce(F.size(pieces), F.lit(0))
    ts = strict_int(F.get(pieces, 1), "bigint")
    vc = strict_int(F.get(pieces, 2), "int")
    reason = (
        F.when(text.isNull(), F.lit(NULL_VALUE))
        .when(n < 3, F.lit(TOO_FEW_FIELDS))
        .when(ts.isNull(), F.lit(BAD_TS))
        .when(vc.isNull(), F.lit(BAD_VC))
    )
    return F.struct(
        F.get(pieces, 0).alias("id"), ts.alias("ts"), vc.alias("vc"), reason.alias("reason")
    )


def reading_json(id_col: Column | str = "id", ts_col: Column | str = "ts",
                 vc_col: Column | str = "vc") -> Column:
    """Compact JSON ``{"id":..,"ts":..,"vc":..}``, keys in that order.

    Strings are escaped as JSON (quote, backslash, control characters);
    non-ASCII text is kept; null fields are left out.
    """
    return F.to_json(F.struct(col(id_col).alias("id"), col(ts_col).alias("ts"),
                              col(vc_col).alias("vc")))


def printed_reading(id_col: Column | str = "id", ts_col: Column | str = "ts",
                    vc_col: Column | str = "vc") -> Column:
    """The printed form of a reading: ``WaterSensor(id=s1, ts=1, vc=1)``."""
    return F.concat(
        F.lit("WaterSensor(id="), F.coalesce(col(id_col), F.lit("null")),
        F.lit(", ts="), F.coalesce(col(ts_col).cast("string"), F.lit("null")),
        F.lit(", vc="), F.coalesce(col(vc_col).cast("string"), F.lit("null")),
        F.lit(")"),
    )
