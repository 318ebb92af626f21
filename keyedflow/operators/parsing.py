"""Typing raw lines as readings, with a choice of what a bad line does.

``on_error="fail"`` stops the job on the first malformed line, naming it, as
the original line-reading jobs do; ``"drop"`` skips such lines and
:func:`quarantine` lists them with a reason, so one bad line need not stop a
large job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyedflow.functions.numbers import strict_int
from keyedflow.functions.readings import parse_reading

_PARSED = "_reading"


def with_parsed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """``df`` with a struct column ``_reading`` = (id, ts, vc, reason)."""
    return df.withColumn(_PARSED, parse_reading(F.col(value_col)))


def _fail_on_bad(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    # A filter is never pruned away, so every line is checked whatever
    # columns are used later.
    return df.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _counted(df: DataFrame, skipped: Column, counts: Observation | None) -> DataFrame:
    """``df``, whose next use tells ``counts`` the number of ``lines`` and of those ``skipped``."""
    if counts is None:
        return df
    return df.observe(counts, F.count(F.lit(1)).alias("lines"), F.count_if(skipped).alias("skipped"))


def parse_readings(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                   on_error: str = "drop", counts: Observation | None = None) -> DataFrame:
    """Readings parsed from ``value_col``: the ``keep`` columns, then id, ts, vc.

    ``on_error``: ``"drop"`` skips lines that do not parse; ``"fail"`` raises
    an error that shows the first bad line met.  ``counts`` learns, in the same pass, how
    many ``lines`` were read and how many of them ``skipped``.
    """
    keep = list(keep if keep is not None else ["seq"])
    parsed = with_parsed(df, value_col)
    reason = F.col(f"{_PARSED}.reason")
    if on_error == "fail":
        message = F.concat(F.lit("malformed line ("), reason, F.lit("): "),
                           F.coalesce(F.col(value_col), F.lit("<null>")))
        parsed = _fail_on_bad(parsed, reason.isNotNull(), message)
    elif on_error == "drop":
        parsed = _counted(parsed, reason.isNotNull(), counts).filter(reason.isNull())
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return parsed.select(*keep, F.col(f"{_PARSED}.id").alias("id"),
                         F.col(f"{_PARSED}.ts").alias("ts"), F.col(f"{_PARSED}.vc").alias("vc"))


def quarantine(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines that do not parse: the ``keep`` columns, the line and its reason."""
    keep = list(keep if keep is not None else ["seq"])
    parsed = with_parsed(df, value_col)
    return (parsed.filter(F.col(f"{_PARSED}.reason").isNotNull())
            .select(*keep, F.col(value_col), F.col(f"{_PARSED}.reason").alias("reason")))


READINGS = "reading"
QUARANTINE = "quarantine"


def parse_outcomes(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every line once, typed or set aside: ``keep`` columns, id, ts, vc, and for
    bad lines the line and its reason; ``outcome`` is ``reading`` or ``quarantine``."""
    keep = list(keep if keep is not None else ["seq"])
    parsed = with_parsed(df, value_col)
    reason = F.col(f"{_PARSED}.reason")
    bad = reason.isNotNull()
    return parsed.select(
        *keep, F.col(f"{_PARSED}.id").alias("id"), F.col(f"{_PARSED}.ts").alias("ts"),
        F.col(f"{_PARSED}.vc").alias("vc"),
        F.when(bad, F.col(value_col)).alias(value_col), reason.alias("reason"),
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(READINGS)).alias("outcome"))


def ingest_readings(df: DataFrame, folder: str, value_col: str = "value",
                    keep: list[str] | None = None, on_error: str = "drop",
                    mode: str = "errorifexists") -> dict[str, int]:
    """Write the readings table and the quarantine of bad lines; return counts.

    Both come from one pass over the input, written as one Parquet dataset
    partitioned by ``outcome``: ``folder/outcome=reading`` holds the
    readings and ``folder/outcome=quarantine`` the bad lines with their
    reason (read them with :func:`read_readings` and :func:`read_quarantine`).
    With ``on_error="fail"`` a malformed line fails the write instead, and
    Spark's commit protocol leaves no output behind.  An existing ``folder``
    is refused unless ``mode`` says otherwise.  Counts come from the written
    files' footers.
    """
    spark = df.sparkSession
    if on_error == "fail":
        parse_readings(df, value_col, keep, on_error="fail").withColumn(
            "outcome", F.lit(READINGS)).write.mode(mode).partitionBy("outcome").parquet(folder)
        return {"good": _outcome(spark, folder, READINGS, []).count(), "bad": 0}
    parse_outcomes(df, value_col, keep).write.mode(mode).partitionBy("outcome").parquet(folder)
    return {"good": _outcome(spark, folder, READINGS, []).count(),
            "bad": _outcome(spark, folder, QUARANTINE, []).count()}


#: Types of the columns that landed lines and topic records carry along.
KEPT_TYPES = {"seq": "bigint", "partition": "int", "offset": "bigint", "timestamp": "timestamp"}


def _outcome(spark, folder: str, outcome: str, keep: list[str], value_col: str = "value") -> DataFrame:
    """Rows of one outcome; the schema is declared, since an empty input leaves no file to read it from."""
    kept = [f"`{c}` {KEPT_TYPES.get(c, 'string')}" for c in keep]
    schema = ", ".join([*kept, "id string", "ts bigint", "vc int", f"`{value_col}` string",
                        "reason string", "outcome string"])
    return spark.read.schema(schema).parquet(folder).filter(F.col("outcome") == F.lit(outcome))


def read_readings(spark, folder: str, keep: list[str] | None = None) -> DataFrame:
    """The readings written by :func:`ingest_readings`: ``keep`` columns, id, ts, vc."""
    keep = list(keep if keep is not None else ["seq"])
    return _outcome(spark, folder, READINGS, keep).select(*keep, "id", "ts", "vc")


def read_quarantine(spark, folder: str, keep: list[str] | None = None,
                    value_col: str = "value") -> DataFrame:
    """The bad lines written by :func:`ingest_readings`, with their reason."""
    keep = list(keep if keep is not None else ["seq"])
    return _outcome(spark, folder, QUARANTINE, keep, value_col).select(*keep, value_col, "reason")


def even_lines(df: DataFrame, value_col: str = "value", on_error: str = "drop",
               counts: Observation | None = None) -> DataFrame:
    """Rows whose ``value_col`` is an even 32-bit integer, text unchanged.

    ``on_error="fail"`` raises on the first line that is not an integer;
    ``"drop"`` skips such lines, and ``counts`` learns how many of the ``lines`` were ``skipped``.
    """
    n = strict_int(F.col(value_col), "int")
    if on_error == "fail":
        df = _fail_on_bad(df, n.isNull(),
                          F.concat(F.lit("not an integer: '"),
                                   F.coalesce(F.col(value_col), F.lit("<null>")), F.lit("'")))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return _counted(df, n.isNull(), counts).filter(n.isNotNull() & (F.pmod(n, F.lit(2)) == 0))
