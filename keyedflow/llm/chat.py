"""Dialogues rendered from the view of each participant.

A dialogue between several speakers gives one training text per speaker: that
speaker's messages become the assistant's, everybody else is a named user, and
only the speaker's own words are to be learnt.  Everything is Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def escaped(text: Column) -> Column:
    r"""``text`` with one backslash more in each ``<|``, ``<\|``, ..., so that no
    message can pose as markup; taking one away restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def escaped_name(name: Column) -> Column:
    """``name`` with ``%``, ``|`` and line ends percent-encoded, so that it can't close its header."""
    for mark, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A"), ("\r", "%0D")):
        name = F.replace(name, F.lit(mark), F.lit(code))
    return name


def rotate_speakers(turns: DataFrame) -> DataFrame:
    """One row per dialogue and speaker: (conv_id, speaker, messages, text, spans).

    ``turns`` has (conv_id, turn, role, text); the role names the speaker.
    ``text`` holds the messages by turn as ``<|assistant|>``, ``<|user name=...|>``
    or ``<|system|>``, a line end, the message, ``<|end|>`` and a line end.
    ``spans`` lists (start, end) in characters of what is to be learnt: the
    speaker's messages with their end mark.

    System messages show in every view and have none of their own.  A null role
    speaks as ``unknown``, a null text is empty, a null turn comes first.  Exact
    repeats of a message in a turn count once.  Dialogues are rendered whole, so a
    task holds one dialogue at a time, as it does its result.  An empty table gives an
    empty result; other columns are ignored.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct()
    views = (said.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"),
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"))
        .withColumn("speaker", F.explode("speakers")).drop("speakers"))

    def message(m: Column) -> Column:
        mine = m["role"] == F.col("speaker")
        head = (F.when(mine, "<|assistant|>\n").when(m["role"] == SYSTEM, "<|system|>\n")
                .otherwise(F.concat(F.lit("<|user name="), escaped_name(m["role"]), F.lit("|>\n"))))
        return F.struct(mine.alias("mine"), head.alias("head"),
                        F.concat(escaped(m["text"]), F.lit("<|end|>")).alias("body"))

    views = views.withColumn("messages", F.transform("said", message))
    nothing = F.struct(F.lit(0).alias("at"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def measure(seen: Column, m: Column) -> Column:
        start = seen["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(m["mine"], F.concat(seen["spans"], span)).otherwise(seen["spans"])
                        .alias("spans"))

    return views.select(
        "conv_id", "speaker", F.size("messages").alias("messages"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))),
                     "").alias("text"),
        F.aggregate("messages", nothing, measure, lambda seen: seen["spans"]).alias("spans"))
