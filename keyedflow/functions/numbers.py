"""Strict integer parsing.

A text is an integer if it is an optional ``+`` or ``-`` followed by ASCII
digits and nothing else, and its value fits the target type.  Spark's own
cast trims whitespace, so the pattern is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.functions._cols import col

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_integer_text(text: Column | str) -> Column:
    """True when ``text`` has the form of an integer (any size)."""
    return col(text).rlike(INTEGER_PATTERN)


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """The integer value of ``text`` as ``type_name`` (``int`` or ``bigint``).

    Null when the text is not a strict integer or does not fit the type.
    """
    c = col(text)
    return F.when(is_integer_text(c), c.try_cast(type_name))
