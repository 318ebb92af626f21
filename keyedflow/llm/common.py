"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import checkpoint_root
from keyedflow.shipping import ship_package

BROADCAST_MEGABYTES = 64
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prepare(spark: SparkSession) -> SparkSession:
    """Make the session ready for checkpoints and for functions that run on the executors."""
    checkpoint_root(spark)
    ship_package(spark)
    return spark


def text_megabytes(docs: DataFrame, text: str = "text") -> float:
    """Size of all texts in MB of UTF-8: one number, added up on the executors."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0]
    return (total or 0) / 1e6


def spread(key: str | Column, groups: int) -> Column:
    """A group from 0 to ``groups - 1`` for each key, evenly spread and the same in every run."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def small(rows: DataFrame, megabytes: float = BROADCAST_MEGABYTES) -> DataFrame:
    """``rows`` (stored already) marked for broadcast if they measure no more than that; if they
    are larger, Spark shuffles both sides of a join and splits its hot keys."""
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))).first()[0]
    return F.broadcast(rows) if (size or 0) <= megabytes * 1e6 else rows


def block_pairs(key: str | Column, cuts: str | Column) -> Column:
    """Where the member ``key`` of a group cut into ``cuts`` blocks meets the others:
    an array of (own, one, two), one entry for each block that its block is paired
    with, so that every two members of the group meet in exactly one place."""
    cuts = F.col(cuts) if isinstance(cuts, str) else cuts
    own = F.pmod(F.xxhash64(key, F.lit("block")), cuts).cast("int")
    return F.transform(F.sequence(F.lit(0), cuts - 1), lambda other: F.struct(
        own.alias("own"), F.least(own, other).alias("one"), F.greatest(own, other).alias("two")))
