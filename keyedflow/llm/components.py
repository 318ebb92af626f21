"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: (node, component).

    ``edges`` has two non-null columns of one orderable type, in any direction,
    repeats and loops allowed.  Every round links each node to the smallest
    node it knows, first from its larger neighbours (large star), then from
    its smaller ones (small star), until no link changes; the number of links
    never grows and a hub's links are reduced before they move.  Each round is
    stored in the shared checkpoint folder.
    """
    prepare(edges.sparkSession)
    a, b = edges.columns
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = edges.select(low, high).where("low < high").distinct().checkpoint()
    before = None
    while True:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(
            links.select("high", "low"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            F.col("node").alias("hub"), F.least("hub", "least").alias("least"))
        large = (links.join(least, F.col("low") == F.col("hub"))
                 .select(F.col("least").alias("low"), "high").where("low < high").distinct())
        small_least = large.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
        small = large.join(small_least, F.col("high") == F.col("hub"))
        links = (small.select("least", "high").unionAll(small.select("least", "low"))
                 .toDF("low", "high").where("low < high").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
