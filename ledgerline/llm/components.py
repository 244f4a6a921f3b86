"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round hangs the larger neighbours of a node under the smallest one,
    then the smaller ones, so that paths shrink to stars in a logarithmic
    number of rounds. Rounds move one row per edge and gather no neighbour
    lists; a node with many edges costs partial minima only.
    """
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(ordered(edges))
    state = None
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = ordered(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .unionAll(lowest.select("a", F.col("m").alias("b"))))
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(ordered(links.join(lowest, "a").select("b", "m").toDF("a", "b").unionAll(lowest.toDF("a", "b"))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component").unionAll(links.select("b", "b").distinct().toDF("node", "component"))
        state = now
