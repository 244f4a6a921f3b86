"""Anchors: positions that any two equal windows of a text have in common.

The anchor of a window is its short gram with the smallest hash. Equal windows
hold their anchor at the same place, so comparing what surrounds equal anchors
finds every repeated window, though only a few positions are anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashing import RollingHash

#: Most grams that are counted where they lie; the others are each at most about one row in so many.
FREQUENT = 1000


class Anchors(NamedTuple):
    """``at``: positions; ``gram``: hashes; ``low`` and ``high``: fewest and most symbols that the anchor's own
    windows have before it; ``owner``: number of the sequence."""

    at: np.ndarray
    gram: np.ndarray
    low: np.ndarray
    high: np.ndarray
    owner: np.ndarray


def find_anchors(symbols: np.ndarray, sizes: np.ndarray, window: int, gram: int) -> Anchors:
    """Anchors of all windows inside the sequences that ``symbols`` holds one after the other.

    Positions count from the start of all symbols, of which there may be up to 2**31, more than a text can have.
    """
    ends = np.cumsum(sizes)
    if len(symbols) < window:
        return Anchors(*np.empty((5, 0), "int64"))
    starts = np.arange(len(symbols) - gram + 1)
    grams = RollingHash(symbols).of(starts, starts + gram)
    # The position in the low bits makes the leftmost of equal grams the smallest.
    low_bits = np.uint64((1 << 31) - 1)
    least, span, width = (grams & ~low_bits) | starts.astype("uint64"), 1, window - gram + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (least & low_bits).astype("int64")
    begin = np.arange(len(anchor))
    owner = np.searchsorted(ends, begin, side="right")
    inside = begin + window <= ends[np.minimum(owner, len(ends) - 1)]
    anchor, begin, owner = anchor[inside], begin[inside], owner[inside]
    if not len(anchor):
        return Anchors(*np.empty((5, 0), "int64"))
    # Windows that follow each other share their anchor until a new one takes over.
    first = np.nonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))[0]
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    return Anchors(at, grams[at].view("int64"), at - begin[last], at - begin[first], owner[first])


def frequent_grams(places: DataFrame) -> dict[int, int]:
    """Exact counts of the at most ``FREQUENT`` grams with the most rows in a sample.

    They are counted in another way than the rest, with the same result, so the sample decides only the speed.
    """
    sampled = places.sample(0.02, seed=1).groupBy("gram").count().where("count >= 50")
    grams = [r.gram for r in sampled.orderBy(F.desc("count"), "gram").limit(FREQUENT).collect()]
    return {r.gram: r["count"] for r in places.where(F.col("gram").isin(grams)).groupBy("gram").count().collect()} if grams else {}


def repeated_anchors(anchors: DataFrame, key: str) -> DataFrame:
    """Of rows with ``key`` and arrays ``at`` and ``gram``: for each key, the ``at`` whose gram is found elsewhere too.

    ``crowd`` says of each how many positions share the gram. Positions of
    rare grams meet in one task to be counted; those of frequent grams stay
    where they are and look up their count in a small table.
    """
    # With the place last, its leading zeros and the next row's equal key lie side by side and compress as one.
    places = anchors.select(key, F.explode(F.arrays_zip("at", "gram")).alias("a")).select(key, "a.gram", "a.at")
    counts = frequent_grams(places)
    gram = F.col("gram")
    counted = places.where(~gram.isin(list(counts))) if counts else places
    counted = counted.withColumn("crowd", F.count("*").over(Window.partitionBy("gram")))
    if counts:
        table = F.map_from_arrays(F.lit(list(counts)).cast("array<bigint>"), F.lit(list(counts.values())).cast("array<bigint>"))
        counted = counted.unionByName(places.where(gram.isin(list(counts))).withColumn("crowd", table[gram]))
    crowd = F.least("crowd", F.lit((1 << 31) - 1)).cast("int").alias("crowd")
    return (
        counted.where("crowd > 1")
        .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", crowd))).alias("a"))
        .select(key, F.col("a.at").alias("at"), F.col("a.crowd").alias("crowd"))
    )
