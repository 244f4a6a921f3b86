"""Finding and removing benchmark passages in training documents.

A window is ``size`` consecutive words of a benchmark item (a shorter item is
one window). Documents are scanned in strides: any occurrence of a window of
n words holds a whole block of (n + 1) // 2 words that starts at a multiple of
that length, so only those blocks are looked up in the broadcast set of
benchmark blocks. Documents with a hit are then compared word by word. All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import ascii_lower

#: Words are runs of a-z, 0-9 and non-ASCII characters; this matches what lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Above this, benchmark windows are joined by whatever way Spark finds fit for their size.
BROADCAST_WINDOWS = 2_000_000
PLACES = "array<struct<at:int,window:string>>"


def _words(lowered: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _folded(text: Column) -> Column:
    """Lower case with one form of sigma, as the form that Java chooses depends on what surrounds the word."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct (``window`` text, ``n`` words, ``item``) of a table with ``item_id`` and ``text``."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(ascii_lower(F.col("text"))).alias("w"))
    n = F.least(F.size("w"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("w") - n + 1)
    return (
        words.where(F.size("w") > 0)
        .select("item", n.alias("n"), F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, n), " "))).alias("window"))
        .distinct()
    )


def _small(windows: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(windows) if rows <= BROADCAST_WINDOWS else windows


def _blocks(words: Column, length: int) -> Column:
    """Hashes of the blocks of ``length`` words that start at multiples of ``length``."""
    count = F.floor(F.size(words) / length).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i * length + k) for k in range(length)]))


def _places(n: int) -> Column:
    """Every run of ``n`` words in ``w`` with its position."""
    at = F.sequence(F.lit(0), F.size("w") - n)
    runs = F.transform(at, lambda i: F.struct(i.alias("at"), F.array_join(F.slice("w", i + 1, n), " ").alias("window")))
    return F.when(F.size("w") >= n, runs).otherwise(F.array().cast(PLACES))


def contaminated_words(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per distinct (``doc_id``, ``text``) with a hit: ``hits``, the positions of hit words, and ``items``.

    Positions count words from 0 and are sorted; ``items`` are the ids of the
    benchmark items found, sorted as text.
    """
    windows = benchmark_windows(benchmark, size)
    # One small aggregate: at most ``size`` window lengths exist.
    lengths = {r.n: r["count"] for r in windows.groupBy("n").count().collect()}
    total = sum(lengths.values())
    spans = sorted({(n + 1) // 2 for n in lengths})
    # Full lower-casing finds at least what lower-casing A to Z finds, and is faster; hits are compared exactly below.
    scan = documents.where(F.col("text").isNotNull()).select("doc_id", "text", _words(_folded(F.col("text"))).alias("w"))
    empty = F.array().cast("array<struct<b:int,h:bigint>>")
    keyed = lambda b: F.transform(_blocks(F.col("w"), b), lambda h: F.struct(F.lit(b).alias("b"), h.alias("h")))
    blocks = F.concat(empty, *[keyed(b) for b in spans])

    known = windows.select(((F.col("n") + 1) / 2).cast("int").alias("b"), "n", F.split(_folded(F.col("window")), " ").alias("w"))
    empty_hash = F.array().cast("array<bigint>")
    every = lambda b: F.transform(F.sequence(F.lit(0), F.col("n") - b),
                                  lambda i: F.xxhash64(*[F.get(F.col("w"), i + k) for k in range(b)]))
    per_length = F.concat(empty_hash, *[F.when(F.col("b") == b, every(b)).otherwise(empty_hash) for b in spans])
    known = known.select("b", F.explode(per_length).alias("h")).distinct()
    suspects = (
        scan.select("doc_id", F.xxhash64("text").alias("t"), F.explode(blocks).alias("x"))
        .select("doc_id", "t", "x.b", "x.h")
        .join(_small(known, total * size), ["b", "h"], "left_semi")
        .select("doc_id", "t").distinct()
    )
    whole = documents.withColumn("t", F.xxhash64("text")).alias("d").join(
        suspects.alias("s"), (F.col("d.t") == F.col("s.t")) & F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left_semi")
    whole = whole.select("doc_id", "text", _words(ascii_lower(F.col("text"))).alias("w")).dropDuplicates(["doc_id", "text"])
    places = F.concat(F.array().cast(PLACES), *[_places(n) for n in sorted(lengths)])
    by_window = windows.groupBy("window", "n").agg(F.collect_set("item").alias("items"))
    return (
        whole.select("doc_id", F.md5("text").alias("digest"), F.explode(places).alias("p"))
        .select("doc_id", "digest", "p.at", "p.window")
        .join(_small(by_window, total), "window")
        .groupBy("doc_id", "digest")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)))).alias("hits"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("hits", F.array_sort("hits"))
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Every document with ``n_words``, ``hits`` (positions of hit words) and ``items`` (benchmark ids found).

    A NULL or empty text has no words. Repeated rows stay, each with its own
    result. Items without an id count as hits but are not listed. Columns
    named like the added ones are replaced.
    """
    found = contaminated_words(documents.select("doc_id", "text"), benchmark, size).withColumnsRenamed(
        {"doc_id": "_id", "digest": "_found"})
    base = documents.drop("n_words", "hits", "items").withColumns(
        {"n_words": F.size(_words(F.lower("text"))), "_digest": F.md5("text")})
    return (
        base.join(found, (F.col("_digest") == F.col("_found")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumns({"hits": F.coalesce("hits", F.array().cast("array<int>")),
                      "items": F.coalesce("items", F.array().cast("array<string>"))})
        .drop("_id", "_found", "_digest")
    )


def remove_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents with hit words cut out; those with more than ``max_share`` of their words hit are dropped.

    A cut takes a word and what follows it up to the next word. Texts without
    hits, NULL and empty ones stay as they are.
    """
    found = find_contamination(documents, benchmark, size)
    # Odd elements of the split are words with their following gap; text before the first word leads.
    parts = F.regexp_extract_all(F.col("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    hit = F.map_from_arrays("hits", F.transform("hits", lambda x: F.lit(True)))
    kept = F.filter(parts, lambda part, i: ~F.map_contains_key(F.col("_hit"), i))
    cut = F.concat(lead, F.array_join(kept, ""))
    return (
        found.where(F.size("hits") <= F.col("n_words") * max_share)
        .withColumn("_hit", hit)
        .withColumn("text", F.when(F.size("hits") > 0, cut).otherwise(F.col("text")))
        .select(*documents.columns)
    )
