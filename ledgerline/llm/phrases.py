"""Phrases whose words occur together more often than their parts explain.

Texts become shards of word numbers. An FM-index of each shard enumerates its
phrases of up to a few words: the Burrows-Wheeler transform lists the words
before an interval of sorted contexts, that of the reversed shard the words
after it, and both intervals move together. So phrases grow to the left and
to the right, and an interval's size is the phrase's count.

Most phrases are rare, so counts are summed over shards in two steps. First
every shard sends 64-bit hashes of its phrases with their counts, dealt by
hash. Phrases whose hash is frequent enough are then spelled out and summed
exactly, so a collision of hashes costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import LOWER, UPPER, partitions, stored
from ledgerline.llm.hashing import BASE, mixed, word_hashes
from ledgerline.llm.substring_dedup import packed_numbers, unpacked_numbers

#: Words of a shard, and bytes of a text that are split at a time; both bound a task's memory.
SHARD_WORDS = 1 << 20
STRETCH = 8_000_000
#: A byte that no UTF-8 text holds stands between pieces.
BREAK = b"\xff"
_PLAIN = bytes.maketrans(f"{UPPER}\t.,;:!?\x0b\x0c\r".encode(), f"{LOWER} ".encode() + b"\n" * 9)

SHARD = "lang string, sign int, size bigint, names binary, words binary"


def stretches(text: str, depth: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in parts of bounded size, each with its sign.

    A long text is cut between words. The last words before a cut are
    repeated after it, so that no phrase is lost; they come once more with
    sign -1, which takes back what would count twice.
    """
    data = text.encode().translate(_PLAIN)
    begin, carried = 0, []
    while begin < len(data):
        end = data.find(b" ", begin + STRETCH)
        end = len(data) if end < 0 else end
        words = carried + data[begin:end].replace(b"\n", b" " + BREAK + b" ").split()
        yield 1, words
        begin, carried = end, words[max(0, len(words) - depth + 1) :]
        if begin < len(data) and carried:
            yield -1, carried


class Phrases(NamedTuple):
    """Phrases of one length: where their intervals begin in both directions, their counts and their words."""

    begin: tuple[np.ndarray, np.ndarray]
    count: np.ndarray
    words: tuple[np.ndarray, ...]


class PhraseIndex:
    """An FM-index of word numbers in both directions, exact for phrases of up to ``depth`` words.

    Words count from 1. A 0 stands between pieces, and at both ends.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.depth = depth
        words = words.astype("int64")
        count = np.bincount(words)
        self.single = Phrases((np.cumsum(count) - count,) * 2, count, (np.arange(len(count)),))
        self.sides = self._side(words), self._side(words[::-1])

    def _side(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each context in order: the word before it, and the place of the context that begins with that word."""
        key = words
        for left in range(self.depth - 1, 0, -1):
            key = words << 32 | np.append(key[1:], 0)
            if left > 1:
                key = np.unique(key, return_inverse=True)[1]
        before = np.roll(words, 1)[np.argsort(key, kind="stable")]
        place = np.empty(len(words), "int64")
        place[np.argsort(before, kind="stable")] = np.arange(len(words))
        return before, place

    def extended(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases that have one word more on the left (``side`` 0) or on the right (1)."""
        before, place = self.sides[side]
        first = np.cumsum(phrases.count) - phrases.count
        source = np.repeat(np.arange(len(first)), phrases.count)
        row = np.arange(len(source)) + (phrases.begin[side] - first)[source]
        key = source << 32 | before[row]
        order = np.argsort(key, kind="stable")
        key = key[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, "int64")
        count, word, source = np.diff(np.append(start, len(key))), key[start] & 0xFFFFFFFF, key[start] >> 32
        # The other direction sorts this phrase's contexts by the new word, so smaller words come first.
        moved = place[row[order[start]]], phrases.begin[1 - side][source] + start - first[source]
        real = word > 0
        old = [w[source][real] for w in phrases.words]
        begin = tuple(b[real] for b in (moved if side == 0 else moved[::-1]))
        return Phrases(begin, count[real], (word[real], *old) if side == 0 else (*old, word[real]))

    def phrases(self) -> Iterator[Phrases]:
        """All phrases, shortest first; they grow to the left and to the right in turn."""
        found = Phrases(tuple(b[1:] for b in self.single.begin), self.single.count[1:], (self.single.words[0][1:],))
        yield found
        for size in range(2, self.depth + 1):
            found = self.extended(found, size % 2)
            yield found


def _shards(depth: int):
    """Build shards, each of one language and sign, from rows of ``lang`` and ``text``."""
    def packed(held: dict[tuple[str, int], list[bytes]]) -> pd.DataFrame:
        rows = []
        for (lang, sign), words in held.items():
            numbers, names = pd.factorize(np.array(words, dtype=object))
            rows.append((lang, sign, int((numbers > 0).sum()), zstandard.compress(b"\n".join(names[1:])),
                         packed_numbers(numbers.astype("uint32"))))
        return pd.DataFrame(rows, columns=["lang", "sign", "size", "names", "words"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text, strict=True):
                for sign, words in stretches(text, depth):
                    own = held.setdefault((lang, sign), [BREAK])
                    own += words
                    own.append(BREAK)
                    size += len(words)
                    if size >= SHARD_WORDS:
                        yield packed(held)
                        held, size = {}, 0
        yield packed(held)

    return run


def _hashed(lang: str, names: bytes, words: bytes, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """A shard's phrases in order of their hashes: hashes, counts, word numbers (0: none) and the words."""
    spelled = zstandard.decompress(names)
    own, _ = word_hashes([spelled], lower=False)
    own = np.append(np.uint64(0), own)
    seed = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
    hashes, counts, numbers = [], [], []
    for found in PhraseIndex(unpacked_numbers(words, "uint32"), depth).phrases():
        h = np.full(len(found.count), seed)
        for word in found.words:
            h = mixed(h * np.uint64(BASE) + own[word])
        hashes.append(h)
        counts.append(found.count)
        numbers.append(np.stack([*found.words, *[np.zeros_like(found.count)] * (depth - len(found.words))], 1).astype("uint32"))
    h = np.concatenate(hashes)
    order = np.argsort(h)
    return h[order], np.concatenate(counts)[order], np.concatenate(numbers)[order], ["", *spelled.decode().split("\n")]


def frequent_phrases(texts: DataFrame, depth: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``depth`` words that occur ``least`` times in a language, and words per language.

    ``texts`` has ``lang`` and ``text``. Returns ``lang``, ``phrase`` (words
    joined by spaces), ``count``; and ``lang``, ``n``.
    """
    spark = texts.sparkSession
    shards = stored(texts.where(F.col("text").isNotNull()).mapInPandas(_shards(depth), SHARD)
                    .select(F.monotonically_increasing_id().alias("shard"), "*"))
    width = partitions(spark)
    edges = np.array([(b << 64) // width for b in range(1, width)], "uint64")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                h, counts, _, _ = _hashed(r.lang, r.names, r.words, depth)
                cuts = [0, *np.searchsorted(h, edges), len(h)]
                yield pd.DataFrame([
                    (i, r.shard, packed_numbers(np.diff(h[a:b], prepend=np.uint64(0))), packed_numbers(r.sign * counts[a:b]))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a
                ], columns=["part", "shard", "hashes", "counts"])

    def often(rows: pd.DataFrame) -> pd.DataFrame:
        """One bit per phrase sent: whether its hash is frequent over all shards."""
        h = [np.cumsum(unpacked_numbers(x, "uint64"), dtype="uint64") for x in rows.hashes]
        _, at = np.unique(np.concatenate(h), return_inverse=True)
        total = np.bincount(at, np.concatenate([unpacked_numbers(x, "int64") for x in rows.counts]))
        bits = np.split((total >= least)[at], np.cumsum([len(x) for x in h])[:-1])
        return pd.DataFrame({"shard": rows.shard, "part": rows.part, "size": [len(b) for b in bits],
                             "bits": [np.packbits(b).tobytes() for b in bits]})

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                _, counts, numbers, names = _hashed(r.lang, r.names, r.words, depth)
                chosen = np.concatenate([np.unpackbits(np.frombuffer(p["bits"], "uint8"), count=p["size"]) for p in r.parts]) > 0
                names = np.array(names, dtype=object)
                phrase = names[numbers[chosen, 0]]
                for word in numbers[chosen, 1:].T:
                    phrase = phrase + np.where(word > 0, " ", "").astype(object) + names[word]
                yield pd.DataFrame({"lang": r.lang, "phrase": phrase, "count": r.sign * counts[chosen]})

    marks = (
        shards.mapInPandas(hashes, "part int, shard bigint, hashes binary, counts binary")
        .groupBy("part").applyInPandas(often, "shard bigint, part int, size int, bits binary")
        .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("part", "size", "bits"))).alias("parts"))
    )
    counts = (
        shards.join(marks, "shard").mapInPandas(spelled, "lang string, phrase string, count bigint")
        .groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    )
    return stored(counts), shards.groupBy("lang").agg(F.sum(F.col("sign") * F.col("size")).alias("n"))


def _parts(words: Column, size: int) -> Column:
    """Every shorter phrase of at least two words that lies within a phrase of ``size`` words."""
    return F.array(*[F.array_join(F.slice(words, begin + 1, length), " ")
                     for length in range(2, size) for begin in range(size - length + 1)])


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000,
    lang: str = "lang", text: str = "text",
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language whose words attract each other most.

    A phrase found ``a`` times whose parts are found ``l`` and ``r`` times
    scores ``a * a / (l * r)`` in millionths, at the cut where that is least.
    A phrase is left out if a longer one that holds it is found in at least
    ``absorbed`` percent of its places. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in that language), ``score``.

    Words are lower-cased in A to Z and do not join across punctuation or
    lines. NULL and empty texts have none; a NULL language counts as ``und``.
    Repeated rows count each time. Only the two named columns are read.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts, totals = frequent_phrases(texts, longest, least)

    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", 1, k), " ").alias("first"),
        F.array_join(F.slice("words", k + 1, F.col("size")), " ").alias("rest"))))
    part = lambda name, value: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(value))
    # Exact: counts below 10**15 keep every product within 38 digits.
    scored = found.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*").join(
        part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("(cast(a as decimal(15)) * cast(a as decimal(15)) * 1000000) div (cast(l as decimal(15)) * cast(r as decimal(15)))"))
    least_cut = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    longer = None
    for size in range(3, longest + 1):
        inner = found.where(F.col("size") == size).select("lang", F.explode(_parts(F.col("words"), size)).alias("phrase"), "a")
        longer = inner if longer is None else longer.unionAll(inner)
    if longer is not None:
        held = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        least_cut = least_cut.join(held, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = least_cut.select("lang", "phrase", "a", "best.*")
    # A language may hold most phrases, so each of its shares is cut to the top first.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
