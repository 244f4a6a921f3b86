"""Removal of long repeated byte strings with distributed sorted suffix runs.

Two equal strings of ``length`` bytes have an anchor at the same place (see
``anchors``), so only suffixes that start at anchors are sorted, and of these
only those whose anchor is found more than once.

Every task sorts its suffixes into runs and front-codes them: a suffix is
stored as the length of the prefix it shares with the one before and the bytes
that follow. Runs go to tasks by anchor, and each task merges its runs with a
loser tree that remembers how much of each suffix agrees with the last winner
and never compares those bytes again. The merged order with its shared prefix
lengths, and hashes of the bytes before each anchor, show which windows around
an anchor occur twice. Surroundings that are equal within a task settle each
other there: their bytes are marked at once, and only one of them is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.anchors import find_anchors, repeated_anchors
from ledgerline.llm.corpus import maybe_among, packed_text, partitions, stored, united_spans
from ledgerline.llm.hashing import RollingHash, text_groups

#: Anchors shared by more positions than this are divided further, by the whole windows around them.
CROWD = 50_000


def gram_length(length: int) -> int:
    """Bytes of an anchor's gram: long enough to be rare, short enough for few anchors."""
    return max(1, length * 2 // 5)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(run: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rest (both uint16), and the rests of a sorted run."""
    shared = [0] + [shared_prefix(a, b, 0) for a, b in zip(run, run[1:], strict=False)]
    rests = [s[k:] for s, k in zip(run, shared, strict=True)]
    return np.array(shared, "uint16").tobytes(), np.array([len(r) for r in rests], "uint16").tobytes(), b"".join(rests)


def read_run(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a front-coded run in order, each with the prefix length it shares with the one before."""
    before, at = b"", 0
    for keep, size in zip(np.frombuffer(shared, "uint16").tolist(), np.frombuffer(sizes, "uint16").tolist(), strict=True):
        before = before[:keep] + rests[at : at + size]
        at += size
        yield before, keep


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: for each suffix in order, its run and the prefix length it shares with the last one.

    A player is (suffix, run, bytes it shares with the last winner). The one
    that shares more with the last winner is smaller; only players that share
    equally much are compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    losers: list[tuple[bytes, int, int] | None] = [None] * leaves

    def draw(run: int) -> tuple[bytes, int, int] | None:
        found = next(runs[run], None) if run < len(runs) else None
        return None if found is None else (found[0], run, found[1])

    def play(a, b):
        """Winner and loser; the loser's shared length then refers to the winner."""
        if b is None:
            return a, b
        if a is None:
            return b, a
        if a[2] != b[2]:
            return (a, b) if a[2] > b[2] else (b, a)
        same = shared_prefix(a[0], b[0], a[2])
        if (a[0][same : same + 1], a[1]) <= (b[0][same : same + 1], b[1]):
            return a, (b[0], b[1], same)
        return b, (a[0], a[1], same)

    level = [draw(run) for run in range(leaves)]
    node = leaves
    while len(level) > 1:
        node //= 2
        results = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node : node + len(results)] = [loser for _, loser in results]
        level = [winner for winner, _ in results]
    winner = level[0]
    while winner is not None:
        yield winner[1], winner[2]
        node, run = (leaves + winner[1]) // 2, winner[1]
        winner = draw(run)
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray, twice: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in merged order, the fewest and most bytes before the anchor of a window found twice (-1: none).

    ``before`` holds the bytes before each anchor, nearest first. A window
    with b bytes before its anchor is repeated if another suffix agrees in
    ``length - b`` bytes and in the b bytes before.
    """
    fewest, most = np.full(len(low), -1), np.full(len(low), -1)
    hashes = np.zeros(len(low), "uint64")
    for b in range(before.shape[1] + 1):
        if b:
            hashes = (hashes + before[:, b - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        rows = np.nonzero((low <= b) & (b <= high))[0]
        if not len(rows):
            continue
        group = np.cumsum(shared < length - b).astype("uint64")
        key = (hashes[rows] ^ (group[rows] * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xBF58476D1CE4E5B9)
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        found = np.zeros(len(rows), bool)
        found[order] = np.append(same, False) | np.append(False, same)
        hit = rows[found | twice[rows]]
        fewest[hit] = np.where(fewest[hit] < 0, b, fewest[hit])
        most[hit] = b
    return fewest, most


def joined_stretches(found: np.ndarray) -> np.ndarray:
    """Rows of id, begin and end, in order, with those of one id joined where they overlap or touch."""
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    # Places of different ids are set far apart, so that one running maximum serves all.
    apart = np.cumsum(np.diff(found[:, 0], prepend=found[:1, 0]) != 0) << 32
    reach = np.maximum.accumulate(found[:, 2] + apart)
    first = np.nonzero(np.append(True, found[1:, 1] + apart[1:] > reach[:-1]))[0] if len(found) else np.empty(0, int)
    last = np.append(first[1:], len(found))[: len(first)] - 1
    return np.column_stack([found[first, 0], found[first, 1], (reach - apart)[last]])


def _runs(length: int, targets: int, crowd_limit: int):
    """Turns texts with their repeated anchors into front-coded runs, one for each target task.

    A row without a run carries the stretches that were settled here.
    """
    gram = gram_length(length)
    reach = length - gram

    def entries(text: bytes, key: int, at: np.ndarray, crowd: np.ndarray) -> Iterator[tuple]:
        symbols = np.frombuffer(text, "uint8")
        anchors = find_anchors(symbols, np.array([len(symbols)]), length, gram)
        chosen = np.searchsorted(anchors.at, at)
        for a, g, low, high, n in zip(at.tolist(), anchors.gram[chosen].tolist(), anchors.low[chosen].tolist(),
                                      anchors.high[chosen].tolist(), crowd.tolist(), strict=True):
            whole = (g % targets, text[a : a + length - low], text[a - high : a][::-1], low, high, key, a)
            if n <= crowd_limit:
                yield whole
                continue
            begins = np.arange(a - high, a - low + 1)
            for begin, h in zip(begins.tolist(), RollingHash(symbols).of(begins, begins + length).tolist(), strict=True):
                yield h % targets, text[a : begin + length], text[begin:a][::-1], a - begin, a - begin, key, a

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        pending: list[tuple] = []
        for batch in batches:
            for row in batch.itertuples():
                pending += entries(unpack.decompress(row.packed), row.id, row.at, row.crowd)
                if len(pending) >= 100_000:
                    yield pd.DataFrame(coded(pending))
                    pending = []
        if pending:
            yield pd.DataFrame(coded(pending))

    def coded(found: list[tuple]) -> list[dict]:
        found.sort()
        rows, settled, begin = [], [], 0
        while begin < len(found):
            end, kept, twice = begin, [], []
            while end < len(found) and found[end][0] == found[begin][0]:
                # Equal surroundings within a run settle each other; one of them stands for all in the merge.
                if kept and found[end][1:5] == kept[-1][1:5]:
                    twice[-1] = True
                    low, high, key, a = found[end][3:]
                    settled.append((key, a - high, a - low + length))
                else:
                    kept.append(found[end])
                    twice.append(False)
                end += 1
            shared, sizes, rests = front_coded([e[1] for e in kept])
            meta = np.array([e[3:] for e in kept], "int64")
            rows.append({"target": found[begin][0], "shared": shared, "sizes": sizes, "rests": rests,
                         "before": b"".join(e[2].ljust(reach, b"\0") for e in kept), "twice": np.array(twice).tobytes(),
                         "meta": meta.tobytes()})
            begin = end
        if settled:
            rows.append({"target": settled[0][0] % targets, "shared": b"", "sizes": b"", "rests": b"", "before": b"", "twice": b"",
                         "meta": joined_stretches(np.array(settled, "int64")).tobytes()})
        return rows

    return run


def _merged(length: int):
    """Merges all runs of a task and yields the repeated stretch around each anchor."""
    reach = length - gram_length(length)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, stretches = [], [np.empty((0, 3), "int64")]
        for batch in batches:
            for row in batch.itertuples():
                if row.twice:
                    runs.append(row)
                else:
                    stretches.append(np.frombuffer(row.meta, "int64").reshape(-1, 3))
        if runs:
            stretches.append(compared(runs))
        spans = joined_stretches(np.concatenate(stretches))
        yield pd.DataFrame({"id": spans[:, 0], "begin": spans[:, 1], "end": spans[:, 2]})

    def compared(runs: list) -> np.ndarray:
        counts = np.array([len(r.twice) for r in runs])
        source, shared = np.array(list(merge_runs([read_run(r.shared, r.sizes, r.rests) for r in runs])), "int64").T
        # The n-th suffix that a run yields is its n-th row.
        order = np.empty(len(source), "int64")
        by_run = np.argsort(source, kind="stable")
        order[by_run] = np.arange(len(source))
        before = np.frombuffer(b"".join(r.before for r in runs), "uint8").reshape(-1, reach)
        own = np.frombuffer(b"".join(r.meta for r in runs), "int64").reshape(-1, 4)[order]
        twice = np.frombuffer(b"".join(r.twice for r in runs), bool)
        assert len(source) == counts.sum()
        fewest, most = repeated_windows(shared, before[order], own[:, 0], own[:, 1], twice[order], length)
        hit = most >= 0
        return np.column_stack([own[hit, 2], own[hit, 3] - most[hit], own[hit, 3] - fewest[hit] + length])

    return run


def repeated_stretches(documents: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """``digest`` (MD5 of a text) and ``spans``: its maximal runs of bytes covered by strings that occur elsewhere.

    A string of ``length`` bytes counts if it also starts at another place of
    any text, the same one included. Texts without such bytes have no row.
    """
    texts = documents.select("text", F.md5("text").alias("digest")).where(F.octet_length("text") >= length)
    gram = gram_length(length)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, group in text_groups(batch.text):
                sizes = np.array([len(t) for t in group])
                found = find_anchors(np.frombuffer(b"".join(group), "uint8"), sizes, length, gram)
                cut = np.searchsorted(found.owner, np.arange(1, len(group)))
                base = np.repeat(np.cumsum(sizes) - sizes, np.diff(np.concatenate([[0], cut, [len(found.at)]])))
                yield pd.DataFrame({"digest": batch.digest.iloc[first : first + len(group)].to_numpy(),
                                    "at": np.split((found.at - base).astype("int32"), cut), "gram": np.split(found.gram, cut)})

    found = texts.mapInPandas(anchors, "digest string, at array<int>, gram array<bigint>")
    # Equal texts are compared once; that they are equal settles all their bytes.
    distinct = stored(found.groupBy("digest").agg(F.count("*").alias("copies"), F.first("at").alias("at"), F.first("gram").alias("gram"))
                      .withColumn("id", F.monotonically_increasing_id()))
    chosen = stored(repeated_anchors(distinct, "id").join(distinct.select("id", "digest"), "id"))
    # Most texts share no anchor with any other and need not move.
    packed = maybe_among(texts, "digest", chosen, "digest").where("_listed").select("digest", packed_text("text").alias("packed"))
    joined = packed.dropDuplicates(["digest"]).join(chosen, "digest").select("id", "packed", "at", "crowd")
    width = partitions(documents.sparkSession)
    runs = joined.mapInPandas(_runs(length, width, crowd),
                              "target int, shared binary, sizes binary, rests binary, before binary, twice binary, meta binary")
    stretches = runs.repartition(width, "target").mapInPandas(_merged(length), "id bigint, begin int, end int")
    spans = stretches.groupBy("id").agg(united_spans(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    # Any text found more than once is repeated as a whole: one span that reaches its end.
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.lit((1 << 31) - 1).alias("end")))
    return (
        distinct.select("id", "digest", "copies").join(spans, "id", "left")
        .select("digest", F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("spans"))
        .where("spans is not null")
    )


def cut_repeats(documents: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Every document, without its text, with ``n_bytes``, ``kept`` (the remaining bytes) and ``spans``.

    ``spans`` holds begin and end of each removed run.

    A NULL text counts as empty. Equal texts of at least ``length`` bytes lose
    all of them. A character may lose some of its bytes. Repeated rows stay;
    columns named like the added ones are replaced.
    """
    spans = stored(repeated_stretches(documents.select("text"), length, crowd).withColumnRenamed("digest", "_digest"))
    rows = maybe_among(documents.drop("n_bytes", "kept", "spans").withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)), "_digest": F.md5("text")}), "_digest", spans, "_digest")
    # Only texts that may lose something move to meet their spans; the others stay where they are.
    packed = rows.where("_listed").withColumn("_packed", packed_text("text")).drop("text")
    whole = rows.where("not _listed").withColumns({
        "spans": F.lit(None).cast(spans.schema["spans"].dataType), "kept": F.coalesce("text", F.lit("")).cast("binary")})

    # Not on iterators: Spark then runs it in the same Python worker as what a caller does with its result.
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        unpack = zstandard.ZstdDecompressor()
        kept = []
        for text, begin, end in zip(texts, begins, ends, strict=True):
            whole = unpack.decompress(text)
            if begin is not None and len(begin):
                whole = b"".join(whole[a:b] for a, b in zip([0, *end], [*begin, len(whole)], strict=True))
            kept.append(whole)
        return pd.Series(kept)

    shortened = packed.join(spans, "_digest", "left").withColumn(
        "kept", F.pandas_udf(cut, "binary")("_packed", "spans.begin", "spans.end"))
    return shortened.drop("_digest", "_packed", "_listed").unionByName(whole.drop("_digest", "text", "_listed"))
