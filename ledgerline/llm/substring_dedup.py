"""Removal of word sequences that an earlier document holds, with suffix automata.

Equal windows of words share an anchor (see ``anchors``), so the words around
every repeated anchor are sent to the task that its gram belongs to. There they
form the reference text, cut into shards of bounded size. A suffix automaton is
built over each shard and keeps, for every sequence of words, the smallest
document that holds it. The same words are then streamed through the automata,
whose matching statistics tell for each window whether a smaller document has
it. Sending each shard only to the documents that can match it takes the place
of sending all shards to all documents, which would grow with their product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.anchors import find_anchors, repeated_anchors
from ledgerline.llm.corpus import packed_text, partitions, stored, united_spans
from ledgerline.llm.hashing import RollingHash, text_groups, word_hashes

#: Words of an anchor's gram.
GRAM = 4
#: Reference words in one automaton.
SHARD_WORDS = 50_000
#: Anchors shared by more positions than this are divided further, by the whole windows around them.
CROWD = 50_000
WORD = rb"[^\x20\x09-\x0D]+"


class SuffixAutomaton:
    """All word sequences of several references, each with the smallest document that holds it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.document = [1 << 63]

    def _state(self, length: int, following: dict[int, int], link: int, document: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.document.append(document)
        return len(self.link) - 1

    def add(self, words: list[int], document: int) -> None:
        """Add a reference; ``finish`` must follow the last one."""
        following, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = following[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                self.document[last] = min(self.document[last], document)
                continue
            new = None if known is not None else self._state(length[last] + 1, {}, 0, document)
            at = last
            while new is not None and at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] != length[at] + 1:
                    copy = self._state(length[at] + 1, dict(following[target]), link[target], self.document[target])
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    link[target] = copy
                    target = copy
                if new is None:
                    new = target
                else:
                    link[new] = target
            last = new
            self.document[last] = min(self.document[last], document)

    def finish(self) -> None:
        """Tell every shorter sequence of the smallest document among the longer ones that end with it."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            parent = self.link[state]
            if self.document[state] < self.document[parent]:
                self.document[parent] = self.document[state]

    def smallest_documents(self, words: list[int], window: int) -> list[int]:
        """For each window of the words, the smallest document that holds it (2**63: none)."""
        following, link, length = self.next, self.link, self.length
        found, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            while matched >= window and length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            if i >= window - 1:
                found.append(self.document[state] if matched >= window else 1 << 63)
        return found


def packed_numbers(values: np.ndarray) -> bytes:
    """Compressed integers, their bytes grouped by place value so that small numbers take little room."""
    return zstandard.compress(np.ascontiguousarray(values).view("uint8").reshape(len(values), values.itemsize).T.tobytes(), 3)


def unpacked_numbers(data: bytes, dtype: str) -> np.ndarray:
    """The integers of ``packed_numbers``."""
    size = np.dtype(dtype).itemsize
    values = np.frombuffer(zstandard.decompress(data), "uint8")
    planes = values.reshape(size, len(values) // size)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _contexts(window: int, targets: int, crowd_limit: int):
    """Turns texts with their repeated anchors into the words around each anchor, packed by target task."""
    def entries(text: bytes, key: int, document: int, at: np.ndarray, crowd: np.ndarray) -> Iterator[tuple]:
        words, counts = word_hashes([text], lower=False)
        anchors = find_anchors(words, counts, window, GRAM)
        chosen = np.searchsorted(anchors.at, at)
        begins, ends = at - anchors.high[chosen], at - anchors.low[chosen] + window
        for gram, begin, end, n in zip(anchors.gram[chosen].tolist(), begins.tolist(), ends.tolist(), crowd.tolist(), strict=True):
            if n <= crowd_limit:
                yield gram % targets, gram, words[begin:end].tobytes(), document, key, begin
                continue
            each = np.arange(begin, end - window + 1)
            for b, h in zip(each.tolist(), RollingHash(words).of(each, each + window).view("int64").tolist(), strict=True):
                yield h % targets, h, words[b : b + window].tobytes(), document, key, b

    def packed(found: list[tuple]) -> pd.DataFrame:
        found.sort()
        rows, begin = [], 0
        targets_found = np.array([e[0] for e in found])
        for end in [*(np.nonzero(np.diff(targets_found))[0] + 1).tolist(), len(found)]:
            part = found[begin:end]
            distinct: dict[bytes, int] = {}
            number = [distinct.setdefault(e[2], len(distinct)) for e in part]
            grams = dict(zip(number, (e[1] for e in part), strict=True))
            # Words repeat within a run, so their hashes are stored once and referred to by number, frequent ones first.
            vocabulary, places, uses = np.unique(np.frombuffer(b"".join(distinct), "int64"), return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")
            rank = np.empty(len(order), "uint32")
            rank[order] = np.arange(len(order))
            owners = dict((e[4], e[3]) for e in part)
            place = {key: i for i, key in enumerate(owners)}
            rows.append({
                "target": part[0][0], "vocabulary": vocabulary[order].tobytes(), "words": packed_numbers(rank[places]),
                "sizes": packed_numbers(np.array([len(c) // 8 for c in distinct], "uint32")),
                "grams": np.array([grams[i] for i in range(len(distinct))], "int64").tobytes(),
                "owners": packed_numbers(np.array([*owners, *owners.values()], "int64")),
                "members": packed_numbers(np.array([*number, *(place[e[4]] for e in part), *(e[5] for e in part)], "uint32"))})
            begin = end
        return pd.DataFrame(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        pending: list[tuple] = []
        for batch in batches:
            for row in batch.itertuples():
                pending += entries(unpack.decompress(row.packed), row.id, row.document, row.at, row.crowd)
                if len(pending) >= 100_000:
                    yield packed(pending)
                    pending = []
        if pending:
            yield packed(pending)

    return run


def _matched(window: int, shard_words: int):
    """Streams the words around anchors through automata over the same words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number: dict[tuple[int, bytes], int] = {}
        members = []
        for batch in batches:
            for row in batch.itertuples():
                cuts = np.cumsum(unpacked_numbers(row.sizes, "uint32").astype("int64") * 8).tolist()
                words = np.frombuffer(row.vocabulary, "int64")[unpacked_numbers(row.words, "uint32")].tobytes()
                own = [number.setdefault((gram, words[a:b]), len(number))
                       for gram, a, b in zip(np.frombuffer(row.grams, "int64").tolist(), [0, *cuts], cuts, strict=False)]
                keys, documents = unpacked_numbers(row.owners, "int64").reshape(2, -1)
                context, owner, begin = unpacked_numbers(row.members, "uint32").reshape(3, -1).astype("int64")
                members.append(np.stack([np.array(own)[context], documents[owner], keys[owner], begin], 1))
        if not members:
            return
        member = np.concatenate(members)
        smallest = np.full(len(number), np.iinfo("int64").max)
        np.minimum.at(smallest, member[:, 0], member[:, 1])
        width = max(len(words) // 8 for _, words in number) - window + 1
        holder = np.full((len(number), width), np.iinfo("int64").max)
        # Only words around the same gram can match, so a shard ends where a gram ends, unless the gram has too many.
        contexts = sorted((gram, i, words) for (gram, words), i in number.items())
        begin = 0
        while begin < len(contexts):
            end, size = begin, 0
            while end < len(contexts) and (size < shard_words or contexts[end][0] == contexts[end - 1][0]):
                size += len(contexts[end][2]) // 8
                end += 1
            _search(contexts[begin:end], smallest, holder, window, shard_words)
            begin = end
        earlier = holder[member[:, 0]] < member[:, 1][:, None]
        hit = earlier.any(1)
        first, last = earlier[hit].argmax(1), width - 1 - earlier[hit][:, ::-1].argmax(1)
        yield pd.DataFrame({"id": member[hit, 2], "begin": member[hit, 3] + first, "end": member[hit, 3] + last + window})

    return run


def _search(contexts: list[tuple[int, int, bytes]], smallest: np.ndarray, holder: np.ndarray, window: int, shard_words: int) -> None:
    """Lower ``holder`` to the smallest document of each context's windows, one bounded automaton at a time."""
    texts = [(i, np.frombuffer(words, "int64").tolist()) for _, i, words in contexts]
    begin = 0
    while begin < len(texts):
        automaton, size = SuffixAutomaton(), 0
        while begin < len(texts) and size < 2 * shard_words:
            i, words = texts[begin]
            automaton.add(words, int(smallest[i]))
            size += len(words)
            begin += 1
        automaton.finish()
        for i, words in texts:
            for k, document in enumerate(automaton.smallest_documents(words, window)):
                if document < holder[i, k]:
                    holder[i, k] = document


def earlier_spans(documents: DataFrame, window: int = 13, crowd: int = CROWD, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per distinct text: ``digest``, its smallest ``document``, and ``spans`` of words that smaller documents hold."""
    texts = documents.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("document"), "text", F.unhex(F.md5("text")).alias("digest"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, group in text_groups(batch.text):
                words, sizes = word_hashes(group, lower=False)
                found = find_anchors(words, sizes, window, GRAM)
                cut = np.searchsorted(found.owner, np.arange(1, len(group)))
                base = np.repeat(np.cumsum(sizes) - sizes, np.diff(np.concatenate([[0], cut, [len(found.at)]])))
                # Anchors lie close together, so the steps between them take much less room than their places.
                steps = [packed_numbers(np.diff(at, prepend=0).astype("uint32")) for at in np.split(found.at - base, cut)]
                yield batch.iloc[first : first + len(group)][["document", "digest"]].assign(steps=steps, gram=np.split(found.gram, cut))

    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.cumsum(unpacked_numbers(steps, "uint32"), dtype="int32") for steps in batch], dtype=object)

    found = texts.mapInPandas(anchors, "document bigint, digest binary, steps binary, gram array<bigint>")
    one = found.groupBy("digest").agg(F.min("document").alias("document"), F.first("steps").alias("steps"), F.first("gram").alias("gram"))
    distinct = stored(one.select("digest", "document", F.pandas_udf(places, "array<int>")("steps").alias("at"), "gram")
                      .withColumn("id", F.monotonically_increasing_id()))
    chosen = repeated_anchors(distinct, "id").join(distinct.select("id", "digest", "document"), "id")
    packed = texts.select("digest", packed_text("text").alias("packed")).dropDuplicates(["digest"])
    joined = packed.join(chosen, "digest").select("id", "document", "packed", "at", "crowd")
    width = partitions(documents.sparkSession)
    contexts = joined.mapInPandas(_contexts(window, width, crowd),
                                  "target int, vocabulary binary, words binary, sizes binary, grams binary, owners binary, members binary")
    stretches = contexts.repartition(width, "target").mapInPandas(_matched(window, shard_words), "id bigint, begin int, end int")
    spans = stretches.groupBy("id").agg(united_spans(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    return distinct.select("id", "digest", "document").join(spans, "id", "left").drop("id")


def cut_earlier_passages(documents: DataFrame, window: int = 13, crowd: int = CROWD) -> DataFrame:
    """Every document, without its text, with ``n_words``, ``n_removed`` and ``kept``: other words joined by a space.

    A word is removed if it lies in ``window`` consecutive words that also
    occur in a document with a smaller ``doc_id``. Words are what white space
    separates. A NULL or empty text has none. Rows with equal ``doc_id`` do
    not affect each other; a row without one loses nothing and affects none.
    Columns named like the added ones are replaced.
    """
    spans = earlier_spans(documents.select("doc_id", "text"), window, crowd).withColumnsRenamed(
        {"digest": "_digest", "document": "_document", "spans": "_spans"})
    base = documents.drop("n_words", "n_removed", "kept").withColumns({"_digest": F.unhex(F.md5("text")), "_packed": packed_text("text")}).drop("text")

    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for texts, copies, begins, ends in batches:
            rows = []
            for text, copy, begin, end in zip(texts, copies, begins, ends, strict=True):
                words = unpack.decompress(text).split()
                kept = words
                if copy and len(words) >= window:
                    kept = []
                elif begin is not None and len(begin):
                    kept = [w for a, b in zip([0, *end], [*begin, len(words)], strict=True) for w in words[a:b]]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    copy = F.coalesce(F.col("doc_id") > F.col("_document"), F.lit(False))
    some = F.when(F.col("doc_id").isNotNull(), F.col("_spans"))
    result = F.pandas_udf(cut, "n_words bigint, n_removed bigint, kept string")("_packed", copy, some["begin"], some["end"])
    return base.join(spans, "_digest", "left").withColumn("_r", result).select(
        *[c for c in base.columns if c not in ("_digest", "_packed")], "_r.*")
