"""Near-duplicate documents by exact Jaccard similarity of word n-grams.

The join follows adaptive multi-match prefix filtering. A document may miss
only so many of its shingles in a similar one, so among that many plus ``m`` of
its shingles, taken in an order common to all documents, at least ``m`` must be
shared. Documents choose ``m`` by what their candidates would cost.

1. In hash order, which needs no counting, a prefix with half as many shingles
   again drops every document that shares too few of them with anybody.
2. The rest is ordered from rare to frequent shingles. Prefixes whose shingles
   are frequent are lengthened, and candidates must share more of them.
3. Candidates are compared on whole sets, first with one central document per
   shingle, then between documents that are not connected yet. Large groups
   of copies are so joined by a few links each, not by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.corpus import packed_text, stored
from ledgerline.llm.hashing import RollingHash, text_groups, word_hashes

#: Candidates that a document may expect before its prefix grows by one shingle; the growth is logarithmic.
CHEAP_CANDIDATES = 1024


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle, an empty one none."""
    words, counts = word_hashes(texts, lower=True)
    ends = np.cumsum(counts)
    rolling = RollingHash(words)
    at = np.arange(max(len(words) - width + 1, 0))
    hashes = rolling.of(at, at + width).view("int64")
    sets = []
    for begin, end in zip(ends - counts, ends, strict=True):
        if end - begin >= width:
            sets.append(np.unique(hashes[begin : end - width + 1]))
        else:
            sets.append(rolling.of(np.array([begin]), np.array([end])).view("int64")[: end - begin])
    return sets


def _sets(documents: DataFrame, width: int, percent: int, whole: bool) -> DataFrame:
    """Adds ``n``, ``same`` (equal for equal sets) and ``shingles``: all, or a prefix in hash order.

    ``text`` may be packed, see ``packed_text``.
    """
    packed = dict(documents.dtypes)["text"] == "binary"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            texts = (unpack.decompress(t).decode() for t in batch.text) if packed else batch.text
            for first, group in text_groups(texts):
                sets = shingle_sets(group, width)
                sizes = np.array([len(s) for s in sets])
                cuts = sizes if whole else _missing(sizes, percent) + np.maximum(1, _missing(sizes, percent) // 2)
                yield batch.iloc[first : first + len(group)].drop(columns="text").assign(
                    n=sizes, same=[_digest(s) for s in sets], shingles=[s[:c] for s, c in zip(sets, cuts, strict=True)])

    kept = [f for f in documents.schema.simpleString()[7:-1].split(",") if not f.startswith("text:")]
    return documents.mapInPandas(run, ", ".join(f.replace(":", " ", 1) for f in kept)
                                 + ", n int, same binary, shingles array<bigint>")


def _digest(hashes: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _missing(n, percent: int):
    """Most shingles of a set of ``n`` that a similar set can lack."""
    return n - (n * percent + 99) // 100


def _overlap_reaches(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * (100 + percent) >= (a + b) * percent


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """For every row ``doc_id``, ``digest`` (MD5 of the text), ``n``, and ``first``: its group's first document, if linked or not.

    ``first`` is a struct of ``doc_id`` and ``digest``; a NULL ``doc_id`` comes last.
    """
    source = documents.select("doc_id", "text", F.md5("text").alias("digest"))
    members = stored(_sets(source, width, percent, whole=False))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    distinct = members.where("n > 0").groupBy("same").agg(
        first.alias("first"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    sets = stored(distinct.select(F.monotonically_increasing_id().alias("id"), "same", "first.doc_id", "first.digest",
                                  "n", "shingles"))

    # 1. At least as many prefix shingles as were added to those that may be missing must occur elsewhere.
    lack = F.expr(f"n - cast(floor((n * {percent} + 99) / 100) as int)")
    others = F.count("*").over(Window.partitionBy("shingle"))
    hopeful = (
        sets.select("id", F.greatest(F.lit(1), F.floor(lack / 2)).alias("need"), F.explode("shingles").alias("shingle"))
        .withColumn("others", others).where("others > 1")
        .groupBy("id").agg(F.count("*").alias("found"), F.first("need").alias("need")).where("found >= need")
    )
    # One key names text and document, also if this has no id. Repeated rows meet where the join deals them out, so texts move once.
    row = F.concat_ws("/", "digest", F.col("doc_id").cast("string")).alias("row")
    chosen = sets.join(hopeful, "id", "left_semi").select("id", row)
    texts = source.select(row, packed_text("text").alias("text")).join(chosen, "row").dropDuplicates(["row"])
    whole = stored(_sets(texts.select("id", "text"), width, percent, whole=True).drop("same"))

    links = _similar_pairs(whole, percent)
    component = connected_components(links).withColumnRenamed("node", "id")
    names = sets.select("id", "same", "doc_id", "digest").join(component, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    smallest = names.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first"))
    names = names.join(smallest, "component").select("same", "first")
    return members.select("doc_id", "digest", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(names, "same", "left").drop("same")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` hundredths. The component
    is the smallest ``doc_id`` reachable over links. A NULL or empty text has
    no shingles and no links. Repeated rows stay; a NULL ``doc_id`` is linked
    like others and names a component only if all its members lack one.
    """
    return _grouped(documents, width, percent).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near duplicates: of linked ones the smallest ``doc_id`` stays, of equal rows one.

    Rows without text or words are linked to nothing and all stay.
    """
    kept = _grouped(documents, width, percent).where("n > 0").select("first.*").distinct().select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    marked = documents.withColumn("_own", F.md5("text"))
    empty = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    first = marked.where(~empty).join(
        kept, (F.col("_own") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return first.dropDuplicates(["doc_id", "_own"]).unionByName(marked.where(empty)).select(*documents.columns)


def _similar_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that connect all similar sets (``id``, ``n``, ``shingles``)."""
    counted = sets.select("id", "n", F.explode("shingles").alias("shingle")).withColumn(
        "df", F.count("*").over(Window.partitionBy("shingle")))
    # 2. Rare shingles first. Those that occur once fill the prefix but can't match; only their number counts.
    lack = F.expr(f"n - cast(floor((n * {percent} + 99) / 100) as int)")
    rare = (
        counted.groupBy("id", "n").agg(
            F.count(F.when(F.col("df") == 1, 1)).alias("alone"),
            F.array_sort(F.collect_list(F.when(F.col("df") > 1, F.struct("df", "shingle")))).alias("common"))
        .withColumn("lack", lack).where("alone <= lack")
    )
    room = F.col("lack") - F.col("alone") + 1
    cost = F.aggregate(F.slice("common", 1, room), F.lit(0).cast("bigint"), lambda s, x: s + x.df)
    matches = F.greatest(F.lit(1), F.least(F.floor(F.log2(cost / CHEAP_CANDIDATES + 1)).cast("int"), F.size("common") - room + 1))
    prefix = stored(
        rare.withColumn("m", matches)
        .withColumn("most", F.col("n") - F.col("alone"))
        .select("id", "n", "most", "alone", "m", F.posexplode(F.slice("common", 1, F.col("lack") - F.col("alone") + F.col("m"))).alias("at", "x"))
        .select("id", "n", "most", "m", (F.col("at") + F.col("alone")).alias("at"), F.col("x.shingle").alias("shingle"))
    )
    side = lambda df, s: df.select("shingle", *[F.col(c).alias(f"{c}{s}") for c in df.columns if c != "shingle"])
    rest = F.least(F.col("n1") - F.col("at1"), F.col("n2") - F.col("at2"))

    def verified(candidates: DataFrame) -> DataFrame:
        both = candidates.join(sets.select(F.col("id").alias("id1"), F.col("shingles").alias("s1")), "id1").join(
            sets.select(F.col("id").alias("id2"), F.col("shingles").alias("s2")), "id2")
        shared = F.size(F.array_intersect("s1", "s2"))
        return both.where(_overlap_reaches(shared, F.size("s1"), F.size("s2"), percent)).select(
            F.col("id1").alias("a"), F.col("id2").alias("b"))

    # 3a. Per shingle, the document with the fewest shingles of its own stands in the middle.
    middle = prefix.groupBy("shingle").agg(F.min(F.struct(F.col("n") - F.col("most"), "n", "id", "most")).alias("c")).select(
        "shingle", F.col("c.most").alias("most1"), F.col("c.n").alias("n1"), F.col("c.id").alias("id1"))
    # Two sets share no more than either has besides the shingles that are found nowhere else.
    can_match = _overlap_reaches(F.least("most1", "most2"), F.col("n1"), F.col("n2"), percent)
    spokes = side(prefix, 2).join(middle, "shingle").where((F.col("id1") != F.col("id2")) & can_match)
    first = stored(verified(spokes.select("id1", "id2").distinct()))
    component = connected_components(first).withColumnRenamed("node", "id")

    # 3b. What is left: pairs between components that share enough of their prefixes.
    placed = prefix.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left, right = side(placed, 1), side(placed, 2)
    # Up to ``need - 1`` shared shingles come before one of the first ``need``; the others must come from there on.
    need = F.least("m1", "m2")
    in_reach = _overlap_reaches(rest + need - 1, F.col("n1"), F.col("n2"), percent)
    pairs = (
        left.join(right, "shingle")
        .where((F.col("id1") < F.col("id2")) & (F.col("component1") != F.col("component2")) & can_match & in_reach)
        .groupBy("id1", "id2").agg(F.count("*").alias("shared"), F.min(need).alias("need"), F.max(rest).alias("rest"),
                                   F.first("n1").alias("n1"), F.first("n2").alias("n2"))
        # The first shared shingle leaves room for the most others.
        .where((F.col("shared") >= F.col("need")) & _overlap_reaches(F.col("rest"), F.col("n1"), F.col("n2"), percent))
    )
    return first.unionAll(verified(pairs.select("id1", "id2")))
