"""Approximate nearest neighbours by inner product over balanced posting lists.

Centroids come from repeated halving of a bounded sample, so lists are equally
full. A vector near a border is stored in several lists. A query walks an
in-memory neighbour graph over the centroids until none is left whose
distance is within a ratio of the nearest one, and reads the lists within it. Lists larger than a block are
cut into blocks, so no task meets an unbounded list.

Inner product becomes distance by adding one coordinate that gives all
indexed vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored


class Settings(NamedTuple):
    """``sample``: most vectors the centroids are fitted on. ``list_factor``: lists per square root of the rows.

    ``store_ratio`` and ``copies``: a vector is stored in up to ``copies`` lists not farther than this ratio of the
    nearest. ``probe_ratio``: a query reads every list that the graph search finds within this ratio, and the ``least``
    nearest ones. ``block``: most vectors or queries of a list in one group.
    """

    sample: int = 20_000
    list_factor: float = 0.5
    store_ratio: float = 1.01
    copies: int = 3
    probe_ratio: float = 1.12
    least: int = 16
    block: int = 8_192


class CentroidGraph:
    """Centroids, each linked to its nearest ones and a few far ones, searched best-first."""

    def __init__(self, centroids: np.ndarray, near: int = 16, far: int = 4):
        self.centroids = centroids
        n = len(centroids)
        rng = np.random.default_rng(7)
        squares = (centroids**2).sum(1)
        order = np.argsort(squares[:, None] + squares - 2 * centroids @ centroids.T, axis=1, kind="stable")
        self.links = np.hstack([order[:, 1 : near + 1], rng.integers(0, n, (n, far))])

    def search(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """For each point, the lists met in order of distance, and their distances (infinite: not met).

        The nearest list met is followed to its neighbours until all that are
        left are farther than ``ratio`` times the nearest one.
        """
        seen = np.full((len(points), len(self.centroids)), np.inf)
        ahead = seen.copy()
        active, nearest = np.arange(len(points)), np.zeros(len(points), int)
        while len(active):
            ids = np.hstack([nearest[:, None], self.links[nearest]])
            rows = active[:, None]
            gap = self.centroids[ids] - points[rows]
            far = np.sqrt(np.einsum("qld,qld->ql", gap, gap))
            new = np.isinf(seen[rows, ids])
            ahead[rows, ids] = np.where(new, far, ahead[rows, ids])
            seen[rows, ids] = far
            ahead[active, nearest] = np.inf
            nearest = ahead[active].argmin(1)
            following = ahead[active, nearest] <= ratio * seen[active].min(1) + 1e-9
            active, nearest = active[following], nearest[following]
        order = np.argsort(seen, axis=1, kind="stable")
        return order, np.take_along_axis(seen, order, 1)


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of about ``lists`` equally full cells: the widest direction is halved at its median again and again."""
    cells = [points]
    while len(cells) < lists and len(cells[0]) > 1:
        halves = []
        for cell in cells:
            centred = cell - cell.mean(0)
            axis = centred[np.argmax((centred**2).sum(1))]
            for _ in range(4):  # power iteration towards the widest direction
                axis = centred.T @ (centred @ axis)
                axis = axis / (np.linalg.norm(axis) or 1)
            order = np.argsort(centred @ axis, kind="stable")
            halves += [cell[order[: len(cell) // 2]], cell[order[len(cell) // 2 :]]]
        cells = [h for h in halves if len(h)]
    return np.array([c.mean(0) for c in cells])


def usable(vector: Column) -> Column:
    """True for a vector that is not NULL, not all zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("float64")


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    settings: Settings = Settings(),
) -> DataFrame:
    """For rows where ``queries`` holds, the ``k`` other rows found with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, computed
    in double precision; ties go to the smaller id. Rows without a key or a
    usable vector take no part, nor do vectors of another than the most common
    length. Of rows that share a key, the one with the smallest vector counts.
    """
    good = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull())
    # Tiny aggregate: one row per vector length.
    sizes = good.groupBy(F.size(vector).alias("d")).agg(
        F.count("*").alias("n"), F.max(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)).alias("m")
    ).orderBy(F.desc("n"), "d").limit(1).collect()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], result)
    dims, rows, longest = sizes[0].d, sizes[0].n, float(np.sqrt(sizes[0].m))
    table = good.where(F.size(vector) == dims).groupBy(F.col(key).cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("vector"))

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))[:, None]])

    # At most settings.sample vectors, the first by a hash of their key, reach the driver.
    chosen = table.orderBy(F.xxhash64("vec_id")).limit(settings.sample).select("vector").toPandas()
    graph = CentroidGraph(balanced_centroids(lifted(_matrix(chosen.vector)), int(settings.list_factor * rows**0.5) + 1))
    lists = len(graph.centroids)

    def assign(as_query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    part = batch.iloc[at : at + 512]
                    points = _matrix(part.vector)
                    if as_query:
                        points = np.hstack([points * (longest / np.linalg.norm(points, axis=1))[:, None], np.zeros((len(part), 1))])
                        found, far = graph.search(points, settings.probe_ratio)
                        take = far <= settings.probe_ratio * far[:, :1] + 1e-9
                        take[:, : settings.least] = True
                    else:
                        found, far = graph.search(lifted(points), settings.store_ratio)
                        take = far <= settings.store_ratio * far[:, :1] + 1e-9
                        take[:, settings.copies :] = False
                    row, column = np.nonzero(take & np.isfinite(far))
                    yield part.iloc[row].assign(list=found[row, column])
        return run

    schema = "vec_id bigint, vector array<float>, list int"
    typed = table.select("vec_id", F.col("vector").cast("array<float>").alias("vector")) if dict(vectors.dtypes)[vector] == "array<float>" else table
    if typed is table:
        schema = schema.replace("array<float>", "array<double>")
        typed = table.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    index = stored(typed.mapInPandas(assign(False), schema))
    asked = stored(typed.where(queries).mapInPandas(assign(True), schema))

    # Blocks per list, as one small row per list, cut large lists and crowds of queries alike.
    def blocks(df: DataFrame) -> np.ndarray:
        counts = np.ones(lists, int)
        for r in df.groupBy("list").count().collect():
            counts[r.list] = -(-r["count"] // settings.block)
        return counts

    held, wanted = blocks(index), blocks(asked)
    array = lambda a: F.array(*[F.lit(int(x)) for x in a])
    spread = lambda df, own, other, names: (
        df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.get(array(own), F.col("list"))).cast("int"))
        .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.get(array(other), F.col("list")) - 1))))
    left = spread(asked, wanted, held, ("qb", "vb")).groupBy("list", "qb", "vb")
    right = spread(index, held, wanted, ("vb", "qb")).groupBy("list", "qb", "vb")

    def best(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame(columns=["query_id", "ids", "scores"], dtype=object)
        v = v.sort_values("vec_id")
        ids, matrix = v.vec_id.to_numpy(), _matrix(v.vector)
        longest_here = np.linalg.norm(matrix, axis=1).max()
        found, scores = [], []
        for at in range(0, len(q), 256):
            part = q.iloc[at : at + 256]
            points = _matrix(part.vector)
            rough = points @ matrix.T
            rough[part.vec_id.to_numpy()[:, None] == ids] = -np.inf
            # A matrix product rounds differently from row to row, so all that may be among the best are scored again.
            slack = 4 * dims * np.finfo(float).eps * longest_here * np.linalg.norm(points, axis=1)
            least = np.partition(rough, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(part), -np.inf)
            for point, row, bound in zip(points, rough, least, strict=True):
                near = np.nonzero((row >= bound) & (row > -np.inf))[0]
                score = (matrix[near] * point).sum(1)
                order = np.argsort(-score, kind="stable")[:k]
                found.append(ids[near[order]])
                scores.append(score[order])
        return pd.DataFrame({"query_id": q.vec_id.to_numpy(), "ids": found, "scores": scores})

    partial = left.cogroup(right).applyInPandas(best, "query_id bigint, ids array<bigint>, scores array<double>")
    pairs = F.zip_with("ids", "scores", lambda i, s: F.struct((-s).alias("s"), i.alias("i")))
    # A vector is found at most once in each list that stores it, so these hold the k best.
    first = F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k * settings.copies)
    top = F.slice(F.array_distinct(first), 1, k)
    return (
        partial.groupBy("query_id").agg(top.alias("top"))
        .select("query_id", F.posexplode("top").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.i").alias("vec_id"), (-F.col("hit.s")).alias("score"))
    )
