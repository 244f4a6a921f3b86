"""Clustering around centroids in exact integer arithmetic, on Spark columns only.

Components are scaled to whole numbers once. A round then needs no join and
no Python: every centroid is a literal array in the plan, ``zip_with`` and
``aggregate`` compute the squared distance to it, and the least (distance,
number) pair names the cluster. Column sums per cluster, combined in every
task first, give the new centroids, so only one row per cluster reaches the
Spark driver however full a cluster is. Integers make the result the same
for any partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import stored

#: Scaled components must stay below this, so that squared distances of up to 128 components fit a long.
LARGEST = 1 << 27


def _array(numbers: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{n}L' for n in numbers)})")


def squared_distance(vector: Column, centroid: Sequence[int]) -> Column:
    """Squared Euclidean distance of a whole-number vector to a fixed centroid."""
    squares = F.zip_with(vector, _array(centroid), lambda x, c: (x - c) * (x - c))
    return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)


def nearest_centroid(vector: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of ``distance`` and ``cluster`` for the nearest centroid; of equally near ones, the first."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(vector, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; a component too large for exact distances is an error."""
    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < LARGEST - 1, scaled).otherwise(
            F.raise_error(F.lit("a vector component is too large to cluster")).cast("bigint"))

    return F.transform(vector, whole)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1",
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` updates.

    The first centroids are the vectors whose ``seed:key`` has the smallest
    SHA-256. A new centroid is the exact floor of its vectors' mean; one
    without vectors stays. Returns the key and ``cluster``, ``distance``
    (squared), ``cluster_inertia``, ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` (of its components, joined
    by commas).

    Only vectors of ``dims`` finite components with a key take part. Repeated
    rows count each time. With fewer vectors than clusters there are as many
    clusters as vectors, and none for an empty table. Other columns are left
    out, so their names can't clash.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & (F.size(vector) == dims) & finite
    points = stored(vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).alias("key"), whole_numbers(F.col(vector), scale).alias("point")))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    centroids = [list(r.point) for r in points.orderBy(order, "point").limit(clusters).collect()]
    result = f"{key} {dict(vectors.dtypes)[key]}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], result)

    for _ in range(rounds):
        sums = (
            points.select(nearest_centroid(F.col("point"), centroids).cluster.alias("cluster"), "point")
            .groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(dims)])
        )
        for row in sums.collect():
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(dims)]

    assigned = stored(points.select("key", nearest_centroid(F.col("point"), centroids).alias("near")).select("key", "near.*"))
    inertia = dict.fromkeys(range(len(centroids)), 0) | {
        r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return assigned.select(
        F.col("key").alias(key), "cluster", "distance", F.get(_array(list(inertia.values())), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").alias("centroid_sha256"))
