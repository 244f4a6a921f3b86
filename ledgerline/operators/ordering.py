"""Exact row positions without a single-partition window.

A window with no ``partitionBy`` (or one keyed by a hot group) pulls every
row through one task. Instead the rows are range-partitioned and sorted,
which splits even a hot key across tasks, each partition's count is taken,
and the small table of per-partition offsets is broadcast back. The sorted
rows are checkpointed first so the counts and the numbering see the very
same partitioning, even if an executor is lost and work is recomputed.

A table that is written anyway needs no checkpoint: its rows are stored with
their positions, and the offsets turn these into numbers when it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.warehouse import cut_lineage

_PID = "_part"
_POS = "_pos"
_LOW_BITS = (1 << 33) - 1


def sorted_with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows sorted over all tasks, each with its task's number and its position there."""
    return (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )


def _sorted_with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return cut_lineage(sorted_with_position(df, order))


def rows_before_each_part(written: DataFrame) -> list[int]:
    """How many rows come before each task's, of rows stored with their positions; reads only these."""
    sizes = {r[_PID]: r.n for r in written.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = [0]
    for part in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(part, 0))
    return before


def number_of_stored_row(before: Sequence[int], start: int = 1) -> Column:
    """The number 1..n of a row stored with its position, given ``rows_before_each_part``."""
    return F.get(F.expr(f"array({', '.join(f'{n}L' for n in before)})"), F.col(_PID)) + F.col(_POS) + F.lit(start)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = position 1..n (from ``start``) of each row in ``order``.

    Rows equal in every ordering column get consecutive numbers in an
    unspecified order among themselves.
    """
    ranked = _sorted_with_position(df, order)
    counts = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranked.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("_off") + F.col(_POS) + F.lit(start)).cast("bigint"))
        .drop(_PID, _POS, "_off")
    )


def ranked_running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    rank_name: str,
    running_name: str,
) -> DataFrame:
    """Rank rows 1.. within each group in ``order`` and add the running sum of ``value``.

    The group columns lead the range sort, so a group larger than a task is
    spread over several partitions; each partition's share of a group is
    offset by the counts and sums of the partitions before it.
    """
    group_order = [F.col(g).asc_nulls_last() for g in group]
    ranked = _sorted_with_position(df, [*group_order, *order])
    part_groups = ranked.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # Each partition holds a contiguous range of groups, so this table has at most partitions + groups rows. With
    # many groups that may be too much to broadcast, so Spark chooses the join by its size.
    offsets = part_groups.select(
        F.col(_PID).alias("_opid"),
        *[F.col(g).alias(f"_g_{g}") for g in group],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(before).alias("_off_s"),
    )
    cond = [ranked[_PID] == offsets["_opid"]] + [ranked[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group]
    local = Window.partitionBy(_PID, *group).orderBy(_POS)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        ranked.join(offsets, cond)
        .withColumn(rank_name, (F.col("_off_n") + F.row_number().over(local)).cast("int"))
        .withColumn(
            running_name,
            F.when(F.col("_off_s").isNull(), F.sum(value).over(running)).otherwise(
                F.col("_off_s") + F.sum(value).over(running)
            ),
        )
    )
    return out.drop(_PID, "_opid", _POS, "_off_n", "_off_s", *[f"_g_{g}" for g in group])
