"""Keeping a daily table current by rebuilding only the months that changed.

A new drop holds all history, but mostly repeats the last one. Row counts and
hash sums per month, taken in one scan of each drop, show which months differ;
only their rows are compared one by one and built again. Every month of the
stored table is a version of its own, so unchanged months keep their files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.sources.records import file_system, records_newest_first
from ledgerline.sources.warehouse import new_version, point_to

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _label(month: Column) -> Column:
    """A month's name in the stored table."""
    return F.date_format(month, "yyyyMM")


def _sums(rows: DataFrame, date: str, side: str) -> DataFrame:
    """Row count and hash sums of each month; NULLs are hashed too, so that they can't change places unseen."""
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    return rows.groupBy(month_start(date).alias("month")).agg(
        F.count(F.lit(1)).alias(f"rows_{side}"), F.struct(hashed(1), hashed(2)).alias(f"_{side}"))


def changed_months(before: DataFrame, after: DataFrame, date: str) -> DataFrame:
    """How each month's rows differ between two drops of a table, whatever their order.

    Equal rows pair off one to one, NULL being equal to NULL. Returns
    ``month`` (NULL for rows without a valid date), ``rows_before``,
    ``rows_after``, ``rows_added``, ``rows_removed`` and ``rebuilt``.
    """
    after = after.select(*before.columns)
    a, b = _sums(before, date, "before"), _sums(after, date, "after")
    months = a.unionByName(b, allowMissingColumns=True).groupBy("month").agg(*[F.max(c).alias(c) for c in ("rows_before", "rows_after", "_before", "_after")])
    # One row per month, bounded by the calendar.
    found = months.collect()
    unlike = [r.month for r in found if r["_before"] != r["_after"]]
    inside = month_start(date).isin([m for m in unlike if m]) | (month_start(date).isNull() if None in unlike else F.lit(False))
    signed = lambda rows, sign: rows.where(F.coalesce(inside, F.lit(False))).withColumn("_n", F.lit(sign))
    rest = signed(after, 1).unionAll(signed(before, -1)).groupBy(*before.columns).agg(F.sum("_n").alias("_n"))
    moved = {r.month: r for r in rest.groupBy(month_start(date).alias("month")).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("removed")).collect()} if unlike else {}
    rows = []
    for r in found:
        added, removed = (moved[r.month].added, moved[r.month].removed) if r.month in moved else (0, 0)
        rows.append((r.month, r.rows_before or 0, r.rows_after or 0, added, removed, added + removed > 0))
    return before.sparkSession.createDataFrame(
        rows, "month date, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint, rebuilt boolean")


def refresh_changed_months(
    before: DataFrame, after: DataFrame, date: str, build: Callable[[DataFrame], DataFrame], built_date: str, root: str
) -> DataFrame:
    """Bring the table under ``root`` from one drop to the next and return what ``changed_months`` found.

    ``build`` makes the table from drop rows; each of its rows, dated by
    ``built_date``, must depend on rows of its own month only. The changed
    months take effect together. For a first build, pass an empty ``before``.
    """
    spark, changes = after.sparkSession, changed_months(before, after, date)
    months = [r.month for r in changes.where("rebuilt").collect()]
    if months:
        wanted = month_start(date).isin([m for m in months if m]) | (month_start(date).isNull() if None in months else F.lit(False))
        version = new_version(root)
        rows = build(after.where(F.coalesce(wanted, F.lit(False)))).withColumn("_month", _label(month_start(built_date)))
        # All rows of a month go to one file; a month of a daily table is small.
        rows.repartition("_month").write.partitionBy("_month").parquet(version)
        fs, folder = file_system(spark, version)
        full = {f.getPath().getName().removeprefix("_month=") for f in fs.listStatus(folder)}
        names = [m.strftime("%Y%m") if m else NO_MONTH for m in months]
        point_to(spark, root, {m: {"path": f"{version}/_month={m}" if m in full else None} for m in names})
    return changes


def stored_months(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each month (``YYYYMM``) of the table under ``root`` lies."""
    current: dict[str, dict] = {}
    for months in records_newest_first(spark, f"{root.rstrip('/')}/_commits"):
        current = months | current
    return {m: entry["path"] for m, entry in current.items() if entry["path"]}


def read_months(spark: SparkSession, root: str) -> DataFrame:
    """The whole table under ``root``."""
    paths = stored_months(spark, root).values()
    if not paths:
        raise LookupError(f"no month has been built under {root}")
    return spark.read.parquet(*paths)
