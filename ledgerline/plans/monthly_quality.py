"""Data tests of large facts, repeated only for the months that changed.

Failure counts of row-level and relationship tests add up over months. Each
month's counts are kept with a mark of its rows and of the parents' keys, so
the next report tests only months whose mark is new. Uniqueness spans months
and is always tested over the whole table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.plans.refresh import row_tests, run_tests
from ledgerline.sources.records import append_record, records_newest_first

#: Date key of each staged fact.
FACT_DATES = {
    "stg_sales": "order_date", "stg_orders": "order_date_id", "stg_sales_target": "date_id", "stg_inventory": "date_id",
    "stg_production": "date_id", "stg_finance_pl": "date_id", "stg_finance_bs": "date_id", "stg_finance_cf": "date_id",
}
RESULT = "table_name string, test string, columns string, failures bigint"


def _month(table: str):
    return F.coalesce(F.date_format(month_start(FACT_DATES[table]), "yyyyMM"), F.lit("none")).alias("month")


def _hash_sum(*columns):
    """Hash sum of rows in any order; NULLs count, so they can't change places unseen."""
    return F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")).cast("string")


def _marks(table: str, df: DataFrame, parents: Mapping[str, DataFrame], tests: Sequence[tuple]) -> dict[str, str]:
    """What each month's results depend on: its rows without their ids, the parents' keys and the tests."""
    known = [parents[p].agg(_hash_sum(k)).first()[0] for p, k in sorted({arg for _, test, _, arg in tests if test == "relationships"})]
    sums = df.groupBy(_month(table)).agg(F.count(F.lit(1)).alias("n"), _hash_sum(*df.columns[1:]).alias("h")).collect()
    return {r.month: f"{r.n} {r.h} {known} {tests}" for r in sums}


def _month_failures(table: str, df: DataFrame, tests: Sequence[tuple], tables: Mapping[str, DataFrame]) -> dict[str, list]:
    """``[test, column, failures]`` of every test in every month of ``df``."""
    out: dict[str, list] = defaultdict(list)
    terms = row_tests([(test, cols, arg) for _, test, cols, arg in tests])
    for r in df.groupBy(_month(table)).agg(*[F.count_if(failed).alias(f"c{i}") for i, (_, _, failed) in enumerate(terms)]).collect():
        out[r.month] += [[test, column, r[f"c{i}"]] for i, (test, column, _) in enumerate(terms)]
    links = [(c, *arg) for _, test, cols, arg in tests if test == "relationships" for c in cols]
    if links:
        keys = df.select(_month(table), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(f"{parent}.{key}").alias("parent"), F.col(c).cast("bigint").alias("key")) for c, parent, key in links
        ])).alias("r")).select("month", "r.*").where("key is not null").groupBy("month", "column", "parent", "key").count()
        parents = [tables[p].select(F.lit(f"{p}.{k}").alias("parent"), F.col(k).cast("bigint").alias("key")) for p, k in sorted({(p, k) for _, p, k in links})]
        missing = keys.join(reduce(DataFrame.unionAll, parents), ["parent", "key"], "left_anti").groupBy("month", "column").agg(F.sum("count").alias("n")).collect()
        found = {(r.month, r.column): r.n for r in missing}
        for month in out:
            out[month] += [["relationships", c, found.get((month, c), 0)] for c, _, _ in links]
    return out


def monthly_report(tests: Sequence[tuple], tables: Mapping[str, DataFrame], log: str) -> DataFrame:
    """The same report as ``run_tests``, testing staged facts only where they changed since the last one.

    Results of months are remembered in the folder ``log``. Staged facts have
    their row id as first column; ids may change between loads.
    """
    spark = next(iter(tables.values())).sparkSession
    known: dict[str, dict] = {}
    for record in records_newest_first(spark, log):
        known = record | known
    split = [t for t in tests if t[0] in FACT_DATES and not t[1].startswith("unique")]
    rows, news = [], {}
    for table in dict.fromkeys(t[0] for t in split if t[0] in tables):
        own = [t for t in split if t[0] == table]
        marks = _marks(table, tables[table], tables, own)
        stale = [m for m, mark in marks.items() if known.get(f"{table}/{m}", {}).get("mark") != mark]
        if stale:
            found = _month_failures(table, tables[table].where(_month(table).isin(stale)), own, tables)
            fresh = {f"{table}/{m}": {"mark": marks[m], "failures": found[m]} for m in stale}
            news, known = news | fresh, known | fresh
        totals: dict[tuple, int] = dict.fromkeys(((test, c) for _, test, cols, _ in own for c in cols), 0)
        for month in marks:
            for test, column, failures in known[f"{table}/{month}"]["failures"]:
                totals[test, column] += failures
        rows += [(table, test, column, n) for (test, column), n in totals.items()]
    if news:
        append_record(spark, log, news)
    return run_tests([t for t in tests if t not in split], tables).unionAll(spark.createDataFrame(rows, RESULT))
