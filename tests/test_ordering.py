"""Row numbering and running totals agree with a brute-force computation."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.ordering import global_row_number, ranked_running_total


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.choice(["a", "b", None]), i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last(), F.col("v").asc_nulls_last()]
    out = global_row_number(df, order, "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 501))
    def key(r):
        return (r.k, r.s is None, r.s or "", r.v)

    by_n = sorted(out, key=lambda r: r.n)
    assert [key(r) for r in by_n] == sorted(key(r) for r in out)


def test_ranked_running_total_matches_brute_force(spark):
    rnd = random.Random(11)
    # One hot group holds most rows, so it spans several partitions.
    rows = [(1 if i % 4 else rnd.randint(2, 4), i, Decimal(rnd.randint(-50, 500))) for i in range(800)]
    df = spark.createDataFrame(rows, "g int, c int, v decimal(18,2)").repartition(5)
    out = ranked_running_total(df, ["g"], [F.col("v").desc(), F.col("c").asc()], "v", "rank", "run").collect()
    for g in {r[0] for r in rows}:
        expect = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        running, want = Decimal(0), {}
        for i, r in enumerate(expect, 1):
            running += r[2]
            want[r[1]] = (i, running)
        got = {r.c: (r.rank, r.run) for r in out if r.g == g}
        assert got == want


def test_surrogate_ids_do_not_depend_on_input_partitioning(spark, sf001):
    from ledgerline.operators.derive import load_fact
    from ledgerline.sources.tables import read_drop_table

    raw = read_drop_table(spark, sf001, "factsales")
    a = load_fact(raw, "factsales")
    b = load_fact(raw.repartition(13), "factsales")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = raw.count()
    assert a.agg(F.min("salesid"), F.max("salesid"), F.countDistinct("salesid")).first() == (1, n, n)
