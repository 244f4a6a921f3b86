"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.operators.approx import approx_distinct_customers_monthly, approx_ship_delay_quantiles
from ledgerline.sources.tables import read_drop_table


def test_distinct_customers_within_five_percent(spark, sf001):
    lines = read_drop_table(spark, sf001, "factsales")
    est = approx_distinct_customers_monthly(lines)
    exact = lines.groupBy(month_start("datekey").alias("month"), "regionkey").agg(
        F.countDistinct("customerkey").alias("exact"), F.count(F.lit(1)).alias("n"))
    exact = exact.withColumnsRenamed({"month": "m", "regionkey": "r"})
    cond = (est["month"] == exact["m"]) & est["regionkey"].eqNullSafe(exact["r"])
    j = est.join(exact, cond, "full").collect()
    assert len(j) == est.count() == exact.count()
    assert all(r.lines == r.n and abs(r.customers_est - r.exact) <= 0.05 * r.exact for r in j)


def test_delay_quantiles_within_rank_error(spark, sf001):
    orders = read_drop_table(spark, sf001, "factorders")
    est = {r.month: r for r in approx_ship_delay_quantiles(orders).collect()}
    rows = (orders.where("actualshipdate IS NOT NULL AND promiseddeliverydate IS NOT NULL")
            .select(month_start("orderdatekey").alias("month"),
                    F.datediff("actualshipdate", "promiseddeliverydate").alias("d")).collect())
    by_month = {}
    for r in rows:
        by_month.setdefault(r.month, []).append(r.d)
    for month, delays in by_month.items():
        delays.sort()
        n = len(delays)
        assert est[month].n_lines == n
        for q, v in ((0.5, est[month].p50), (0.9, est[month].p90), (0.99, est[month].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, d in enumerate(delays) if d == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
