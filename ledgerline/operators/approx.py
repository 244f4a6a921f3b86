"""Approximate aggregates with stated error bounds.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so they combine
partially per task and shuffle one small sketch per group, however many
rows a month or region holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start

# Relative standard deviation of the distinct-count sketch; the estimate is
# well inside 5 percent of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact line counts and estimated distinct customers per month and stored region."""
    return lines.groupBy(month_start("datekey").alias("month"), "regionkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customerkey", rsd).cast("double").alias("customers_est"),
    )


def approx_ship_delay_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of days from promised date to ship date per order month."""
    shipped = orders.where(F.col("actualshipdate").isNotNull() & F.col("promiseddeliverydate").isNotNull())
    delay = F.datediff("actualshipdate", "promiseddeliverydate")
    q = shipped.groupBy(month_start("orderdatekey").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "month", "n_lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
