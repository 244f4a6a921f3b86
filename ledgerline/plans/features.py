"""Monthly feature tables for the next-month forecasts.

Every series is one entity (a region, or a country and coarse region)
ordered by month ``ds``. Lags and labels count rows, not months, so a gap
in a series shifts them; gaps are not filled. Rolling means cover up to the
three preceding rows, the current row excluded, computed as sum / count.
All windows of a table share one partitioning and ordering, so Spark sorts
each series once. The tables are small (entities x months), but the
windows are still partitioned by entity so no single task holds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.numeric import ratio

M38 = "decimal(38,2)"


def _series(keys: Sequence[str]) -> tuple:
    w = Window.partitionBy(*keys).orderBy("ds")
    return w, w.rowsBetween(-3, -1)


def _roll_mean(c: str, frame) -> Column:
    return ratio(F.sum(c).over(frame), F.count(c).over(frame))


def _growth(c: str, lagged: Column) -> Column:
    return ratio(F.col(c) - lagged, lagged)


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Daily service levels rolled up to month and region (before any label filter)."""
    keys = ["ds", "year", "month", "month_name", "region_id", "country_name", "region_name", "city_name"]
    m = (
        daily.withColumn("ds", month_start("date_id"))
        .groupBy(*keys)
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("ordered_qty").cast(M38).alias("ordered_qty"),
            F.sum("shipped_qty").cast(M38).alias("shipped_qty"),
            F.sum("cancelled_qty").cast(M38).alias("cancelled_qty"),
            F.sum("on_time_orders").alias("_on_time"),
            F.sum("in_full_orders").alias("_in_full"),
            F.sum("otif_orders").alias("_otif"),
        )
    )
    return m.select(
        *keys, "order_count", "ordered_qty", "shipped_qty", "cancelled_qty",
        ratio("_on_time", "order_count").alias("on_time_rate"),
        ratio("_in_full", "order_count").alias("in_full_rate"),
        ratio("_otif", "order_count").alias("otif_rate"),
    )


def ml_train_sales_monthly(daily: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """Sales features per region and month with next-month shipped-quantity labels."""
    m = monthly_sales(daily)
    w, roll = _series(["region_id"])
    lag1 = F.lag("shipped_qty", 1).over(w)
    lag12 = F.lag("shipped_qty", 12).over(w)
    out = m.select(
        *m.columns,
        lag1.alias("shipped_qty_lag_1"),
        F.lag("shipped_qty", 3).over(w).alias("shipped_qty_lag_3"),
        lag12.alias("shipped_qty_lag_12"),
        F.lag("order_count", 1).over(w).alias("order_count_lag_1"),
        F.lag("order_count", 12).over(w).alias("order_count_lag_12"),
        _roll_mean("shipped_qty", roll).alias("shipped_qty_roll_mean_3"),
        _roll_mean("order_count", roll).alias("order_count_roll_mean_3"),
        _growth("shipped_qty", lag1).alias("shipped_qty_mom"),
        _growth("shipped_qty", lag12).alias("shipped_qty_yoy"),
        F.lead("shipped_qty", 1).over(w).alias("y_shipped_qty_1m"),
        F.lead("order_count", 1).over(w).alias("y_order_count_1m"),
    )
    return out if keep_unlabelled else out.where(F.col("y_shipped_qty_1m").isNotNull())


def ml_train_inventory_monthly(turnover: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """Inventory features per country, coarse region and month with next-month labels."""
    base = turnover.select(
        F.col("period_month").alias("ds"), "year", "month", "country_name", "region_name",
        "avg_inventory_value", "cogs_amount", "inventory_turnover_ratio", "days_on_hand_approx",
    )
    w, roll = _series(["country_name", "region_name"])
    out = base.select(
        *base.columns,
        F.lag("avg_inventory_value", 1).over(w).alias("avg_inv_lag_1"),
        F.lag("avg_inventory_value", 3).over(w).alias("avg_inv_lag_3"),
        F.lag("avg_inventory_value", 12).over(w).alias("avg_inv_lag_12"),
        F.lag("days_on_hand_approx", 1).over(w).alias("doh_lag_1"),
        F.lag("inventory_turnover_ratio", 1).over(w).alias("turnover_lag_1"),
        _roll_mean("avg_inventory_value", roll).alias("avg_inv_roll_mean_3"),
        F.lead("avg_inventory_value", 1).over(w).alias("y_avg_inventory_value_1m"),
        F.lead("days_on_hand_approx", 1).over(w).alias("y_days_on_hand_1m"),
    )
    return out if keep_unlabelled else out.where(F.col("y_avg_inventory_value_1m").isNotNull())


def ml_train_profit_monthly(
    pl_by_period: DataFrame,
    daily: DataFrame,
    turnover: DataFrame,
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Profit features per region and month, joined to sales volumes and inventory turnover."""
    base = pl_by_period.withColumnRenamed("period_month", "ds")
    sales = (
        daily.withColumn("_ds", month_start("date_id"))
        .groupBy("_ds", F.col("region_id").alias("_region"))
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("shipped_qty").cast(M38).alias("shipped_qty"),
            F.sum("cancelled_qty").cast(M38).alias("cancelled_qty"),
            F.sum("otif_orders").alias("_otif"),
        )
        .withColumn("otif_rate", ratio("_otif", "order_count"))
        .drop("_otif")
    )
    inv = turnover.select(
        F.col("period_month").alias("_i_ds"), F.col("country_name").alias("_i_country"),
        F.col("region_name").alias("_i_region"),
        "avg_inventory_value", "inventory_turnover_ratio", "days_on_hand_approx",
    )
    j = base.join(sales, (base["ds"] == sales["_ds"]) & (base["region_id"] == sales["_region"]), "left")
    j = j.join(
        inv,
        (j["ds"] == inv["_i_ds"]) & (j["country_name"] == inv["_i_country"]) & (j["region_name"] == inv["_i_region"]),
        "left",
    ).drop("_ds", "_region", "_i_ds", "_i_country", "_i_region")
    w, roll = _series(["region_id"])
    out = j.select(
        *j.columns,
        F.lag("operating_profit_amount", 1).over(w).alias("op_profit_lag_1"),
        F.lag("operating_margin_pct", 1).over(w).alias("op_margin_lag_1"),
        F.lag("gross_margin_pct", 1).over(w).alias("gross_margin_lag_1"),
        _roll_mean("operating_profit_amount", roll).alias("op_profit_roll_mean_3"),
        F.lead("operating_profit_amount", 1).over(w).alias("y_operating_profit_1m"),
        F.lead("operating_margin_pct", 1).over(w).alias("y_operating_margin_pct_1m"),
    )
    return out if keep_unlabelled else out.where(F.col("y_operating_profit_1m").isNotNull())
