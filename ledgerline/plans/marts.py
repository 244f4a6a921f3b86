"""Marts: the finance, sales and operations aggregates reports read.

Each mart is one ``groupBy().agg()`` over an enriched or staged fact, so
Spark aggregates partially before the shuffle: a hot customer, region or
month costs one partial row per task, not one task for all its rows.
Where a mart compares two facts, both sides are aggregated to the shared
grain first and only then joined.

Zero denominators follow two house rules: sales marts report 0, every
other mart reports NULL. A NULL numerator over a valid denominator stays
NULL in both.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key, month_key, month_start
from ledgerline.functions.numeric import count_true, ratio, ratio_or_zero
from ledgerline.plans.enrich import left_lookup

M28 = "decimal(28,2)"


def _sum_category(category: str, amount: str = "amount") -> Column:
    return F.sum(F.when(F.col("category") == category, F.col(amount)).otherwise(F.lit(0)))


def _pl_measures(keys: list[str], lines: DataFrame, operating: str) -> DataFrame:
    agg = lines.groupBy(*keys).agg(
        _sum_category("Revenue").cast(M28).alias("revenue_amount"),
        _sum_category("Cogs").cast(M28).alias("cogs_amount"),
        _sum_category("Opex").cast(M28).alias("opex_amount"),
    )
    gross = (F.col("revenue_amount") + F.col("cogs_amount")).cast(M28)
    op = (F.col("revenue_amount") + F.col("cogs_amount") + F.col("opex_amount")).cast(M28)
    return agg.select(
        *keys,
        "revenue_amount",
        "cogs_amount",
        "opex_amount",
        gross.alias("gross_profit_amount"),
        ratio(gross, "revenue_amount").alias("gross_margin_pct"),
        op.alias(f"{operating}_profit_amount"),
        ratio(op, "revenue_amount").alias(f"{operating}_margin_pct"),
    )


_PL_MONTH_KEYS = [
    "period_month", "year", "month", "month_name", "region_id", "country_name", "region_name", "city_name",
]


def finance_pl_by_period(pl_lines: DataFrame) -> DataFrame:
    """Monthly revenue, costs, gross and operating profit and margins by city-level region.

    Ledger costs are stored with their own sign and are added to revenue.
    """
    lines = pl_lines.withColumn("period_month", month_start("date_id"))
    return _pl_measures(_PL_MONTH_KEYS, lines, "operating")


def finance_margin_summary(pl_lines: DataFrame) -> DataFrame:
    """Yearly revenue, costs, gross and net profit and margins by city-level region."""
    return _pl_measures(["year", "region_id", "country_name", "region_name", "city_name"], pl_lines, "net")


def finance_cost_breakdown(pl_lines: DataFrame) -> DataFrame:
    """Monthly Cogs and Opex by subcategory with each cost's share of the month's revenue.

    Postings are summed once; revenue then comes from the few sums of each
    region and month. Sums without a full region name have no revenue.
    """
    sums = (
        pl_lines.withColumn("period_month", month_start("date_id"))
        .where(F.col("category").isin("Revenue", "Cogs", "Opex"))
        .groupBy(*_PL_MONTH_KEYS, F.col("category").alias("cost_category"), F.col("subcategory").alias("cost_subcategory"))
        .agg(F.sum("amount").alias("_amount"))
    )
    place = ["period_month", "region_id", "country_name", "region_name", "city_name"]
    revenue = F.sum(F.when(F.col("cost_category") == "Revenue", F.col("_amount"))).over(Window.partitionBy(*place))
    known = reduce(and_, [F.col(c).isNotNull() for c in place])
    return (
        sums.withColumn("revenue_amount", F.when(known, revenue).cast(M28))
        .where(F.col("cost_category") != "Revenue")
        .withColumn("cost_amount", F.col("_amount").cast(M28))
        .select(*_PL_MONTH_KEYS, "cost_category", "cost_subcategory", "cost_amount", "revenue_amount",
                ratio("cost_amount", "revenue_amount").alias("cost_pct_of_revenue"))
    )


def _service_partials(orders: DataFrame, keys: list) -> DataFrame:
    """Line counts, quantity sums and service counts per ``keys``; they add up across groups."""
    on_time, in_full = F.col("is_on_time"), F.col("is_in_full")
    return orders.groupBy(*keys).agg(
        F.count("order_id").alias("_lines"),
        F.sum("ordered_qty").alias("_ordered"),
        F.sum("shipped_qty").alias("_shipped"),
        F.sum("cancelled_qty").alias("_cancelled"),
        count_true(on_time).alias("_on_time"),
        count_true(in_full).alias("_in_full"),
        count_true(on_time & in_full).alias("_otif"),
    )


def _service_totals() -> list[Column]:
    return [
        F.sum("_lines").cast("bigint").alias("order_count"),
        F.sum("_ordered").cast(M28).alias("ordered_qty"),
        F.sum("_shipped").cast(M28).alias("shipped_qty"),
        F.sum("_cancelled").cast(M28).alias("cancelled_qty"),
        F.sum("_on_time").cast("bigint").alias("on_time_orders"),
        F.sum("_in_full").cast("bigint").alias("in_full_orders"),
        F.sum("_otif").cast("bigint").alias("otif_orders"),
    ]


def sales_daily_revenue(stg_orders: DataFrame, stg_date: DataFrame, stg_region: DataFrame) -> DataFrame:
    """Daily order-line counts, quantities and service rates by region.

    Date and region columns come from the dimensions, so lines with an
    unknown region share one group with NULL region columns.
    """
    pre = _service_partials(stg_orders, ["order_date_id", F.col("region_id").alias("_fact_region")])
    f = left_lookup(pre, stg_date, "order_date_id", "date_id",
                    ["date_id", "full_date", "year", "month", "month_name"], "d")
    f = left_lookup(f, stg_region, "_fact_region", "region_id",
                    ["region_id", "country_code", "country_name", "region_name", "city_name"], "r")
    keys = ["date_id", "full_date", "year", "month", "month_name",
            "region_id", "country_code", "country_name", "region_name", "city_name"]
    agg = f.groupBy(*keys).agg(*_service_totals())
    return agg.select(
        *keys,
        "order_count", "ordered_qty", "shipped_qty", "cancelled_qty",
        "on_time_orders", "in_full_orders", "otif_orders",
        ratio_or_zero("on_time_orders", "order_count").alias("on_time_rate"),
        ratio_or_zero("in_full_orders", "order_count").alias("in_full_rate"),
        ratio_or_zero("otif_orders", "order_count").alias("otif_rate"),
    )


def sales_customer_kpis(
    stg_orders: DataFrame, stg_customer: DataFrame, stg_region: DataFrame, stg_date: DataFrame
) -> DataFrame:
    """Monthly service and cancellation KPIs per customer, located by the customer's region.

    Lines are summed per customer and month first, so the join to the
    (growing) customer dimension sees one row per customer and month.
    """
    pre = _service_partials(
        stg_orders, [F.col("customer_id").alias("_fact_customer"), month_key("order_date_id").alias("_mk")]
    )
    f = left_lookup(pre, stg_customer, "_fact_customer", "customer_id",
                    ["customer_id", "customer_code", "customer_name", "is_active", "region_key"], "c")
    f = left_lookup(f, stg_region, "region_key", "region_id",
                    ["region_id", "country_code", "country_name", "region_name", "city_name"], "r")
    f = left_lookup(f, stg_date, "_mk", "date_id", ["year", "month", "month_name"], "d")
    keys = ["customer_id", "customer_code", "customer_name", "is_active", "region_id", "country_code",
            "country_name", "region_name", "city_name", "year", "month", "month_name"]
    agg = f.groupBy(*keys).agg(*_service_totals())
    return agg.select(
        *keys,
        "order_count", "shipped_qty", "cancelled_qty", "on_time_orders", "in_full_orders", "otif_orders",
        ratio_or_zero("otif_orders", "order_count").alias("otif_rate"),
        ratio_or_zero("cancelled_qty", "ordered_qty").alias("cancel_rate"),
    )


def sales_product_performance(
    stg_orders: DataFrame,
    stg_sales_target: DataFrame,
    stg_date: DataFrame,
    stg_region: DataFrame,
    stg_product: DataFrame,
) -> DataFrame:
    """Monthly shipped quantity per region and product against summed targets.

    Targets are aggregated to (year, month, region, product) before the
    join, so several target rows never multiply an actual.
    """
    ym = ["year", "month", "month_name"]
    actual = (
        left_lookup(stg_orders.select("order_date_id", "region_id", "product_id", "shipped_qty"),
                    stg_date, "order_date_id", "date_id", ym, "d")
        .groupBy(*ym, "region_id", "product_id")
        .agg(F.sum("shipped_qty").cast(M28).alias("shipped_qty"))
    )
    target = (
        left_lookup(
            stg_sales_target.where(F.col("region_id").isNotNull() & F.col("product_id").isNotNull())
            .select("date_id", "region_id", "product_id", "target_revenue", "target_quantity"),
            stg_date, "date_id", "date_id", ["year", "month"], "d",
        )
        .groupBy("year", "month", "region_id", "product_id")
        .agg(F.sum("target_revenue").alias("_t_rev"), F.sum("target_quantity").alias("_t_qty"))
        .select(*[F.col(k).alias(f"_t_{k}") for k in ("year", "month", "region_id", "product_id")],
                "_t_rev", "_t_qty")
    )
    cond = [actual[k] == target[f"_t_{k}"] for k in ("year", "month", "region_id", "product_id")]
    j = actual.join(target, cond, "left")
    j = j.select(
        *ym,
        F.col("region_id").alias("_fact_region"),
        F.col("product_id").alias("_fact_product"),
        "shipped_qty",
        F.coalesce("_t_rev", F.lit(0)).cast(M28).alias("target_revenue"),
        F.coalesce("_t_qty", F.lit(0)).cast(M28).alias("target_quantity"),
    )
    j = left_lookup(j, stg_region, "_fact_region", "region_id",
                    ["region_id", "country_code", "country_name", "region_name", "city_name"], "r")
    j = left_lookup(j, stg_product, "_fact_product", "product_id",
                    ["product_id", "product_code", "product_name", "category", "subcategory"], "p")
    attain = F.when(F.col("shipped_qty").isNull(), F.lit(None).cast("double")).otherwise(
        ratio_or_zero("shipped_qty", "target_quantity")
    )
    return j.select(
        *ym, "region_id", "country_code", "country_name", "region_name", "city_name",
        "product_id", "product_code", "product_name", "category", "subcategory",
        "shipped_qty", "target_revenue", "target_quantity", attain.alias("quantity_attainment_pct"),
    )


def ops_fulfillment_rate(
    stg_orders: DataFrame, stg_date: DataFrame, stg_warehouse: DataFrame, stg_region: DataFrame
) -> DataFrame:
    """Monthly fulfilment by region and warehouse: counts, quantities, service, fill and cancel rates.

    Equivalent to grouping the enriched order lines, but only the calendar,
    warehouse and region attributes it reports are looked up, and only
    after the lines are summed per month, region and warehouse.
    """
    pre = _service_partials(stg_orders, [month_key("order_date_id").alias("_mk"), "region_id", "warehouse_id"])
    f = left_lookup(pre, stg_date, "_mk", "date_id", ["year", "month"], "d")
    f = left_lookup(f, stg_warehouse, "warehouse_id", "warehouse_id", ["warehouse_code", "warehouse_name"], "w")
    f = left_lookup(f, stg_region, "region_id", "region_id",
                    ["country_code", "country_name", "region_name"], "r")
    f = f.withColumn("period_month", date_from_key("_mk"))
    keys = ["period_month", "year", "month", "region_id", "country_code", "country_name", "region_name",
            "warehouse_code", "warehouse_name"]
    agg = f.groupBy(*keys).agg(*_service_totals())
    return agg.select(
        *keys,
        F.col("order_count").alias("order_cnt"),
        F.col("order_count").alias("order_line_cnt"),
        "ordered_qty", "shipped_qty", "cancelled_qty",
        ratio("on_time_orders", "order_count").alias("on_time_rate"),
        ratio("in_full_orders", "order_count").alias("in_full_rate"),
        ratio("otif_orders", "order_count").alias("otif_rate"),
        ratio("shipped_qty", "ordered_qty").alias("ship_fill_rate"),
        ratio("cancelled_qty", "ordered_qty").alias("cancel_rate"),
    )


def inventory_stock_age(snapshots: DataFrame) -> DataFrame:
    """Monthly stock, value and quantity-weighted stock age per warehouse and product."""
    s = snapshots.withColumn("period_month", month_start("date_id"))
    keys = ["period_month", "year", "month", "country_name", "region_name", "warehouse_id", "warehouse_name",
            "product_id"]
    agg = s.groupBy(*keys).agg(
        F.sum("closing_qty").cast(M28).alias("ending_on_hand_qty"),
        F.sum("inventory_value").cast(M28).alias("ending_inventory_value"),
        F.sum(F.col("average_age_days") * F.col("closing_qty")).alias("_age_weight"),
    )
    return agg.select(
        *keys, "ending_on_hand_qty", "ending_inventory_value",
        ratio("_age_weight", "ending_on_hand_qty").alias("avg_stock_age_days"),
    )


def inventory_turnover(snapshots: DataFrame, pl_lines: DataFrame) -> DataFrame:
    """Monthly turnover and days on hand by country and coarse region.

    Average stock is the mean over snapshot rows; cost of goods comes from
    the ledger and is matched on month and both names by plain equality.
    """
    keys = ["period_month", "year", "month", "country_name", "region_name"]
    stock = (
        snapshots.withColumn("period_month", month_start("date_id"))
        .groupBy(*keys)
        .agg((F.sum("inventory_value").cast("double") / F.count("inventory_value")).alias("avg_inventory_value"))
    )
    ledger = (
        pl_lines.withColumn("period_month", month_start("date_id"))
        .groupBy("period_month", "country_name", "region_name")
        .agg(_sum_category("Cogs").alias("_cogs"))
        .select(F.col("period_month").alias("_l_month"), F.col("country_name").alias("_l_country"),
                F.col("region_name").alias("_l_region"), "_cogs")
    )
    cond = [
        stock["period_month"] == ledger["_l_month"],
        stock["country_name"] == ledger["_l_country"],
        stock["region_name"] == ledger["_l_region"],
    ]
    j = stock.join(ledger, cond, "left")
    cogs = F.abs(F.col("_cogs")).cast(M28)
    turnover = ratio(cogs, "avg_inventory_value")
    return j.select(
        *keys,
        "avg_inventory_value",
        cogs.alias("cogs_amount"),
        turnover.alias("inventory_turnover_ratio"),
        ratio(F.lit(30.0), turnover).alias("days_on_hand_approx"),
    )
