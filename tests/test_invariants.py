"""Laws that hold between jobs, checked on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.plans import jobs
from ledgerline.sources.tables import read_drop_table

ENRICHED = {
    "int_sales_order_lines": "factsales",
    "int_orders_lines": "factorders",
    "int_inventory_snapshot": "factinventory",
    "int_production_lines": "factproduction",
    "int_sales_target": "factsalestarget",
}


@pytest.mark.parametrize("name", sorted(ENRICHED))
def test_enrichment_keeps_one_row_per_fact_row(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).count() == read_drop_table(spark, sf001, ENRICHED[name]).count()


def test_yearly_summary_is_the_sum_of_months(spark, sf001):
    keys = ["year", "region_id", "country_name", "region_name", "city_name"]
    months = jobs.finance_pl_by_period(spark, sf001).groupBy(*keys).agg(
        F.sum("revenue_amount").alias("r"), F.sum("cogs_amount").alias("c"), F.sum("opex_amount").alias("o"))
    years = jobs.finance_margin_summary(spark, sf001).select(
        *keys, F.col("revenue_amount").alias("r"), F.col("cogs_amount").alias("c"), F.col("opex_amount").alias("o"))
    assert months.exceptAll(years).count() == 0 and years.exceptAll(months).count() == 0


def test_cost_breakdown_adds_up_to_monthly_costs(spark, sf001):
    keys = ["period_month", "region_id"]
    costs = jobs.finance_cost_breakdown(spark, sf001).groupBy(*keys).agg(F.sum("cost_amount").alias("c"))
    pl = jobs.finance_pl_by_period(spark, sf001).select(
        *keys, (F.col("cogs_amount") + F.col("opex_amount")).alias("c")).where("c <> 0")
    assert costs.exceptAll(pl).count() == 0 and pl.exceptAll(costs).count() == 0


@pytest.mark.parametrize("name", ["sales_daily_revenue", "ops_fulfillment_rate"])
def test_otif_never_exceeds_its_parts(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    bad = df.where((F.col("otif_rate") > F.col("on_time_rate")) | (F.col("otif_rate") > F.col("in_full_rate")))
    assert bad.count() == 0


def test_marts_keep_every_order_line(spark, sf001):
    lines = read_drop_table(spark, sf001, "factorders").count()
    assert jobs.sales_daily_revenue(spark, sf001).agg(F.sum("order_count")).first()[0] == lines
    assert jobs.sales_customer_kpis(spark, sf001).agg(F.sum("order_count")).first()[0] == lines
    assert jobs.ops_fulfillment_rate(spark, sf001).agg(F.sum("order_cnt")).first()[0] == lines


@pytest.mark.parametrize("table,rewrite", [
    ("dimcustomer", lambda d: cleaning.dedup_customer(cleaning.clean_customer(d))),
    ("dimproduct", lambda d: cleaning.dedup_product(cleaning.clean_product(d))),
    ("dimregion", lambda d: cleaning.dedup_region(cleaning.clean_region(d))),
    ("dimglaccount", cleaning.clean_gl_account),
])
def test_cleaning_twice_changes_nothing(spark, data_dir, table, rewrite):
    raw = read_drop_table(spark, f"{data_dir}/sf0.01", table)
    once = rewrite(raw)
    twice = rewrite(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_unique_grains_of_marts(spark, sf001):
    grains = {
        "finance_pl_by_period": ["period_month", "region_id", "city_name"],
        "sales_daily_revenue": ["date_id", "region_id"],
        "inventory_stock_age": ["period_month", "warehouse_id", "product_id"],
        "inventory_turnover": ["period_month", "country_name", "region_name"],
    }
    for name, grain in grains.items():
        df = getattr(jobs, name)(spark, sf001)
        assert df.groupBy(*grain).count().where("count > 1").count() == 0, name
