"""Plans stay on the JVM and avoid single-task or all-pairs shapes."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs

HEADLINE = ["finance_pl_by_period", "sales_daily_revenue", "ops_fulfillment_rate", "vw_sales_daily",
            "gross_margin_by", "check_foreign_keys", "int_orders_lines", "top_customer_revenue_share"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark, sf001):
    df = jobs.production_efficiency(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<datekey:int,warehousekey:bigint,producedqty" in plan


def test_top_n_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_customer_revenue_share(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name,scans", [
    ("gross_margin_by", {"factsales": 1}),
    ("check_foreign_keys", {"factsales": 1, "factorders": 1, "factinventory": 1, "factproduction": 1,
                            "factsalestarget": 1, "dimcustomer": 2}),
    ("check_table_constraints", {"factsales": 1, "factorders": 1, "factinventory": 1, "factproduction": 1}),
])
def test_facts_are_scanned_as_designed(spark, sf001, name, scans):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for fact, n in scans.items():
        assert plan.count(f"{fact}.parquet") == n, f"{name} scans {fact} {plan.count(fact)} times"


SINGLE_SCAN = ["check_relationships", "executive_kpis", "operating_cash_flow_ratio", "customer_pareto",
               "top_customer_revenue_share", "discount_margin_impact", "sales_target_achievement",
               "inventory_turnover_by", "vw_sales_daily", "int_orders_lines", "approx_ship_delay_quantiles"]
FACTS = ["factsales", "factorders", "factinventory", "factproduction", "factsalestarget", "factfinancepl"]


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_no_fact_is_read_twice(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert {f: plan.count(f"{f}.parquet") for f in FACTS if plan.count(f"{f}.parquet") > 1} == {}
