"""Hand-computed cases for KPIs that have no reference SQL."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from builders import D, DEFAULT_DIMS, star, table
from ledgerline.plans import enrich, jobs, kpis
from ledgerline.sources.schemas import TABLES
from ledgerline.sources.warehouse import read_table, table_location

# Made-up ledger accounts for the cash-flow ratio.
ACCOUNTS = DEFAULT_DIMS["dimglaccount"] + [
    {"glaccountkey": 12, "glaccountcode": "2000", "glaccountname": "Payables", "statementtype": "BS",
     "category": "Liabilities", "subcategory": "Current"},
    {"glaccountkey": 14, "glaccountcode": "7000", "glaccountname": "Operating", "statementtype": " cf",
     "category": "operating", "subcategory": "Operating"},
]


def _post(date, account, region, amount, column="balanceamount"):
    return {"datekey": date, "glaccountkey": account, "regionkey": region, column: D(amount)}


def test_cash_flow_ratio_uses_last_liabilities_balance_of_the_quarter(spark):
    flow = lambda *row: _post(*row, column="cashflowamount")
    s = star(spark, dimglaccount=ACCOUNTS, factfinancecf=[
        flow(20240115, 14, "1.0", "60"), flow(20240301, 14, "1", "40"), flow(20240201, 14, "", "10"), flow(99991231, 14, "1", "7"),
    ], factfinancebs=[
        _post(20240131, 12, "1", "-50"), _post(20240331, 12, "1", "-30"), _post(20240331, 12, "1", "-50"), _post(20240201, 12, None, "-20"),
    ], factfinancepl=[_post(20240115, 14, "1", "999", "amount"), _post(20240331, 12, "1", "-999", "amount")])
    rows = {(r.year, r.quarter, r.region_id): r for r in
            kpis.operating_cash_flow_ratio(s.fact("factfinancecf"), s.fact("factfinancebs"), s.accounts).collect()}
    q1 = rows[(2024, 1, 1)]
    assert (q1.operating_cash_flow, q1.short_term_liabilities, q1.operating_cash_flow_ratio) == (
        D("100.00"), D("80.00"), 1.25)
    assert q1.balance_datekey == 20240331
    assert rows[(2024, 1, None)].operating_cash_flow_ratio == 0.5
    assert rows[(9999, 4, 1)].short_term_liabilities is None and len(rows) == 3


def test_statement_lines_come_from_their_own_tables(spark):
    s = star(spark, dimglaccount=ACCOUNTS, factfinancebs=[_post(20240101, 12, "1.0", "-5"), _post(20240101, 12, "-", "-6")],
             factfinancecf=[_post(20240102, 14, "2", "8", "cashflowamount")], factfinancepl=[_post(20240101, 12, "1", "1", "amount")])
    balance, flow = enrich.int_finance_bs_lines(s).collect(), enrich.int_finance_cf_lines(s).collect()
    assert [(r.region_id, r.balance_amount, r.category, r.city_name) for r in balance] == [(1, D("-5.00"), "Liabilities", "One")]
    assert [(r.region_id, r.cash_flow_amount, r.category, r.month) for r in flow] == [(2, D("8.00"), "Operating", 1)]


def test_cash_is_tied_up_at_the_latest_dates_of_a_month(spark):
    accounts = [*ACCOUNTS, {**ACCOUNTS[0], "glaccountkey": 11, "glaccountname": " RECEIVABLES "}]
    stock = lambda day, product, value, warehouse=1: {"datekey": day, "productkey": product, "warehousekey": warehouse, "inventoryvalue": value}
    s = star(spark, dimglaccount=accounts, factfinancebs=[
        _post(20240101, 11, "1", "70"), _post(20240115, 11, "1", "30"), _post(20240115, 11, "1.0", "30"), _post(20240120, 12, "1", "9"),
        _post(20240301, 11, "", "4"),
    ], factinventory=[stock(20240115, 1, 5.0), stock(20240131, 1, 7.005), stock(20240115, 2, 2.0), stock(20240131, 1, 1.0, 9)])
    rows = kpis.cash_tied_up(s.fact("factfinancebs"), s.accounts, s.inventory, s.warehouses).collect()
    assert {(r.month.month, r.region_id, r.receivables, r.inventory_value, r.tied_up) for r in rows} == {
        (1, 1, D("60.00"), D("9.01"), D("69.01")), (1, None, D("0.00"), D("1.00"), D("1.00")), (3, None, D("4.00"), D("0.00"), D("4.00"))}


def test_growth_splits_into_volume_price_discount_and_range(spark):
    line = lambda day, product, quantity, price, net: {
        "datekey": day, "productkey": product, "regionkey": 1, "quantity": D(quantity), "listprice": D(price), "netsales": D(net)}
    lines = table(spark, "factsales", [
        line(20230105, 1, "10", "2", "20"), line(20240105, 1, "20", "3", "45"),  # twice the pieces, dearer, a quarter off
        line(20230105, 2, "1", "5", "5"), line(20240205, 3, "1", "8", "8"),  # one product goes, one comes
        line(20230405, 1, "0", "2", "0"), line(20240405, 1, "1", "2", "2"),  # nothing to compare with
    ])
    rows = {r.quarter.month: tuple(r)[2:] for r in kpis.revenue_growth_bridge(lines).collect()}
    assert rows == {1: (D("25.00"), D("53.00"), 20.0, 20.0, -15.0, 3.0), 4: (D("0.00"), D("2.00"), 0.0, 0.0, 0.0, 2.0)}


def test_margin_change_is_split_by_region_and_cause(spark):
    month = lambda year, region, revenue, gross, opex: (dt.date(year, 2, 1), region, D(revenue), D(gross), D(opex))
    monthly = spark.createDataFrame(
        [month(2022, 1, "100", "40", "-10"), month(2023, 1, "150", "90", "-40"), month(2023, 2, "50", "10", "0"),
         month(2025, 1, "0", "5", "0")],
        "period_month date, region_id bigint, revenue_amount decimal(28,2), gross_profit_amount decimal(28,2), opex_amount decimal(28,2)")
    rows = {(r.quarter.year, r.region_id): tuple(r)[2:] for r in kpis.operating_margin_bridge(monthly).collect()}
    assert rows.pop((2023, 1)) == pytest.approx((0.05, -0.1, 0.3, 0.3))
    assert rows.pop((2023, 2)) == pytest.approx((0.05, 0.0, 0.3, 0.3))
    # No postings in 2024 and no revenue in 2025 leave nothing to divide by.
    assert rows == {(2024, 1): (None, None, None, 0.3), (2024, 2): (None, None, None, 0.3), (2025, 1): (None,) * 4}


def test_stock_goes_to_the_earliest_promise_first(spark):
    def line(number, product, promised, quantity, **more):
        return {"ordernumber": number, "orderlineno": 1, "orderdatekey": 20240101, "productkey": product, "customerkey": 1,
                "promiseddeliverydate": promised and dt.date(2024, 1, promised), "orderedqty": D(quantity), **more}

    count = lambda day, product, warehouse, quantity: {
        "datekey": day, "productkey": product, "warehousekey": warehouse, "closingqty": quantity}
    orders = table(spark, "factorders", [
        line("C", 1, None, "5"), line("B", 1, 9, "6"), line("A", 1, 9, "4"), line("A", 1, 9, "4"), line("D", 1, 3, "-2"),
        line("E", 1, 1, "50", shippedqty=D("0")), line("F", 2, 1, "1"), line("G", 3, 1, "1")])
    s = star(spark, factinventory=[
        count(20240101, 1, 1, 90.0), count(20240102, 1, 1, 7.0), count(20240102, 1, 1, None), count(20240101, 1, 2, 3.5), count(20240101, 3, 1, -4.0)])
    rows = kpis.allocate_stock_to_open_orders(orders, s.inventory).collect()
    assert sorted((r.ordernumber, r.allocated_qty, r.short_qty) for r in rows) == [
        ("A", D("4.00"), D("0.00")), ("A", D("4.00"), D("0.00")), ("B", D("2.50"), D("3.50")), ("C", D("0.00"), D("5.00")),
        ("D", D("0.00"), D("-2.00")), ("F", D("0.00"), D("1.00")), ("G", D("0.00"), D("1.00"))]


def test_forecast_is_compared_with_the_next_month(spark):
    preds = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 110.0), (dt.date(2024, 2, 1), 1, 90.0), (dt.date(2024, 1, 1), None, 5.0)],
        "ds date, region_id bigint, y_pred double")
    monthly = spark.createDataFrame(
        [(dt.date(2024, 2, 1), 1, D("100")), (dt.date(2024, 2, 1), None, D("4"))],
        "ds date, region_id bigint, shipped_qty decimal(38,2)")
    out = {(r.region_id, r.target_month): r for r in kpis.forecast_vs_actual(preds, monthly).collect()}
    assert out[(1, dt.date(2024, 2, 1))].variance_pct == 0.1
    assert out[(1, dt.date(2024, 3, 1))].actual is None
    assert out[(None, dt.date(2024, 2, 1))].variance_pct == 0.25


def test_clean_dimensions_counts_changes_and_is_idempotent(spark):
    root = table_location(spark, f"tests/drop-{uuid.uuid4().hex[:8]}")
    customers = [
        {"customerkey": 1, "customercode": "C1", "customername": "Shop", "isactive": True},
        {"customerkey": 2, "customercode": " c1", "customername": "shop two", "isactive": True},
        {"customerkey": 3, "customercode": "C3", "customername": "bad case", "isactive": None},
    ]
    rows = {"dimcustomer": customers}
    for t in TABLES:
        table(spark, t, rows.get(t, DEFAULT_DIMS.get(t, []))).write.parquet(f"{root}/{t}.parquet")
    out = {r.table_name: r for r in jobs.clean_dimensions(spark, root).collect()}
    c = out["dimcustomer"]
    assert (c.rows_before, c.rows_after, c.rows_changed) == (3, 2, 1)
    again = f"{root}-again"
    for t in TABLES:
        clean = t in ("dimcustomer", "dimproduct", "dimregion", "dimglaccount")
        rows = read_table(spark, f"clean/{t}") if clean else spark.read.parquet(f"{root}/{t}.parquet")
        rows.write.parquet(f"{again}/{t}.parquet")
    second = {r.table_name: r for r in jobs.clean_dimensions(spark, again).collect()}
    assert all(r.rows_changed == 0 and r.rows_before == r.rows_after for r in second.values())


def test_turnover_by_region_follows_the_warehouse(spark, sf0001):
    by_region = jobs.inventory_turnover_by_region(spark, sf0001)
    by_warehouse = jobs.inventory_turnover_by_warehouse(spark, sf0001)
    assert by_region.columns == ["month", "region_id", "avg_inventory_value", "cogs_amount", "turnover"]
    total = [df.agg(F.sum("cogs_amount")).first()[0] for df in (by_region, by_warehouse)]
    # A region also counts lines of its warehouses that held no stock in the month.
    assert total[0] >= total[1] > 0
