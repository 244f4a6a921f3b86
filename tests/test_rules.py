"""Hand-computed cases for the business rules and their edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import D, star, table
from ledgerline.functions.text import title_case
from ledgerline.operators import cleaning, derive, quality
from ledgerline.plans import enrich, features, forecast, marts, views


def _pl_rows(*postings):
    return [{"datekey": 20240101, "glaccountkey": g, "regionkey": r, "amount": D(a)} for g, r, a in postings]


def test_operating_profit_adds_signed_costs(spark):
    s = star(spark, factfinancepl=_pl_rows((1, "1.0", "1000"), (2, "1", "-600"), (3, "1", "-150")))
    row = marts.finance_pl_by_period(enrich.int_finance_pl_lines(s)).first()
    assert (row.gross_profit_amount, row.gross_margin_pct) == (D("400.00"), 0.4)
    assert (row.operating_profit_amount, row.operating_margin_pct) == (D("250.00"), 0.25)


def test_uncleaned_cost_categories_count_nothing(spark):
    s = star(spark, factfinancepl=_pl_rows((1, "1", "1000"), (2, "1", "-600")))
    raw_lines = enrich.int_finance_pl_lines(s).withColumn("category", F.upper("category"))
    assert marts.finance_pl_by_period(raw_lines).first().cogs_amount == D("0.00")
    assert marts.finance_pl_by_period(enrich.int_finance_pl_lines(s)).first().cogs_amount == D("-600.00")


def test_zero_revenue_gives_null_margins(spark):
    s = star(spark, factfinancepl=_pl_rows((2, "1", "-50")))
    row = marts.finance_pl_by_period(enrich.int_finance_pl_lines(s)).first()
    assert row.revenue_amount == D("0.00") and row.gross_margin_pct is None and row.operating_margin_pct is None


def test_posting_without_region_only_in_view(spark):
    s = star(spark, factfinancepl=_pl_rows((1, "1", "100"), (1, "", "7"), (1, "n/a", "5")))
    m1 = marts.finance_pl_by_period(enrich.int_finance_pl_lines(s)).collect()
    assert [r.revenue_amount for r in m1] == [D("100.00")]
    v2 = {r.regionname: r.amount for r in views.vw_finance_pl_monthly(s).collect()}
    assert v2 == {"Europe": D("100.00"), None: D("12.00")}


def _order(**kw):
    base = {"ordernumber": "O1", "orderlineno": 1, "orderdatekey": 20240105, "customerkey": 1, "productkey": 1,
            "regionkey": 1, "warehousekey": 1, "orderedqty": D("10"), "shippedqty": D("10"),
            "cancelledqty": D("0"), "isontime": True, "isinfull": True}
    base.update(kw)
    return base


def test_order_count_counts_lines_and_null_flag_is_not_on_time(spark):
    s = star(spark, factorders=[_order(), _order(orderlineno=2, isontime=None)])
    row = marts.sales_daily_revenue(s.stg_orders, s.stg_date, s.stg_region).first()
    assert row.order_count == 2 and row.on_time_rate == 0.5


def test_zero_ordered_cancel_rate_zero_in_customer_kpis_null_in_fulfilment(spark):
    s = star(spark, factorders=[_order(orderedqty=D("0"), shippedqty=D("0"), cancelledqty=D("0"))])
    kpi = marts.sales_customer_kpis(s.stg_orders, s.stg_customer, s.stg_region, s.stg_date).first()
    ful = marts.ops_fulfillment_rate(s.stg_orders, s.stg_date, s.stg_warehouse, s.stg_region).first()
    assert kpi.cancel_rate == 0.0 and ful.cancel_rate is None


def test_null_cancelled_over_positive_ordered_is_null(spark):
    s = star(spark, factorders=[_order(cancelledqty=None)])
    kpi = marts.sales_customer_kpis(s.stg_orders, s.stg_customer, s.stg_region, s.stg_date).first()
    assert kpi.cancel_rate is None


def test_unknown_customer_groups_under_null(spark):
    s = star(spark, factorders=[_order(customerkey=99)])
    kpi = marts.sales_customer_kpis(s.stg_orders, s.stg_customer, s.stg_region, s.stg_date).first()
    assert kpi.customer_id is None and kpi.order_count == 1


def test_attainment_only_with_product_targets(spark):
    orders = [_order(shippedqty=D("40"))]
    with_product = [{"datekey": 20240101, "regionkey": 1, "productkey": 1, "targetquantity": D("50"),
                     "targetrevenue": D("1")}]
    without = [{"datekey": 20240101, "regionkey": 1, "targetquantity": D("50"), "targetrevenue": D("1")}]
    for targets, expected in ((with_product, 0.8), (without, 0.0)):
        s = star(spark, factorders=orders, factsalestarget=targets)
        row = marts.sales_product_performance(
            s.stg_orders, s.stg_sales_target, s.stg_date, s.stg_region, s.stg_product
        ).first()
        assert row.quantity_attainment_pct == expected


def _snap(qty, age, value=1.0, date=20240131):
    return {"datekey": date, "productkey": 1, "warehousekey": 1, "closingqty": qty, "averageagedays": age,
            "inventoryvalue": value}


def test_weighted_stock_age_counts_unknown_age_in_divisor(spark):
    s = star(spark, factinventory=[_snap(10.0, 30.0), _snap(30.0, 10.0), _snap(20.0, None)])
    assert marts.inventory_stock_age(enrich.int_inventory_snapshot(s)).first().avg_stock_age_days == 10.0


def test_turnover_uses_mean_of_rows(spark):
    s = star(
        spark,
        factinventory=[_snap(1.0, 1.0, 100.0), _snap(1.0, 1.0, 300.0)],
        factfinancepl=[{"datekey": 20240101, "glaccountkey": 2, "regionkey": "1", "amount": D("-400")}],
    )
    row = marts.inventory_turnover(enrich.int_inventory_snapshot(s), enrich.int_finance_pl_lines(s)).first()
    assert (row.avg_inventory_value, row.cogs_amount, row.inventory_turnover_ratio, row.days_on_hand_approx) == (
        200.0, D("400.00"), 2.0, 15.0)


def test_lags_count_rows_across_a_gap(spark):
    months = {20240110: 10, 20240210: 20, 20240410: 40, 20240510: 50}
    s = star(spark, factorders=[_order(orderdatekey=k, shippedqty=D(v), ordernumber=str(k)) for k, v in months.items()])
    daily = marts.sales_daily_revenue(s.stg_orders, s.stg_date, s.stg_region)
    rows = {r.ds: r for r in features.ml_train_sales_monthly(daily).collect()}
    april = rows[dt.date(2024, 4, 1)]
    assert april.shipped_qty_lag_1 == D("20.00") and april.shipped_qty_roll_mean_3 == 15.0
    assert april.shipped_qty_mom == 1.0 and april.y_shipped_qty_1m == D("50.00")
    assert dt.date(2024, 5, 1) not in rows


def test_dedup_keeps_lowest_key_per_cleaned_code(spark):
    rows = [{"customerkey": 7, "customercode": " c1", "customername": "x"},
            {"customerkey": 3, "customercode": "C1", "customername": "y"},
            {"customerkey": 9, "customercode": None, "customername": "z"}]
    kept = cleaning.dedup_customer(cleaning.clean_customer(table(spark, "dimcustomer", rows)))
    assert sorted(r.customerkey for r in kept.collect()) == [3, 9]


def test_region_dedup_merges_null_and_empty_city_but_report_does_not(spark):
    rows = [{"regionkey": 5, "countrycode": "AA", "countryname": "a", "regionname": "Europe", "cityname": None},
            {"regionkey": 4, "countrycode": "aa", "countryname": "a", "regionname": "europe", "cityname": ""}]
    clean = cleaning.clean_region(table(spark, "dimregion", rows))
    assert [r.regionkey for r in cleaning.dedup_region(clean).collect()] == [4]
    empty = cleaning.clean_customer(table(spark, "dimcustomer", []))
    empty_p = cleaning.clean_product(table(spark, "dimproduct", []))
    assert quality.duplicate_natural_keys(empty, empty_p, clean).count() == 0


def test_title_case_and_idempotence(spark):
    rows = [{"customerkey": 1, "customercode": " ab ", "customername": "o'brien-lee GMBH", "channel": "b2b"}]
    once = cleaning.clean_customer(table(spark, "dimcustomer", rows))
    twice = cleaning.clean_customer(once)
    r = once.first()
    assert (r.customercode, r.customername, r.channel, r.isactive) == ("AB", "O'Brien-Lee Gmbh", "B2B", True)
    assert once.collect() == twice.collect()


def test_text_region_keys_are_repaired(spark):
    df = spark.createDataFrame([("2.0",), ("",), ("x",), (" 12 ",), (None,)], "k string")
    assert [r[0] for r in df.select(derive.coerce_nullable_key("k")).collect()] == [2, None, None, 12, None]
    bad = spark.createDataFrame([("2.5",)], "k string").select(derive.coerce_nullable_key("k"))
    with pytest.raises(Exception):
        bad.collect()


def test_in_full_threshold_is_exact(spark):
    rows = [_order(orderedqty=D("100"), shippedqty=D("98")), _order(orderedqty=D("100"), shippedqty=D("97.99")),
            _order(orderedqty=D("0"), shippedqty=D("0")), _order(shippedqty=None)]
    flags = [r.is_in_full for r in derive.order_service_flags(table(spark, "factorders", rows)).collect()]
    assert flags == [True, False, True, None]


def test_split_eleven_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, i, 1), 1) for i in range(1, 12)], "ds date, region_id bigint")
    split = forecast.chronological_split(df, ["ds", "region_id"], 0.8)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}
    last_train = split.where("split = 'train'").agg(F.max("ds")).first()[0]
    assert last_train == dt.date(2024, 8, 1)


def test_forecast_errors(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 8.0), (None, 1.0)], "y_true double, y_pred double")
    r = forecast.forecast_errors(df).first()
    assert r.n_rows == 2 and r.mae == 3.5 and math.isclose(r.mape, 0.2)
    assert math.isclose(r.rmse, math.sqrt(14.5))


def test_sales_line_measures_round_each_step(spark):
    rows = [{"datekey": 20240101, "customerkey": 5, "productkey": 2, "invoicenumber": "I", "invoicelineno": 1,
             "quantity": D("3"), "listprice": D("9.9950")},
            {"datekey": 20240101, "customerkey": 5, "productkey": 2, "invoicenumber": "I", "invoicelineno": 2,
             "quantity": D("-3"), "listprice": D("9.9950")}]
    out = derive.sales_line_measures(table(spark, "factsales", rows)).collect()
    # gross 29.985; discount 5 percent = 1.49925 -> 1.50; net 28.49; cost rate 0.52 -> 14.8148 -> 14.81
    assert (out[0].discountamount, out[0].netsales, out[0].cogs, out[0].grossmargin) == (
        D("1.50"), D("28.49"), D("14.81"), D("13.68"))
    assert out[1].netsales == D("-28.49")


def test_dotted_capital_i_survives_a_second_cleaning(spark):
    once = spark.createDataFrame([("XİY İZMİR ab",)], "s string").select(title_case("s").alias("s"))
    assert once.first().s == once.select(title_case("s")).first()[0] == "Xİy İzmİr Ab"
