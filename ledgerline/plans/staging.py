"""Staging: one base table in, the model's snake-case column names out.

Staging renames in declared column order and adds no logic beyond the
ledger's region filter. A fact that was loaded already carries its
surrogate id; a raw drop gets a distinct positive id per row, assigned
where it is scanned, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_id(df: DataFrame, id_col: str) -> Column:
    if id_col in df.columns:
        return F.col(id_col).cast("bigint")
    return F.monotonically_increasing_id() + F.lit(1)


def _rename(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def stg_date(dimdate: DataFrame) -> DataFrame:
    """Calendar under model names."""
    return _rename(
        dimdate,
        [
            ("datekey", "date_id"),
            ("fulldate", "full_date"),
            ("year", "year"),
            ("quarter", "quarter"),
            ("month", "month"),
            ("monthname", "month_name"),
            ("dayofmonth", "day_of_month"),
            ("dayofweek", "day_of_week"),
            ("dayname", "day_name"),
            ("isweekday", "is_weekday"),
        ],
    )


def stg_region(dimregion: DataFrame) -> DataFrame:
    """Regions under model names."""
    return _rename(
        dimregion,
        [
            ("regionkey", "region_id"),
            ("countrycode", "country_code"),
            ("countryname", "country_name"),
            ("regionname", "region_name"),
            ("cityname", "city_name"),
        ],
    )


def stg_customer(dimcustomer: DataFrame) -> DataFrame:
    """Customers under model names; the region key keeps the name region_key."""
    return _rename(
        dimcustomer,
        [
            ("customerkey", "customer_id"),
            ("customercode", "customer_code"),
            ("customername", "customer_name"),
            ("customertype", "customer_type"),
            ("customersegment", "customer_segment"),
            ("regionkey", "region_key"),
            ("channel", "channel"),
            ("isactive", "is_active"),
        ],
    )


def stg_product(dimproduct: DataFrame) -> DataFrame:
    """Products under model names."""
    return _rename(
        dimproduct,
        [
            ("productkey", "product_id"),
            ("productcode", "product_code"),
            ("productname", "product_name"),
            ("brand", "brand"),
            ("category", "category"),
            ("subcategory", "subcategory"),
            ("uom", "uom"),
            ("isactive", "is_active"),
        ],
    )


def stg_warehouse(dimwarehouse: DataFrame) -> DataFrame:
    """Warehouses under model names."""
    return _rename(
        dimwarehouse,
        [
            ("warehousekey", "warehouse_id"),
            ("warehousecode", "warehouse_code"),
            ("warehousename", "warehouse_name"),
            ("regionkey", "region_id"),
            ("isactive", "is_active"),
        ],
    )


def stg_sales_rep(dimsalesrep: DataFrame) -> DataFrame:
    """Sales reps under model names."""
    return _rename(
        dimsalesrep,
        [
            ("salesrepkey", "sales_rep_id"),
            ("employeecode", "employee_code"),
            ("fullname", "full_name"),
            ("regionkey", "region_id"),
            ("email", "email"),
            ("isactive", "is_active"),
        ],
    )


def stg_gl_account(dimglaccount: DataFrame) -> DataFrame:
    """Ledger accounts under model names."""
    return _rename(
        dimglaccount,
        [
            ("glaccountkey", "gl_account_id"),
            ("glaccountcode", "gl_account_code"),
            ("glaccountname", "gl_account_name"),
            ("statementtype", "statement_type"),
            ("category", "category"),
            ("subcategory", "subcategory"),
        ],
    )


def stg_sales(factsales: DataFrame) -> DataFrame:
    """Invoice lines under model names; the date key becomes order_date."""
    return factsales.select(
        _row_id(factsales, "salesid").alias("sales_id"),
        F.col("datekey").alias("order_date"),
        F.col("customerkey").alias("customer_id"),
        F.col("productkey").alias("product_id"),
        F.col("regionkey").alias("region_id"),
        F.col("salesrepkey").alias("salesrep_id"),
        F.col("warehousekey").alias("warehouse_id"),
        F.col("invoicenumber").alias("invoice_number"),
        F.col("invoicelineno").alias("invoice_line_number"),
        F.col("quantity"),
        F.col("listprice").alias("list_price"),
        F.col("discountamount").alias("discount_amount"),
        F.col("netsales").alias("net_sales"),
        F.col("cogs"),
        F.col("grossmargin").alias("gross_margin"),
        F.col("currency"),
    )


def stg_sales_target(factsalestarget: DataFrame) -> DataFrame:
    """Sales targets under model names."""
    return factsalestarget.select(
        _row_id(factsalestarget, "salestargetid").alias("sales_target_id"),
        F.col("datekey").alias("date_id"),
        F.col("regionkey").alias("region_id"),
        F.col("salesrepkey").alias("sales_rep_id"),
        F.col("productkey").alias("product_id"),
        F.col("targetrevenue").alias("target_revenue"),
        F.col("targetquantity").alias("target_quantity"),
    )


def stg_orders(factorders: DataFrame) -> DataFrame:
    """Order lines under model names; order_id identifies a line."""
    return factorders.select(
        _row_id(factorders, "orderid").alias("order_id"),
        F.col("ordernumber").alias("order_number"),
        F.col("orderlineno").alias("order_line_number"),
        F.col("orderdatekey").alias("order_date_id"),
        F.col("customerkey").alias("customer_id"),
        F.col("productkey").alias("product_id"),
        F.col("regionkey").alias("region_id"),
        F.col("warehousekey").alias("warehouse_id"),
        F.col("orderedqty").alias("ordered_qty"),
        F.col("requesteddeliverydate").alias("requested_delivery_date"),
        F.col("promiseddeliverydate").alias("promised_delivery_date"),
        F.col("actualshipdate").alias("actual_ship_date"),
        F.col("shippedqty").alias("shipped_qty"),
        F.col("cancelledqty").alias("cancelled_qty"),
        F.col("isontime").alias("is_on_time"),
        F.col("isinfull").alias("is_in_full"),
    )


def stg_inventory(factinventory: DataFrame) -> DataFrame:
    """Conformed stock snapshots under model names."""
    return factinventory.select(
        _row_id(factinventory, "inventoryid").alias("inventory_id"),
        F.col("datekey").alias("date_id"),
        F.col("productkey").alias("product_id"),
        F.col("warehousekey").alias("warehouse_id"),
        F.col("openingqty").alias("opening_qty"),
        F.col("inboundqty").alias("inbound_qty"),
        F.col("outboundqty").alias("outbound_qty"),
        F.col("closingqty").alias("closing_qty"),
        F.col("inventoryvalue").alias("inventory_value"),
        F.col("averageagedays").alias("average_age_days"),
        F.col("provisionamount").alias("provision_amount"),
    )


def stg_production(factproduction: DataFrame) -> DataFrame:
    """Production records under model names."""
    return factproduction.select(
        _row_id(factproduction, "productionid").alias("production_id"),
        F.col("datekey").alias("date_id"),
        F.col("productkey").alias("product_id"),
        F.col("warehousekey").alias("warehouse_id"),
        F.col("producedqty").alias("produced_qty"),
        F.col("scrapqty").alias("scrap_qty"),
        F.col("machinehours").alias("machine_hours"),
        F.col("downtimehours").alias("downtime_hours"),
    )


def _stg_ledger(postings: DataFrame, own_id: str, id_name: str, amount: str, amount_name: str) -> DataFrame:
    """Ledger postings with an integer region; postings without a region are dropped."""
    return postings.where(F.col("regionkey").isNotNull()).select(
        _row_id(postings, own_id).alias(id_name),
        F.col("datekey").alias("date_id"),
        F.col("glaccountkey").alias("gl_account_id"),
        F.col("regionkey").alias("region_id"),
        F.col(amount).alias(amount_name),
        F.col("currency"),
    )


def stg_finance_pl(factfinancepl: DataFrame) -> DataFrame:
    """Conformed profit-and-loss postings (region keys already repaired), regional ones only."""
    return _stg_ledger(factfinancepl, "financeplid", "finance_pl_id", "amount", "amount")


def stg_finance_bs(factfinancebs: DataFrame) -> DataFrame:
    """Conformed balance-sheet postings, regional ones only."""
    return _stg_ledger(factfinancebs, "financebsid", "finance_bs_id", "balanceamount", "balance_amount")


def stg_finance_cf(factfinancecf: DataFrame) -> DataFrame:
    """Conformed cash-flow postings, regional ones only."""
    return _stg_ledger(factfinancecf, "financecfid", "finance_cf_id", "cashflowamount", "cash_flow_amount")
