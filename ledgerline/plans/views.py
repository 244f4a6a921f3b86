"""Reporting views over the base tables, with inner joins to the dimensions.

Unlike the marts these read the base facts directly, so a line with a
missing product, region or date drops out, and the ledger view keeps
postings that have no region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_from_key
from ledgerline.plans.star import Star

M28 = "decimal(28,2)"


def _dim(df: DataFrame, key: str, alias: str, cols: list[str]) -> DataFrame:
    return df.select(F.col(key).alias(alias), *cols)


def _dated(facts: DataFrame) -> DataFrame:
    """Rows with a valid date key, with its date and period; no calendar limits the dates."""
    return facts.withColumn("fulldate", date_from_key("datekey")).where(F.col("fulldate").isNotNull()).withColumns({
        "year": F.year("fulldate"), "month": F.month("fulldate"), "monthname": F.date_format("fulldate", "MMMM")})


def vw_sales_daily(star: Star) -> DataFrame:
    """Daily invoice revenue, margin and quantity by coarse region, country and category."""
    # Lines are summed per day, product and region before the joins, so the
    # (growing) product dimension meets one row per day and product.
    f = (
        star.raw("factsales")
        .groupBy("datekey", "productkey", "regionkey")
        .agg(F.sum("netsales").alias("netsales"), F.sum("grossmargin").alias("grossmargin"),
             F.sum("quantity").alias("quantity"))
    )
    prod = _dim(star.products, "productkey", "_pk", ["category", "subcategory"])
    reg = _dim(star.regions, "regionkey", "_rk", ["regionname", "countryname"])
    j = (
        _dated(f).join(prod, f["productkey"] == prod["_pk"])
        .join(reg, f["regionkey"] == reg["_rk"])
    )
    keys = ["fulldate", "year", "month", "monthname", "regionname", "countryname", "category", "subcategory"]
    return j.groupBy(*keys).agg(
        F.sum("netsales").cast(M28).alias("revenue"),
        F.sum("grossmargin").cast(M28).alias("gross_margin"),
        F.sum("quantity").cast(M28).alias("quantity"),
    )


def vw_finance_pl_monthly(star: Star) -> DataFrame:
    """Monthly ledger amounts by coarse region and account; postings without a region are kept."""
    f = star.ledger.select("datekey", "glaccountkey", "regionkey", "amount")
    acc = _dim(star.accounts, "glaccountkey", "_gk", ["glaccountcode", "glaccountname"])
    reg = _dim(star.regions, "regionkey", "_rk", ["regionname"])
    j = (
        _dated(f).join(acc, f["glaccountkey"] == acc["_gk"])
        .join(reg, f["regionkey"] == reg["_rk"], "left")
    )
    keys = ["year", "month", "monthname", "regionname", "glaccountcode", "glaccountname"]
    return j.groupBy(*keys).agg(F.sum("amount").cast(M28).alias("amount"))


def vw_inventory_monthend(star: Star) -> DataFrame:
    """Stock snapshots with period, warehouse, product category and name; no aggregation."""
    f = star.inventory
    wh = _dim(star.warehouses, "warehousekey", "_wk", ["warehousename"])
    prod = _dim(star.products, "productkey", "_pk", ["category", "productname"])
    j = (
        _dated(f).join(wh, f["warehousekey"] == wh["_wk"])
        .join(prod, f["productkey"] == prod["_pk"])
    )
    return j.select(
        "year", "month", "monthname", "warehousename", "category", "productname",
        "closingqty", "inventoryvalue", "averageagedays", "provisionamount",
    )
