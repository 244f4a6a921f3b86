"""Enrichment: staged facts left-joined to their dimensions, grain kept.

Every join is a left equi-join of a fact key to a unique dimension key, so
the fact's row count never changes. Dimensions are projected to the
attributes used before the join; Spark broadcasts them when its size check
allows and falls back to a sort-merge join (with AQE skew splitting) when a
growing dimension such as customers or products is too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.star import Star


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attrs: Sequence[str | tuple[str, str]],
    prefix: str,
) -> DataFrame:
    """Left-join ``attrs`` of ``dim`` (unique on ``dim_key``) onto ``fact``.

    An attribute is a column name or a ``(source, alias)`` pair. A NULL or
    unmatched fact key gives NULL attributes.
    """
    key = f"_{prefix}_key"
    cols = [F.col(dim_key).alias(key)]
    for a in attrs:
        src, dst = (a, a) if isinstance(a, str) else a
        cols.append(F.col(src).alias(dst))
    lookup = dim.select(*cols)
    return fact.join(lookup, fact[fact_key] == lookup[key], "left").drop(key)


_DATE_YMQ = ("year", "quarter", "month", "month_name")
_DATE_FULL = ("full_date", "year", "quarter", "month", "month_name")
_GEO = ("country_name", "region_name", "city_name")
_GEO_CODE = ("country_code", *_GEO)
_PROD = ("product_code", "product_name", "category", "subcategory")
_GL = ("gl_account_code", "gl_account_name", "statement_type", "category", "subcategory")


def _warehouse_region(star: Star, fact: DataFrame, geo: Sequence[str]) -> DataFrame:
    """Attach the geography of each row's warehouse."""
    wh_geo = left_lookup(
        star.stg_warehouse.select("warehouse_id", F.col("region_id").alias("_wh_region")),
        star.stg_region,
        "_wh_region",
        "region_id",
        geo,
        "whr",
    ).drop("_wh_region")
    return left_lookup(fact, wh_geo, "warehouse_id", "warehouse_id", geo, "whg")


def int_sales_order_lines(star: Star) -> DataFrame:
    """Invoice lines (invoice number and line dropped) with calendar, geography, warehouse and rep name."""
    f = star.stg_sales.drop("invoice_number", "invoice_line_number")
    f = left_lookup(f, star.stg_date, "order_date", "date_id", _DATE_YMQ, "d")
    f = left_lookup(f, star.stg_region, "region_id", "region_id", _GEO_CODE, "r")
    f = left_lookup(f, star.stg_warehouse, "warehouse_id", "warehouse_id", ["warehouse_name"], "w")
    return left_lookup(f, star.stg_sales_rep, "salesrep_id", "sales_rep_id", ["full_name"], "s")


def int_orders_lines(star: Star) -> DataFrame:
    """Order lines with calendar, customer, product, warehouse and the order's own geography."""
    f = star.stg_orders
    f = left_lookup(f, star.stg_date, "order_date_id", "date_id", _DATE_FULL, "d")
    f = left_lookup(f, star.stg_customer, "customer_id", "customer_id",
                    ["customer_code", "customer_name", "customer_type"], "c")
    f = left_lookup(f, star.stg_product, "product_id", "product_id", _PROD, "p")
    f = left_lookup(f, star.stg_warehouse, "warehouse_id", "warehouse_id",
                    ["warehouse_code", "warehouse_name"], "w")
    return left_lookup(f, star.stg_region, "region_id", "region_id", _GEO_CODE, "r")


def int_inventory_snapshot(star: Star) -> DataFrame:
    """Stock snapshots with calendar, warehouse name and the warehouse's geography; no region id."""
    f = star.stg_inventory
    f = left_lookup(f, star.stg_date, "date_id", "date_id", ("year", "month", "month_name"), "d")
    f = left_lookup(f, star.stg_warehouse, "warehouse_id", "warehouse_id", ["warehouse_name"], "w")
    return _warehouse_region(star, f, _GEO)


def int_production_lines(star: Star) -> DataFrame:
    """Production records with calendar, product, warehouse and the warehouse's geography."""
    f = star.stg_production
    f = left_lookup(f, star.stg_date, "date_id", "date_id", _DATE_FULL, "d")
    f = left_lookup(f, star.stg_product, "product_id", "product_id", _PROD, "p")
    f = left_lookup(f, star.stg_warehouse, "warehouse_id", "warehouse_id",
                    ["warehouse_code", "warehouse_name"], "w")
    return _warehouse_region(star, f, _GEO_CODE)


def int_sales_target(star: Star) -> DataFrame:
    """Targets with calendar, geography, rep (code, name, email) and product attributes."""
    f = star.stg_sales_target
    f = left_lookup(f, star.stg_date, "date_id", "date_id", _DATE_FULL, "d")
    f = left_lookup(f, star.stg_region, "region_id", "region_id", _GEO_CODE, "r")
    f = left_lookup(f, star.stg_sales_rep, "sales_rep_id", "sales_rep_id",
                    ["employee_code", "full_name", ("email", "sales_rep_email")], "s")
    return left_lookup(f, star.stg_product, "product_id", "product_id", _PROD, "p")


def int_finance_pl_lines(star: Star) -> DataFrame:
    """Regional ledger postings with calendar, geography and cleaned account attributes."""
    f = star.stg_finance_pl
    f = left_lookup(f, star.stg_date, "date_id", "date_id", _DATE_YMQ, "d")
    f = left_lookup(f, star.stg_region, "region_id", "region_id", _GEO, "r")
    return left_lookup(f, star.stg_gl_account, "gl_account_id", "gl_account_id", _GL, "g")


def _ledger_lines(star: Star, staged: DataFrame) -> DataFrame:
    f = left_lookup(staged, star.stg_date, "date_id", "date_id", _DATE_FULL, "d")
    f = left_lookup(f, star.stg_gl_account, "gl_account_id", "gl_account_id", _GL, "g")
    return left_lookup(f, star.stg_region, "region_id", "region_id", _GEO_CODE, "r")


def int_finance_bs_lines(star: Star) -> DataFrame:
    """Balance-sheet postings with calendar, account and geography."""
    return _ledger_lines(star, star.stg_finance_bs)


def int_finance_cf_lines(star: Star) -> DataFrame:
    """Cash-flow postings with calendar, account and geography."""
    return _ledger_lines(star, star.stg_finance_cf)
