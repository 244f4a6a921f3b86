"""The star schema as the models see it: cleaned dimensions and staged facts.

``Star`` wires a set of base tables (a raw drop or loaded tables) to the
cleaning, conforming and staging operators. Every property is lazy and
built once per instance, so the branches of one job share their scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.dates import CALENDAR_END, CALENDAR_START, calendar_dimension
from ledgerline.operators import cleaning
from ledgerline.operators.derive import conform_schema
from ledgerline.plans import staging
from ledgerline.sources.tables import Drop


class Star:
    """Cleaned dimensions, conformed facts and staging models over one set of base tables."""
    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame] | Drop,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
    ):
        self.spark = spark
        self.tables = tables
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_drop(cls, spark: SparkSession, root: str, **kw) -> Star:
        """Models over a daily drop stored as Parquet under ``root``."""
        return cls(spark, Drop(spark, root), **kw)

    def raw(self, table: str) -> DataFrame:
        return self.tables[table]

    # Dimensions -----------------------------------------------------------

    @cached_property
    def dimdate(self) -> DataFrame:
        return cleaning.clean_date(calendar_dimension(self.spark, self.calendar_start, self.calendar_end))

    @cached_property
    def regions(self) -> DataFrame:
        """Regions after cleaning and deduplication."""
        return cleaning.dedup_region(cleaning.clean_region(self.raw("dimregion")))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.dedup_customer(cleaning.clean_customer(self.raw("dimcustomer")))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.dedup_product(cleaning.clean_product(self.raw("dimproduct")))

    @cached_property
    def accounts(self) -> DataFrame:
        return cleaning.clean_gl_account(self.raw("dimglaccount"))

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.raw("dimwarehouse")

    @cached_property
    def reps(self) -> DataFrame:
        return self.raw("dimsalesrep")

    # Conformed facts ------------------------------------------------------

    def fact(self, table: str) -> DataFrame:
        """A fact cast to its declared types (ids kept when present)."""
        return conform_schema(self.raw(table), table)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.fact("factinventory")

    @cached_property
    def ledger(self) -> DataFrame:
        """Every ledger posting with its region key repaired to an integer."""
        return self.fact("factfinancepl")

    # Staging ---------------------------------------------------------------

    @cached_property
    def stg_date(self) -> DataFrame:
        return staging.stg_date(self.dimdate)

    @cached_property
    def stg_region(self) -> DataFrame:
        return staging.stg_region(self.regions)

    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.customers)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.products)

    @cached_property
    def stg_warehouse(self) -> DataFrame:
        return staging.stg_warehouse(self.warehouses)

    @cached_property
    def stg_sales_rep(self) -> DataFrame:
        return staging.stg_sales_rep(self.reps)

    @cached_property
    def stg_gl_account(self) -> DataFrame:
        return staging.stg_gl_account(self.accounts)

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stg_sales(self.raw("factsales"))

    @cached_property
    def stg_sales_target(self) -> DataFrame:
        return staging.stg_sales_target(self.raw("factsalestarget"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("factorders"))

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stg_inventory(self.inventory)

    @cached_property
    def stg_production(self) -> DataFrame:
        return staging.stg_production(self.raw("factproduction"))

    @cached_property
    def stg_finance_pl(self) -> DataFrame:
        return staging.stg_finance_pl(self.ledger)

    @cached_property
    def stg_finance_bs(self) -> DataFrame:
        return staging.stg_finance_bs(self.fact("factfinancebs"))

    @cached_property
    def stg_finance_cf(self) -> DataFrame:
        return staging.stg_finance_cf(self.fact("factfinancecf"))
