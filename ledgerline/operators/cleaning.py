"""Cleaning and deduplication of the shared dimensions.

Cleaning rewrites spelling column by column; deduplication keeps the lowest
key per natural key. Both are idempotent, so rerunning the nightly cleaning
changes nothing.

Deduplication ranks the rows of each natural key and keeps the first. Spark
cuts each task's rows to its own first ones before the shuffle, so a natural
key repeated by a large share of the rows costs little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import title_case, upper_trim


def _rewrite(df: DataFrame, upper: tuple[str, ...], title: tuple[str, ...], active: bool) -> DataFrame:
    changes: dict[str, Column] = {c: upper_trim(c) for c in upper}
    changes.update({c: title_case(c) for c in title})
    if active:
        changes["isactive"] = F.coalesce(F.col("isactive"), F.lit(True))
    return df.withColumns(changes)


def clean_date(dimdate: DataFrame) -> DataFrame:
    """Month and day names in title case."""
    return _rewrite(dimdate, (), ("monthname", "dayname"), False)


def clean_customer(dimcustomer: DataFrame) -> DataFrame:
    """Codes and channel upper-case; name, type and segment title case; NULL active flag true."""
    return _rewrite(
        dimcustomer,
        ("customercode", "channel"),
        ("customername", "customertype", "customersegment"),
        True,
    )


def clean_product(dimproduct: DataFrame) -> DataFrame:
    """Code and unit upper-case; name, brand, category, subcategory title case; NULL active flag true."""
    return _rewrite(
        dimproduct,
        ("productcode", "uom"),
        ("productname", "brand", "category", "subcategory"),
        True,
    )


def clean_region(dimregion: DataFrame) -> DataFrame:
    """Country code upper-case; country, region and city title case."""
    return _rewrite(dimregion, ("countrycode",), ("countryname", "regionname", "cityname"), False)


def clean_gl_account(dimglaccount: DataFrame) -> DataFrame:
    """Statement type upper-case; category and subcategory title case (COGS becomes Cogs)."""
    return _rewrite(dimglaccount, ("statementtype",), ("category", "subcategory"), False)


def _keep_lowest_key(df: DataFrame, key: str, natural: list[Column], required: Column) -> DataFrame:
    """Keep the lowest ``key`` per natural key; rows where ``required`` is NULL match nothing and are kept."""
    same = Window.partitionBy(*natural, F.when(required.isNull(), F.col(key))).orderBy(F.col(key).asc_nulls_last())
    return df.withColumn("_place", F.rank().over(same)).where("_place = 1").drop("_place")


def dedup_customer(clean: DataFrame) -> DataFrame:
    """One customer per (cleaned) code: the lowest key wins."""
    return _keep_lowest_key(clean, "customerkey", [F.col("customercode")], F.col("customercode"))


def dedup_product(clean: DataFrame) -> DataFrame:
    """One product per (cleaned) code: the lowest key wins."""
    return _keep_lowest_key(clean, "productkey", [F.col("productcode")], F.col("productcode"))


def dedup_region(clean: DataFrame) -> DataFrame:
    """One region per country code, region and city; NULL equals '' for the two names."""
    return _keep_lowest_key(
        clean,
        "regionkey",
        [
            F.col("countrycode"),
            F.coalesce(F.col("regionname"), F.lit("")),
            F.coalesce(F.col("cityname"), F.lit("")),
        ],
        F.col("countrycode"),
    )
