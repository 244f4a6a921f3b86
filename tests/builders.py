"""Small drop tables built row by row for rule tests.

Every row here is made up for the tests; names, codes and amounts mean
nothing outside them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.star import Star
from ledgerline.sources.schemas import TABLES, drop_schema

D = Decimal


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A drop table from dicts; omitted columns are NULL."""
    schema = drop_schema(name)
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


DEFAULT_DIMS = {
    "dimregion": [
        {"regionkey": 1, "countrycode": "AA", "countryname": "Alpha", "regionname": "Europe", "cityname": "One"},
        {"regionkey": 2, "countrycode": "BB", "countryname": "Beta", "regionname": "Europe", "cityname": "Two"},
    ],
    "dimglaccount": [
        {"glaccountkey": 1, "glaccountcode": "4000", "glaccountname": "Sales", "statementtype": "PL",
         "category": "Revenue", "subcategory": "Sales"},
        {"glaccountkey": 2, "glaccountcode": "5000", "glaccountname": "Goods", "statementtype": "PL",
         "category": "COGS", "subcategory": "COGS"},
        {"glaccountkey": 3, "glaccountcode": "6000", "glaccountname": "Costs", "statementtype": "PL",
         "category": "OPEX", "subcategory": "rent"},
    ],
    "dimwarehouse": [
        {"warehousekey": 1, "warehousecode": "W1", "warehousename": "North", "regionkey": 1, "isactive": True},
    ],
    "dimsalesrep": [
        {"salesrepkey": 1, "employeecode": "E1", "fullname": "Ann Example", "regionkey": 1,
         "email": "ann@example.com", "isactive": True},
    ],
    "dimcustomer": [
        {"customerkey": 1, "customercode": "C1", "customername": "Shop", "customertype": "Retail",
         "customersegment": "Gold", "regionkey": 2, "channel": "B2B", "isactive": True},
    ],
    "dimproduct": [
        {"productkey": 1, "productcode": "P1", "productname": "Thing", "brand": "Make", "category": "Goods",
         "subcategory": "Small", "uom": "PCS", "isactive": True},
    ],
}


def star(spark: SparkSession, **tables: list[dict]) -> Star:
    """A star over the given rows; dimensions default to a tiny fixed set, facts to empty."""
    frames = {}
    for name in TABLES:
        rows = tables.get(name, DEFAULT_DIMS.get(name, []))
        frames[name] = table(spark, name, rows)
    return Star(spark, frames, dt.date(2023, 1, 1), dt.date(2025, 12, 31))
