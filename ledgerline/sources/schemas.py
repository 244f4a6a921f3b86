"""Declared schemas of the star schema.

``DROP`` is the shape in which a daily drop arrives: dimensions carry their
key, facts carry no id (the load assigns one), ledger region keys are text
and stock figures are binary floats. ``LOADED`` is the declared shape after
the load: every fact has its surrogate id first and every figure its
declared decimal type. ``RULES`` lists the declared constraints that the
quality audit enforces.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DIMENSIONS = (
    "dimregion",
    "dimglaccount",
    "dimwarehouse",
    "dimsalesrep",
    "dimcustomer",
    "dimproduct",
)
FACTS = (
    "factsales",
    "factorders",
    "factinventory",
    "factproduction",
    "factsalestarget",
    "factfinancepl",
    "factfinancebs",
    "factfinancecf",
)
TABLES = DIMENSIONS + FACTS
#: Facts behind the balance sheet and the cash-flow statement.
STATEMENTS = ("factfinancebs", "factfinancecf")

_DROP_DDL = {
    "dimregion": "regionkey bigint, countrycode string, countryname string, regionname string, cityname string",
    "dimglaccount": "glaccountkey bigint, glaccountcode string, glaccountname string, statementtype string, "
    "category string, subcategory string",
    "dimwarehouse": "warehousekey bigint, warehousecode string, warehousename string, regionkey bigint, isactive boolean",
    "dimsalesrep": "salesrepkey bigint, employeecode string, fullname string, regionkey bigint, email string, "
    "isactive boolean",
    "dimcustomer": "customerkey bigint, customercode string, customername string, customertype string, "
    "customersegment string, regionkey bigint, channel string, isactive boolean",
    "dimproduct": "productkey bigint, productcode string, productname string, brand string, category string, "
    "subcategory string, uom string, isactive boolean",
    "factsales": "datekey int, customerkey bigint, productkey bigint, regionkey bigint, salesrepkey bigint, "
    "warehousekey bigint, invoicenumber string, invoicelineno int, quantity decimal(18,2), "
    "listprice decimal(18,4), discountamount decimal(18,2), netsales decimal(18,2), cogs decimal(18,2), "
    "grossmargin decimal(18,2), currency string",
    "factorders": "ordernumber string, orderlineno int, orderdatekey int, customerkey bigint, productkey bigint, "
    "regionkey bigint, warehousekey bigint, orderedqty decimal(18,2), requesteddeliverydate date, "
    "promiseddeliverydate date, actualshipdate date, shippedqty decimal(18,2), cancelledqty decimal(18,2), "
    "isontime boolean, isinfull boolean",
    "factinventory": "datekey int, productkey bigint, warehousekey bigint, openingqty double, inboundqty double, "
    "outboundqty double, closingqty double, inventoryvalue double, averageagedays double, "
    "provisionamount double",
    "factproduction": "datekey int, productkey bigint, warehousekey bigint, producedqty decimal(18,2), "
    "scrapqty decimal(18,2), machinehours decimal(18,2), downtimehours decimal(18,2)",
    "factsalestarget": "datekey int, regionkey bigint, salesrepkey bigint, productkey bigint, "
    "targetrevenue decimal(18,2), targetquantity decimal(18,2)",
    "factfinancepl": "datekey int, glaccountkey bigint, regionkey string, amount decimal(18,2), currency string",
    "factfinancebs": "datekey int, glaccountkey bigint, regionkey string, balanceamount decimal(18,2), currency string",
    "factfinancecf": "datekey int, glaccountkey bigint, regionkey string, cashflowamount decimal(18,2), currency string",
}

# Surrogate id column of each fact and the declared types after the load.
FACT_IDS = {
    "factsales": "salesid",
    "factorders": "orderid",
    "factinventory": "inventoryid",
    "factproduction": "productionid",
    "factsalestarget": "salestargetid",
    "factfinancepl": "financeplid",
    "factfinancebs": "financebsid",
    "factfinancecf": "financecfid",
}

_LOADED_OVERRIDES = {
    "factinventory": "datekey int, productkey bigint, warehousekey bigint, openingqty decimal(18,2), "
    "inboundqty decimal(18,2), outboundqty decimal(18,2), closingqty decimal(18,2), "
    "inventoryvalue decimal(18,2), averageagedays decimal(10,2), provisionamount decimal(18,2)",
    "factfinancepl": "datekey int, glaccountkey bigint, regionkey bigint, amount decimal(18,2), currency string",
    "factfinancebs": "datekey int, glaccountkey bigint, regionkey bigint, balanceamount decimal(18,2), currency string",
    "factfinancecf": "datekey int, glaccountkey bigint, regionkey bigint, cashflowamount decimal(18,2), currency string",
}

# Natural keys of the fact drops, used to number rows reproducibly.
FACT_ORDER = {
    "factsales": ("datekey", "invoicenumber", "invoicelineno", "customerkey", "productkey"),
    "factorders": ("orderdatekey", "ordernumber", "orderlineno", "customerkey", "productkey"),
    "factinventory": ("datekey", "productkey", "warehousekey"),
    "factproduction": ("datekey", "productkey", "warehousekey"),
    "factsalestarget": ("datekey", "regionkey", "salesrepkey", "productkey"),
    "factfinancepl": ("datekey", "glaccountkey", "regionkey"),
    "factfinancebs": ("datekey", "glaccountkey", "regionkey"),
    "factfinancecf": ("datekey", "glaccountkey", "regionkey"),
}

# Defaults the declared tables give to omitted columns.
DEFAULTS = {"currency": "EUR", "isactive": True}


def drop_schema(table: str) -> StructType:
    """Schema of a table as a daily drop delivers it."""
    return StructType.fromDDL(_DROP_DDL[table])


def loaded_schema(table: str) -> StructType:
    """Declared schema after the load, fact id first."""
    body = StructType.fromDDL(_LOADED_OVERRIDES.get(table, _DROP_DDL[table]))
    if table in FACT_IDS:
        return StructType(StructType.fromDDL(f"{FACT_IDS[table]} bigint").fields + body.fields)
    return body


# Declared constraints: primary key, required columns, text limits and
# numeric precision of each table.
PRIMARY_KEYS = {t: _DROP_DDL[t].split()[0] for t in DIMENSIONS}

NOT_NULL = {
    "dimregion": ("regionkey", "countrycode", "countryname"),
    "dimglaccount": ("glaccountkey", "glaccountcode", "glaccountname", "statementtype"),
    "dimwarehouse": ("warehousekey", "warehousecode", "warehousename"),
    "dimsalesrep": ("salesrepkey", "employeecode", "fullname"),
    "dimcustomer": ("customerkey", "customercode", "customername"),
    "dimproduct": ("productkey", "productcode", "productname"),
    "factsales": ("datekey", "customerkey", "productkey", "invoicenumber", "invoicelineno", "quantity"),
    "factorders": ("ordernumber", "orderlineno", "orderdatekey", "customerkey", "productkey", "orderedqty"),
    "factinventory": ("datekey", "productkey", "warehousekey"),
    "factproduction": ("datekey", "productkey"),
    "factsalestarget": ("datekey",),
    "factfinancepl": ("datekey", "glaccountkey", "amount"),
    "factfinancebs": ("datekey", "glaccountkey", "balanceamount"),
    "factfinancecf": ("datekey", "glaccountkey", "cashflowamount"),
}

# Maximum text length in characters; text columns not listed allow 100.
_TEXT_LIMITS = {
    "countrycode": 5,
    "statementtype": 10,
    "currency": 10,
    "uom": 20,
    "customercode": 50,
    "productcode": 50,
    "warehousecode": 50,
    "employeecode": 50,
    "glaccountcode": 50,
    "invoicenumber": 50,
    "ordernumber": 50,
    "customertype": 50,
    "customersegment": 50,
    "channel": 50,
    "customername": 200,
    "productname": 200,
    "warehousename": 200,
    "fullname": 200,
    "glaccountname": 200,
    "email": 200,
}
DEFAULT_TEXT_LIMIT = 100


def text_limit(column: str) -> int:
    """Declared maximum length in characters of a text column."""
    return _TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


# Declared (precision, scale) of every numeric column that must fit.
def numeric_limits(table: str) -> dict[str, tuple[int, int]]:
    """Declared (precision, scale) of every decimal column of a loaded table."""
    out: dict[str, tuple[int, int]] = {}
    for f in loaded_schema(table).fields:
        t = f.dataType.simpleString()
        if t.startswith("decimal("):
            p, s = t[len("decimal(") : -1].split(",")
            out[f.name] = (int(p), int(s))
    return out


# Fact-to-dimension and dimension-to-region relationships:
# (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("factsales", "customerkey", "dimcustomer", "customerkey"),
    ("factsales", "productkey", "dimproduct", "productkey"),
    ("factsales", "regionkey", "dimregion", "regionkey"),
    ("factsales", "salesrepkey", "dimsalesrep", "salesrepkey"),
    ("factsales", "warehousekey", "dimwarehouse", "warehousekey"),
    ("factsales", "datekey", "calendar", "datekey"),
    ("factorders", "customerkey", "dimcustomer", "customerkey"),
    ("factorders", "productkey", "dimproduct", "productkey"),
    ("factorders", "regionkey", "dimregion", "regionkey"),
    ("factorders", "warehousekey", "dimwarehouse", "warehousekey"),
    ("factorders", "orderdatekey", "calendar", "datekey"),
    ("factinventory", "productkey", "dimproduct", "productkey"),
    ("factinventory", "warehousekey", "dimwarehouse", "warehousekey"),
    ("factinventory", "datekey", "calendar", "datekey"),
    ("factproduction", "productkey", "dimproduct", "productkey"),
    ("factproduction", "warehousekey", "dimwarehouse", "warehousekey"),
    ("factproduction", "datekey", "calendar", "datekey"),
    ("factsalestarget", "regionkey", "dimregion", "regionkey"),
    ("factsalestarget", "salesrepkey", "dimsalesrep", "salesrepkey"),
    ("factsalestarget", "productkey", "dimproduct", "productkey"),
    ("factsalestarget", "datekey", "calendar", "datekey"),
    ("factfinancepl", "glaccountkey", "dimglaccount", "glaccountkey"),
    ("factfinancepl", "regionkey", "dimregion", "regionkey"),
    ("factfinancepl", "datekey", "calendar", "datekey"),
    ("factfinancebs", "glaccountkey", "dimglaccount", "glaccountkey"),
    ("factfinancebs", "regionkey", "dimregion", "regionkey"),
    ("factfinancebs", "datekey", "calendar", "datekey"),
    ("factfinancecf", "glaccountkey", "dimglaccount", "glaccountkey"),
    ("factfinancecf", "regionkey", "dimregion", "regionkey"),
    ("factfinancecf", "datekey", "calendar", "datekey"),
    ("dimcustomer", "regionkey", "dimregion", "regionkey"),
    ("dimwarehouse", "regionkey", "dimregion", "regionkey"),
    ("dimsalesrep", "regionkey", "dimregion", "regionkey"),
)
