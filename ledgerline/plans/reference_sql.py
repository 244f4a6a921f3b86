"""Reference SQL for the named jobs, in DuckDB's dialect.

Each constant states in plain SQL what one job returns, over the drop's
tables registered as views under their own names. The tests run these in
DuckDB and compare the rows with the Spark job's. Shared pieces (cleaned
dimensions, the calendar, the repaired ledger) are built once below and
reused, so every query reads as the business rule it checks.
"""

from __future__ import annotations


def _title(x: str) -> str:
    # ß upper-cases to SS in Spark and Python and to the capital sharp s here;
    # a word's first letter is kept when it would not stay one letter, so ß stays.
    return (
        f"array_to_string(list_transform(regexp_extract_all(trim({x}), '[\\pL\\pN]+|[^\\pL\\pN]+'), "
        f"lambda p: CASE WHEN regexp_matches(p, '^[\\pL\\pN]') THEN "
        f"(CASE WHEN p[1] = 'ß' THEN p[1] ELSE upper(p[1]) END) || lower(p[2:]) ELSE p END), '')"
    )


def _upper(x: str) -> str:
    return f"upper(trim({x}))"


def _month(key: str) -> str:
    return f"CAST(date_trunc('month', strptime(CAST({key} AS VARCHAR), '%Y%m%d')) AS DATE)"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def _ratio0(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


CAL = """cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2039-12-31', INTERVAL 1 DAY) AS t(d))"""

CUST_CLEAN = f"""cust_clean AS (
  SELECT customerkey, {_upper('customercode')} AS customercode, {_title('customername')} AS customername,
         {_title('customertype')} AS customertype, {_title('customersegment')} AS customersegment, regionkey,
         {_upper('channel')} AS channel, coalesce(isactive, true) AS isactive
  FROM dimcustomer)"""

PROD_CLEAN = f"""prod_clean AS (
  SELECT productkey, {_upper('productcode')} AS productcode, {_title('productname')} AS productname,
         {_title('brand')} AS brand, {_title('category')} AS category, {_title('subcategory')} AS subcategory,
         {_upper('uom')} AS uom, coalesce(isactive, true) AS isactive
  FROM dimproduct)"""

REG_CLEAN = f"""reg_clean AS (
  SELECT regionkey, {_upper('countrycode')} AS countrycode, {_title('countryname')} AS countryname,
         {_title('regionname')} AS regionname, {_title('cityname')} AS cityname
  FROM dimregion)"""

ACC = f"""acc AS (
  SELECT glaccountkey, glaccountcode, glaccountname, {_upper('statementtype')} AS statementtype,
         {_title('category')} AS category, {_title('subcategory')} AS subcategory
  FROM dimglaccount)"""

CUSTOMERS = CUST_CLEAN + """,
customers AS (
  SELECT * FROM cust_clean WHERE customercode IS NULL OR customerkey IN (
    SELECT min(customerkey) FROM cust_clean WHERE customercode IS NOT NULL GROUP BY customercode))"""

PRODUCTS = PROD_CLEAN + """,
products AS (
  SELECT * FROM prod_clean WHERE productcode IS NULL OR productkey IN (
    SELECT min(productkey) FROM prod_clean WHERE productcode IS NOT NULL GROUP BY productcode))"""

REGIONS = REG_CLEAN + """,
regions AS (
  SELECT * FROM reg_clean WHERE countrycode IS NULL OR regionkey IN (
    SELECT min(regionkey) FROM reg_clean WHERE countrycode IS NOT NULL
    GROUP BY countrycode, coalesce(regionname, ''), coalesce(cityname, '')))"""

LEDGER = """ledger AS (
  SELECT datekey, glaccountkey, CAST(TRY_CAST(trim(regionkey) AS DECIMAL(38,10)) AS BIGINT) AS regionkey,
         amount, currency
  FROM factfinancepl)"""

INV = """inv AS (
  SELECT datekey, productkey, warehousekey,
         CAST(round(openingqty, 2) AS DECIMAL(18,2)) AS openingqty, CAST(round(inboundqty, 2) AS DECIMAL(18,2)) AS inboundqty,
         CAST(round(outboundqty, 2) AS DECIMAL(18,2)) AS outboundqty, CAST(round(closingqty, 2) AS DECIMAL(18,2)) AS closingqty,
         CAST(round(inventoryvalue, 2) AS DECIMAL(18,2)) AS inventoryvalue,
         CAST(round(averageagedays, 2) AS DECIMAL(10,2)) AS averageagedays,
         CAST(round(provisionamount, 2) AS DECIMAL(18,2)) AS provisionamount
  FROM factinventory)"""

PL_LINES = f"""{CAL}, {REGIONS}, {ACC}, {LEDGER},
pl AS (
  SELECT l.datekey AS date_id, l.regionkey AS region_id, l.amount, c.year, c.month, c.month_name,
         r.countryname AS country_name, r.regionname AS region_name, r.cityname AS city_name,
         a.category, a.subcategory, {_month('l.datekey')} AS period_month
  FROM ledger l
  LEFT JOIN cal c ON c.date_id = l.datekey
  LEFT JOIN regions r ON r.regionkey = l.regionkey
  LEFT JOIN acc a ON a.glaccountkey = l.glaccountkey
  WHERE l.regionkey IS NOT NULL)"""

SNAPSHOTS = f"""{CAL}, {REGIONS}, {INV},
snap AS (
  SELECT i.*, c.year, c.month, w.warehousename AS warehouse_name, r.countryname AS country_name,
         r.regionname AS region_name, {_month('i.datekey')} AS period_month
  FROM inv i
  LEFT JOIN cal c ON c.date_id = i.datekey
  LEFT JOIN dimwarehouse w ON w.warehousekey = i.warehousekey
  LEFT JOIN regions r ON r.regionkey = w.regionkey)"""


def _pl(keys: str, operating: str) -> str:
    return f"""WITH {PL_LINES},
agg AS (
  SELECT {keys},
    sum(CASE WHEN category = 'Revenue' THEN amount ELSE 0 END) AS revenue_amount,
    sum(CASE WHEN category = 'Cogs' THEN amount ELSE 0 END) AS cogs_amount,
    sum(CASE WHEN category = 'Opex' THEN amount ELSE 0 END) AS opex_amount
  FROM pl GROUP BY {keys})
SELECT {keys}, revenue_amount, cogs_amount, opex_amount,
  revenue_amount + cogs_amount AS gross_profit_amount,
  {_ratio('revenue_amount + cogs_amount', 'revenue_amount')} AS gross_margin_pct,
  revenue_amount + cogs_amount + opex_amount AS {operating}_profit_amount,
  {_ratio('revenue_amount + cogs_amount + opex_amount', 'revenue_amount')} AS {operating}_margin_pct
FROM agg"""


FINANCE_PL_BY_PERIOD = _pl(
    "period_month, year, month, month_name, region_id, country_name, region_name, city_name", "operating"
)

FINANCE_MARGIN_SUMMARY = _pl("year, region_id, country_name, region_name, city_name", "net")

FINANCE_COST_BREAKDOWN = f"""WITH {PL_LINES},
costs AS (
  SELECT period_month, year, month, month_name, region_id, country_name, region_name, city_name,
         category AS cost_category, subcategory AS cost_subcategory, sum(amount) AS cost_amount
  FROM pl WHERE category IN ('Cogs', 'Opex') GROUP BY ALL),
rev AS (
  SELECT period_month, region_id, country_name, region_name, city_name, sum(amount) AS revenue_amount
  FROM pl WHERE category = 'Revenue' GROUP BY ALL)
SELECT c.*, r.revenue_amount, {_ratio('c.cost_amount', 'r.revenue_amount')} AS cost_pct_of_revenue
FROM costs c LEFT JOIN rev r
  ON c.period_month = r.period_month AND c.region_id = r.region_id AND c.country_name = r.country_name
 AND c.region_name = r.region_name AND c.city_name = r.city_name"""

SALES_DAILY_REVENUE = f"""WITH {CAL}, {REGIONS},
agg AS (
  SELECT c.date_id, c.full_date, c.year, c.month, c.month_name, r.regionkey AS region_id,
         r.countrycode AS country_code, r.countryname AS country_name, r.regionname AS region_name,
         r.cityname AS city_name,
         count(*) AS order_count, sum(o.orderedqty) AS ordered_qty, sum(o.shippedqty) AS shipped_qty,
         sum(o.cancelledqty) AS cancelled_qty,
         count(*) FILTER (WHERE o.isontime) AS on_time_orders,
         count(*) FILTER (WHERE o.isinfull) AS in_full_orders,
         count(*) FILTER (WHERE o.isontime AND o.isinfull) AS otif_orders
  FROM factorders o
  LEFT JOIN cal c ON c.date_id = o.orderdatekey
  LEFT JOIN regions r ON r.regionkey = o.regionkey
  GROUP BY ALL)
SELECT *, {_ratio0('on_time_orders', 'order_count')} AS on_time_rate,
  {_ratio0('in_full_orders', 'order_count')} AS in_full_rate, {_ratio0('otif_orders', 'order_count')} AS otif_rate
FROM agg"""

SALES_CUSTOMER_KPIS = f"""WITH {CAL}, {REGIONS}, {CUSTOMERS},
agg AS (
  SELECT cu.customerkey AS customer_id, cu.customercode AS customer_code, cu.customername AS customer_name,
         cu.isactive AS is_active, r.regionkey AS region_id, r.countrycode AS country_code,
         r.countryname AS country_name, r.regionname AS region_name, r.cityname AS city_name,
         c.year, c.month, c.month_name,
         count(*) AS order_count, sum(o.shippedqty) AS shipped_qty, sum(o.cancelledqty) AS cancelled_qty,
         sum(o.orderedqty) AS ordered,
         count(*) FILTER (WHERE o.isontime) AS on_time_orders,
         count(*) FILTER (WHERE o.isinfull) AS in_full_orders,
         count(*) FILTER (WHERE o.isontime AND o.isinfull) AS otif_orders
  FROM factorders o
  LEFT JOIN customers cu ON cu.customerkey = o.customerkey
  LEFT JOIN regions r ON r.regionkey = cu.regionkey
  LEFT JOIN cal c ON c.date_id = o.orderdatekey
  GROUP BY ALL)
SELECT customer_id, customer_code, customer_name, is_active, region_id, country_code, country_name,
  region_name, city_name, year, month, month_name, order_count, shipped_qty, cancelled_qty, on_time_orders,
  in_full_orders, otif_orders, {_ratio0('otif_orders', 'order_count')} AS otif_rate,
  {_ratio0('cancelled_qty', 'ordered')} AS cancel_rate
FROM agg"""

SALES_PRODUCT_PERFORMANCE = f"""WITH {CAL}, {REGIONS}, {PRODUCTS},
act AS (
  SELECT c.year, c.month, c.month_name, o.regionkey, o.productkey, sum(o.shippedqty) AS shipped_qty
  FROM factorders o LEFT JOIN cal c ON c.date_id = o.orderdatekey GROUP BY ALL),
tgt AS (
  SELECT c.year, c.month, t.regionkey, t.productkey, sum(t.targetrevenue) AS target_revenue,
         sum(t.targetquantity) AS target_quantity
  FROM factsalestarget t LEFT JOIN cal c ON c.date_id = t.datekey
  WHERE t.regionkey IS NOT NULL AND t.productkey IS NOT NULL GROUP BY ALL)
SELECT a.year, a.month, a.month_name, r.regionkey AS region_id, r.countrycode AS country_code,
  r.countryname AS country_name, r.regionname AS region_name, r.cityname AS city_name,
  p.productkey AS product_id, p.productcode AS product_code, p.productname AS product_name, p.category,
  p.subcategory, a.shipped_qty, coalesce(t.target_revenue, 0) AS target_revenue,
  coalesce(t.target_quantity, 0) AS target_quantity,
  CASE WHEN a.shipped_qty IS NULL THEN NULL ELSE {_ratio0('a.shipped_qty', 't.target_quantity')} END
    AS quantity_attainment_pct
FROM act a
LEFT JOIN tgt t ON a.year = t.year AND a.month = t.month AND a.regionkey = t.regionkey AND a.productkey = t.productkey
LEFT JOIN regions r ON r.regionkey = a.regionkey
LEFT JOIN products p ON p.productkey = a.productkey"""

OPS_FULFILLMENT_RATE = f"""WITH {CAL}, {REGIONS},
agg AS (
  SELECT {_month('o.orderdatekey')} AS period_month, c.year, c.month, o.regionkey AS region_id,
         r.countrycode AS country_code, r.countryname AS country_name, r.regionname AS region_name,
         w.warehousecode AS warehouse_code, w.warehousename AS warehouse_name,
         count(*) AS order_cnt, count(*) AS order_line_cnt, sum(o.orderedqty) AS ordered_qty,
         sum(o.shippedqty) AS shipped_qty, sum(o.cancelledqty) AS cancelled_qty,
         count(*) FILTER (WHERE o.isontime) AS on_time, count(*) FILTER (WHERE o.isinfull) AS in_full,
         count(*) FILTER (WHERE o.isontime AND o.isinfull) AS otif
  FROM factorders o
  LEFT JOIN cal c ON c.date_id = o.orderdatekey
  LEFT JOIN dimwarehouse w ON w.warehousekey = o.warehousekey
  LEFT JOIN regions r ON r.regionkey = o.regionkey
  GROUP BY ALL)
SELECT period_month, year, month, region_id, country_code, country_name, region_name, warehouse_code,
  warehouse_name, order_cnt, order_line_cnt, ordered_qty, shipped_qty, cancelled_qty,
  {_ratio('on_time', 'order_cnt')} AS on_time_rate, {_ratio('in_full', 'order_cnt')} AS in_full_rate,
  {_ratio('otif', 'order_cnt')} AS otif_rate, {_ratio('shipped_qty', 'ordered_qty')} AS ship_fill_rate,
  {_ratio('cancelled_qty', 'ordered_qty')} AS cancel_rate
FROM agg"""

INVENTORY_STOCK_AGE = f"""WITH {SNAPSHOTS}
SELECT period_month, year, month, country_name, region_name, warehousekey AS warehouse_id, warehouse_name,
  productkey AS product_id, sum(closingqty) AS ending_on_hand_qty, sum(inventoryvalue) AS ending_inventory_value,
  {_ratio('sum(averageagedays * closingqty)', 'sum(closingqty)')} AS avg_stock_age_days
FROM snap GROUP BY ALL"""

_TURNOVER_BODY = """stock AS (
  SELECT period_month, year, month, country_name, region_name,
         CAST(sum(inventoryvalue) AS DOUBLE) / count(inventoryvalue) AS avg_inventory_value
  FROM snap GROUP BY ALL),
led AS (
  SELECT period_month, country_name, region_name,
         sum(CASE WHEN category = 'Cogs' THEN amount ELSE 0 END) AS cogs
  FROM pl GROUP BY ALL),
turn AS (
  SELECT s.*, abs(l.cogs) AS cogs_amount,
         CASE WHEN s.avg_inventory_value <> 0 THEN CAST(abs(l.cogs) AS DOUBLE) / s.avg_inventory_value END
           AS inventory_turnover_ratio
  FROM stock s LEFT JOIN led l
    ON s.period_month = l.period_month AND s.country_name = l.country_name AND s.region_name = l.region_name),
turnover AS (
  SELECT *, CASE WHEN inventory_turnover_ratio <> 0 THEN 30.0 / inventory_turnover_ratio END AS days_on_hand_approx
  FROM turn)"""

INVENTORY_TURNOVER = f"""WITH {SNAPSHOTS}, {ACC}, {LEDGER},
pl AS (
  SELECT {_month('l.datekey')} AS period_month, r.countryname AS country_name, r.regionname AS region_name,
         a.category, l.amount
  FROM ledger l LEFT JOIN regions r ON r.regionkey = l.regionkey
  LEFT JOIN acc a ON a.glaccountkey = l.glaccountkey
  WHERE l.regionkey IS NOT NULL),
{_TURNOVER_BODY}
SELECT period_month, year, month, country_name, region_name, avg_inventory_value, cogs_amount,
  inventory_turnover_ratio, days_on_hand_approx
FROM turnover"""

VW_SALES_DAILY = f"""WITH {CAL}, {REGIONS}, {PRODUCTS}
SELECT c.full_date AS fulldate, c.year, c.month, c.month_name AS monthname, r.regionname, r.countryname,
  p.category, p.subcategory, sum(s.netsales) AS revenue, sum(s.grossmargin) AS gross_margin,
  sum(s.quantity) AS quantity
FROM factsales s
JOIN cal c ON c.date_id = s.datekey
JOIN products p ON p.productkey = s.productkey
JOIN regions r ON r.regionkey = s.regionkey
GROUP BY ALL"""

VW_FINANCE_PL_MONTHLY = f"""WITH {CAL}, {REGIONS}, {ACC}, {LEDGER}
SELECT c.year, c.month, c.month_name AS monthname, r.regionname, a.glaccountcode, a.glaccountname,
  sum(l.amount) AS amount
FROM ledger l
JOIN cal c ON c.date_id = l.datekey
JOIN acc a ON a.glaccountkey = l.glaccountkey
LEFT JOIN regions r ON r.regionkey = l.regionkey
GROUP BY ALL"""

VW_INVENTORY_MONTHEND = f"""WITH {CAL}, {PRODUCTS}, {INV}
SELECT c.year, c.month, c.month_name AS monthname, w.warehousename, p.category, p.productname,
  i.closingqty, i.inventoryvalue, i.averageagedays, i.provisionamount
FROM inv i
JOIN cal c ON c.date_id = i.datekey
JOIN dimwarehouse w ON w.warehousekey = i.warehousekey
JOIN products p ON p.productkey = i.productkey"""

CLEAN_CUSTOMER = f"WITH {CUST_CLEAN} SELECT * FROM cust_clean"
CLEAN_PRODUCT = f"WITH {PROD_CLEAN} SELECT * FROM prod_clean"
CLEAN_REGION = f"WITH {REG_CLEAN} SELECT * FROM reg_clean"
CLEAN_GL_ACCOUNT = f"WITH {ACC} SELECT * FROM acc"
DEDUP_CUSTOMER = f"WITH {CUSTOMERS} SELECT * FROM customers"
DEDUP_PRODUCT = f"WITH {PRODUCTS} SELECT * FROM products"
DEDUP_REGION = f"WITH {REGIONS} SELECT * FROM regions"
STG_CUSTOMER = f"""WITH {CUSTOMERS}
SELECT customerkey AS customer_id, customercode AS customer_code, customername AS customer_name,
  customertype AS customer_type, customersegment AS customer_segment, regionkey AS region_key, channel,
  isactive AS is_active
FROM customers"""

CALENDAR_FILTER = """SELECT * FROM factinventory
WHERE strptime(CAST(datekey AS VARCHAR), '%Y%m%d') = last_day(strptime(CAST(datekey AS VARCHAR), '%Y%m%d'))"""

SALES_LINE_MEASURES = """WITH r AS (
  SELECT datekey, invoicenumber, invoicelineno, customerkey, productkey, quantity, listprice,
         CAST((customerkey % 21) / 100.0 AS DECIMAL(4,2)) AS discount_rate,
         CAST(0.50 + 0.01 * (productkey % 31) AS DECIMAL(4,2)) AS cost_rate
  FROM factsales),
d AS (SELECT *, round(CAST(listprice * quantity AS DECIMAL(30,6)) * discount_rate, 2) AS discountamount FROM r),
n AS (SELECT *, round(CAST(listprice * quantity AS DECIMAL(30,6)) - discountamount, 2) AS netsales FROM d),
c AS (SELECT *, round(netsales * cost_rate, 2) AS cogs FROM n)
SELECT *, netsales - cogs AS grossmargin FROM c"""

ORDER_SERVICE_FLAGS = """SELECT ordernumber, orderlineno, orderdatekey, orderedqty, shippedqty, promiseddeliverydate,
  actualshipdate, CASE WHEN orderedqty IS NULL OR shippedqty IS NULL THEN NULL
    ELSE greatest(0, orderedqty - shippedqty) END AS cancelled_qty,
  actualshipdate <= promiseddeliverydate AS is_on_time, shippedqty >= 0.98 * orderedqty AS is_in_full
FROM factorders"""

CONFORM_SCHEMA = f"WITH {INV} SELECT * FROM inv"

INVENTORY_ROLL_FORWARD = f"""WITH {INV},
c AS (
  SELECT datekey, productkey, warehousekey,
         CASE WHEN openingqty IS NULL OR inboundqty IS NULL OR outboundqty IS NULL THEN NULL
              ELSE greatest(0, openingqty + inboundqty - outboundqty) END AS closing_qty,
         1.00 + 0.50 * (productkey % 40) AS unit_cost, 0.01 * (warehousekey % 11) AS rate
  FROM inv),
v AS (SELECT *, round(closing_qty * unit_cost, 2) AS inventory_value FROM c)
SELECT datekey, productkey, warehousekey, closing_qty, inventory_value,
  round(inventory_value * rate, 2) AS provision_amount
FROM v"""

COERCE_NULLABLE_KEY = """SELECT regionkey AS raw_value,
  CAST(TRY_CAST(trim(regionkey) AS DECIMAL(38,10)) AS BIGINT) AS region_key, count(*) AS rows
FROM factfinancepl GROUP BY regionkey"""

ASSIGN_SURROGATE_KEYS = """SELECT row_number() OVER (ORDER BY datekey, invoicenumber, invoicelineno, customerkey,
    productkey, regionkey, salesrepkey, warehousekey, quantity, listprice, discountamount, netsales, cogs,
    grossmargin, currency) AS salesid, *
FROM factsales"""

GROSS_MARGIN_BY = f"""WITH {CUSTOMERS},
l AS (SELECT {_month('datekey')} AS month, * FROM factsales WHERE cogs IS NOT NULL),
g AS (
  SELECT month, 'region' AS dimension, CAST(regionkey AS VARCHAR) AS dim_value, sum(netsales) AS revenue,
         sum(cogs) AS cogs FROM l GROUP BY ALL
  UNION ALL
  SELECT month, 'product', CAST(productkey AS VARCHAR), sum(netsales), sum(cogs) FROM l GROUP BY ALL
  UNION ALL
  SELECT l.month, 'segment', cu.customersegment, sum(l.netsales), sum(l.cogs)
  FROM l LEFT JOIN customers cu ON cu.customerkey = l.customerkey GROUP BY ALL)
SELECT *, {_ratio('revenue - cogs', 'revenue')} AS gross_margin_pct FROM g"""

TOP_CUSTOMER_REVENUE_SHARE = f"""WITH c AS (
  SELECT {_month('datekey')} AS month, customerkey, sum(netsales) AS revenue FROM factsales GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, customerkey) AS rk FROM c)
SELECT month, count(customerkey) AS customers, sum(revenue) FILTER (WHERE rk <= 10) AS top_n_revenue,
  sum(revenue) AS total_revenue,
  {_ratio('sum(revenue) FILTER (WHERE rk <= 10)', 'sum(revenue)')} AS top_n_share
FROM r GROUP BY month"""

CUSTOMER_PARETO = f"""WITH c AS (
  SELECT {_month('datekey')} AS month, customerkey, sum(netsales) AS revenue FROM factsales GROUP BY ALL),
k AS (SELECT * FROM c WHERE revenue IS NOT NULL),
r AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank, sum(revenue) OVER w AS running,
         sum(revenue) OVER (PARTITION BY month) AS total
  FROM k WINDOW w AS (PARTITION BY month ORDER BY revenue DESC, customerkey ROWS UNBOUNDED PRECEDING))
SELECT month, customerkey AS customer_id, revenue, rank, CAST(running AS DOUBLE) / CAST(total AS DOUBLE)
  AS cumulative_share
FROM r WHERE total > 0 AND running - revenue < 0.8 * total"""

def _discount(key: str) -> str:
    return f"""WITH a AS (
  SELECT {_month('datekey')} AS month, {key},
         round(sum(CAST(listprice * quantity AS DECIMAL(30,6))), 2) AS list_revenue,
         sum(netsales) AS actual_revenue, sum(cogs) AS cogs
  FROM factsales WHERE cogs IS NOT NULL GROUP BY ALL)
SELECT *, list_revenue - cogs AS list_margin, actual_revenue - cogs AS actual_margin,
  (list_revenue - cogs) - (actual_revenue - cogs) AS impact_amount,
  CASE WHEN list_revenue <> 0 AND actual_revenue <> 0 THEN
    CAST(list_revenue - cogs AS DOUBLE) / CAST(list_revenue AS DOUBLE)
    - CAST(actual_revenue - cogs AS DOUBLE) / CAST(actual_revenue AS DOUBLE) END AS impact_ratio_points
FROM a"""


DISCOUNT_MARGIN_IMPACT = _discount("regionkey")
DISCOUNT_MARGIN_IMPACT_BY_PRODUCT = _discount("productkey")
DISCOUNT_MARGIN_IMPACT_BY_CUSTOMER = _discount("customerkey")

SALES_TARGET_ACHIEVEMENT = f"""WITH a AS (
  SELECT {_month('datekey')} AS month, regionkey, sum(netsales) AS actual_revenue
  FROM factsales WHERE regionkey IS NOT NULL GROUP BY ALL),
t AS (
  SELECT {_month('datekey')} AS month, regionkey, sum(targetrevenue) AS target_revenue
  FROM factsalestarget WHERE salesrepkey IS NULL AND productkey IS NULL AND regionkey IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.month, t.month) AS month, coalesce(a.regionkey, t.regionkey) AS region_id, a.actual_revenue,
  t.target_revenue, {_ratio('a.actual_revenue', 't.target_revenue')} AS achievement_pct
FROM a FULL OUTER JOIN t ON a.month = t.month AND a.regionkey = t.regionkey"""

INVENTORY_TURNOVER_BY = f"""WITH {INV},
per_date AS (SELECT productkey, datekey, sum(inventoryvalue) AS total FROM inv GROUP BY ALL),
stock AS (
  SELECT {_month('datekey')} AS month, productkey AS product_id,
         CAST(sum(total) AS DOUBLE) / count(total) AS avg_inventory_value
  FROM per_date GROUP BY ALL),
cg AS (SELECT {_month('datekey')} AS month, productkey, sum(cogs) AS cogs FROM factsales GROUP BY ALL)
SELECT s.month, s.product_id, s.avg_inventory_value,
  CASE WHEN c.productkey IS NULL THEN 0 ELSE c.cogs END AS cogs_amount,
  {_ratio('CASE WHEN c.productkey IS NULL THEN 0 ELSE c.cogs END', 's.avg_inventory_value')} AS turnover
FROM stock s LEFT JOIN cg c ON c.month = s.month AND c.productkey = s.product_id"""

SLOW_MOVING_INVENTORY = f"""WITH {INV},
a AS (
  SELECT {_month('datekey')} AS month, productkey AS product_id, warehousekey AS warehouse_id,
         sum(inventoryvalue) AS total_value,
         sum(CASE WHEN averageagedays > 90 THEN inventoryvalue ELSE 0 END) AS slow_value
  FROM inv GROUP BY ALL)
SELECT *, {_ratio('slow_value', 'total_value')} AS slow_share FROM a"""

OTIF_BY = """WITH o AS (
  SELECT CAST(strptime(CAST(orderdatekey AS VARCHAR), '%Y%m%d') AS DATE) AS d, * FROM factorders),
a AS (
  SELECT CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, regionkey AS region_id,
         count(*) AS lines, count(*) FILTER (WHERE isontime AND isinfull) AS otif_lines
  FROM o GROUP BY ALL)
SELECT *, CAST(otif_lines AS DOUBLE) / lines AS otif_rate FROM a"""

NET_INVENTORY = f"""WITH {INV}
SELECT datekey, productkey, warehousekey, inventoryvalue AS inventory_value, provisionamount AS provision_amount,
  inventoryvalue - provisionamount AS net_inventory_value
FROM inv"""

PRODUCTION_EFFICIENCY = f"""WITH a AS (
  SELECT {_month('datekey')} AS month, warehousekey AS warehouse_id, sum(producedqty) AS produced_qty,
         sum(scrapqty) AS scrap_qty, sum(machinehours) AS machine_hours, sum(downtimehours) AS downtime_hours
  FROM factproduction GROUP BY ALL)
SELECT *, {_ratio('scrap_qty', 'produced_qty')} AS scrap_rate,
  {_ratio('machine_hours', 'machine_hours + downtime_hours')} AS utilization
FROM a"""

CHECK_UNIQUE = """SELECT customercode, count(*) AS occurrences FROM dimcustomer
WHERE customercode IS NOT NULL GROUP BY customercode HAVING count(*) > 1"""

CHECK_UNIQUE_COMBINATION = """SELECT invoicenumber, invoicelineno, count(*) AS occurrences FROM factsales
GROUP BY invoicenumber, invoicelineno HAVING count(*) > 1"""

CHECK_NOT_NULL = """SELECT 'sales_id' AS column_name, CAST(0 AS BIGINT) AS null_rows
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE datekey IS NULL) FROM factsales
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customerkey IS NULL) FROM factsales
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE productkey IS NULL) FROM factsales
UNION ALL SELECT 'region_id', count(*) FILTER (WHERE regionkey IS NULL) FROM factsales"""

CHECK_ACCEPTED_VALUES = f"""WITH {CUSTOMERS}, {ACC}, {LEDGER}
SELECT 'stg_customer' AS table_name, 'customer_segment' AS column_name, customersegment AS value, count(*) AS row_count
FROM customers WHERE customersegment NOT IN ('Gold', 'Silver', 'Bronze') GROUP BY ALL
UNION ALL SELECT 'stg_customer', 'customer_type', customertype, count(*)
FROM customers WHERE customertype NOT IN ('Retail', 'Distributor', 'Online') GROUP BY ALL
UNION ALL SELECT 'stg_gl_account', 'statement_type', statementtype, count(*)
FROM acc WHERE statementtype NOT IN ('PL', 'BS', 'CF') GROUP BY ALL
UNION ALL SELECT 'stg_sales', 'currency', currency, count(*) FROM factsales WHERE currency <> 'EUR' GROUP BY ALL
UNION ALL SELECT 'stg_finance_pl', 'currency', currency, count(*)
FROM ledger WHERE regionkey IS NOT NULL AND currency <> 'EUR' GROUP BY ALL"""

CHECK_RELATIONSHIPS = f"""WITH {CUSTOMERS}, {PRODUCTS}, {REGIONS}
SELECT 'customer_id' AS column_name, customerkey AS missing_key, count(*) AS row_count FROM factsales
WHERE customerkey IS NOT NULL AND customerkey NOT IN (SELECT customerkey FROM customers) GROUP BY ALL
UNION ALL SELECT 'product_id', productkey, count(*) FROM factsales
WHERE productkey IS NOT NULL AND productkey NOT IN (SELECT productkey FROM products) GROUP BY ALL
UNION ALL SELECT 'region_id', regionkey, count(*) FROM factsales
WHERE regionkey IS NOT NULL AND regionkey NOT IN (SELECT regionkey FROM regions) GROUP BY ALL
UNION ALL SELECT 'salesrep_id', salesrepkey, count(*) FROM factsales
WHERE salesrepkey IS NOT NULL AND salesrepkey NOT IN (SELECT salesrepkey FROM dimsalesrep) GROUP BY ALL
UNION ALL SELECT 'warehouse_id', warehousekey, count(*) FROM factsales
WHERE warehousekey IS NOT NULL AND warehousekey NOT IN (SELECT warehousekey FROM dimwarehouse) GROUP BY ALL"""

TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("dimregion", "dimglaccount", "dimwarehouse", "dimsalesrep", "dimcustomer", "dimproduct",
              "factsales", "factorders", "factinventory", "factproduction", "factsalestarget", "factfinancepl")
)

DUPLICATE_NATURAL_KEYS = f"""WITH {CUST_CLEAN}, {PROD_CLEAN}, {REG_CLEAN}
SELECT 'dimcustomer' AS table_name, customercode AS natural_key, count(*) AS occurrences
FROM cust_clean GROUP BY customercode HAVING count(*) > 1
UNION ALL SELECT 'dimproduct', productcode, count(*) FROM prod_clean GROUP BY productcode HAVING count(*) > 1
UNION ALL SELECT 'dimregion', coalesce(countrycode, '<null>') || '|' || coalesce(regionname, '<null>') || '|'
  || coalesce(cityname, '<null>'), count(*)
FROM reg_clean GROUP BY ALL HAVING count(*) > 1"""

APPROX_DISTINCT_CUSTOMERS_MONTHLY_EXACT = f"""SELECT {_month('datekey')} AS month, regionkey, count(*) AS lines,
  CAST(count(DISTINCT customerkey) AS DOUBLE) AS customers_est
FROM factsales GROUP BY ALL"""


def _roll(c: str) -> str:
    return f"CASE WHEN count({c}) OVER r > 0 THEN CAST(sum({c}) OVER r AS DOUBLE) / count({c}) OVER r END"


def _growth(c: str, lag: str) -> str:
    return f"CASE WHEN {lag} <> 0 THEN CAST({c} - {lag} AS DOUBLE) / CAST({lag} AS DOUBLE) END"


SALES_MONTHLY_UNFILTERED = f"""WITH daily AS ({SALES_DAILY_REVENUE}),
m AS (
  SELECT {_month('date_id')} AS ds, year, month, month_name, region_id, country_name, region_name, city_name,
         sum(order_count) AS order_count, sum(ordered_qty) AS ordered_qty, sum(shipped_qty) AS shipped_qty,
         sum(cancelled_qty) AS cancelled_qty, sum(on_time_orders) AS ot, sum(in_full_orders) AS inf,
         sum(otif_orders) AS otif
  FROM daily GROUP BY ALL),
l AS (
  SELECT *, lag(shipped_qty, 1) OVER w AS shipped_qty_lag_1, lag(shipped_qty, 3) OVER w AS shipped_qty_lag_3,
         lag(shipped_qty, 12) OVER w AS shipped_qty_lag_12, lag(order_count, 1) OVER w AS order_count_lag_1,
         lag(order_count, 12) OVER w AS order_count_lag_12,
         {_roll('shipped_qty')} AS shipped_qty_roll_mean_3, {_roll('order_count')} AS order_count_roll_mean_3,
         lead(shipped_qty, 1) OVER w AS y_shipped_qty_1m, lead(order_count, 1) OVER w AS y_order_count_1m
  FROM m
  WINDOW w AS (PARTITION BY region_id ORDER BY ds),
         r AS (PARTITION BY region_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT ds, year, month, month_name, region_id, country_name, region_name, city_name, order_count, ordered_qty,
  shipped_qty, cancelled_qty, {_ratio('ot', 'order_count')} AS on_time_rate,
  {_ratio('inf', 'order_count')} AS in_full_rate, {_ratio('otif', 'order_count')} AS otif_rate,
  shipped_qty_lag_1, shipped_qty_lag_3, shipped_qty_lag_12, order_count_lag_1, order_count_lag_12,
  shipped_qty_roll_mean_3, order_count_roll_mean_3, {_growth('shipped_qty', 'shipped_qty_lag_1')} AS shipped_qty_mom,
  {_growth('shipped_qty', 'shipped_qty_lag_12')} AS shipped_qty_yoy, y_shipped_qty_1m, y_order_count_1m
FROM l"""

ML_TRAIN_SALES_MONTHLY = f"""SELECT * FROM ({SALES_MONTHLY_UNFILTERED}) WHERE y_shipped_qty_1m IS NOT NULL"""

_SALES_FEATURES = (
    "year", "month", "region_id", "order_count", "ordered_qty", "shipped_qty", "cancelled_qty", "on_time_rate",
    "in_full_rate", "otif_rate", "shipped_qty_lag_1", "shipped_qty_lag_3", "shipped_qty_lag_12",
    "order_count_lag_1", "order_count_lag_12", "shipped_qty_roll_mean_3", "order_count_roll_mean_3",
    "shipped_qty_mom", "shipped_qty_yoy",
)

CHRONOLOGICAL_SPLIT = f"""WITH f AS ({ML_TRAIN_SALES_MONTHLY}),
usable AS (
  SELECT * FROM f WHERE y_shipped_qty_1m IS NOT NULL AND {" AND ".join(
      f"({c} IS NOT NULL OR (SELECT count({c}) FROM f) = 0)" for c in _SALES_FEATURES)}),
n AS (SELECT *, row_number() OVER (ORDER BY ds, region_id) AS rn, count(*) OVER () AS total FROM usable)
SELECT ds, region_id, CASE WHEN rn <= floor(0.8 * total) THEN 'train' ELSE 'test' END AS split FROM n"""

FORECAST_ERRORS = f"""WITH f AS ({ML_TRAIN_SALES_MONTHLY}),
u AS (SELECT CAST(y_shipped_qty_1m AS DOUBLE) AS a, CAST(shipped_qty AS DOUBLE) AS p FROM f
      WHERE y_shipped_qty_1m IS NOT NULL AND shipped_qty IS NOT NULL)
SELECT count(*) AS n_rows, avg(abs(p - a)) AS mae, avg(CASE WHEN a <> 0 THEN abs((p - a) / a) END) AS mape,
  sqrt(avg((p - a) * (p - a))) AS rmse
FROM u"""

ML_TRAIN_INVENTORY_MONTHLY = f"""WITH t AS ({INVENTORY_TURNOVER}),
l AS (
  SELECT period_month AS ds, year, month, country_name, region_name, avg_inventory_value, cogs_amount,
         inventory_turnover_ratio, days_on_hand_approx,
         lag(avg_inventory_value, 1) OVER w AS avg_inv_lag_1, lag(avg_inventory_value, 3) OVER w AS avg_inv_lag_3,
         lag(avg_inventory_value, 12) OVER w AS avg_inv_lag_12, lag(days_on_hand_approx, 1) OVER w AS doh_lag_1,
         lag(inventory_turnover_ratio, 1) OVER w AS turnover_lag_1,
         {_roll('avg_inventory_value')} AS avg_inv_roll_mean_3,
         lead(avg_inventory_value, 1) OVER w AS y_avg_inventory_value_1m,
         lead(days_on_hand_approx, 1) OVER w AS y_days_on_hand_1m
  FROM t
  WINDOW w AS (PARTITION BY country_name, region_name ORDER BY period_month),
         r AS (PARTITION BY country_name, region_name ORDER BY period_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT * FROM l WHERE y_avg_inventory_value_1m IS NOT NULL"""

ML_TRAIN_PROFIT_MONTHLY = f"""WITH base AS ({FINANCE_PL_BY_PERIOD}),
daily AS ({SALES_DAILY_REVENUE}),
s AS (
  SELECT {_month('date_id')} AS ds, region_id, sum(order_count) AS order_count, sum(shipped_qty) AS shipped_qty,
         sum(cancelled_qty) AS cancelled_qty,
         {_ratio('sum(otif_orders)', 'sum(order_count)')} AS otif_rate
  FROM daily GROUP BY ALL),
t AS ({INVENTORY_TURNOVER}),
j AS (
  SELECT b.period_month AS ds, b.year, b.month, b.month_name, b.region_id, b.country_name, b.region_name,
         b.city_name, b.revenue_amount, b.cogs_amount, b.opex_amount, b.gross_profit_amount, b.gross_margin_pct,
         b.operating_profit_amount, b.operating_margin_pct, s.order_count, s.shipped_qty, s.cancelled_qty,
         s.otif_rate, t.avg_inventory_value, t.inventory_turnover_ratio, t.days_on_hand_approx
  FROM base b
  LEFT JOIN s ON s.ds = b.period_month AND s.region_id = b.region_id
  LEFT JOIN t ON t.period_month = b.period_month AND t.country_name = b.country_name
             AND t.region_name = b.region_name),
l AS (
  SELECT *, lag(operating_profit_amount, 1) OVER w AS op_profit_lag_1,
         lag(operating_margin_pct, 1) OVER w AS op_margin_lag_1, lag(gross_margin_pct, 1) OVER w AS gross_margin_lag_1,
         {_roll('operating_profit_amount')} AS op_profit_roll_mean_3,
         lead(operating_profit_amount, 1) OVER w AS y_operating_profit_1m,
         lead(operating_margin_pct, 1) OVER w AS y_operating_margin_pct_1m
  FROM j
  WINDOW w AS (PARTITION BY region_id ORDER BY ds),
         r AS (PARTITION BY region_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT * FROM l WHERE y_operating_profit_1m IS NOT NULL"""


SALES_TARGET_ACHIEVEMENT_BY_REP = f"""WITH a AS (
  SELECT {_month('datekey')} AS month, salesrepkey, sum(netsales) AS actual_revenue
  FROM factsales WHERE salesrepkey IS NOT NULL GROUP BY ALL),
t AS (
  SELECT {_month('datekey')} AS month, salesrepkey, sum(targetrevenue) AS target_revenue
  FROM factsalestarget WHERE salesrepkey IS NOT NULL AND productkey IS NULL GROUP BY ALL)
SELECT coalesce(a.month, t.month) AS month, coalesce(a.salesrepkey, t.salesrepkey) AS sales_rep_id,
  a.actual_revenue, t.target_revenue, {_ratio('a.actual_revenue', 't.target_revenue')} AS achievement_pct
FROM a FULL OUTER JOIN t ON a.month = t.month AND a.salesrepkey = t.salesrepkey"""

SALES_TARGET_ACHIEVEMENT_BY_CATEGORY = f"""WITH {PRODUCTS},
a AS (
  SELECT {_month('s.datekey')} AS month, p.category, sum(s.netsales) AS actual_revenue
  FROM factsales s LEFT JOIN products p ON p.productkey = s.productkey
  WHERE s.productkey IS NOT NULL GROUP BY ALL),
t AS (
  SELECT {_month('t.datekey')} AS month, p.category, sum(t.targetrevenue) AS target_revenue
  FROM factsalestarget t LEFT JOIN products p ON p.productkey = t.productkey
  WHERE t.productkey IS NOT NULL AND t.salesrepkey IS NULL GROUP BY ALL)
SELECT coalesce(a.month, t.month) AS month, CASE WHEN a.month IS NOT NULL THEN a.category ELSE t.category END
  AS category, a.actual_revenue, t.target_revenue,
  {_ratio('a.actual_revenue', 't.target_revenue')} AS achievement_pct
FROM a FULL OUTER JOIN t ON a.month = t.month AND a.category IS NOT DISTINCT FROM t.category"""

INVENTORY_TURNOVER_BY_WAREHOUSE = f"""WITH {INV},
per_date AS (SELECT warehousekey, datekey, sum(inventoryvalue) AS total FROM inv GROUP BY ALL),
stock AS (
  SELECT {_month('datekey')} AS month, warehousekey AS warehouse_id,
         CAST(sum(total) AS DOUBLE) / count(total) AS avg_inventory_value
  FROM per_date GROUP BY ALL),
cg AS (SELECT {_month('datekey')} AS month, warehousekey, sum(cogs) AS cogs FROM factsales GROUP BY ALL)
SELECT s.month, s.warehouse_id, s.avg_inventory_value,
  CASE WHEN c.warehousekey IS NULL THEN 0 ELSE c.cogs END AS cogs_amount,
  {_ratio('CASE WHEN c.warehousekey IS NULL THEN 0 ELSE c.cogs END', 's.avg_inventory_value')} AS turnover
FROM stock s LEFT JOIN cg c ON c.month = s.month AND c.warehousekey = s.warehouse_id"""


def _otif_monthly(key: str, name: str) -> str:
    return f"""WITH a AS (
  SELECT {_month('orderdatekey')} AS month, {key} AS {name}, count(*) AS lines,
         count(*) FILTER (WHERE isontime AND isinfull) AS otif_lines
  FROM factorders GROUP BY ALL)
SELECT *, CAST(otif_lines AS DOUBLE) / lines AS otif_rate FROM a"""


OTIF_BY_CUSTOMER_MONTHLY = _otif_monthly("customerkey", "customer_id")
OTIF_BY_PRODUCT_MONTHLY = _otif_monthly("productkey", "product_id")


TOP_CUSTOMER_REVENUE_SHARE_BY_REGION = f"""WITH c AS (
  SELECT {_month('datekey')} AS month, regionkey, customerkey, sum(netsales) AS revenue FROM factsales GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month, regionkey ORDER BY revenue DESC NULLS LAST, customerkey) AS rk
  FROM c)
SELECT month, regionkey, count(customerkey) AS customers, sum(revenue) FILTER (WHERE rk <= 10) AS top_n_revenue,
  sum(revenue) AS total_revenue,
  {_ratio('sum(revenue) FILTER (WHERE rk <= 10)', 'sum(revenue)')} AS top_n_share
FROM r GROUP BY month, regionkey"""

EXECUTIVE_KPIS = f"""WITH {PL_LINES}, {INV},
fin AS (
  SELECT period_month AS month, sum(revenue_amount) AS rev, sum(operating_profit_amount) AS op
  FROM ({FINANCE_PL_BY_PERIOD}) GROUP BY 1),
act AS (SELECT {_month('datekey')} AS month, sum(netsales) AS actual FROM factsales
        WHERE regionkey IS NOT NULL GROUP BY 1),
tgt AS (SELECT {_month('datekey')} AS month, sum(targetrevenue) AS target FROM factsalestarget
        WHERE salesrepkey IS NULL AND productkey IS NULL AND regionkey IS NOT NULL GROUP BY 1),
per_date AS (SELECT datekey, sum(inventoryvalue) AS total FROM inv GROUP BY 1),
stock AS (SELECT {_month('datekey')} AS month, CAST(sum(total) AS DOUBLE) / count(total) AS avg_stock
          FROM per_date GROUP BY 1),
cg AS (SELECT period_month AS month, sum(amount) AS cogs FROM pl WHERE category = 'Cogs' GROUP BY 1),
svc AS (SELECT {_month('orderdatekey')} AS month, count(*) AS lines,
               count(*) FILTER (WHERE isontime AND isinfull) AS otif FROM factorders GROUP BY 1),
months AS (
  SELECT month FROM fin UNION SELECT month FROM act UNION SELECT month FROM tgt UNION SELECT month FROM stock
  UNION SELECT month FROM cg UNION SELECT month FROM svc)
SELECT m.month, {_ratio('fin.op', 'fin.rev')} AS operating_margin_pct,
  {_ratio('act.actual', 'tgt.target')} AS target_achievement_pct,
  CASE WHEN stock.avg_stock <> 0 THEN CAST(abs(cg.cogs) AS DOUBLE) / stock.avg_stock END AS inventory_turnover,
  {_ratio('svc.otif', 'svc.lines')} AS otif_rate
FROM months m
LEFT JOIN fin ON fin.month = m.month LEFT JOIN act ON act.month = m.month LEFT JOIN tgt ON tgt.month = m.month
LEFT JOIN stock ON stock.month = m.month LEFT JOIN cg ON cg.month = m.month LEFT JOIN svc ON svc.month = m.month
WHERE m.month IS NOT NULL"""


# Enriched lines. Their row ids are open values, so these state every other
# column; the id is left out of the comparison.
INT_SALES_ORDER_LINES = f"""WITH {CAL}, {REGIONS}
SELECT s.datekey AS order_date, s.customerkey AS customer_id, s.productkey AS product_id, s.regionkey AS region_id,
  s.salesrepkey AS salesrep_id, s.warehousekey AS warehouse_id, s.quantity, s.listprice AS list_price,
  s.discountamount AS discount_amount, s.netsales AS net_sales, s.cogs, s.grossmargin AS gross_margin, s.currency,
  c.year, c.quarter, c.month, c.month_name, r.countrycode AS country_code, r.countryname AS country_name,
  r.regionname AS region_name, r.cityname AS city_name, w.warehousename AS warehouse_name, p.fullname AS full_name
FROM factsales s
LEFT JOIN cal c ON c.date_id = s.datekey
LEFT JOIN regions r ON r.regionkey = s.regionkey
LEFT JOIN dimwarehouse w ON w.warehousekey = s.warehousekey
LEFT JOIN dimsalesrep p ON p.salesrepkey = s.salesrepkey"""

INT_ORDERS_LINES = f"""WITH {CAL}, {REGIONS}, {CUSTOMERS}, {PRODUCTS}
SELECT o.ordernumber AS order_number, o.orderlineno AS order_line_number, o.orderdatekey AS order_date_id,
  o.customerkey AS customer_id, o.productkey AS product_id, o.regionkey AS region_id, o.warehousekey AS warehouse_id,
  o.orderedqty AS ordered_qty, o.requesteddeliverydate AS requested_delivery_date,
  o.promiseddeliverydate AS promised_delivery_date, o.actualshipdate AS actual_ship_date, o.shippedqty AS shipped_qty,
  o.cancelledqty AS cancelled_qty, o.isontime AS is_on_time, o.isinfull AS is_in_full,
  c.full_date, c.year, c.quarter, c.month, c.month_name, cu.customercode AS customer_code,
  cu.customername AS customer_name, cu.customertype AS customer_type, p.productcode AS product_code,
  p.productname AS product_name, p.category, p.subcategory, w.warehousecode AS warehouse_code,
  w.warehousename AS warehouse_name, r.countrycode AS country_code, r.countryname AS country_name,
  r.regionname AS region_name, r.cityname AS city_name
FROM factorders o
LEFT JOIN cal c ON c.date_id = o.orderdatekey
LEFT JOIN customers cu ON cu.customerkey = o.customerkey
LEFT JOIN products p ON p.productkey = o.productkey
LEFT JOIN dimwarehouse w ON w.warehousekey = o.warehousekey
LEFT JOIN regions r ON r.regionkey = o.regionkey"""

INT_INVENTORY_SNAPSHOT = f"""WITH {SNAPSHOTS}
SELECT datekey AS date_id, productkey AS product_id, warehousekey AS warehouse_id, openingqty AS opening_qty,
  inboundqty AS inbound_qty, outboundqty AS outbound_qty, closingqty AS closing_qty, inventoryvalue AS inventory_value,
  averageagedays AS average_age_days, provisionamount AS provision_amount, year, month,
  (SELECT month_name FROM cal WHERE cal.date_id = snap.datekey) AS month_name, warehouse_name, country_name,
  region_name, (SELECT r.cityname FROM dimwarehouse w JOIN regions r ON r.regionkey = w.regionkey
                WHERE w.warehousekey = snap.warehousekey) AS city_name
FROM snap"""

INT_PRODUCTION_LINES = f"""WITH {CAL}, {REGIONS}, {PRODUCTS}
SELECT f.datekey AS date_id, f.productkey AS product_id, f.warehousekey AS warehouse_id, f.producedqty AS produced_qty,
  f.scrapqty AS scrap_qty, f.machinehours AS machine_hours, f.downtimehours AS downtime_hours, c.full_date, c.year,
  c.quarter, c.month, c.month_name, p.productcode AS product_code, p.productname AS product_name, p.category,
  p.subcategory, w.warehousecode AS warehouse_code, w.warehousename AS warehouse_name,
  r.countrycode AS country_code, r.countryname AS country_name, r.regionname AS region_name, r.cityname AS city_name
FROM factproduction f
LEFT JOIN cal c ON c.date_id = f.datekey
LEFT JOIN products p ON p.productkey = f.productkey
LEFT JOIN dimwarehouse w ON w.warehousekey = f.warehousekey
LEFT JOIN regions r ON r.regionkey = w.regionkey"""

INT_SALES_TARGET = f"""WITH {CAL}, {REGIONS}, {PRODUCTS}
SELECT t.datekey AS date_id, t.regionkey AS region_id, t.salesrepkey AS sales_rep_id, t.productkey AS product_id,
  t.targetrevenue AS target_revenue, t.targetquantity AS target_quantity, c.full_date, c.year, c.quarter, c.month,
  c.month_name, r.countrycode AS country_code, r.countryname AS country_name, r.regionname AS region_name,
  r.cityname AS city_name, s.employeecode AS employee_code, s.fullname AS full_name, s.email AS sales_rep_email,
  p.productcode AS product_code, p.productname AS product_name, p.category, p.subcategory
FROM factsalestarget t
LEFT JOIN cal c ON c.date_id = t.datekey
LEFT JOIN regions r ON r.regionkey = t.regionkey
LEFT JOIN dimsalesrep s ON s.salesrepkey = t.salesrepkey
LEFT JOIN products p ON p.productkey = t.productkey"""

INT_FINANCE_PL_LINES = f"""WITH {CAL}, {REGIONS}, {ACC}, {LEDGER}
SELECT l.datekey AS date_id, l.glaccountkey AS gl_account_id, l.regionkey AS region_id, l.amount, l.currency,
  c.year, c.quarter, c.month, c.month_name, r.countryname AS country_name, r.regionname AS region_name,
  r.cityname AS city_name, a.glaccountcode AS gl_account_code, a.glaccountname AS gl_account_name,
  a.statementtype AS statement_type, a.category, a.subcategory
FROM ledger l
LEFT JOIN cal c ON c.date_id = l.datekey
LEFT JOIN regions r ON r.regionkey = l.regionkey
LEFT JOIN acc a ON a.glaccountkey = l.glaccountkey
WHERE l.regionkey IS NOT NULL"""


def enriched_sql() -> dict[str, tuple[str, str]]:
    """Reference SQL of the enrichment jobs with the id column each leaves open."""
    return {
        "int_sales_order_lines": (INT_SALES_ORDER_LINES, "sales_id"),
        "int_orders_lines": (INT_ORDERS_LINES, "order_id"),
        "int_inventory_snapshot": (INT_INVENTORY_SNAPSHOT, "inventory_id"),
        "int_production_lines": (INT_PRODUCTION_LINES, "production_id"),
        "int_sales_target": (INT_SALES_TARGET, "sales_target_id"),
        "int_finance_pl_lines": (INT_FINANCE_PL_LINES, "finance_pl_id"),
    }


CASH_TIED_UP = """
WITH posts AS (
  SELECT date_trunc('month', strptime(CAST(b.datekey AS VARCHAR), '%Y%m%d'))::DATE AS month, b.datekey,
         CAST(TRY_CAST(trim(b.regionkey) AS DOUBLE) AS BIGINT) AS region_id, b.balanceamount
  FROM factfinancebs b JOIN dimglaccount a USING (glaccountkey) WHERE lower(trim(a.glaccountname)) = 'receivables'),
latest AS (SELECT *, max(datekey) OVER (PARTITION BY month, region_id) AS last FROM posts),
receivables AS (SELECT month, region_id, sum(balanceamount) AS amount FROM latest WHERE datekey = last GROUP BY ALL),
counts AS (
  SELECT date_trunc('month', strptime(CAST(datekey AS VARCHAR), '%Y%m%d'))::DATE AS month, datekey, productkey, warehousekey,
         CAST(round(CAST(inventoryvalue AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount FROM factinventory),
newest AS (SELECT *, max(datekey) OVER (PARTITION BY month, productkey, warehousekey) AS last FROM counts),
stock AS (
  SELECT month, w.regionkey AS region_id, sum(amount) AS amount
  FROM newest LEFT JOIN dimwarehouse w USING (warehousekey) WHERE datekey = last GROUP BY ALL)
SELECT month, region_id, sum(r) AS receivables, sum(s) AS inventory_value, sum(r) + sum(s) AS tied_up
FROM (SELECT month, region_id, amount AS r, 0 AS s FROM receivables UNION ALL SELECT month, region_id, 0, coalesce(amount, 0) FROM stock)
GROUP BY ALL"""

LEDGER_INVOICE_RECONCILIATION = """
WITH invoices AS (
  SELECT date_trunc('month', strptime(CAST(datekey AS VARCHAR), '%Y%m%d'))::DATE AS month, regionkey AS region_id,
         sum(netsales) AS ir, sum(cogs) AS ic FROM factsales GROUP BY ALL),
ledger AS (
  SELECT date_trunc('month', strptime(CAST(datekey AS VARCHAR), '%Y%m%d'))::DATE AS month,
         CAST(TRY_CAST(trim(regionkey) AS DOUBLE) AS BIGINT) AS region_id,
         sum(amount) FILTER (lower(trim(category)) = 'revenue') AS lr, abs(sum(amount) FILTER (lower(trim(category)) = 'cogs')) AS lc
  FROM factfinancepl JOIN dimglaccount USING (glaccountkey)
  WHERE lower(trim(category)) IN ('revenue', 'cogs') GROUP BY ALL),
sides AS (SELECT month, region_id, ir, 0 AS lr, ic, 0 AS lc FROM invoices UNION ALL SELECT month, region_id, 0, lr, 0, lc FROM ledger),
sums AS (SELECT month, region_id, coalesce(sum(ir), 0) AS ir, coalesce(sum(lr), 0) AS lr, coalesce(sum(ic), 0) AS ic, coalesce(sum(lc), 0) AS lc
         FROM sides GROUP BY ALL)
SELECT month, region_id, ir AS invoice_revenue, lr AS ledger_revenue, lr - ir AS revenue_difference,
       ic AS invoice_cogs, lc AS ledger_cogs, lc - ic AS cogs_difference FROM sums"""

REVENUE_GROWTH_BRIDGE = """
WITH sums AS (
  SELECT date_trunc('quarter', strptime(CAST(datekey AS VARCHAR), '%Y%m%d'))::DATE AS quarter, regionkey AS region_id, productkey,
         CAST(sum(quantity) AS DOUBLE) AS q, CAST(sum(listprice * quantity) AS DOUBLE) AS l, CAST(sum(netsales) AS DOUBLE) AS n
  FROM factsales WHERE netsales IS NOT NULL AND listprice IS NOT NULL GROUP BY ALL),
before AS (SELECT (quarter + INTERVAL 1 YEAR)::DATE AS quarter, region_id, productkey, q, l, n FROM sums),
pairs AS (
  SELECT coalesce(a.quarter, b.quarter) AS quarter, coalesce(a.region_id, b.region_id) AS region_id,
         a.q AS q1, a.l AS l1, coalesce(a.n, 0) AS n1, b.q AS q0, b.l AS l0, coalesce(b.n, 0) AS n0,
         coalesce(a.n IS NOT NULL AND b.n IS NOT NULL AND b.q <> 0 AND b.l <> 0, FALSE) AS compared
  FROM sums a FULL JOIN before b
  ON a.quarter = b.quarter AND a.region_id IS NOT DISTINCT FROM b.region_id AND a.productkey = b.productkey)
SELECT quarter, region_id, sum(n0) AS prior_revenue, sum(n1) AS revenue,
       coalesce(sum(n0 * (q1 / q0 - 1)) FILTER (compared), 0) AS volume_effect,
       coalesce(sum((l1 - l0 * q1 / q0) * n0 / l0) FILTER (compared), 0) AS price_effect,
       coalesce(sum(n1 - l1 * n0 / l0) FILTER (compared), 0) AS discount_effect,
       coalesce(sum(n1 - n0) FILTER (NOT compared), 0) AS range_effect
FROM pairs WHERE quarter BETWEEN (SELECT min(quarter) FROM before) AND (SELECT max(quarter) FROM sums) GROUP BY ALL"""


OPERATING_MARGIN_BRIDGE = f"""
WITH monthly AS ({FINANCE_PL_BY_PERIOD}),
sums AS (
  SELECT CAST(date_trunc('quarter', period_month) AS DATE) AS quarter, region_id,
         CAST(sum(revenue_amount) AS DOUBLE) AS r, CAST(sum(gross_profit_amount) AS DOUBLE) AS g, CAST(sum(opex_amount) AS DOUBLE) AS e
  FROM monthly WHERE period_month IS NOT NULL GROUP BY ALL),
keys AS (
  SELECT quarter, region_id FROM sums
  UNION SELECT CAST(quarter + INTERVAL 1 YEAR AS DATE), region_id FROM sums),
company AS (SELECT quarter, sum(r) AS r, sum(g + e) AS p FROM sums GROUP BY quarter)
SELECT k.quarter, k.region_id,
       coalesce(a.g, 0) / nullif(ca.r, 0) - coalesce(b.g, 0) / nullif(cb.r, 0) AS gross_profit_effect,
       coalesce(a.e, 0) / nullif(ca.r, 0) - coalesce(b.e, 0) / nullif(cb.r, 0) AS expense_effect,
       ca.p / nullif(ca.r, 0) AS operating_margin, cb.p / nullif(cb.r, 0) AS prior_margin
FROM keys k
LEFT JOIN sums a ON a.quarter = k.quarter AND a.region_id IS NOT DISTINCT FROM k.region_id
LEFT JOIN sums b ON b.quarter + INTERVAL 1 YEAR = k.quarter AND b.region_id IS NOT DISTINCT FROM k.region_id
LEFT JOIN company ca ON ca.quarter = k.quarter
LEFT JOIN company cb ON cb.quarter + INTERVAL 1 YEAR = k.quarter
WHERE k.quarter BETWEEN (SELECT min(quarter) + INTERVAL 1 YEAR FROM sums) AND (SELECT max(quarter) FROM sums)
"""

ALLOCATE_STOCK_TO_OPEN_ORDERS = f"""
WITH counts AS ({CONFORM_SCHEMA}),
latest AS (
  SELECT productkey, closingqty FROM counts
  QUALIFY datekey = max(datekey) OVER (PARTITION BY productkey, warehousekey)),
stock AS (SELECT productkey, greatest(coalesce(sum(closingqty), 0), 0) AS stock FROM latest GROUP BY productkey),
lines AS (
  SELECT *, greatest(orderedqty, 0) AS wanted,
         sum(greatest(orderedqty, 0)) OVER (
           PARTITION BY productkey
           ORDER BY promiseddeliverydate NULLS LAST, orderdatekey, ordernumber, orderlineno, orderedqty
           ROWS UNBOUNDED PRECEDING) AS through
  FROM factorders WHERE actualshipdate IS NULL AND shippedqty IS NULL)
SELECT ordernumber, orderlineno, orderdatekey, l.productkey, promiseddeliverydate, orderedqty,
       CAST(greatest(least(coalesce(stock, 0) - (through - wanted), wanted), 0) AS DECIMAL(18,2)) AS allocated_qty,
       CAST(orderedqty - greatest(least(coalesce(stock, 0) - (through - wanted), wanted), 0) AS DECIMAL(19,2)) AS short_qty
FROM lines l LEFT JOIN stock s ON s.productkey = l.productkey
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name, for every job whose result plain SQL states exactly."""
    return {
        "finance_pl_by_period": FINANCE_PL_BY_PERIOD,
        "finance_margin_summary": FINANCE_MARGIN_SUMMARY,
        "finance_cost_breakdown": FINANCE_COST_BREAKDOWN,
        "sales_daily_revenue": SALES_DAILY_REVENUE,
        "sales_customer_kpis": SALES_CUSTOMER_KPIS,
        "sales_product_performance": SALES_PRODUCT_PERFORMANCE,
        "ops_fulfillment_rate": OPS_FULFILLMENT_RATE,
        "inventory_stock_age": INVENTORY_STOCK_AGE,
        "inventory_turnover": INVENTORY_TURNOVER,
        "vw_sales_daily": VW_SALES_DAILY,
        "vw_finance_pl_monthly": VW_FINANCE_PL_MONTHLY,
        "vw_inventory_monthend": VW_INVENTORY_MONTHEND,
        "clean_customer": CLEAN_CUSTOMER,
        "clean_product": CLEAN_PRODUCT,
        "clean_region": CLEAN_REGION,
        "clean_gl_account": CLEAN_GL_ACCOUNT,
        "dedup_customer": DEDUP_CUSTOMER,
        "dedup_product": DEDUP_PRODUCT,
        "dedup_region": DEDUP_REGION,
        "stg_customer": STG_CUSTOMER,
        "calendar_filter": CALENDAR_FILTER,
        "sales_line_measures": SALES_LINE_MEASURES,
        "order_service_flags": ORDER_SERVICE_FLAGS,
        "conform_schema": CONFORM_SCHEMA,
        "inventory_roll_forward": INVENTORY_ROLL_FORWARD,
        "coerce_nullable_key": COERCE_NULLABLE_KEY,
        "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS,
        "gross_margin_by": GROSS_MARGIN_BY,
        "top_customer_revenue_share": TOP_CUSTOMER_REVENUE_SHARE,
        "customer_pareto": CUSTOMER_PARETO,
        "discount_margin_impact": DISCOUNT_MARGIN_IMPACT,
        "sales_target_achievement": SALES_TARGET_ACHIEVEMENT,
        "inventory_turnover_by": INVENTORY_TURNOVER_BY,
        "slow_moving_inventory": SLOW_MOVING_INVENTORY,
        "otif_by": OTIF_BY,
        "net_inventory": NET_INVENTORY,
        "production_efficiency": PRODUCTION_EFFICIENCY,
        "check_unique": CHECK_UNIQUE,
        "check_unique_combination": CHECK_UNIQUE_COMBINATION,
        "check_not_null": CHECK_NOT_NULL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "check_relationships": CHECK_RELATIONSHIPS,
        "table_row_counts": TABLE_ROW_COUNTS,
        "duplicate_natural_keys": DUPLICATE_NATURAL_KEYS,
        "ml_train_sales_monthly": ML_TRAIN_SALES_MONTHLY,
        "ml_train_inventory_monthly": ML_TRAIN_INVENTORY_MONTHLY,
        "ml_train_profit_monthly": ML_TRAIN_PROFIT_MONTHLY,
        "chronological_split": CHRONOLOGICAL_SPLIT,
        "forecast_errors": FORECAST_ERRORS,
        "sales_target_achievement_by_rep": SALES_TARGET_ACHIEVEMENT_BY_REP,
        "sales_target_achievement_by_category": SALES_TARGET_ACHIEVEMENT_BY_CATEGORY,
        "inventory_turnover_by_warehouse": INVENTORY_TURNOVER_BY_WAREHOUSE,
        "otif_by_customer_monthly": OTIF_BY_CUSTOMER_MONTHLY,
        "otif_by_product_monthly": OTIF_BY_PRODUCT_MONTHLY,
        "discount_margin_impact_by_product": DISCOUNT_MARGIN_IMPACT_BY_PRODUCT,
        "discount_margin_impact_by_customer": DISCOUNT_MARGIN_IMPACT_BY_CUSTOMER,
        "top_customer_revenue_share_by_region": TOP_CUSTOMER_REVENUE_SHARE_BY_REGION,
        "executive_kpis": EXECUTIVE_KPIS,
        "cash_tied_up": CASH_TIED_UP,
        "ledger_invoice_reconciliation": LEDGER_INVOICE_RECONCILIATION,
        "revenue_growth_bridge": REVENUE_GROWTH_BRIDGE,
        "operating_margin_bridge": OPERATING_MARGIN_BRIDGE,
        "allocate_stock_to_open_orders": ALLOCATE_STOCK_TO_OPEN_ORDERS,
    }
