"""Business KPIs over invoice lines, orders, stock, production and the ledger.

Facts are aggregated to their reporting grain before any join, so joins
see one row per month and key rather than one per line. Ranking within a
month uses Spark's window group limit (top-n is cut per task before the
shuffle) or the distributed running total in ``operators.ordering``; no
month is ever gathered into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start, week_start, date_from_key
from ledgerline.functions.numeric import count_true, ratio
from ledgerline.operators.ordering import ranked_running_total
from ledgerline.sources.warehouse import cut_lineage

M28 = "decimal(28,2)"
M29 = "decimal(29,2)"
M38 = "decimal(38,2)"


def gross_margin_by(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly gross margin % by region, by product and by customer segment, in one result.

    One scan emits each line once per grouping, partially aggregated before
    the shuffle. Customers get their segment afterwards, so the join to the
    (growing) customer dimension sees one row per customer and month.
    """
    keys = {"region": "regionkey", "product": "productkey", "segment": "customerkey"}
    groupings = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(k).cast("bigint").alias("k")) for d, k in keys.items()])
    sums = (
        lines.where(F.col("cogs").isNotNull())
        .select(month_start("datekey").alias("month"), F.explode(groupings).alias("g"), "netsales", "cogs")
        .groupBy("month", "g.dimension", "g.k").agg(F.sum("netsales").alias("revenue"), F.sum("cogs").alias("cogs"))
    )
    segments = customers.select(F.lit("segment").alias("dimension"), F.col("customerkey").cast("bigint").alias("k"), "customersegment")
    value = F.when(F.col("dimension") == "segment", F.col("customersegment")).otherwise(F.col("k").cast("string"))
    out = (
        sums.join(segments, ["dimension", "k"], "left")
        .groupBy("month", "dimension", value.alias("dim_value"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    )
    return out.select(
        "month", "dimension", "dim_value",
        F.col("revenue").cast(M28).alias("revenue"),
        F.col("cogs").cast(M28).alias("cogs"),
        ratio(F.col("revenue") - F.col("cogs"), "revenue").alias("gross_margin_pct"),
    )


def _customer_month_revenue(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return lines.groupBy(month_start("datekey").alias("month"), *extra, "customerkey").agg(
        F.sum("netsales").alias("revenue")
    )


def top_customer_revenue_share(lines: DataFrame, n: int = 10, by_region: bool = False) -> DataFrame:
    """Monthly share of invoice revenue from the ``n`` largest customers (ties to the lower key).

    With ``by_region`` the ranking and the shares are per month and stored
    region key (a NULL region is its own group).
    """
    groups = ("month", "regionkey") if by_region else ("month",)
    # Both the totals and the top-n read the per-customer sums; they are
    # checkpointed once (far fewer rows than lines) so the lines are scanned once.
    per_customer = cut_lineage(_customer_month_revenue(lines, groups[1:]))
    w = Window.partitionBy(*groups).orderBy(F.col("revenue").desc_nulls_last(), F.col("customerkey").asc())
    top = (
        per_customer.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .groupBy(*[F.col(g).alias(f"_{g}") for g in groups])
        .agg(F.sum("revenue").alias("top_n_revenue"))
    )
    totals = per_customer.groupBy(*groups).agg(
        F.count("customerkey").alias("customers"), F.sum("revenue").alias("total_revenue")
    )
    cond = [totals[g].eqNullSafe(top[f"_{g}"]) for g in groups]
    j = totals.join(top, cond, "left")
    return j.select(
        *groups,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("top_n_revenue").cast(M28).alias("top_n_revenue"),
        F.col("total_revenue").cast(M28).alias("total_revenue"),
        ratio("top_n_revenue", "total_revenue").alias("top_n_share"),
    )


def customer_pareto(lines: DataFrame, share: float | str = "0.8") -> DataFrame:
    """Per month, the largest customers that together first reach ``share`` of revenue.

    A customer is listed when the revenue of the customers ranked before it
    is still below the share of the month's total, so the customer that
    reaches or crosses the line is included. Months with a total of 0 or
    less give no rows.
    """
    per_customer = _customer_month_revenue(lines).where(F.col("revenue").isNotNull())
    ranked = ranked_running_total(
        per_customer, ["month"], [F.col("revenue").desc(), F.col("customerkey").asc()],
        "revenue", "rank", "_running",
    )
    # Month totals come from the ranked rows, which start from a checkpoint,
    # so the invoice lines are not scanned a second time.
    totals = ranked.groupBy(F.col("month").alias("_m")).agg(F.sum("revenue").alias("_total"))
    j = ranked.join(totals, ranked["month"] == totals["_m"])
    before = F.col("_running") - F.col("revenue")
    keep = (F.col("_total") > 0) & (before < F.lit(Decimal(str(share))) * F.col("_total"))
    return j.where(keep).select(
        "month",
        F.col("customerkey").alias("customer_id"),
        F.col("revenue").cast(M28).alias("revenue"),
        "rank",
        ratio("_running", "_total").alias("cumulative_share"),
    )


def discount_margin_impact(lines: DataFrame, by: str = "region") -> DataFrame:
    """Monthly gross margin lost to discounts per stored region, product or customer key.

    Margin at list price minus margin at the actual price, as an amount and
    as a difference of margin ratios. Lines without a cost are left out; a
    NULL key is its own group.
    """
    keys = {"region": "regionkey", "product": "productkey", "customer": "customerkey"}
    if by not in keys:
        raise ValueError(f"unknown discount dimension {by!r}; expected region, product or customer")
    key = keys[by]
    agg = (
        lines.where(F.col("cogs").isNotNull())
        .groupBy(month_start("datekey").alias("month"), key)
        .agg(
            F.sum((F.col("listprice") * F.col("quantity")).cast("decimal(30,6)")).alias("_list"),
            F.sum("netsales").cast(M28).alias("actual_revenue"),
            F.sum("cogs").cast(M28).alias("cogs"),
        )
    )
    list_rev = F.round(F.col("_list"), 2).cast(M38)
    out = agg.select("month", key, list_rev.alias("list_revenue"), "actual_revenue", "cogs")
    list_margin = (F.col("list_revenue") - F.col("cogs")).cast(M38)
    actual_margin = (F.col("actual_revenue") - F.col("cogs")).cast(M38)
    out = out.withColumn("list_margin", list_margin).withColumn("actual_margin", actual_margin)
    points = F.when(
        (F.col("list_revenue") != 0) & (F.col("actual_revenue") != 0),
        ratio("list_margin", "list_revenue") - ratio("actual_margin", "actual_revenue"),
    )
    return out.select(
        "month", key, "list_revenue", "actual_revenue", "cogs", "list_margin", "actual_margin",
        (F.col("list_margin") - F.col("actual_margin")).cast(M38).alias("impact_amount"),
        points.alias("impact_ratio_points"),
    )


# Which target rows state a target for each dimension, and the key they are
# stated on: region-level targets carry neither rep nor product, rep targets
# carry a rep but no product, product targets a product but no rep.
_TARGET_LEVELS = {
    "region": ("regionkey", lambda: F.col("salesrepkey").isNull() & F.col("productkey").isNull()),
    "rep": ("salesrepkey", lambda: F.col("salesrepkey").isNotNull() & F.col("productkey").isNull()),
    "product": ("productkey", lambda: F.col("productkey").isNotNull() & F.col("salesrepkey").isNull()),
}


def sales_target_achievement(
    lines: DataFrame, targets: DataFrame, by: str = "region", products: DataFrame | None = None
) -> DataFrame:
    """Monthly revenue against revenue targets by region, rep or product category.

    Both sides are summed per month and key before a full outer match, so
    targets without sales and sales without targets are both kept. For
    ``by="category"`` product-level targets and invoice lines are rolled up
    to the cleaned product category (``products`` is required); lines and
    targets of unknown products then share the NULL category.
    """
    level = "product" if by == "category" else by
    if level not in _TARGET_LEVELS:
        raise ValueError(f"unknown target dimension {by!r}; expected region, rep or category")
    key, stated = _TARGET_LEVELS[level]
    actual = lines.where(F.col(key).isNotNull()).select(month_start("datekey").alias("month"),
                                                        F.col(key).alias("k"), "netsales")
    target = targets.where(stated() & F.col(key).isNotNull()).select(
        month_start("datekey").alias("month"), F.col(key).alias("k"), "targetrevenue")
    if by == "category":
        if products is None:
            raise ValueError("targets by category need the product dimension")
        cat = products.select(F.col("productkey").alias("_pk"), "category")

        def to_category(df: DataFrame) -> DataFrame:
            reduced = df.groupBy("month", "k").agg(*[F.sum(c).alias(c) for c in df.columns if c not in ("month", "k")])
            j = reduced.join(cat, reduced["k"] == cat["_pk"], "left")
            return j.drop("k", "_pk").withColumnRenamed("category", "k")

        actual, target = to_category(actual), to_category(target)
    a = actual.groupBy(F.col("month").alias("_am"), F.col("k").alias("_ak")).agg(
        F.sum("netsales").alias("actual_revenue"))
    t = target.groupBy(F.col("month").alias("_tm"), F.col("k").alias("_tk")).agg(
        F.sum("targetrevenue").alias("target_revenue"))
    match = (a["_am"] == t["_tm"]) & (a["_ak"].eqNullSafe(t["_tk"]) if by == "category" else a["_ak"] == t["_tk"])
    j = a.join(t, match, "full")
    name = {"region": "region_id", "rep": "sales_rep_id", "category": "category"}[by]
    key_col = F.when(F.col("_am").isNotNull(), F.col("_ak")).otherwise(F.col("_tk"))
    return j.select(
        F.coalesce("_am", "_tm").alias("month"),
        key_col.alias(name),
        F.col("actual_revenue").cast(M28).alias("actual_revenue"),
        F.col("target_revenue").cast(M28).alias("target_revenue"),
        ratio("actual_revenue", "target_revenue").alias("achievement_pct"),
    )


def inventory_turnover_by(lines: DataFrame, inventory: DataFrame, by: str = "product") -> DataFrame:
    """Monthly turnover per product, warehouse or region: invoice COGS over the mean of per-date stock totals.

    Stock is totalled per key and snapshot date first (over the other
    dimension), then averaged over the month's snapshot dates. COGS comes
    from invoice lines of the same key and month, 0 when there are none.
    """
    keys = {"product": ("productkey", "product_id"), "warehouse": ("warehousekey", "warehouse_id"),
            "region": ("regionkey", "region_id")}
    if by not in keys:
        raise ValueError(f"unknown turnover dimension {by!r}; expected product, warehouse or region")
    key, name = keys[by]
    per_date = inventory.groupBy(key, "datekey").agg(F.sum("inventoryvalue").alias("_total"))
    stock = per_date.groupBy(month_start("datekey").alias("month"), F.col(key).alias(name)).agg(
        (F.sum("_total").cast("double") / F.count("_total")).alias("avg_inventory_value")
    )
    cogs = (
        lines.groupBy(month_start("datekey").alias("_m"), F.col(key).alias("_k"))
        .agg(F.sum("cogs").alias("_cogs"), F.count(F.lit(1)).alias("_lines"))
    )
    j = stock.join(cogs, (stock["month"] == cogs["_m"]) & (stock[name] == cogs["_k"]), "left")
    cogs_amount = F.when(F.col("_lines").isNull(), F.lit(0)).otherwise(F.col("_cogs")).cast(M28)
    return j.select(
        "month", name, "avg_inventory_value",
        cogs_amount.alias("cogs_amount"),
        ratio(cogs_amount, "avg_inventory_value").alias("turnover"),
    )


def slow_moving_inventory(inventory: DataFrame, days: int = 90) -> DataFrame:
    """Share of stock value older than ``days`` by month, product and warehouse."""
    slow = F.when(F.col("averageagedays") > days, F.col("inventoryvalue")).otherwise(F.lit(0))
    agg = inventory.groupBy(
        month_start("datekey").alias("month"),
        F.col("productkey").alias("product_id"),
        F.col("warehousekey").alias("warehouse_id"),
    ).agg(F.sum("inventoryvalue").cast(M28).alias("total_value"), F.sum(slow).cast(M28).alias("slow_value"))
    return agg.withColumn("slow_share", ratio("slow_value", "total_value"))


def otif_by(orders: DataFrame, grain: str = "week", by: str = "region") -> DataFrame:
    """On-time-in-full rate of order lines per week or month and stored region, customer or product.

    A week starts on the Monday on or before the order date. A NULL key is
    its own group; a NULL flag counts as not on time or not in full.
    """
    periods = {"week": ("week_start", lambda d: week_start(d)), "month": ("month", lambda d: F.trunc(d, "month"))}
    keys = {"region": ("regionkey", "region_id"), "customer": ("customerkey", "customer_id"),
            "product": ("productkey", "product_id")}
    if grain not in periods or by not in keys:
        raise ValueError(f"unknown OTIF grain {grain!r} or dimension {by!r}")
    period_name, period = periods[grain]
    key, name = keys[by]
    agg = orders.groupBy(period(date_from_key("orderdatekey")).alias(period_name), F.col(key).alias(name)).agg(
        F.count(F.lit(1)).alias("lines"),
        count_true(F.col("isontime") & F.col("isinfull")).alias("otif_lines"),
    )
    return agg.withColumn("otif_rate", ratio("otif_lines", "lines"))


def net_inventory(inventory: DataFrame) -> DataFrame:
    """Stock value net of provision for every snapshot."""
    return inventory.select(
        "datekey", "productkey", "warehousekey",
        F.col("inventoryvalue").alias("inventory_value"),
        F.col("provisionamount").alias("provision_amount"),
        (F.col("inventoryvalue") - F.col("provisionamount")).cast("decimal(19,2)").alias("net_inventory_value"),
    )


def production_efficiency(production: DataFrame) -> DataFrame:
    """Monthly output, scrap rate and machine utilisation by warehouse."""
    agg = production.groupBy(
        month_start("datekey").alias("month"), F.col("warehousekey").alias("warehouse_id")
    ).agg(
        F.sum("producedqty").cast(M28).alias("produced_qty"),
        F.sum("scrapqty").cast(M28).alias("scrap_qty"),
        F.sum("machinehours").cast(M28).alias("machine_hours"),
        F.sum("downtimehours").cast(M28).alias("downtime_hours"),
    )
    return agg.select(
        "*",
        ratio("scrap_qty", "produced_qty").alias("scrap_rate"),
        ratio("machine_hours", F.col("machine_hours") + F.col("downtime_hours")).alias("utilization"),
    )


def operating_cash_flow_ratio(cash_flows: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Quarterly operating cash flow over short-term liabilities, by region.

    Operating cash flow is the quarter's sum of cash-flow postings to
    accounts of category Operating. Short-term liabilities are the absolute
    balance of postings to Liabilities accounts of subcategory Current on the
    quarter's last date with such a posting. Postings without a region form
    their own group, and a quarter may have only one of the two. Quarters
    follow from the date keys; postings without a valid date are left out.
    """
    day = date_from_key("datekey")
    when = [F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.col("regionkey").alias("region_id")]

    def postings(facts: DataFrame, kept: Column) -> DataFrame:
        wanted = accounts.where(kept).select("glaccountkey")
        return facts.join(wanted, "glaccountkey", "left_semi").where(day.isNotNull())

    flows = postings(cash_flows, F.col("category") == "Operating").groupBy(*when).agg(
        F.sum("cashflowamount").cast(M28).alias("operating_cash_flow"))
    owed = (
        postings(balances, (F.col("category") == "Liabilities") & (F.lower(F.trim("subcategory")) == "current"))
        .groupBy(*when, "datekey").agg(F.sum("balanceamount").alias("balance"))
        .groupBy("year", "quarter", "region_id")
        .agg(F.abs(F.max_by("balance", "datekey")).cast(M28).alias("short_term_liabilities"), F.max("datekey").alias("balance_datekey"))
    )
    return _both_sides(flows, owed, ["year", "quarter", "region_id"]).select(
        "year", "quarter", "region_id", "operating_cash_flow", "short_term_liabilities", "balance_datekey",
        ratio("operating_cash_flow", "short_term_liabilities").alias("operating_cash_flow_ratio"),
    )


def _both_sides(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two tables with one row per key side by side; NULL keys match, and a missing side is NULL."""
    own = lambda df: [c for c in df.columns if c not in keys]
    padded = a.unionByName(b, allowMissingColumns=True)
    return padded.groupBy(*keys).agg(*[F.max(c).alias(c) for c in (*own(a), *own(b))])


def cash_tied_up(balances: DataFrame, accounts: DataFrame, inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Cash tied up in receivables and stock at the end of each month, by region.

    Receivables are a region's balance on its latest date in the month with
    postings to an account named Receivables. Stock is valued at the latest
    count in the month of each product and warehouse, in the warehouse's
    region. Nothing is carried over from earlier months.
    """
    month = month_start("datekey").alias("month")
    named = accounts.where(F.lower(F.trim("glaccountname")) == "receivables").select("glaccountkey")
    receivables = (
        balances.join(named, "glaccountkey", "left_semi")
        .groupBy(month, F.col("regionkey").alias("region_id"), "datekey").agg(F.sum("balanceamount").alias("balance"))
        .groupBy("month", "region_id").agg(F.max_by("balance", "datekey").alias("receivables"))
    )
    region = warehouses.groupBy("warehousekey").agg(F.min("regionkey").alias("region_id"))
    stock = (
        inventory.groupBy(month, "productkey", "warehousekey", "datekey").agg(F.sum("inventoryvalue").alias("value"))
        .groupBy("month", "productkey", "warehousekey").agg(F.max_by("value", "datekey").alias("value"))
        .groupBy("month", "warehousekey").agg(F.sum("value").alias("value"))
        .join(region, "warehousekey", "left").groupBy("month", "region_id").agg(F.sum("value").alias("inventory_value"))
    )
    both = _both_sides(receivables, stock, ["month", "region_id"])
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(M28)
    return both.select("month", "region_id", amount("receivables").alias("receivables"), amount("inventory_value").alias("inventory_value"),
                       (amount("receivables") + amount("inventory_value")).cast(M29).alias("tied_up"))


def ledger_invoice_reconciliation(lines: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly revenue and cost of goods in invoices and ledger, by region, with what the ledger has more.

    A region or month that only one side knows is kept, with 0 for the other.
    """
    month = month_start("datekey").alias("month")
    invoices = lines.groupBy(month, F.col("regionkey").alias("region_id")).agg(
        F.sum("netsales").alias("invoice_revenue"), F.sum("cogs").alias("invoice_cogs"))
    kinds = accounts.where(F.col("category").isin("Revenue", "Cogs")).select("glaccountkey", "category")
    of = lambda kind: F.sum(F.when(F.col("category") == kind, F.col("amount")))
    posted = ledger.join(kinds, "glaccountkey").groupBy(month, F.col("regionkey").alias("region_id")).agg(
        of("Revenue").alias("ledger_revenue"), F.abs(of("Cogs")).alias("ledger_cogs"))
    both = _both_sides(invoices, posted, ["month", "region_id"])
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(M28)
    columns = []
    for kind in ("revenue", "cogs"):
        own, other = amount(f"invoice_{kind}"), amount(f"ledger_{kind}")
        columns += [own.alias(f"invoice_{kind}"), other.alias(f"ledger_{kind}"), (other - own).cast(M29).alias(f"{kind}_difference")]
    return both.select("month", "region_id", *columns)


def revenue_growth_bridge(lines: DataFrame) -> DataFrame:
    """Year-on-year revenue growth per quarter and region, split into volume, list price, discount and product range.

    Each product's change is explained by its quantity at last year's revenue
    a piece, then by its mean list price, then by what discounts took off.
    Products without lines in both quarters, or without last year's quantity
    or list value, make up the range effect. The four effects add up to the growth.
    """
    quarter = F.trunc(date_from_key("datekey"), "quarter")
    sums = (
        lines.where(F.col("netsales").isNotNull() & F.col("listprice").isNotNull())
        .groupBy(quarter.alias("quarter"), F.col("regionkey").alias("region_id"), "productkey")
        .agg(F.sum("quantity").alias("q"), F.sum((F.col("listprice") * F.col("quantity")).cast("decimal(38,6)")).alias("l"), F.sum("netsales").alias("n"))
        .where(F.col("quarter").isNotNull())
    )
    # Every sum serves its own quarter and, as last year's, the one a year later.
    own, none = F.struct("q", "l", "n"), F.lit(None).cast("struct<q:decimal(28,2),l:decimal(38,6),n:decimal(28,2)>")
    seen = F.explode(F.array(
        F.struct(F.col("quarter"), own.alias("now"), none.alias("then")),
        F.struct(F.add_months("quarter", 12).alias("quarter"), none.alias("now"), own.alias("then")),
    ))
    pairs = sums.select("region_id", "productkey", seen.alias("s")).select("region_id", "productkey", "s.*").groupBy(
        "quarter", "region_id", "productkey").agg(F.max("now").alias("now"), F.max("then").alias("then"))

    double = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    Q, L, N, q, l, n = (double(f"{side}.{c}") for side in ("now", "then") for c in "qln")
    compared = F.col("now").isNotNull() & F.col("then").isNotNull() & (q != 0) & (l != 0)
    growth, worth = Q / F.nullif(q, F.lit(0.0)), n / F.nullif(l, F.lit(0.0))
    total = lambda effect, where=compared: F.coalesce(F.sum(F.when(where, effect)), F.lit(0.0))
    revenue = lambda side: F.coalesce(F.sum(f"{side}.n"), F.lit(0)).cast(M28)
    bridge = pairs.groupBy("quarter", "region_id").agg(
        revenue("then").alias("prior_revenue"), revenue("now").alias("revenue"),
        total(n * (growth - 1)).alias("volume_effect"), total((L - l * growth) * worth).alias("price_effect"),
        total(N - L * worth).alias("discount_effect"), total(N - n, ~compared).alias("range_effect"),
        F.max(F.when(F.col("now").isNotNull(), F.col("quarter"))).alias("_sold"),
    )
    # One row per quarter and region is left here, few enough for one task.
    everywhere = Window.partitionBy(F.lit(0))
    first, last = F.add_months(F.min("_sold").over(everywhere), 12), F.max("_sold").over(everywhere)
    return bridge.withColumn("_inside", F.col("quarter").between(first, last)).where("_inside").drop("_sold", "_inside")


def operating_margin_bridge(monthly: DataFrame) -> DataFrame:
    """What moved the company's operating margin against the same quarter last year, by region.

    Takes the monthly profit and loss by region. Each region's gross profit
    and operating expense count as shares of the company's revenue, then and
    now; the changes of all shares add up to the change of the margin.
    """
    amount = lambda c, name: F.sum(c).cast("double").alias(name)
    sums = (
        monthly.groupBy(F.trunc("period_month", "quarter").alias("quarter"), "region_id")
        .agg(amount("revenue_amount", "revenue"), amount("gross_profit_amount", "gross"), amount("opex_amount", "expense"))
        .where(F.col("quarter").isNotNull())
    )
    # Every sum serves its own quarter and, as last year's, the one a year later.
    measures = ("revenue", "gross", "expense")
    zero = [F.lit(0.0).alias(f"prior_{c}") for c in measures]
    now = sums.select("quarter", "region_id", *measures, *zero, F.col("quarter").alias("_posted"))
    then = sums.select(F.add_months("quarter", 12).alias("quarter"), "region_id", *[F.lit(0.0).alias(c) for c in measures],
                       *[F.col(c).alias(f"prior_{c}") for c in measures], F.lit(None).cast("date").alias("_posted"))
    both = [*measures, *[f"prior_{c}" for c in measures]]
    regions = now.unionByName(then).groupBy("quarter", "region_id").agg(*[F.sum(c).alias(c) for c in both], F.max("_posted").alias("_posted"))
    # One row per quarter and region is left here, few enough for one task.
    company, everywhere = Window.partitionBy("quarter"), Window.partitionBy(F.lit(0))
    first, last = F.add_months(F.min("_posted").over(everywhere), 12), F.max("_posted").over(everywhere)
    totals = regions.withColumns({f"_{c}": F.sum(c).over(company) for c in both} | {"_inside": F.col("quarter").between(first, last)})
    effect = lambda c: ratio(c, "_revenue") - ratio(f"prior_{c}", "_prior_revenue")
    return totals.where("_inside").select(
        "quarter", "region_id", effect("gross").alias("gross_profit_effect"), effect("expense").alias("expense_effect"),
        ratio(F.col("_gross") + F.col("_expense"), "_revenue").alias("operating_margin"),
        ratio(F.col("_prior_gross") + F.col("_prior_expense"), "_prior_revenue").alias("prior_margin"),
    )


def allocate_stock_to_open_orders(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Promise each product's stock to its open order lines, earliest promised date first.

    A line is open while it has neither a ship date nor a shipped quantity.
    Stock is the latest count of each warehouse, all warehouses together. The
    last line served may get a part. Lines of one product are ranked over all
    tasks, so a product that most orders ask for is no bottleneck.
    """
    stock = (
        inventory.groupBy("productkey", "warehousekey", "datekey").agg(F.coalesce(F.sum("closingqty"), F.lit(0)).alias("qty"))
        .groupBy("productkey", "warehousekey").agg(F.max_by("qty", "datekey").alias("qty"))
        .groupBy("productkey").agg(F.sum("qty").alias("_stock"))
    )
    wanted = F.greatest(F.coalesce("orderedqty", F.lit(0)), F.lit(0)).cast(M28)
    lines = orders.where(F.col("actualshipdate").isNull() & F.col("shippedqty").isNull()).select(
        "ordernumber", "orderlineno", "orderdatekey", "productkey", "promiseddeliverydate", "orderedqty", wanted.alias("_wanted"))
    order = [F.col("promiseddeliverydate").asc_nulls_last(), *[F.col(c).asc() for c in ("orderdatekey", "ordernumber", "orderlineno", "orderedqty")]]
    served = ranked_running_total(lines, ["productkey"], order, "_wanted", "_rank", "_through").join(stock, "productkey", "left")
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_through") - F.col("_wanted"))
    allocated = F.greatest(F.least(left, "_wanted"), F.lit(0)).cast("decimal(18,2)")
    return served.select(
        "ordernumber", "orderlineno", "orderdatekey", "productkey", "promiseddeliverydate", "orderedqty",
        allocated.alias("allocated_qty"), (F.col("orderedqty") - allocated).cast("decimal(19,2)").alias("short_qty"))


def forecast_vs_actual(predictions: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each region's forecast against the actual volume of the month it forecasts.

    A prediction made at ``ds`` is for the next month. Regions are matched
    NULL-safely; a month with no actual row gives a NULL actual.
    """
    pred = predictions.select(
        "region_id", F.add_months("ds", 1).alias("target_month"), F.col("y_pred").cast("double").alias("forecast")
    )
    act = monthly.groupBy(F.col("ds").alias("_ds"), F.col("region_id").alias("_r")).agg(
        F.sum("shipped_qty").cast("double").alias("actual")
    )
    j = pred.join(act, (pred["target_month"] == act["_ds"]) & pred["region_id"].eqNullSafe(act["_r"]), "left")
    return j.select(
        "region_id", "target_month", "forecast", "actual",
        ratio(F.col("forecast") - F.col("actual"), "actual").alias("variance_pct"),
    )


def executive_kpis(
    pl_lines: DataFrame,
    lines: DataFrame,
    targets: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """The monthly north-star KPIs in one row per month.

    operating_margin_pct: operating profit over revenue of all regional
    ledger postings. target_achievement_pct: invoice revenue of lines with a
    region over region-level revenue targets. inventory_turnover: absolute
    ledger cost of goods over the mean of the month's per-date total stock
    value. otif_rate: order lines on time and in full over all lines. Each
    fact is aggregated to the month once, on its own, before the months are
    matched; each measure is NULL when its divisor is 0 or missing.
    """
    category = F.col("category")
    finance = pl_lines.groupBy(month_start("date_id").alias("month")).agg(
        F.sum(F.when(category == "Revenue", F.col("amount")).otherwise(F.lit(0))).alias("_rev"),
        F.sum(F.when(category.isin("Revenue", "Cogs", "Opex"), F.col("amount")).otherwise(F.lit(0))).alias("_op"),
        F.sum(F.when(category == "Cogs", F.col("amount"))).alias("_cogs"),
    )
    actual = (lines.where(F.col("regionkey").isNotNull())
              .groupBy(month_start("datekey").alias("month")).agg(F.sum("netsales").alias("_actual")))
    target = (targets.where(_TARGET_LEVELS["region"][1]() & F.col("regionkey").isNotNull())
              .groupBy(month_start("datekey").alias("month")).agg(F.sum("targetrevenue").alias("_target")))
    per_date = inventory.groupBy("datekey").agg(F.sum("inventoryvalue").alias("_total"))
    stock = per_date.groupBy(month_start("datekey").alias("month")).agg(
        (F.sum("_total").cast("double") / F.count("_total")).alias("_avg_stock"))
    service = orders.groupBy(month_start("orderdatekey").alias("month")).agg(
        F.count(F.lit(1)).alias("_lines"), count_true(F.col("isontime") & F.col("isinfull")).alias("_otif"))
    months = finance
    for part in (actual, target, stock, service):
        months = months.join(part, "month", "full")
    months = months.where(F.col("month").isNotNull())
    return months.select(
        "month",
        ratio("_op", "_rev").alias("operating_margin_pct"),
        ratio("_actual", "_target").alias("target_achievement_pct"),
        ratio(F.abs(F.col("_cogs")), "_avg_stock").alias("inventory_turnover"),
        ratio("_otif", "_lines").alias("otif_rate"),
    )
