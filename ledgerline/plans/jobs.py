"""Named jobs: each takes a session and the root of a Parquet drop.

Every job reads whole tables from ``root`` and returns a DataFrame. Jobs
that publish a mart or feature table write it to the warehouse first and
return the table as stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import calendar_dimension as calendar_dimension_between
from ledgerline.functions.dates import date_from_key
from ledgerline.operators import approx, cleaning, derive, quality
from ledgerline.plans import backtest, enrich, features, forecast, kpis, loads, marts, monthly, monthly_quality, refresh, views
from ledgerline.plans.forecast import ForecastSpec
from ledgerline.plans.star import Star
from ledgerline.sources.csv_drop import CsvDrop, export_csv_snapshot
from ledgerline.sources.jdbc import jdbc_sink, jdbc_source
from ledgerline.sources.schemas import STATEMENTS, TABLES, drop_schema
from ledgerline.sources.tables import Drop, read_drop_table
from ledgerline.sources.warehouse import publish_table, table_location


def _star(spark: SparkSession, root: str) -> Star:
    return Star.from_drop(spark, root)


# Cleaning and deduplication -------------------------------------------------


def clean_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with codes and channel upper-case, names and categories title case, NULL active flags true."""
    return cleaning.clean_customer(read_drop_table(spark, root, "dimcustomer"))


def clean_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with code and unit upper-case, names and categories title case, NULL active flags true."""
    return cleaning.clean_product(read_drop_table(spark, root, "dimproduct"))


def clean_region(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension with country code upper-case and country, region and city names title case."""
    return cleaning.clean_region(read_drop_table(spark, root, "dimregion"))


def clean_gl_account(spark: SparkSession, root: str) -> DataFrame:
    """Ledger accounts with statement type upper-case and category title case (COGS becomes Cogs)."""
    return cleaning.clean_gl_account(read_drop_table(spark, root, "dimglaccount"))


def dedup_customer(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers, one per code: the lowest key wins; a NULL code is kept."""
    return _star(spark, root).customers


def dedup_product(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned products, one per code: the lowest key wins; a NULL code is kept."""
    return _star(spark, root).products


def dedup_region(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned regions, one per country code, region and city (NULL equals ''): the lowest key wins."""
    return _star(spark, root).regions


# Derivations and repairs ----------------------------------------------------


def calendar_filter(spark: SparkSession, root: str) -> DataFrame:
    """Month-end stock snapshots only."""
    return derive.calendar_filter(read_drop_table(spark, root, "factinventory"), "datekey", "month_end")


def sales_line_measures(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line discount, net sales, cost of goods and margin from price, quantity and stand-in rates."""
    return derive.sales_line_measures(read_drop_table(spark, root, "factsales"))


def order_service_flags(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled quantity and on-time and in-full flags of each order line (98 percent in full)."""
    return derive.order_service_flags(read_drop_table(spark, root, "factorders"))


def inventory_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock, stock value and provision of each conformed stock snapshot."""
    return derive.inventory_roll_forward(_star(spark, root).inventory)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stock snapshots cast and rounded to their declared types."""
    return derive.conform_schema(read_drop_table(spark, root, "factinventory"), "factinventory")


def coerce_nullable_key(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ledger region key with its repaired integer key and its row count."""
    pl = read_drop_table(spark, root, "factfinancepl")
    counts = pl.groupBy(F.col("regionkey").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "raw_value",
        derive.coerce_nullable_key("raw_value").alias("region_key"),
        "rows",
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines numbered 1..n in a reproducible order."""
    return derive.load_fact(read_drop_table(spark, root, "factsales"), "factsales")


# Staging ----------------------------------------------------------------------


def stg_customer(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, deduplicated customers under staging names."""
    return _star(spark, root).stg_customer


def stg_sales(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines under staging names, each with a distinct row id."""
    return _star(spark, root).stg_sales


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines under staging names; the row id identifies a line, which every order count counts."""
    return _star(spark, root).stg_orders


def stg_finance_pl(spark: SparkSession, root: str) -> DataFrame:
    """Ledger postings with repaired region keys under staging names; postings without a region are dropped."""
    return _star(spark, root).stg_finance_pl


# Enrichment ------------------------------------------------------------------


def int_sales_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines with calendar, geography, warehouse name and sales rep name; one row per line."""
    return enrich.int_sales_order_lines(_star(spark, root))


def int_orders_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with calendar, customer, product, warehouse and the order's geography; one row per line."""
    return enrich.int_orders_lines(_star(spark, root))


def int_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Conformed stock snapshots with calendar, warehouse name and the warehouse's geography."""
    return enrich.int_inventory_snapshot(_star(spark, root))


def int_production_lines(spark: SparkSession, root: str) -> DataFrame:
    """Production records with calendar, product, warehouse and the warehouse's geography."""
    return enrich.int_production_lines(_star(spark, root))


def int_sales_target(spark: SparkSession, root: str) -> DataFrame:
    """Sales targets with calendar, geography, rep and product attributes; missing rep or product allowed."""
    return enrich.int_sales_target(_star(spark, root))


def int_finance_pl_lines(spark: SparkSession, root: str) -> DataFrame:
    """Regional ledger postings with calendar, geography and cleaned account attributes."""
    return enrich.int_finance_pl_lines(_star(spark, root))


def int_finance_bs_lines(spark: SparkSession, root: str) -> DataFrame:
    """Regional balance-sheet postings with calendar, account and geography attributes."""
    return enrich.int_finance_bs_lines(_star(spark, root))


def int_finance_cf_lines(spark: SparkSession, root: str) -> DataFrame:
    """Regional cash-flow postings with calendar, account and geography attributes."""
    return enrich.int_finance_cf_lines(_star(spark, root))


# Reporting views ---------------------------------------------------------------


def vw_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily invoice revenue, margin and quantity by coarse region, country and product category."""
    return views.vw_sales_daily(_star(spark, root))


def vw_finance_pl_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ledger amounts by coarse region and account, postings without a region included."""
    return views.vw_finance_pl_monthly(_star(spark, root))


def vw_inventory_monthend(spark: SparkSession, root: str) -> DataFrame:
    """Stock snapshots with period, warehouse, product category and name; no aggregation."""
    return views.vw_inventory_monthend(_star(spark, root))


# Marts (each is published as a table) ---------------------------------------


def finance_pl_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly revenue, costs, gross and operating profit and margins by city-level region."""
    return publish_table(MARTS["finance_pl_by_period"](_star(spark, root)), "finance_pl_by_period")


def finance_margin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish yearly revenue, costs, gross and net profit and margins by city-level region."""
    return publish_table(MARTS["finance_margin_summary"](_star(spark, root)), "finance_margin_summary")


def finance_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly Cogs and Opex by subcategory with each cost's share of revenue."""
    return publish_table(MARTS["finance_cost_breakdown"](_star(spark, root)), "finance_cost_breakdown")


def sales_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily order-line counts, quantities and service rates by region."""
    return publish_table(MARTS["sales_daily_revenue"](_star(spark, root)), "sales_daily_revenue")


def sales_customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly service and cancellation KPIs per customer, located by its own region."""
    return publish_table(MARTS["sales_customer_kpis"](_star(spark, root)), "sales_customer_kpis")


def sales_product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly shipped quantity per region and product against summed targets."""
    return publish_table(MARTS["sales_product_performance"](_star(spark, root)), "sales_product_performance")


def ops_fulfillment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly fulfilment, fill and cancellation rates by region and warehouse."""
    return publish_table(MARTS["ops_fulfillment_rate"](_star(spark, root)), "ops_fulfillment_rate")


def inventory_stock_age(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly stock, value and quantity-weighted stock age per warehouse and product."""
    return publish_table(MARTS["inventory_stock_age"](_star(spark, root)), "inventory_stock_age")


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Publish monthly turnover and days on hand by country and coarse region."""
    return publish_table(MARTS["inventory_turnover"](_star(spark, root)), "inventory_turnover")


# Feature tables ----------------------------------------------------------------

SALES = ForecastSpec(
    target="y_shipped_qty_1m", entity=["region_id"], run_name="sales_linear_regression_baseline",
    output_name="sales_linear_regression_baseline", holdout_table="ml_pred_sales_1m_holdout",
    score_table="ml_pred_sales_1m",
)
INVENTORY = ForecastSpec(
    target="y_avg_inventory_value_1m", entity=["country_name", "region_name"],
    run_name="inventory_linear_regression_baseline", output_name="linear_regression_baseline",
    holdout_table="ml_pred_inventory_1m_holdout", score_table="ml_pred_inventory_1m",
)
PROFIT = ForecastSpec(
    target="y_operating_profit_1m", entity=["region_id"], run_name="profit_linear_regression_baseline",
    output_name="linear_regression_baseline", holdout_table="ml_pred_profit_1m_holdout",
    score_table="ml_pred_profit_1m",
)
PROFIT_MARGIN = ForecastSpec(
    target="y_operating_margin_pct_1m", entity=["region_id"], run_name="profit_margin_linear_regression_baseline",
    output_name="linear_regression_baseline", holdout_table="ml_pred_profit_margin_1m",
)


def _sales_features(spark: SparkSession, root: str) -> DataFrame:
    daily = sales_daily_revenue(spark, root)
    return features.ml_train_sales_monthly(daily)


def _inventory_features(spark: SparkSession, root: str) -> DataFrame:
    return features.ml_train_inventory_monthly(inventory_turnover(spark, root))


def _profit_features(spark: SparkSession, root: str) -> DataFrame:
    return features.ml_train_profit_monthly(
        finance_pl_by_period(spark, root), sales_daily_revenue(spark, root), inventory_turnover(spark, root),
    )


def ml_train_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly sales feature table with next-month shipped-quantity labels."""
    return publish_table(_sales_features(spark, root), "ml_train_sales_monthly")


def ml_train_inventory_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly inventory feature table with next-month stock value labels."""
    return publish_table(_inventory_features(spark, root), "ml_train_inventory_monthly")


def ml_train_profit_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly profit feature table with next-month operating profit labels."""
    return publish_table(_profit_features(spark, root), "ml_train_profit_monthly")


# Forecasts ---------------------------------------------------------------------


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Usable sales feature rows labelled train (earliest 80 percent) or test."""
    frame, _ = forecast.training_frame(ml_train_sales_monthly(spark, root), SALES.target)
    return forecast.chronological_split(frame, SALES.order_keys, 0.8).select("ds", "region_id", "split")


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the naive forecast 'next month ships what this month shipped'."""
    f = ml_train_sales_monthly(spark, root)
    return forecast.forecast_errors(
        f.select(F.col("y_shipped_qty_1m").alias("actual"), F.col("shipped_qty").alias("predicted")),
        "actual", "predicted",
    )


def train_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train the shipped-quantity model, register it, and return its holdout predictions."""
    return forecast.train_forecast(ml_train_sales_monthly(spark, root), SALES, forecast.ModelRegistry(spark))


def train_inventory_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train the average stock value model, register it, and return its holdout predictions."""
    return forecast.train_forecast(ml_train_inventory_monthly(spark, root), INVENTORY, forecast.ModelRegistry(spark))


def train_profit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train the operating profit model, register it, and return its holdout predictions."""
    return forecast.train_forecast(ml_train_profit_monthly(spark, root), PROFIT, forecast.ModelRegistry(spark))


def train_profit_margin_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the operating-margin model; the model itself is not kept."""
    return forecast.train_forecast(ml_train_profit_monthly(spark, root), PROFIT_MARGIN, None)


def _exports(spark: SparkSession) -> str:
    return table_location(spark, "exports")


def _train_and_score(spark: SparkSession, spec: ForecastSpec, features_of, *marts_read: DataFrame) -> DataFrame:
    """Publish the feature table of the given marts, train on it and score every complete month with that very model."""
    registry, run_id = forecast.ModelRegistry(spark), f"{spec.run_name}-{uuid.uuid4().hex}"
    rows = publish_table(features_of(*marts_read), features_of.__name__)
    forecast.train_forecast(rows, spec, registry, run_id=run_id)
    every_month = features_of(*marts_read, keep_unlabelled=True)
    return forecast.score_forecast(every_month, spec, registry, export_root=_exports(spark), run_id=run_id)


def score_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train on these tables, then score every feature-complete month with that model."""
    return _train_and_score(spark, SALES, features.ml_train_sales_monthly, sales_daily_revenue(spark, root))


def score_inventory_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train on these tables, then score every feature-complete month with that model."""
    return _train_and_score(spark, INVENTORY, features.ml_train_inventory_monthly, inventory_turnover(spark, root))


def score_profit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train on these tables, then score every feature-complete month with that model."""
    return _train_and_score(spark, PROFIT, features.ml_train_profit_monthly, finance_pl_by_period(spark, root), sales_daily_revenue(spark, root), inventory_turnover(spark, root))


def compare_sales_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors of the regression, refitted every month, and of two simple forecasts; the best one is promoted."""
    every_month = features.ml_train_sales_monthly(sales_daily_revenue(spark, root), keep_unlabelled=True)
    simple = {"last_month": "shipped_qty", "three_month_mean": "shipped_qty_roll_mean_3"}
    return backtest.compare_forecasts(every_month, SALES, simple, forecast.ModelRegistry(spark), "ml_backtest_sales_1m")


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Each region's scored forecast against the actual shipped quantity of the month it forecasts."""
    preds = score_sales_forecast(spark, root)
    monthly = features.monthly_sales(sales_daily_revenue(spark, root))
    return kpis.forecast_vs_actual(preds, monthly)


# KPIs ----------------------------------------------------------------------------


def gross_margin_by(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoice gross margin percent by region, by product and by customer segment."""
    star = _star(spark, root)
    return kpis.gross_margin_by(star.raw("factsales"), star.customers)


def operating_cash_flow_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly operating cash flow over short-term liabilities by region."""
    star = _star(spark, root)
    return kpis.operating_cash_flow_ratio(star.fact("factfinancecf"), star.fact("factfinancebs"), star.accounts)


def cash_tied_up(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash tied up in receivables and stock, by region."""
    star = _star(spark, root)
    return kpis.cash_tied_up(star.fact("factfinancebs"), star.accounts, star.inventory, star.warehouses)


def revenue_growth_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year revenue growth per quarter and region by cause: volume, list price, discount or product range."""
    return kpis.revenue_growth_bridge(read_drop_table(spark, root, "factsales"))


def operating_margin_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Change of the company's operating margin on the same quarter last year, by region: gross profit or expenses."""
    return kpis.operating_margin_bridge(MARTS["finance_pl_by_period"](_star(spark, root)))


def allocate_stock_to_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stock promised to each open order line, earliest promised date first, and what it lacks."""
    return kpis.allocate_stock_to_open_orders(read_drop_table(spark, root, "factorders"), _star(spark, root).inventory)


def ledger_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and cost of goods by region in invoices and ledger, with their differences."""
    star = _star(spark, root)
    return kpis.ledger_invoice_reconciliation(star.raw("factsales"), star.ledger, star.accounts)


def top_customer_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of invoice revenue from the ten largest customers."""
    return kpis.top_customer_revenue_share(read_drop_table(spark, root, "factsales"), 10)


def customer_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the largest customers that together first reach 80 percent of invoice revenue."""
    return kpis.customer_pareto(read_drop_table(spark, root, "factsales"), "0.8")


def discount_margin_impact(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin lost to discounts by stored region key."""
    return kpis.discount_margin_impact(read_drop_table(spark, root, "factsales"))


def sales_target_achievement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoice revenue against region-level revenue targets; both unmatched sides kept."""
    return kpis.sales_target_achievement(
        read_drop_table(spark, root, "factsales"), read_drop_table(spark, root, "factsalestarget")
    )


def discount_margin_impact_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin lost to discounts per stored product key."""
    return kpis.discount_margin_impact(read_drop_table(spark, root, "factsales"), "product")


def discount_margin_impact_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross margin lost to discounts per stored customer key."""
    return kpis.discount_margin_impact(read_drop_table(spark, root, "factsales"), "customer")


def top_customer_revenue_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of each region's invoice revenue from its ten largest customers."""
    return kpis.top_customer_revenue_share(read_drop_table(spark, root, "factsales"), 10, by_region=True)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly operating margin, target achievement, inventory turnover and OTIF in one row per month."""
    star = _star(spark, root)
    return kpis.executive_kpis(
        enrich.int_finance_pl_lines(star), star.raw("factsales"), star.raw("factsalestarget"),
        star.inventory, star.raw("factorders"),
    )


def sales_target_achievement_by_rep(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoice revenue per sales rep against rep-level revenue targets."""
    return kpis.sales_target_achievement(
        read_drop_table(spark, root, "factsales"), read_drop_table(spark, root, "factsalestarget"), "rep"
    )


def sales_target_achievement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoice revenue per product category against product-level revenue targets."""
    star = _star(spark, root)
    return kpis.sales_target_achievement(star.raw("factsales"), star.raw("factsalestarget"), "category", star.products)


def inventory_turnover_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per warehouse: invoice COGS shipped from it over its mean stock value."""
    star = _star(spark, root)
    return kpis.inventory_turnover_by(star.raw("factsales"), star.inventory, "warehouse")


def inventory_turnover_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per region of the warehouses that hold the stock and ship the invoice lines."""
    star = _star(spark, root)
    region = star.warehouses.groupBy("warehousekey").agg(F.min("regionkey").alias("regionkey"))
    located = [df.drop("regionkey").join(region, "warehousekey", "left") for df in (star.raw("factsales"), star.inventory)]
    return kpis.inventory_turnover_by(*located, "region")


def otif_by_customer_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time-in-full rate of order lines per stored customer key."""
    return kpis.otif_by(read_drop_table(spark, root, "factorders"), "month", "customer")


def otif_by_product_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time-in-full rate of order lines per stored product key."""
    return kpis.otif_by(read_drop_table(spark, root, "factorders"), "month", "product")


def inventory_turnover_by(spark: SparkSession, root: str) -> DataFrame:
    """Monthly turnover per product: invoice COGS over the mean of per-date stock totals."""
    star = _star(spark, root)
    return kpis.inventory_turnover_by(star.raw("factsales"), star.inventory)


def slow_moving_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Share of stock value older than 90 days by month, product and warehouse."""
    return kpis.slow_moving_inventory(_star(spark, root).inventory, 90)


def otif_by(spark: SparkSession, root: str) -> DataFrame:
    """Weekly on-time-in-full rate of order lines by stored region key."""
    return kpis.otif_by(read_drop_table(spark, root, "factorders"))


def net_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock value net of provision for every conformed stock snapshot."""
    return kpis.net_inventory(_star(spark, root).inventory)


def production_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production output, scrap rate and machine utilisation by warehouse."""
    return kpis.production_efficiency(read_drop_table(spark, root, "factproduction"))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Exact line counts and sketched distinct customers per month and region (within 5 percent)."""
    return approx.approx_distinct_customers_monthly(read_drop_table(spark, root, "factsales"))


def approx_ship_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of shipping delay per order month."""
    return approx.approx_ship_delay_quantiles(read_drop_table(spark, root, "factorders"))


# Data quality ------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the invoice-line columns staging declares required."""
    return quality.check_not_null(
        _star(spark, root).stg_sales, ["sales_id", "order_date", "customer_id", "product_id", "region_id"]
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes stored more than once, exactly as stored."""
    return quality.check_unique(read_drop_table(spark, root, "dimcustomer"), "customercode")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists for segment, type, statement type and currency."""
    star = _star(spark, root)
    parts = [
        quality.check_accepted_values(star.stg_customer, "customer_segment", ["Gold", "Silver", "Bronze"],
                                      "stg_customer"),
        quality.check_accepted_values(star.stg_customer, "customer_type", ["Retail", "Distributor", "Online"],
                                      "stg_customer"),
        quality.check_accepted_values(star.stg_gl_account, "statement_type", ["PL", "BS", "CF"], "stg_gl_account"),
        quality.check_accepted_values(star.stg_sales, "currency", ["EUR"], "stg_sales"),
        quality.check_accepted_values(star.stg_finance_pl, "currency", ["EUR"], "stg_finance_pl"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line keys that point to no customer, product, region, rep or warehouse."""
    star = _star(spark, root)
    s = star.stg_sales
    checks = [
        ("customer_id", star.stg_customer, "customer_id"),
        ("product_id", star.stg_product, "product_id"),
        ("region_id", star.stg_region, "region_id"),
        ("salesrep_id", star.stg_sales_rep, "sales_rep_id"),
        ("warehouse_id", star.stg_warehouse, "warehouse_id"),
    ]
    return quality.check_relationships_of(s, checks)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Invoice number and line number pairs found on more than one line."""
    return quality.check_unique_combination(
        read_drop_table(spark, root, "factsales"), ["invoicenumber", "invoicelineno"]
    )


#: Tables of the daily drop proper; the two statement tables come with it and are audited when loaded.
DAILY = tuple(t for t in TABLES if t not in STATEMENTS)


def _drop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_drop_table(spark, root, t) for t in DAILY}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table of the drop."""
    return quality.table_row_counts(_drop_tables(spark, root))


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated customer codes, product codes and region triples after cleaning, before dedup."""
    return quality.duplicate_natural_keys(
        cleaning.clean_customer(read_drop_table(spark, root, "dimcustomer")),
        cleaning.clean_product(read_drop_table(spark, root, "dimproduct")),
        cleaning.clean_region(read_drop_table(spark, root, "dimregion")),
    )


def check_table_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each declared primary key, required column, length or precision rule."""
    return quality.check_table_constraints(_drop_tables(spark, root))


def _parents(star: Star) -> dict[str, DataFrame]:
    return {
        "calendar": star.dimdate,
        "dimregion": star.regions,
        "dimglaccount": star.accounts,
        "dimwarehouse": star.warehouses,
        "dimsalesrep": star.reps,
        "dimcustomer": star.customers,
        "dimproduct": star.products,
    }


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows for every fact-to-dimension and dimension-to-region relationship."""
    star = _star(spark, root)
    children = {t: star.raw(t) for t in DAILY if t != "factfinancepl"}
    children["factfinancepl"] = star.ledger
    return quality.check_foreign_keys(children, _parents(star))


# Every mart, built from a star; the named jobs above publish the same plans.
MARTS = {
    "finance_pl_by_period": lambda star: marts.finance_pl_by_period(enrich.int_finance_pl_lines(star)),
    "finance_margin_summary": lambda star: marts.finance_margin_summary(enrich.int_finance_pl_lines(star)),
    "finance_cost_breakdown": lambda star: marts.finance_cost_breakdown(enrich.int_finance_pl_lines(star)),
    "sales_daily_revenue": lambda star: marts.sales_daily_revenue(star.stg_orders, star.stg_date, star.stg_region),
    "sales_customer_kpis": lambda star: marts.sales_customer_kpis(
        star.stg_orders, star.stg_customer, star.stg_region, star.stg_date),
    "sales_product_performance": lambda star: marts.sales_product_performance(
        star.stg_orders, star.stg_sales_target, star.stg_date, star.stg_region, star.stg_product),
    "ops_fulfillment_rate": lambda star: marts.ops_fulfillment_rate(
        star.stg_orders, star.stg_date, star.stg_warehouse, star.stg_region),
    "inventory_stock_age": lambda star: marts.inventory_stock_age(enrich.int_inventory_snapshot(star)),
    "inventory_turnover": lambda star: marts.inventory_turnover(
        enrich.int_inventory_snapshot(star), enrich.int_finance_pl_lines(star)),
}


ENRICHED = (
    enrich.int_sales_order_lines, enrich.int_orders_lines, enrich.int_inventory_snapshot, enrich.int_production_lines,
    enrich.int_sales_target, enrich.int_finance_pl_lines, enrich.int_finance_bs_lines, enrich.int_finance_cf_lines,
)


def build_models(star: Star) -> dict[str, DataFrame]:
    """Build and publish every mart and feature table of a star; returns the stored tables."""
    built = {name: publish_table(build(star), name) for name, build in MARTS.items()}
    built["ml_train_sales_monthly"] = publish_table(
        features.ml_train_sales_monthly(built["sales_daily_revenue"]), "ml_train_sales_monthly"
    )
    built["ml_train_inventory_monthly"] = publish_table(
        features.ml_train_inventory_monthly(built["inventory_turnover"]), "ml_train_inventory_monthly"
    )
    built["ml_train_profit_monthly"] = publish_table(
        features.ml_train_profit_monthly(
            built["finance_pl_by_period"], built["sales_daily_revenue"], built["inventory_turnover"]
        ),
        "ml_train_profit_monthly",
    )
    return built


def transform_and_test_star(star: Star) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build every model of a star, then run and publish every declared test.

    Staging models and enriched lines become temporary views, marts and feature tables are stored.
    """
    enriched = {build.__name__: build(star) for build in ENRICHED}
    for name, lines in (refresh.staging_tables(star) | enriched).items():
        lines.createOrReplaceTempView(name)
    built = build_models(star)
    return built, publish_table(refresh.quality_report(star, built), "quality_report")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of all declared tests over staging, marts and feature tables."""
    star = _star(spark, root)
    return refresh.quality_report(star, build_models(star))


def monthly_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of all declared staging tests; facts are tested only in months that changed since the last report."""
    tables = refresh.staging_tables(_star(spark, root))
    return monthly_quality.monthly_report(refresh.STAGING_TESTS, tables, table_location(spark, "quality/months"))


def transform_and_test(spark: SparkSession, root: str) -> DataFrame:
    """Build every staging view, enriched view, mart and feature table, then run every declared test."""
    return transform_and_test_star(_star(spark, root))[1]


# Loads, exports and connectors -----------------------------------------------


def _loaded_root(spark: SparkSession) -> str:
    return table_location(spark, "loaded")


def daily_load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Validate the sales domain of the drop and, when it passes, replace its loaded tables."""
    return loads.load_domain(spark, Drop(spark, root, omit_missing=True), "sales", _loaded_root(spark))


def daily_load_operations(spark: SparkSession, root: str) -> DataFrame:
    """Validate the operations domain of the drop and, when it passes, replace its loaded tables."""
    return loads.load_domain(spark, Drop(spark, root, omit_missing=True), "operations", _loaded_root(spark))


def daily_load_finance(spark: SparkSession, root: str) -> DataFrame:
    """Validate the finance domain of the drop and, when it passes, replace its loaded tables."""
    return loads.load_domain(spark, Drop(spark, root, omit_missing=True), "finance", _loaded_root(spark),
                             tables=("dimglaccount", "factfinancepl"))


def load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load all good rows of the drop, set the others aside and count both by reason."""
    return loads.load_with_quarantine(spark, Drop(spark, root, omit_missing=True), _loaded_root(spark))


def load_csv_snapshot(spark: SparkSession, csv_root: str, domain: str, run_date: str | None = None) -> DataFrame:
    """Like the daily loads, from the CSV snapshot of ``run_date`` (``YYYYMMDD``) or else the newest one."""
    return loads.load_domain(spark, CsvDrop(spark, csv_root, run_date), domain, _loaded_root(spark))


def clean_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned, deduplicated dimensions and count what changed."""
    specs = [
        ("dimcustomer", "customerkey", lambda d: cleaning.dedup_customer(cleaning.clean_customer(d))),
        ("dimproduct", "productkey", lambda d: cleaning.dedup_product(cleaning.clean_product(d))),
        ("dimregion", "regionkey", lambda d: cleaning.dedup_region(cleaning.clean_region(d))),
        ("dimglaccount", "glaccountkey", cleaning.clean_gl_account),
    ]
    rows = []
    for table, key, rewrite in specs:
        raw = read_drop_table(spark, root, table)
        kept = publish_table(rewrite(raw), f"clean/{table}", as_view=False)
        before = raw.select(*[F.col(c).alias(f"_b_{c}") for c in raw.columns])
        j = kept.join(before, kept[key] == before[f"_b_{key}"], "left")
        changed = F.lit(False)
        for c in raw.columns:
            changed = changed | ~j[c].eqNullSafe(j[f"_b_{c}"])
        stats = j.agg(F.count(F.lit(1)).alias("after"), F.count_if(changed).alias("changed")).first()
        rows.append((table, raw.count(), stats["after"], stats["changed"]))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint"
    )


def export_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Export every table as a CSV drop for 2025-12-31 under the warehouse."""
    target = table_location(spark, "exports/daily_drop")
    rows = []
    for t in DAILY:
        df = read_drop_table(spark, root, t)
        rel = export_csv_snapshot(df, target, t, "20251231")
        rows.append((t, rel, df.count()))
    return spark.createDataFrame(rows, "table_name string, relative_path string, rows_written bigint")


# An embedded database private to this process; no server is started.
EMBEDDED_DB_URL = "jdbc:derby:memory:ledgerline;create=true"


def database_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Replace a database table with the customer dimension and read it all back."""
    jdbc_sink(read_drop_table(spark, root, "dimcustomer"), EMBEDDED_DB_URL, "dimcustomer")
    back = jdbc_source(spark, EMBEDDED_DB_URL, "dimcustomer", partition_column="customerkey")
    schema = drop_schema("dimcustomer")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the three domains, clean dimensions, build and test, train and score.

    The models are built from the loaded tables. A rejected domain keeps
    its previously loaded tables, as a load that fails validation changes
    nothing; only when there are none yet are its tables taken from the
    drop as they are. The step's status says which. Returns one row per
    step with its row count and status.
    """
    steps = []

    def record(step: str, df: DataFrame, status_col: str | None = None, rejected: str = "rejected") -> bool:
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col(status_col)).alias("bad") if status_col else F.lit(0).alias("bad"),
        ).first()
        steps.append((step, stats["rows"], "ok" if stats["bad"] == 0 else rejected))
        return stats["bad"] == 0

    drop = Drop(spark, root)
    loaded = loads.LoadedTables(spark, _loaded_root(spark))
    tables: dict[str, DataFrame] = {}
    for domain in loads.DOMAINS:
        kept = all(loaded.exists(t) for t in loads.DOMAINS[domain])
        fallback = "rejected; previous tables kept" if kept else "rejected; models built from the drop"
        result = loads.load_domain(spark, Drop(spark, root, omit_missing=True), domain, loaded.root)
        written = record(f"daily_load_{domain}", result, "written", fallback)
        for t in loads.DOMAINS[domain]:
            tables[t] = loaded[t] if written or kept else drop[t]
    for t in TABLES:
        tables.setdefault(t, drop[t])
    record("clean_dimensions", clean_dimensions(spark, root))

    star = Star(spark, tables)
    built, report = transform_and_test_star(star)
    failing = report.where(F.col("failures") > 0).count()
    steps.append(("transform_and_test", report.count(), "ok" if failing == 0 else f"{failing} tests failing"))

    registry = forecast.ModelRegistry(spark)
    scoring = (
        (SALES, built["ml_train_sales_monthly"],
         features.ml_train_sales_monthly(built["sales_daily_revenue"], keep_unlabelled=True)),
        (INVENTORY, built["ml_train_inventory_monthly"],
         features.ml_train_inventory_monthly(built["inventory_turnover"], keep_unlabelled=True)),
        (PROFIT, built["ml_train_profit_monthly"],
         features.ml_train_profit_monthly(built["finance_pl_by_period"], built["sales_daily_revenue"],
                                          built["inventory_turnover"], keep_unlabelled=True)),
    )
    for spec, train_rows, score_rows in scoring:
        record(f"train_{spec.run_name}", forecast.train_forecast(train_rows, spec, registry))
        record(f"score_{spec.run_name}",
               forecast.score_forecast(score_rows, spec, registry, export_root=_exports(spark)))
    return spark.createDataFrame(steps, "step string, rows bigint, status string")


def refresh_daily_revenue(before: DataFrame, after: DataFrame, regions: DataFrame, root: str) -> DataFrame:
    """Bring the daily service levels stored under ``root`` from one drop of order lines to the next.

    Only months with changed lines are built again; returns what changed in each.
    """
    def build(orders: DataFrame) -> DataFrame:
        return MARTS["sales_daily_revenue"](Star(after.sparkSession, {"factorders": orders, "dimregion": regions}))

    return monthly.refresh_changed_months(before, after, "orderdatekey", build, "date_id", root)


# Remaining staging models --------------------------------------------------


def stg_date(spark: SparkSession, root: str) -> DataFrame:
    """The conformed calendar under model names, spanning the facts' dates."""
    star = _star(spark, root)
    keys = calendar_span(spark, root).first()
    return star.stg_date.where(F.col("date_id").between(keys["first_key"], keys["last_key"]))


def calendar_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last valid date key found in any fact of the drop."""
    parts = [
        read_drop_table(spark, root, t).select(F.col(c).alias("k")).where(date_from_key("k").isNotNull())
        for t, c in (("factsales", "datekey"), ("factorders", "orderdatekey"), ("factinventory", "datekey"),
                     ("factproduction", "datekey"), ("factsalestarget", "datekey"), ("factfinancepl", "datekey"))
    ]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.agg(F.min("k").alias("first_key"), F.max("k").alias("last_key"))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows from the first to the last date found in the facts."""
    span = calendar_span(spark, root).first()
    first, last = (dt.datetime.strptime(str(span[k]), "%Y%m%d").date() for k in ("first_key", "last_key"))
    return calendar_dimension_between(spark, first, last)


def stg_region(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated regions under staging names."""
    return _star(spark, root).stg_region


def stg_product(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated products under staging names."""
    return _star(spark, root).stg_product


def stg_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses under staging names."""
    return _star(spark, root).stg_warehouse


def stg_sales_rep(spark: SparkSession, root: str) -> DataFrame:
    """Sales reps under staging names."""
    return _star(spark, root).stg_sales_rep


def stg_gl_account(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ledger accounts under staging names."""
    return _star(spark, root).stg_gl_account


def stg_sales_target(spark: SparkSession, root: str) -> DataFrame:
    """Sales targets under staging names, each with a distinct row id."""
    return _star(spark, root).stg_sales_target


def stg_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Conformed stock snapshots under staging names, each with a distinct row id."""
    return _star(spark, root).stg_inventory


def stg_production(spark: SparkSession, root: str) -> DataFrame:
    """Production records under staging names, each with a distinct row id."""
    return _star(spark, root).stg_production


def stg_finance_bs(spark: SparkSession, root: str) -> DataFrame:
    """Regional postings to balance-sheet accounts under staging names."""
    return _star(spark, root).stg_finance_bs


def stg_finance_cf(spark: SparkSession, root: str) -> DataFrame:
    """Regional postings to cash-flow accounts under staging names."""
    return _star(spark, root).stg_finance_cf


def csv_drop_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the drop as a dated CSV snapshot and read it back as the loaders do.

    The snapshot folder is found as the newest dated folder, every table is
    read with its declared schema (bad values fail the read), and each row
    reports the rows read back and how many of the original rows found no
    identical row after the trip (empty text may come back as NULL).
    """
    target = table_location(spark, "exports/csv_round_trip")
    for t in TABLES:
        export_csv_snapshot(read_drop_table(spark, root, t), target, t, "20251231")
    back = CsvDrop(spark, target)
    rows = []
    for t in TABLES:
        original, read = read_drop_table(spark, root, t), back[t]
        blank = [
            F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dtype == "string" else F.col(c)
            for c, dtype in original.dtypes
        ]
        lost = original.select(blank).exceptAll(read.select(blank)).count()
        rows.append((t, back.path(t)[len(target) + 1:], read.count(), lost))
    return spark.createDataFrame(
        rows, "table_name string, relative_path string, rows_read bigint, rows_not_matched bigint"
    )
