"""The nightly run: build the models, test them, train and score forecasts.

``quality_report`` runs the declared data tests of the staging, mart and
feature tables and returns every test's failure count in one table. Tests
of one table share their work: all row-level tests are one aggregate over
one scan, all relationship tests one anti-join of distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.star import Star

# Declared tests: (table, test, columns, argument). Relationship tests name
# the parent staging table and key; accepted-values tests list the values.
STAGING_TESTS: tuple = (
    ("stg_region", "not_null", ("region_id", "country_code", "country_name"), None),
    ("stg_region", "unique", ("region_id",), None),
    ("stg_customer", "not_null", ("customer_id", "customer_code", "customer_name"), None),
    ("stg_customer", "unique", ("customer_id",), None),
    ("stg_customer", "accepted_values", ("customer_segment",), ("Gold", "Silver", "Bronze")),
    ("stg_customer", "accepted_values", ("customer_type",), ("Retail", "Distributor", "Online")),
    ("stg_product", "not_null", ("product_id", "product_code", "product_name", "is_active"), None),
    ("stg_product", "unique", ("product_id",), None),
    ("stg_product", "accepted_values", ("is_active",), ("true", "false")),
    ("stg_warehouse", "not_null", ("warehouse_id", "warehouse_code", "warehouse_name"), None),
    ("stg_warehouse", "unique", ("warehouse_id",), None),
    ("stg_warehouse", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_sales_rep", "not_null", ("sales_rep_id", "employee_code", "full_name"), None),
    ("stg_sales_rep", "unique", ("sales_rep_id",), None),
    ("stg_gl_account", "not_null", ("gl_account_id", "gl_account_code", "statement_type"), None),
    ("stg_gl_account", "unique", ("gl_account_id",), None),
    ("stg_gl_account", "accepted_values", ("statement_type",), ("PL", "BS", "CF")),
    ("stg_date", "not_null", ("date_id", "full_date"), None),
    ("stg_date", "unique", ("date_id",), None),
    ("stg_sales", "not_null", ("sales_id", "order_date", "customer_id", "product_id", "region_id"), None),
    ("stg_sales", "unique", ("sales_id",), None),
    ("stg_sales", "relationships", ("customer_id",), ("stg_customer", "customer_id")),
    ("stg_sales", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("stg_sales", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_sales", "relationships", ("salesrep_id",), ("stg_sales_rep", "sales_rep_id")),
    ("stg_sales", "relationships", ("warehouse_id",), ("stg_warehouse", "warehouse_id")),
    ("stg_sales", "relationships", ("order_date",), ("stg_date", "date_id")),
    ("stg_sales", "accepted_values", ("currency",), ("EUR",)),
    ("stg_orders", "not_null", ("order_id", "order_number", "order_date_id", "customer_id", "product_id"), None),
    ("stg_orders", "unique", ("order_id",), None),
    ("stg_orders", "relationships", ("customer_id",), ("stg_customer", "customer_id")),
    ("stg_orders", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("stg_orders", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_orders", "relationships", ("warehouse_id",), ("stg_warehouse", "warehouse_id")),
    ("stg_orders", "relationships", ("order_date_id",), ("stg_date", "date_id")),
    ("stg_sales_target", "not_null", ("sales_target_id", "date_id"), None),
    ("stg_sales_target", "unique", ("sales_target_id",), None),
    ("stg_sales_target", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_sales_target", "relationships", ("sales_rep_id",), ("stg_sales_rep", "sales_rep_id")),
    ("stg_sales_target", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("stg_inventory", "not_null", ("inventory_id", "date_id", "product_id", "warehouse_id"), None),
    ("stg_inventory", "unique", ("inventory_id",), None),
    ("stg_inventory", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("stg_inventory", "relationships", ("warehouse_id",), ("stg_warehouse", "warehouse_id")),
    ("stg_production", "not_null", ("production_id", "date_id", "product_id"), None),
    ("stg_production", "unique", ("production_id",), None),
    ("stg_production", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("stg_production", "relationships", ("warehouse_id",), ("stg_warehouse", "warehouse_id")),
    ("stg_finance_pl", "not_null", ("finance_pl_id", "date_id", "gl_account_id", "region_id", "amount"), None),
    ("stg_finance_pl", "unique", ("finance_pl_id",), None),
    ("stg_finance_pl", "relationships", ("gl_account_id",), ("stg_gl_account", "gl_account_id")),
    ("stg_finance_pl", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_finance_pl", "relationships", ("date_id",), ("stg_date", "date_id")),
    ("stg_finance_pl", "accepted_values", ("currency",), ("EUR",)),
    ("stg_finance_bs", "not_null", ("finance_bs_id", "date_id", "gl_account_id", "region_id", "balance_amount", "currency"), None),
    ("stg_finance_bs", "unique", ("finance_bs_id",), None),
    ("stg_finance_bs", "relationships", ("gl_account_id",), ("stg_gl_account", "gl_account_id")),
    ("stg_finance_bs", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_finance_bs", "relationships", ("date_id",), ("stg_date", "date_id")),
    ("stg_finance_bs", "accepted_values", ("currency",), ("EUR",)),
    ("stg_finance_cf", "not_null", ("finance_cf_id", "date_id", "gl_account_id", "region_id", "cash_flow_amount", "currency"), None),
    ("stg_finance_cf", "unique", ("finance_cf_id",), None),
    ("stg_finance_cf", "relationships", ("gl_account_id",), ("stg_gl_account", "gl_account_id")),
    ("stg_finance_cf", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("stg_finance_cf", "relationships", ("date_id",), ("stg_date", "date_id")),
    ("stg_finance_cf", "accepted_values", ("currency",), ("EUR",)),
)

MART_TESTS: tuple = (
    ("finance_pl_by_period", "not_null", ("period_month", "region_id"), None),
    ("finance_pl_by_period", "unique_combination", ("period_month", "region_id", "city_name"), None),
    ("finance_margin_summary", "not_null", ("year", "region_id"), None),
    ("finance_margin_summary", "unique_combination", ("year", "region_id", "city_name"), None),
    ("finance_cost_breakdown", "not_null", ("period_month", "region_id", "cost_amount"), None),
    ("finance_cost_breakdown", "unique_combination",
     ("period_month", "region_id", "city_name", "cost_category", "cost_subcategory"), None),
    ("sales_daily_revenue", "not_null", ("date_id", "order_count"), None),
    ("sales_daily_revenue", "unique_combination", ("date_id", "region_id"), None),
    ("sales_customer_kpis", "unique_combination", ("customer_id", "year", "month"), None),
    ("sales_product_performance", "unique_combination", ("year", "month", "region_id", "product_id"), None),
    ("ops_fulfillment_rate", "not_null", ("period_month", "order_cnt"), None),
    ("ops_fulfillment_rate", "unique_combination", ("period_month", "region_id", "warehouse_code"), None),
    ("inventory_stock_age", "not_null", ("period_month", "warehouse_id", "product_id"), None),
    ("inventory_stock_age", "unique_combination", ("period_month", "warehouse_id", "product_id"), None),
    ("inventory_turnover", "not_null", ("period_month",), None),
    ("inventory_turnover", "unique_combination", ("period_month", "country_name", "region_name"), None),
    ("finance_pl_by_period", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("finance_margin_summary", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("finance_cost_breakdown", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("sales_daily_revenue", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("sales_customer_kpis", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("sales_product_performance", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("ops_fulfillment_rate", "relationships", ("region_id",), ("stg_region", "region_id")),
    ("sales_customer_kpis", "relationships", ("customer_id",), ("stg_customer", "customer_id")),
    ("sales_product_performance", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("inventory_stock_age", "relationships", ("warehouse_id",), ("stg_warehouse", "warehouse_id")),
    ("inventory_stock_age", "relationships", ("product_id",), ("stg_product", "product_id")),
    ("sales_daily_revenue", "not_null", ("region_id",), None),
    ("sales_customer_kpis", "not_null", ("customer_id", "region_id"), None),
    ("sales_product_performance", "not_null", ("region_id", "product_id"), None),
    ("ops_fulfillment_rate", "not_null", ("region_id",), None),
    ("sales_daily_revenue", "not_null", ("year", "month"), None),
    ("sales_customer_kpis", "not_null", ("year", "month"), None),
    ("sales_product_performance", "not_null", ("year", "month"), None),
    ("inventory_stock_age", "not_null", ("year", "month"), None),
    ("inventory_turnover", "not_null", ("year", "month"), None),
    ("ops_fulfillment_rate", "not_null", ("year", "month", "warehouse_code"), None),
    ("finance_pl_by_period", "not_null", ("year", "month"), None),
    ("finance_cost_breakdown", "not_null", ("year", "month", "cost_category"), None),
    ("ml_train_inventory_monthly", "not_null", ("country_name", "region_name"), None),
    ("ml_train_sales_monthly", "not_null", ("ds", "region_id", "y_shipped_qty_1m"), None),
    ("ml_train_inventory_monthly", "not_null", ("ds", "y_avg_inventory_value_1m"), None),
    ("ml_train_profit_monthly", "not_null", ("ds", "region_id", "y_operating_profit_1m"), None),
)


def row_tests(tests: list[tuple]) -> list[tuple[str, str, Column]]:
    """Test, column and the condition under which a row fails, of all not-null and accepted-values tests."""
    terms = []
    for test, cols, arg in tests:
        for c in cols:
            if test == "not_null":
                terms.append((test, c, F.col(c).isNull()))
            elif test == "accepted_values":
                terms.append((test, c, F.col(c).isNotNull() & ~F.col(c).cast("string").isin(list(arg))))
    return terms


def _row_level(table: str, df: DataFrame, tests: list[tuple]) -> DataFrame | None:
    """Not-null and accepted-values tests of one table, counted in one aggregate over one scan."""
    terms = row_tests(tests)
    if not terms:
        return None
    counts = df.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, _, pred) in enumerate(terms)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(t).alias("test"), F.lit(c).alias("columns"),
                 F.col(f"_c{i}").cast("bigint").alias("failures"))
        for i, (t, c, _) in enumerate(terms)
    ]))
    return counts.select(rows.alias("_r")).select("_r.*")


def _relationships(table: str, df: DataFrame, tests: list[tuple], tables: Mapping[str, DataFrame]) -> DataFrame:
    """All relationship tests of one table: one unpivot, counted per distinct key, one anti-join."""
    rels = [(c, parent, key) for _, cols, (parent, key) in tests for c in cols]
    keys = (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("columns"), F.lit(f"{parent}.{key}").alias("_parent"),
                     F.col(c).cast("bigint").alias("_k"))
            for c, parent, key in rels
        ])).alias("_r"))
        .select("_r.*")
        .where(F.col("_k").isNotNull())
        .groupBy("columns", "_parent", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parents = None
    for name in sorted({f"{p}.{k}" for _, p, k in rels}):
        parent, key = name.split(".")
        part = tables[parent].select(F.lit(name).alias("_parent"), F.col(key).cast("bigint").alias("_k"))
        parents = part if parents is None else parents.unionByName(part)
    missing = keys.join(parents, ["_parent", "_k"], "left_anti").groupBy("columns").agg(F.sum("_n").alias("_m"))
    listed = df.sparkSession.createDataFrame([(c,) for c, _, _ in rels], "columns string")
    return listed.join(missing, "columns", "left").select(
        F.lit(table).alias("table_name"), F.lit("relationships").alias("test"), "columns",
        F.coalesce(F.col("_m"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _uniqueness(table: str, df: DataFrame, test: str, cols: Sequence[str]) -> DataFrame:
    """Rows sharing a value (``unique``, NULL passes) or a combination (``unique_combination``)."""
    grouped = df.where(F.col(cols[0]).isNotNull()) if test == "unique" else df
    dups = quality.check_unique_combination(grouped, list(cols))
    return dups.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(test).alias("test"), F.lit(",".join(cols)).alias("columns"),
        "failures",
    )


def run_tests(tests: Sequence[tuple], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run declared tests over named tables; tests of absent tables are skipped.

    Per table, every row-level test shares one scan and every relationship
    test shares one anti-join; each uniqueness test is one aggregation.
    """
    by_table: dict[str, list[tuple]] = {}
    for table, test, cols, arg in tests:
        if table in tables:
            by_table.setdefault(table, []).append((test, cols, arg))
    parts = []
    for table, ts in by_table.items():
        df = tables[table]
        row_level = _row_level(table, df, [t for t in ts if t[0] in ("not_null", "accepted_values")])
        if row_level is not None:
            parts.append(row_level)
        rels = [t for t in ts if t[0] == "relationships"]
        if rels:
            parts.append(_relationships(table, df, rels, tables))
        for test, cols, _ in ts:
            if test in ("unique", "unique_combination"):
                parts.append(_uniqueness(table, df, test, cols))
            elif test not in ("not_null", "accepted_values", "relationships"):
                raise ValueError(f"unknown test {test!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_tables(star: Star) -> dict[str, DataFrame]:
    """Every staging model of a star, by name."""
    names = ("stg_date", "stg_region", "stg_customer", "stg_product", "stg_warehouse", "stg_sales_rep",
             "stg_gl_account", "stg_sales", "stg_orders", "stg_sales_target", "stg_inventory",
             "stg_production", "stg_finance_pl", "stg_finance_bs", "stg_finance_cf")
    return {n: getattr(star, n) for n in names}


def quality_report(star: Star, built: Mapping[str, DataFrame]) -> DataFrame:
    """Failure count of every declared test over staging and the built marts and features."""
    tables = {**staging_tables(star), **built}
    return run_tests(STAGING_TESTS + MART_TESTS, tables)
