"""Quality checks agree with brute force and catch planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import D, star, table
from ledgerline.operators import quality
from ledgerline.plans import jobs
from ledgerline.sources import schemas


def test_foreign_keys_match_one_anti_join_per_relationship(spark, sf001):
    s = jobs._star(spark, sf001)
    children = {t: s.fact(t) if t in schemas.FACTS else s.raw(t) for t in schemas.TABLES}
    parents = jobs._parents(s)
    want = {}
    for child, col, parent, key in schemas.FOREIGN_KEYS:
        c = children[child].where(F.col(col).isNotNull())
        p = parents[parent].select(F.col(key).alias("_k"))
        want[(child, col)] = c.join(p, c[col] == p["_k"], "left_anti").count()
    got = {(r.child_table, r.child_column): r.orphan_rows for r in quality.check_foreign_keys(children, parents).collect()}
    assert got == want and len(got) == 33


def test_planted_faults_are_found(spark):
    # Made-up rows: one long code, one missing name, one repeated key, one orphan region.
    long_code = "X" * 51
    s = star(
        spark,
        dimcustomer=[
            {"customerkey": 1, "customercode": long_code, "customername": "a", "regionkey": 1},
            {"customerkey": 1, "customercode": "C2", "customername": None, "regionkey": 77},
        ],
    )
    audit = {(r.table_name, r.column_name, r.rule): r.violations
             for r in quality.check_table_constraints({"dimcustomer": s.raw("dimcustomer")}).collect()}
    assert audit == {("dimcustomer", "customercode", "max_length"): 1,
                     ("dimcustomer", "customername", "not_null"): 1,
                     ("dimcustomer", "customerkey", "primary_key"): 2}
    flagged = quality.flag_violations(s.raw("dimcustomer"), "dimcustomer", {"dimregion": s.regions})
    assert flagged.where("_violation").count() == 2


def test_stock_figures_that_do_not_fit_are_reported(spark):
    inv = table(spark, "factinventory", [
        {"datekey": 20240131, "productkey": 1, "warehousekey": 1, "averageagedays": 123456789.0},
        {"datekey": 20240131, "productkey": 1, "warehousekey": 1, "averageagedays": 12.345},
    ])
    audit = quality.check_table_constraints({"factinventory": inv}).collect()
    assert [(r.column_name, r.rule, r.violations) for r in audit] == [("averageagedays", "precision", 1)]


def test_accepted_values_are_exact_and_null_passes(spark):
    df = spark.createDataFrame([("EUR",), ("eur",), (" EUR",), (None,), ("eur",)], "currency string")
    out = {r.value: r.row_count for r in quality.check_accepted_values(df, "currency", ["EUR"], "t").collect()}
    assert out == {"eur": 2, " EUR": 1}


def test_relationship_check_reports_each_missing_key(spark):
    s = star(spark, factsales=[
        {"datekey": 20240101, "customerkey": 5, "productkey": 1, "invoicenumber": "I", "invoicelineno": 1,
         "quantity": D("1")},
        {"datekey": 20240101, "customerkey": 5, "productkey": 1, "invoicenumber": "I", "invoicelineno": 2,
         "quantity": D("1")},
    ])
    out = quality.check_relationships(s.stg_sales, "customer_id", s.stg_customer, "customer_id").collect()
    assert [(r.missing_key, r.row_count) for r in out] == [(5, 2)]


def test_fused_quality_report_matches_one_query_per_test(spark, sf001):
    from ledgerline.plans import refresh

    s = jobs._star(spark, sf001)
    tables = refresh.staging_tables(s)
    got = {(r.table_name, r.test, r.columns): r.failures
           for r in refresh.run_tests(refresh.STAGING_TESTS, tables).collect()}
    want = {}
    for table, test, cols, arg in refresh.STAGING_TESTS:
        df = tables[table]
        for c in cols:
            if test == "not_null":
                want[(table, test, c)] = df.where(F.col(c).isNull()).count()
            elif test == "accepted_values":
                want[(table, test, c)] = df.where(F.col(c).isNotNull() & ~F.col(c).cast("string").isin(list(arg))).count()
            elif test == "relationships":
                parent, key = arg
                p = tables[parent].select(F.col(key).alias("_k"))
                want[(table, test, c)] = df.where(F.col(c).isNotNull()).join(p, F.col(c) == p["_k"], "left_anti").count()
            elif test == "unique":
                dup = df.where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1")
                want[(table, test, c)] = dup.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert got == want


def test_rows_stay_in_place_to_meet_few_orphans(spark):
    sales = table(spark, "factsales", [{"datekey": 20240105, "customerkey": k, "productkey": 1, "invoicenumber": "I", "invoicelineno": 1,
                                        "quantity": D("1")} for k in (1, 2, 2)])
    orphans = quality.orphan_keys(sales, "factsales", {"dimcustomer": table(spark, "dimcustomer", [{"customerkey": 1}])})
    # Without this threshold Spark broadcasts nothing by its own estimate, as with a large table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = quality.name_faults(sales, "factsales", orphans)
        assert "Exchange hashpartitioning" not in named._jdf.queryExecution().executedPlan().toString()
        assert sorted(r._reasons for r in named.collect()) == ["", "customerkey", "customerkey"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
