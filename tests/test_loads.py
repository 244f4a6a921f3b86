"""Loads validate before writing; CSV drops round-trip exactly."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from builders import D, star
from ledgerline.operators.derive import load_fact
from ledgerline.plans.loads import DOMAINS, LoadedTables, load_dated_drop, load_domain, load_with_quarantine, prepare_table
from ledgerline.sources.csv_drop import CsvDrop, export_csv_snapshot, select_daily_snapshot
from ledgerline.sources.schemas import TABLES
from ledgerline.sources.tables import Drop
from ledgerline.sources.warehouse import table_location


def _scratch(spark, name):
    return table_location(spark, f"tests/{name}-{uuid.uuid4().hex[:8]}")


def test_csv_snapshot_round_trip_is_exact(spark, sf0001):
    drop = Drop(spark, sf0001)
    root = _scratch(spark, "csv")
    for t in TABLES:
        export_csv_snapshot(drop[t], root, t, "20251231")
    assert select_daily_snapshot(spark, root).endswith("daily/20251231")
    back = CsvDrop(spark, root)
    for t in TABLES:
        a, b = drop[t], back[t]
        # Empty strings may come back as NULL; compare with that folded.
        fold = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(a.dtypes)[c] == "string"
                else F.col(c) for c in a.columns]
        assert a.select(fold).exceptAll(b.select(fold)).count() == 0, t
        assert b.select(fold).exceptAll(a.select(fold)).count() == 0, t


def test_rejected_domain_leaves_tables_unchanged(spark):
    good = star(spark, factfinancepl=[{"datekey": 20240101, "glaccountkey": 1, "regionkey": "1.0",
                                       "amount": D("5")}])
    target = _scratch(spark, "loaded")
    summary = load_domain(spark, good.tables, "finance", target).collect()
    assert all(r.written for r in summary) and {r.violations for r in summary} == {0}
    before = LoadedTables(spark, target)["factfinancepl"].collect()
    bad = star(spark, factfinancepl=[{"datekey": 20240101, "glaccountkey": 42, "regionkey": "1",
                                      "amount": D("9")}])
    summary = load_domain(spark, bad.tables, "finance", target).collect()
    assert not any(r.written for r in summary)
    assert {r.table_name: r.violations for r in summary}["factfinancepl"] == 1
    assert LoadedTables(spark, target)["factfinancepl"].collect() == before


def test_loaded_ids_equal_those_assigned_to_the_drop(spark, sf001):
    good = {t: df for t, df in ((t, Drop(spark, sf001)[t]) for t in DOMAINS["operations"])}
    good["dimproduct"] = Drop(spark, sf001)["dimproduct"]
    known = prepare_table(good, "dimproduct").select("productkey")
    for t in ("factinventory", "factproduction"):
        good[t] = good[t].join(known, "productkey", "left_semi").select(*good[t].columns)
    target = _scratch(spark, "ids")
    assert all(r.written for r in load_domain(spark, good, "operations", target).collect())
    for t in ("factinventory", "factproduction"):
        loaded, assigned = LoadedTables(spark, target)[t], load_fact(good[t], t)
        assert loaded.count() == good[t].count() > 1000
        assert loaded.exceptAll(assigned).count() == 0 and assigned.exceptAll(loaded).count() == 0


def test_a_version_with_a_violation_never_takes_effect(spark):
    target = _scratch(spark, "rules")
    posting = {"datekey": 20240101, "glaccountkey": 1, "regionkey": "1.0", "amount": D("5")}
    for rows, violations in (([posting], 0), ([posting, {**posting, "amount": None}], 1), ([{**posting, "datekey": 20240230}], 1)):
        result = load_domain(spark, star(spark, factfinancepl=rows).tables, "finance", target).collect()
        assert {r.written for r in result} == {violations == 0} and sum(r.violations for r in result) == violations
    assert LoadedTables(spark, target)["factfinancepl"].count() == 1
    assert len([f for f in os.listdir(target.removeprefix("file:")) if f.startswith("version-")]) == 1


def _dated_drop(spark, root, date, **tables):
    rows = star(spark, **tables).tables
    for t in TABLES:
        export_csv_snapshot(rows[t], root, t, date)


POSTING = {"datekey": 20240101, "glaccountkey": 1, "regionkey": "1.0", "amount": D("5")}
COUNT = {"datekey": 20240131, "productkey": 1, "warehousekey": 1, "closingqty": 2.0}
SALE = {"datekey": 20240105, "customerkey": 1, "productkey": 1, "invoicenumber": 'I"1",\n', "invoicelineno": 1, "quantity": D("1")}


def test_a_dated_drop_loads_domain_by_domain(spark):
    root, target = _scratch(spark, "dated"), _scratch(spark, "dated-target")
    _dated_drop(spark, root, "20240131", factsales=[SALE, SALE], factinventory=[COUNT], factfinancepl=[POSTING])
    # On the next day an unknown product was counted.
    _dated_drop(spark, root, "20240201", factsales=[SALE], factinventory=[{**COUNT, "productkey": 9}], factfinancepl=[POSTING, POSTING])
    loaded = LoadedTables(spark, target)
    rows = load_dated_drop(spark, root, "20240131", target).collect()
    assert len(rows) == 14 and all(r.written for r in rows)
    assert [r.invoicenumber for r in loaded["factsales"].collect()] == [SALE["invoicenumber"]] * 2
    rows = load_dated_drop(spark, root, None, target).collect()
    assert {(r.domain, r.written) for r in rows} == {("sales", True), ("operations", False), ("finance", False)}
    assert {r.table_name: r.violations for r in rows if r.violations} == {"factinventory": 1}
    assert [loaded[t].count() for t in ("factsales", "factinventory", "factfinancepl")] == [1, 1, 1]
    with pytest.raises(ValueError, match="8 digits"):
        load_dated_drop(spark, root, "2024-1-31", target)
    with pytest.raises(FileNotFoundError):
        load_dated_drop(spark, root, "20240301", target)


def test_faulty_rows_are_set_aside_with_their_reasons(spark):
    customers = [{"customerkey": 1, "customercode": "C1", "customername": "Shop", "regionkey": 1},
                 {"customerkey": 2, "customercode": " c1", "customername": "again"},
                 {"customerkey": 3, "customercode": "C3", "customername": "lost", "regionkey": 77}]
    sales = [SALE, SALE, {**SALE, "customerkey": 3}, {**SALE, "productkey": 5, "datekey": 20240230}, {**SALE, "invoicenumber": "i" * 51}]
    tables = star(spark, dimcustomer=customers, factsales=sales, factfinancepl=[POSTING]).tables
    target = _scratch(spark, "quarantine")
    for _ in range(2):
        rows = load_with_quarantine(spark, tables, target).collect()
    counts = {(r.table_name, r.reasons): r.row_count for r in rows if r.table_name in ("dimcustomer", "factsales", "factfinancepl", "factorders")}
    assert counts == {
        ("dimcustomer", ""): 1, ("dimcustomer", "duplicate"): 1, ("dimcustomer", "regionkey"): 1, ("factfinancepl", ""): 1,
        ("factsales", ""): 2, ("factsales", "customerkey"): 1, ("factsales", "datekey,productkey"): 1, ("factsales", "invoicenumber"): 1}
    loaded = LoadedTables(spark, target)
    assert sorted(r.salesid for r in loaded["factsales"].collect()) == [1, 2]
    assert {(r.customercode, r.isactive, r.reasons) for r in loaded.quarantined("dimcustomer").collect()} == {
        (" c1", None, "duplicate"), ("C3", None, "regionkey")}
    assert loaded.quarantined("factsales").drop("reasons").columns == tables["factsales"].columns


def test_rerun_writes_identical_ids(spark, sf0001):
    target_a, target_b = _scratch(spark, "a"), _scratch(spark, "b")
    drop = Drop(spark, sf0001)
    load_domain(spark, drop, "operations", target_a)
    load_domain(spark, drop, "operations", target_b)
    for t in ("factinventory", "factproduction"):
        a = LoadedTables(spark, target_a)[t]
        b = LoadedTables(spark, target_b)[t]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loaded_facts_are_pruned_by_month(spark, sf0001):
    target = _scratch(spark, "months")
    load_domain(spark, Drop(spark, sf0001), "operations", target)
    loaded = LoadedTables(spark, target)
    one = loaded.months("factproduction", 202402, 202402)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "period" in plan
    raw = Drop(spark, sf0001)["factproduction"].where("datekey BETWEEN 20240201 AND 20240229")
    assert one.count() == raw.count() > 0
    assert loaded["factproduction"].columns[0] == "productionid"
