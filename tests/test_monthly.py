"""Only changed months are built again, and the table ends up as a full build gives it."""

from __future__ import annotations

import datetime as dt
import uuid

from builders import D, star, table
from ledgerline.plans import jobs
from ledgerline.plans.monthly import changed_months, read_months, stored_months
from ledgerline.plans.monthly_quality import monthly_report
from ledgerline.plans.refresh import STAGING_TESTS, run_tests, staging_tables
from ledgerline.sources.records import records_newest_first
from ledgerline.sources.warehouse import table_location


def _order(day, number="O1", shipped="5", region=1):
    return {"ordernumber": number, "orderlineno": 1, "orderdatekey": day, "customerkey": 1, "productkey": 1, "regionkey": region,
            "orderedqty": D("5"), "shippedqty": D(shipped) if shipped else None, "isontime": True, "isinfull": shipped == "5"}


def test_changed_months_are_rebuilt_and_others_untouched(spark):
    root = table_location(spark, f"tests/monthly-{uuid.uuid4().hex[:8]}")
    same, gone = [_order(20240105), _order(20240105), _order(20240120, "O2")], [_order(20240610)]
    first = table(spark, "factorders", [*same, _order(20240203), _order(20240203), _order(20240310, shipped=None), *gone])
    second = table(spark, "factorders", [*reversed(same), *[_order(20240203)] * 4, _order(20240310, shipped="4"), _order(20240401), _order(20249999)])
    regions = star(spark).raw("dimregion")
    jobs.refresh_daily_revenue(first.limit(0), first, regions, root)
    before = stored_months(spark, root)
    changes = jobs.refresh_daily_revenue(first, second, regions, root).collect()
    assert {(r.month and r.month.month, *tuple(r)[1:]) for r in changes} == {
        (1, 3, 3, 0, 0, False), (2, 2, 4, 2, 0, True), (3, 1, 1, 1, 1, True), (4, 0, 1, 1, 0, True), (6, 1, 0, 0, 1, True), (None, 0, 1, 1, 0, True)}
    after = stored_months(spark, root)
    assert after["202401"] == before["202401"] and after["202402"] != before["202402"] and "202406" not in after
    whole = jobs.MARTS["sales_daily_revenue"](star(spark, factorders=[r.asDict() for r in second.collect()]))
    kept = read_months(spark, root).select(*whole.columns)
    assert whole.count() > 0 and kept.exceptAll(whole).count() == 0 and whole.exceptAll(kept).count() == 0


def test_nulls_that_change_places_are_seen(spark):
    rows = lambda *r: spark.createDataFrame(r, "day int, a string, b string")
    result = changed_months(rows((20240101, None, "x"), (20240201, None, None)), rows((20240101, "x", None), (20240201, None, None)), "day").collect()
    assert {(r.month, r.rows_added, r.rows_removed) for r in result} == {(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 2, 1), 0, 0)}


def test_only_changed_months_are_tested_again(spark):
    log = table_location(spark, f"tests/quality-{uuid.uuid4().hex[:8]}")
    line = lambda day, customer=1, **kw: {"datekey": day, "customerkey": customer, "productkey": 1, "invoicenumber": "I", "quantity": D("1"),
                                          "regionkey": 1, "currency": "EUR", **kw}
    first = [line(20240105), line(20240110, 9), line(20240205, currency="USD"), line(20240310, regionkey=None), line(20249999)]
    tests = [t for t in STAGING_TESTS if t[0] == "stg_sales"]

    def tested(sales: list[dict], **tables) -> set[str]:
        """Months that a report over these rows tested; it must equal the full report."""
        staged = staging_tables(star(spark, factsales=sales, **tables))
        before = len(list(records_newest_first(spark, log)))
        report, full = monthly_report(tests, staged, log), run_tests(tests, staged)
        assert sorted(map(tuple, report.collect())) == sorted(map(tuple, full.collect()))
        records = list(records_newest_first(spark, log))
        return set(records[0]) if len(records) > before else set()

    assert tested(first) == {f"stg_sales/{m}" for m in ("202401", "202402", "202403", "none")}
    assert tested(first[::-1]) == set()
    assert tested([*first, line(20240206, 8)]) == {"stg_sales/202402"}
    assert tested(first[1:]) == {"stg_sales/202401", "stg_sales/202402"}
    assert len(tested(first[1:], dimcustomer=[{"customerkey": 9, "customercode": "C9", "customername": "New"}])) == 4
