"""Published tables, loads and keys keep earlier results and odd values intact."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from builders import D, star
from ledgerline.functions.dates import date_from_key
from ledgerline.operators.derive import coerce_nullable_key
from ledgerline.plans import jobs, loads, views
from ledgerline.plans.forecast import ModelRegistry
from ledgerline.sources.csv_drop import CsvDrop, export_csv_snapshot
from ledgerline.sources.warehouse import discard_old_versions, publish_table, read_table, table_location


def test_results_of_an_earlier_version_stay_readable(spark):
    name = f"tests/published-{uuid.uuid4().hex[:8]}"
    first = publish_table(spark.range(3), name, as_view=False)
    second = publish_table(spark.range(5), name, as_view=False)
    assert (first.count(), second.count(), read_table(spark, name).count()) == (3, 5, 5)


def test_jobs_publish_one_table_and_record_runs_at_once(spark):
    name, registry = f"tests/busy-{uuid.uuid4().hex[:8]}", ModelRegistry(spark, f"tests/ml-{uuid.uuid4().hex[:8]}")
    start = dt.datetime(2025, 1, 1, 2, 3, 4, 567_891, tzinfo=dt.timezone.utc)

    def job(i: int) -> int:
        registry.append_run(run_id=f"r{i}", model_name="m", kind="train", start_time=start + dt.timedelta(seconds=i), features=["a", "b"], mae=i / 3)
        return publish_table(spark.range(i), name, as_view=False).count()

    with ThreadPoolExecutor(20) as pool:
        assert list(pool.map(job, range(1, 21))) == list(range(1, 21))
    assert 1 <= read_table(spark, name).count() <= 20
    runs = {r.run_id: r for r in registry.runs().collect()}
    assert len(runs) == 20 and (runs["r7"].mae, runs["r7"].features, runs["r7"].target) == (7 / 3, ["a", "b"], None)
    assert runs["r1"].start_time.microsecond == 567_891
    assert registry.latest_run("m").run_id == "r20"


def test_replaced_versions_expire_but_never_the_current_one(spark):
    name = f"tests/old-{uuid.uuid4().hex[:8]}"
    root = table_location(spark, name)
    foreign = f"{root}/version-of-another-run"
    spark.range(9).write.parquet(foreign)
    for n in (3, 4, 5):
        publish_table(spark.range(n), name, as_view=False)
    assert discard_old_versions(spark, root, keep_seconds=3600) == []
    assert len(discard_old_versions(spark, root, keep_seconds=0)) == 2
    assert discard_old_versions(spark, root, keep_seconds=0) == []
    assert (read_table(spark, name).count(), spark.read.parquet(foreign).count()) == (5, 9)


def test_two_drops_publish_the_same_mart(spark, sf0001, sf001):
    small, large = jobs.finance_margin_summary(spark, sf0001), jobs.finance_margin_summary(spark, sf001)
    assert small.count() > 0 and large.count() > 0


def test_a_load_that_stops_midway_changes_nothing(spark, monkeypatch):
    target = table_location(spark, f"tests/stopped-{uuid.uuid4().hex[:8]}")
    posting = {"datekey": 20240101, "glaccountkey": 1, "regionkey": "1.0", "amount": D("5")}
    loads.load_domain(spark, star(spark, factfinancepl=[posting]).tables, "finance", target)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(loads, "point_to", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_domain(spark, star(spark, factfinancepl=[posting, posting]).tables, "finance", target)
    assert loads.LoadedTables(spark, target)["factfinancepl"].count() == 1


def test_finance_loads_from_its_own_tables_with_defaults(spark):
    root = table_location(spark, f"tests/finance-{uuid.uuid4().hex[:8]}")
    posting = {"datekey": 20240101, "glaccountkey": 1, "regionkey": "1.0", "amount": D("5")}
    tables = star(spark, factfinancepl=[posting]).tables
    for name in ("dimglaccount", "dimregion"):
        tables[name].write.parquet(f"{root}/{name}.parquet")
    tables["factfinancepl"].drop("currency").write.parquet(f"{root}/factfinancepl.parquet")
    assert all(r.written for r in jobs.daily_load_finance(spark, root).collect())
    loaded = loads.LoadedTables(spark, table_location(spark, "loaded"))["factfinancepl"]
    assert [r.currency for r in loaded.collect()] == ["EUR"]


def test_sales_of_any_valid_date_are_reported(spark):
    line = {"customerkey": 1, "productkey": 1, "regionkey": 1, "netsales": D("7"), "quantity": D("1")}
    sold = star(spark, factsales=[{**line, "datekey": 20450630}, {**line, "datekey": 204506301}])
    rows = views.vw_sales_daily(sold).collect()
    assert [(r.year, r.monthname, r.revenue) for r in rows] == [(2045, "June", D("7.00"))]


def test_keys_with_too_many_digits_or_a_tiny_fraction(spark):
    keys = spark.createDataFrame([(202401011, "2.00000000001")], "day bigint, region string")
    assert keys.select(date_from_key("day")).first()[0] is None
    with pytest.raises(Exception, match="fraction"):
        keys.select(coerce_nullable_key("region")).collect()


def test_csv_text_may_hold_line_breaks(spark):
    root = table_location(spark, f"tests/lines-{uuid.uuid4().hex[:8]}")
    rows = star(spark).tables["dimcustomer"].limit(1).selectExpr("* except (customername)", "'two\nlines' customername")
    export_csv_snapshot(rows, root, "dimcustomer", "20251231")
    export_csv_snapshot(star(spark).tables["factsales"], root, "factsales", "20251231")
    assert CsvDrop(spark, root)["dimcustomer"].first().customername == "two\nlines"
