"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import uuid

from ledgerline.__main__ import job_names, main
from ledgerline.plans import jobs
from ledgerline.sources.csv_drop import export_csv_snapshot
from ledgerline.plans.loads import DOMAINS, LoadedTables
from ledgerline.sources.tables import Drop
from ledgerline.sources.warehouse import table_location


def test_every_job_is_offered():
    names = job_names()
    assert "daily_refresh" in names and "finance_pl_by_period" in names and "_star" not in names


def test_runs_a_job_and_writes_parquet(spark, sf0001):
    out = table_location(spark, f"tests/cli-{uuid.uuid4().hex[:8]}")
    main(["production_efficiency", sf0001, "--output", out, "--cores", "4"])
    written = spark.read.parquet(out)
    expected = jobs.production_efficiency(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_loads_a_dated_csv_snapshot(spark, sf0001):
    root, out = (table_location(spark, f"tests/cli-{uuid.uuid4().hex[:8]}") for _ in range(2))
    drop = Drop(spark, sf0001)
    for name in (*DOMAINS["operations"], "dimproduct"):
        export_csv_snapshot(drop[name], root, name, "20250301")
    main(["daily_load_operations", root, "--csv", "--date", "20250301", "--output", out, "--cores", "4"])
    assert all(r.written for r in spark.read.parquet(out).collect())
    loaded = LoadedTables(spark, table_location(spark, "loaded"))["factproduction"]
    assert loaded.count() == drop["factproduction"].count() > 0
