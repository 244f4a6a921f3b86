"""The monthly comparison of sales forecasts against models solved anew with NumPy for every month."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.plans import features, jobs
from ledgerline.plans.backtest import compare_forecasts, fit_as_known
from ledgerline.plans.forecast import ForecastSpec, ModelRegistry
from ledgerline.sources.warehouse import read_table


def test_every_month_is_forecast_from_what_was_known(spark, sf001):
    got = {(r.model_name, r.ds): r for r in jobs.compare_sales_forecasts(spark, sf001).collect()}
    table = features.ml_train_sales_monthly(jobs.sales_daily_revenue(spark, sf001), keep_unlabelled=True)
    numeric = [f.name for f in table.schema.fields
               if f.dataType.typeName() in ("integer", "long", "decimal", "double") and not f.name.startswith("y_")]
    rows = sorted(table.collect(), key=lambda r: (r.ds, r.region_id is None, r.region_id or 0))
    following, newest = {}, {}
    for r in reversed(rows):
        following[r.region_id, r.ds] = newest.get(r.region_id)
        newest[r.region_id] = r.ds
    usable = [r for r in rows if r.y_shipped_qty_1m is not None and all(r[c] is not None for c in numeric)]
    x = np.array([[float(r[c]) for c in numeric] for r in usable])
    y = np.array([float(r.y_shipped_qty_1m) for r in usable])
    errors = defaultdict(list)
    test = range(math.floor(0.8 * len(usable)), len(usable))
    for month in sorted({usable[i].ds for i in test}):
        known = np.array([following[r.region_id, r.ds] <= month for r in usable])
        mean, level = x[known].mean(0), y[known].mean()
        weights = np.linalg.lstsq(x[known] - mean, y[known] - level, rcond=None)[0]
        for i in test:
            if usable[i].ds == month:
                errors["linear_regression", month].append(abs((x[i] - mean) @ weights + level - y[i]))
                errors["last_month", month].append(abs(float(usable[i].shipped_qty) - y[i]))
                errors["three_month_mean", month].append(abs(usable[i].shipped_qty_roll_mean_3 - y[i]))
    assert got.keys() == errors.keys()
    for key, expected in errors.items():
        assert got[key].forecasts == len(expected)
        assert got[key].mae == pytest.approx(np.mean(expected), rel=1e-6)
    overall = {name: np.mean([e for (n, _), es in errors.items() if n == name for e in es]) for name, _ in errors}
    best = min(overall, key=lambda name: (overall[name], name))
    assert {name for (name, _), r in got.items() if r.promoted} == {best}
    assert read_table(spark, "ml_backtest_sales_1m").count() == 3 * len(test)
    assert ModelRegistry(spark).latest_run(best, "promote")["mae"] == pytest.approx(overall[best], rel=1e-6)


SPEC = ForecastSpec("y_next", ["shop"], "shops", "shops", None)
SCHEMA = "shop int, ds date, sold double, y_next double"


def _months(n: int) -> list[dt.date]:
    return [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_equal_errors_promote_the_first_name_and_gaps_delay_what_is_known(spark):
    months = _months(10)
    rows = [(1, m, float(i), float(i + 1)) for i, m in enumerate(months[:-1])] + [(1, months[-1], 9.0, None)]
    # This shop sells again only in the last month, so its odd target isn't known before.
    rows += [(None, months[0], 5.0, 1e6), (None, months[-1], 1e6, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    registry = ModelRegistry(spark, "tests/shops")
    out = compare_forecasts(table, SPEC, {"b": "sold", "a": "sold"}, registry, "tests_shops").collect()
    error = {(r.model_name, r.ds): r.mae for r in out}
    assert all(error["linear_regression", m] == pytest.approx(0, abs=1e-9) for m in months[7:9])
    assert all(r.promoted == (r.model_name == "linear_regression") for r in out)
    flat = spark.createDataFrame([(1, m, 4.0, 4.0 if i < 9 else None) for i, m in enumerate(months)], SCHEMA)
    out = compare_forecasts(flat, SPEC, {"b": "sold", "a": "sold"}, registry, "tests_shops").collect()
    assert {r.mae for r in out} == {0.0} and {r.model_name for r in out if r.promoted} == {"a"}


def test_too_few_known_rows_fail_clearly(spark):
    months = _months(3)
    rows = spark.createDataFrame([(m, 1.0, 2.0) for m in months[1:]], "target_month date, sold double, y double")
    with pytest.raises(ValueError, match="1 training rows do not outnumber 1 features"):
        fit_as_known(rows, months[1:], ["sold"], "y")


def test_a_table_without_rows_gives_no_comparison(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert compare_forecasts(empty, SPEC, {"a": "sold"}, ModelRegistry(spark, "tests/none"), "tests_none").count() == 0
