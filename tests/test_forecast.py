"""Least-squares fits agree with NumPy; a saved model scores the same after reload."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import forecast


def _frame(spark, n=60, seed=3, collinear=False):
    rnd = np.random.default_rng(seed)
    x1 = rnd.normal(100, 20, n)
    x2 = rnd.normal(5, 2, n)
    x3 = x1 + x2 if collinear else rnd.normal(0, 1, n)
    y = 3.0 + 0.5 * x1 - 2.0 * x2 + 0.1 * x3 + rnd.normal(0, 0.5, n)
    rows = [(float(a), float(b), float(c), float(t)) for a, b, c, t in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double"), np.array(rows)


def _numpy_predictions(data):
    x, y = data[:, :3], data[:, 3]
    mx, my = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - mx, y - my, rcond=None)
    return (x - mx) @ coef + my


@pytest.mark.parametrize("collinear", [False, True])
def test_predictions_match_numpy(spark, collinear):
    df, data = _frame(spark, collinear=collinear)
    model = forecast.fit_least_squares(df, ["x1", "x2", "x3"], "y")
    got = np.array([r[0] for r in df.select(model.predict()).collect()])
    assert np.allclose(got, _numpy_predictions(data), rtol=1e-7, atol=1e-6)


def test_nearly_equal_features_are_told_apart(spark):
    rnd = np.random.default_rng(5)
    x1, x3 = rnd.normal(100, 20, 400), rnd.normal(0, 1, 400)
    x2 = x1 * (1 + 1e-7 * rnd.normal(0, 1, 400))
    y = 2.0 + 0.5 * x1 + 4e5 * (x2 - x1) + x3
    data = np.column_stack([x1, x2, x3, y])
    df = spark.createDataFrame(data.tolist(), "x1 double, x2 double, x3 double, y double").repartition(7)
    model = forecast.fit_least_squares(df, ["x1", "x2", "x3"], "y")
    got = df.select("x1", "x2", "x3", "y", model.predict()).toPandas().to_numpy()
    assert np.abs(got[:, 4] - _numpy_predictions(got[:, :4])).max() < 1e-5
    assert np.abs(got[:, 4] - got[:, 3]).max() < 1e-5


def test_too_few_rows_fail_clearly(spark):
    df, _ = _frame(spark, n=3)
    with pytest.raises(ValueError, match="do not outnumber"):
        forecast.fit_least_squares(df, ["x1", "x2", "x3"], "y")


def test_saved_model_scores_the_same(spark):
    df, _ = _frame(spark)
    model = forecast.fit_least_squares(df, ["x1", "x2", "x3"], "y")
    reg = forecast.ModelRegistry(spark, "ml_test")
    reg.save_model(model, "run-a", "demo")
    reg.append_run(run_id="run-a", model_name="demo", kind="train", start_time=forecast._now())
    latest = reg.latest_run("demo")
    again = reg.load_model(latest["run_id"])
    a = [r[0] for r in df.select(model.predict()).collect()]
    b = [r[0] for r in df.select(again.predict()).collect()]
    assert a == b
    with pytest.raises(LookupError):
        reg.latest_run("missing")


def test_training_frame_skips_all_null_columns_and_labels(spark):
    df = spark.createDataFrame(
        [(1.0, None, 2.0, 5.0), (2.0, None, None, 6.0), (3.0, None, 1.0, 7.0)],
        "a double, b double, y_other double, y_main double",
    )
    frame, feats = forecast.training_frame(df, "y_main")
    assert feats == ["a"] and frame.count() == 3
    assert frame.where(F.col("a").isNull()).count() == 0
