"""Holdout predictions of every trained forecast equal NumPy's least squares.

The feature tables are small (entities x months), so the test collects them
and solves the same minimum-norm problem on centred data.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.plans import jobs

CASES = {
    "train_sales_forecast": ("ml_train_sales_monthly", jobs.SALES),
    "train_inventory_forecast": ("ml_train_inventory_monthly", jobs.INVENTORY),
    "train_profit_forecast": ("ml_train_profit_monthly", jobs.PROFIT),
    "train_profit_margin_forecast": ("ml_train_profit_monthly", jobs.PROFIT_MARGIN),
}


def _sort_key(row, keys):
    return tuple((row[k] is None, row[k] if row[k] is not None else 0) for k in keys)


@pytest.mark.parametrize("name", sorted(CASES))
def test_holdout_predictions_match_numpy(spark, sf001, name):
    table, spec = CASES[name]
    feats_df = getattr(jobs, table)(spark, sf001)
    numeric = [f.name for f in feats_df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "decimal", "double") and not f.name.startswith("y_")]
    rows = feats_df.collect()
    numeric = [c for c in numeric if any(r[c] is not None for r in rows)]
    usable = [r for r in rows if r[spec.target] is not None and all(r[c] is not None for c in numeric)]
    usable.sort(key=lambda r: _sort_key(r, spec.order_keys))
    n_train = math.floor(0.8 * len(usable))
    x = np.array([[float(r[c]) for c in numeric] for r in usable])
    y = np.array([float(r[spec.target]) for r in usable])
    mx, my = x[:n_train].mean(axis=0), y[:n_train].mean()
    coef, *_ = np.linalg.lstsq(x[:n_train] - mx, y[:n_train] - my, rcond=None)
    want = (x[n_train:] - mx) @ coef + my

    preds = getattr(jobs, name)(spark, sf001).collect()
    preds.sort(key=lambda r: _sort_key(r, spec.order_keys))
    assert len(preds) == len(usable) - n_train
    got = np.array([r.y_pred for r in preds])
    scale = max(1.0, float(np.abs(y).max()))
    assert np.allclose(got, want, rtol=1e-6, atol=1e-6 * scale)
    assert [r.y_true for r in preds] == [float(r[spec.target]) for r in usable[n_train:]]
